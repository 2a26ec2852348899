"""Queries that run each operator with its production settings on a full table from an input folder."""

import base64

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    length,
    sha1,
    substring_index,
    unhex,
    when,
)

from tillwatch.llm.columns import url_host, extract_visible_text
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.exact_dedup import find_exact_duplicates
from tillwatch.llm.line_dedup import drop_boilerplate
from tillwatch.llm.minhash import MinHashConfig, find_near_duplicates
from tillwatch.llm.packing import tokenize_and_split, pack_pieces
from tillwatch.llm.quality import extract_features, score_features, train_quality_model
from tillwatch.llm.shingles import SimilarityConfig
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import get_tokenizer_path
from tillwatch.llm.url_filter import Rule, filter_urls
from tillwatch.llm.warc import read_warc, write_warc
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import get_table_path

CONTEXT_TOKENS = 4096
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(get_table_path(folder, table_name))


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids marked as high quality in ``labels``, excluding the third held out for evaluation."""
    return (
        read_input(spark, folder, "labels")
        .where((col("quality") == 1) & ~_is_held_out())
        .select("doc_id")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` a position in a 4,096-token sequence, replacing its token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(WORD_VOCABULARY), end_id=1, capacity=CONTEXT_TOKENS
    )
    return pack_pieces(_with_checksum(pieces), CONTEXT_TOKENS)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata.

    Size and digest are computed from the payload for response records and read from the headers for revisits.
    """
    path = new_scratch_path(spark, "archives")
    write_warc(read_input(spark, folder, "pages"), path, min_revisit_bytes=0)

    @arrow_udf("string")
    def encode_base32(digests: pa.Array) -> pa.Array:
        return pa.array(
            [base64.b32encode(digest).decode() for digest in digests.to_pylist()],
            pa.string(),
        )

    is_response = col("record_type") == "response"
    headers = col("headers")
    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, path).select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, encode_base32(unhex(sha1("payload"))))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        "url",
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(
        read_input(spark, folder, "documents"),
        MinHashConfig(SimilarityConfig(percent=85, width=5)),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model trained on the pages themselves."""
    pages = read_input(spark, folder, "pages")
    corpus = pages.select(extract_visible_text().alias("text"))
    return filter_urls(pages.select("page_id", "url"), corpus, URL_RULES).drop("url")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's location, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_input(spark, folder, "documents"),
        path,
        get_tokenizer_path(WORD_VOCABULARY),
        end_id=2,
    )
    return _with_checksum(read_token_files(spark, path))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the matching item."""
    return find_contamination(
        read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using the trusted documents outside the held-out third as positives."""
    features_df = extract_features(read_input(spark, folder, "documents"))
    scored_df = score_features(
        features_df, train_quality_model(features_df, read_trusted_ids(spark, folder))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact duplicates after whitespace normalization."""
    return find_exact_duplicates(read_input(spark, folder, "documents"))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's text without boilerplate lines that appear on more than 20% of its host's pages."""
    pages = read_input(spark, folder, "pages")
    return drop_boilerplate(
        pages.select(
            "page_id", url_host().alias("host"), extract_visible_text().alias("text")
        )
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return build_packing_plan(read_input(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_input(spark, folder, "documents"), get_tokenizer_path(PIECE_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
