"""Tests for token IDs, binary token files and token counts against the reference tokenizer libraries."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    edge_case_documents,
    sort_rows,
    generate_text,
    get_sample_dir,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.simple8b import IDS_PER_BLOCK, pack_blocks, unpack_blocks
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.token_files import TokenFile, read_token_files, write_token_files
from tillwatch.llm.tokenizing import Encoder, get_tokenizer_path
from tillwatch.session import temporary_settings

FRAGMENTS = [
    *"aZéÉßÿ×İΣ漢1'.,!<|> \t\n\x0b\x85\u00a0\u0301",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    with open(get_tokenizer_path(name), "rb") as file:
        encoder = Encoder(file.read(), end_id=2)
        reference_encode = library(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
            [*reference_encode(t), 2] for t in texts
        ]

    assert_matches_reference()


@settings(deadline=None)
@given(
    st.sampled_from([16, 32]),
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700), st.booleans())),
)
def test_block_packing_round_trips(escape_bits, runs):
    rng = np.random.default_rng(0)
    parts = [np.empty(0, np.int64)]
    for bits, length, is_all_ones in runs:
        limit = 1 << min(bits, escape_bits)
        parts.append(
            np.full(length, limit - 1)
            if is_all_ones
            else rng.integers(limit, size=length)
        )
    ids = np.concatenate(parts).astype(np.uint32)
    blocks = pack_blocks(ids, np.dtype(f"<u{escape_bits // 8}"))
    assert (
        unpack_blocks(blocks.words, blocks.escapes)[: len(ids)].tolist() == ids.tolist()
    )
    assert blocks.sizes.sum(axis=0).tolist() == [len(blocks.words), len(blocks.escapes)]


def test_outlier_ids_are_escaped_without_increasing_bit_width():
    ids = np.full(IDS_PER_BLOCK, 5, np.uint32)
    ids[::100] = 50_000
    blocks = pack_blocks(ids, np.dtype("<u2"))
    assert blocks.escapes.tolist() == [50_000] * 11
    assert len(blocks.words) == 52


def test_token_files_store_documents_in_id_order(spark, tmp_path):
    rows = [
        *((i * 37 % 200, generate_text(i, i)) for i in range(200)),
        *edge_case_documents(),
    ]
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "4"},
    ):
        docs = with_conflicting_columns(table(spark, rows))
        files = write_token_files(
            docs, str(tmp_path), get_tokenizer_path("word_bpe_49k.json"), end_id=2
        ).collect()
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    reference_encode = library("word_bpe_49k.json")
    assert len(files) == 4
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sort_rows(
        (doc_id, [*reference_encode(text or ""), 2]) for doc_id, text in rows
    )

    all_token_ids = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    with pa.OSFile(str(min(tmp_path.glob("*.s8b")))) as file:
        token_file = TokenFile(file)
        for start, stop in [
            (0, 0),
            (5, 6),
            (1000, 3000),
            (IDS_PER_BLOCK, 2 * IDS_PER_BLOCK),
            (77, token_file.n_ids),
        ]:
            assert (
                token_file.read(start, stop).tolist()
                == all_token_ids[start:stop].tolist()
            )


def test_writer_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    docs = spark.range(12).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text")
    files = write_token_files(
        docs,
        str(tmp_path),
        get_tokenizer_path("word_bpe_49k.json"),
        2,
        ids_per_file=1000,
    )
    assert files.count() > 2
    token_spans = read_token_files(spark, str(tmp_path)).drop("ids").collect()
    assert sorted(token_spans) == [
        (doc_id, doc_id * 200_001, 200_001) for doc_id in range(12)
    ]


def test_token_queries_match_reference_tokenizers(spark):
    sf_dir = get_sample_dir("sf0.001")
    start = 0
    expected_spans = []
    expected_counts = []
    encode_word_bpe = library("word_bpe_49k.json")
    encode_sentencepiece = library("piece_bpe_32k.model")
    for doc_id, text in sorted(
        queries.read_input(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = np.array([*encode_word_bpe(text), 2], "<u4")
        token_count = len(encode_sentencepiece(text))
        expected_spans.append((doc_id, start, len(ids), zlib.crc32(ids)))
        expected_counts.append(
            (doc_id, len(text.encode()), token_count, token_count > 4096)
        )
        start += len(ids)
    assert (
        sorted(queries.token_file_round_trip(spark, sf_dir).collect()) == expected_spans
    )
    assert sorted(queries.token_counts(spark, sf_dir).collect()) == expected_counts


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = np.random.default_rng(0)
    repetitive_texts = [
        "a" * 2001,
        " " * 1777 + "x",
        generate_text(1, 50) + "=" * 700 + generate_text(2, 50),
        "🙂" * 500,
        "<|endoftext|>" * 80,
    ]
    random_texts = ["".join(rng.choice(FRAGMENTS, 150 + 13 * i)) for i in range(60)]
    rows = [
        *enumerate(
            repetitive_texts
            + random_texts
            + [generate_text(3, 200)[:length] for length in range(160, 290, 3)]
        ),
        *edge_case_documents(),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows)),
        get_tokenizer_path(name),
        chunk_chars=101,
        overlap_chars=64,
    )
    reference_encode = library(name)
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(
            table(spark, []), get_tokenizer_path("piece_bpe_32k.model")
        ).collect()
        == []
    )
    assert (
        write_token_files(
            table(spark, []), str(tmp_path), get_tokenizer_path("word_bpe_49k.json"), 2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
