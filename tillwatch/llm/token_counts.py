"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Tokens near a chunk boundary may differ from those of the full text, so adjacent chunks are spliced
only after a *unit* that appears at identical offsets in both encodings:

* For a SentencePiece BPE model, a unit is a token. A token sequence is the BPE encoding of its text if and
  only if every adjacent pair is the encoding of that pair's text. Splicing after a shared token only
  produces pairs already present in one of the two encodings, so the result is the full text's encoding.
* For a ``tokenizers`` vocabulary, a unit is one pre-tokenizer match. Matches are encoded independently,
  and matching resumes after each one without lookbehind.

If an overlap has no shared unit, for example inside a long run of one character, the document is split
again with a larger overlap. In the worst case, the retries end when it fits in a single chunk.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count_if,
    expr,
    lead,
    map_keys,
    monotonically_increasing_id,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tillwatch.llm.batches import split_batches
from tillwatch.llm.columns import cast_id_to_long, sanitize_utf8
from tillwatch.llm.tokenizing import load_tokenizer, broadcast_vocabulary
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import materialize_with_metrics

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_SCHEMA = "row bigint, start bigint, text string"
# Head and tail map the offsets of each unit in an overlap to the chunk's cumulative token count at that unit's end.
_ENCODED_CHUNK_SCHEMA = "row bigint, start bigint, n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 32_768, overlap_chars: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS and EOS tokens) for each row.

    ``tokenizer`` is the path to a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. Counts match the
    library's for the full text, regardless of chunk size. Splicing is not provably exact for a SentencePiece
    model that normalises text or is not BPE, so such models encode texts without chunking.

    Null and empty texts have zero bytes and tokens. Null ids are preserved, duplicate rows are counted
    separately, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)
    load = partial(
        _SentencePieceCounter if tokenizer.endswith(".model") else _HuggingFaceCounter,
        vocabulary,
    )
    texts = docs.select(cast_id_to_long(), sanitize_utf8().alias("text"))
    count_short = partial(
        _count_short_texts, load=load, longest=chunk_chars + overlap_chars
    )
    first_pass = texts.mapInArrow(
        count_short, "doc_id bigint, n_bytes bigint, n_tokens bigint, text string"
    )
    is_pending = col("n_tokens").isNull()
    rows, metrics = materialize_with_metrics(
        first_pass.withColumn("row", monotonically_increasing_id()),
        open=count_if(is_pending),
    )

    completed = rows.where(~is_pending).drop("text")
    large_docs = rows.where(is_pending).drop("n_tokens")
    pending = large_docs
    while metrics["open"]:
        merged = _merge_chunk_counts(
            _encode_chunks(
                pending, load, max(chunk_chars, overlap_chars), overlap_chars
            )
        )
        counts, metrics = materialize_with_metrics(merged, open=count_if(is_pending))
        completed = completed.unionByName(
            large_docs.drop("text").join(counts.where(~is_pending), "row")
        )
        pending = large_docs.join(counts.where(is_pending), "row", "left_semi")
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
    return completed.drop("row")


def _encode_chunks(
    docs: DataFrame, load: Callable, stride: int, overlap: int
) -> DataFrame:
    chunks = docs.select("row", "text").mapInArrow(
        partial(_split_into_chunks, stride=stride, overlap=overlap), _CHUNK_SCHEMA
    )
    shuffled = chunks.repartition(get_parallelism(docs.sparkSession), "row", "start")
    return shuffled.mapInArrow(
        partial(_locate_units, load=load, stride=stride, overlap=overlap),
        _ENCODED_CHUNK_SCHEMA,
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return ``n_tokens`` for each ``row``, or null if any two adjacent chunks have no shared unit."""
    pairs = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("row").orderBy("start"))
    )
    shared_unit = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Count through the shared unit, then subtract the next chunk's count to that point to avoid double counting.
    net_tokens = try_element_at("tail", shared_unit) - try_element_at(
        "next_head", shared_unit
    )
    subtotals = pairs.withColumn(
        "part", when(col("next_head").isNull(), col("n_tokens")).otherwise(net_tokens)
    )
    return subtotals.groupBy("row").agg(
        expr("if(count(part) = count(*), sum(part), NULL) AS n_tokens")
    )


class _SentencePieceCounter:
    """Token counter for a SentencePiece model. The margin excludes the token containing the dummy prefix space."""

    margin = 1

    def __init__(self, vocabulary: Broadcast) -> None:
        self._model = SentencePieceProcessor(model_proto=vocabulary.value)
        spec = sentencepiece_model_pb2.ModelProto.FromString(vocabulary.value)
        self.can_splice = (
            spec.trainer_spec.model_type == spec.trainer_spec.BPE
            and spec.trainer_spec.byte_fallback
            and not spec.normalizer_spec.precompiled_charsmap
            and not spec.normalizer_spec.remove_extra_whitespaces
            and all(piece.type != piece.USER_DEFINED for piece in spec.pieces)
        )

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def units(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's start and end offsets, and the cumulative token count at its end."""
        spans = np.array(
            self._model.encode_as_offset_mapping(text)["offsets"], np.int64
        ).reshape(-1, 2)
        return spans, np.arange(1, len(spans) + 1)


class _HuggingFaceCounter:
    """Token counter for a ``tokenizers`` vocabulary. The margin excludes special tokens split by a chunk boundary."""

    can_splice = True

    def __init__(self, vocabulary: Broadcast) -> None:
        self._tokenizer = load_tokenizer(vocabulary.value)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = 4 + max((len(token.content) for token in added_tokens), default=0)

    def count(self, text: str) -> int:
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def units(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        word_ids = np.array(encoding.word_ids, np.int64)
        first = np.flatnonzero(np.diff(word_ids, prepend=-1))
        last = np.flatnonzero(np.diff(word_ids, append=-1))
        return np.column_stack([spans[first, 0], spans[last, 1]]), last + 1


def _count_short_texts(
    batches: Iterable[pa.RecordBatch], load: Callable, longest: int
) -> Iterator[pa.RecordBatch]:
    """Count tokens in texts encoded as a single chunk, and pass the rest through with a null count."""
    counter = None
    for batch in split_batches(batches):
        counter = counter or load()
        texts = batch["text"].to_pylist()
        long_texts = [
            text if counter.can_splice and len(text) > longest else None
            for text in texts
        ]
        counts = [
            None if long_text else counter.count(text)
            for text, long_text in zip(texts, long_texts)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "text": pa.array(long_texts, pa.string()),
            }
        )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for document in (
        document for batch in split_batches(batches) for document in batch.to_pylist()
    ):
        text = document["text"]
        starts = range(0, max(len(text) - overlap, 1), stride)
        chunks = [text[start : start + stride + overlap] for start in starts]
        yield pa.record_batch(
            {"row": [document["row"]] * len(chunks), "start": starts, "text": chunks}
        )


def _locate_units(
    batches: Iterable[pa.RecordBatch], load: Callable, stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    counter = None
    map_type = pa.map_(pa.int64(), pa.int64())
    for batch in split_batches(batches):
        counter = counter or load()
        counts, heads, tails = [], [], []
        for chunk in batch.to_pylist():
            spans, cumulative_counts = counter.units(chunk["text"])
            start, end = spans.T
            keys = (chunk["start"] + start) << 32 | (chunk["start"] + end)
            for unit_maps, offset in ((heads, 0), (tails, stride)):
                mask = (
                    (offset + counter.margin <= start)
                    & (start < end)
                    & (end <= offset + overlap - counter.margin)
                )
                unit_maps.append(
                    dict(zip(keys[mask].tolist(), cumulative_counts[mask].tolist()))
                )
            counts.append(int(cumulative_counts.max(initial=0)))
        columns = {
            "n_tokens": counts,
            "head": pa.array(heads, map_type),
            "tail": pa.array(tails, map_type),
        }
        yield pa.record_batch({"row": batch["row"], "start": batch["start"], **columns})
