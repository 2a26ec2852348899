"""Exact deduplication that shuffles a few bytes per document, and full texts only for likely duplicates.

Implements the fingerprint exchange from Sanders, Schlag and Müller, "Communication efficient algorithms for
fundamental big data problems" (2013):

1. Each partition sorts short fingerprints of its texts, splits them by range, and sends each range to
   its *owner*, Golomb-coded. Each value appears at most twice per message, so a text with millions of
   duplicates does not overload its owner.
2. Each owner responds with a bitmap marking the fingerprints it received more than once.
3. Each partition reads its responses. Texts with a unique fingerprint are not shuffled. The rest are
   duplicate *candidates*, which are shuffled and compared byte by byte. This also resolves hash collisions.

Responses are stored in the checkpoint directory, and a text is treated as unique only if a response says so
for its own fingerprint. A partition recomputed with different rows therefore produces more candidates, never
an incorrect result.

Texts are compared after collapsing each run of whitespace (space, and tab through carriage return) to a
single space. Null is treated as empty.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    min_by,
    pmod,
    raise_error,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.columns import text_or_empty
from tillwatch.llm.golomb import golomb_decode, golomb_encode
from tillwatch.llm.task_files import read_small_table
from tillwatch.operators.skew import skew_aware_join
from tillwatch.session import get_parallelism
from tillwatch.sources.files import SharedPath
from tillwatch.sources.scratch import materialize, new_scratch_path

_FINGERPRINTS_PER_TASK = 2_000_000
_MESSAGE_SCHEMA = "sender int, owner bigint, count bigint, code binary"


def find_exact_duplicates(docs: DataFrame, false_suspects: float = 0.001) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` per row.

    ``keep_id`` is the smallest id among equal texts, and is null only if all their ids are null. ``kept`` is
    true if the row has that id, so repeated rows count towards ``group_size`` and get the same flag. Other
    columns are ignored. Empty input returns no rows.

    ``false_suspects`` is the target false positive rate: the fraction of unique texts that may be shuffled
    unnecessarily. It determines the fingerprint length and does not affect the result.
    """
    flagged = _flag_duplicate_candidates(docs.select("doc_id", "text"), false_suspects)
    hashed = materialize(
        flagged.selectExpr(
            "row.doc_id",
            "sha2(normal, 256) AS text_sha256",
            "if(suspect, normal, NULL) AS normal",
        )
    )
    by_text = hashed.where("normal IS NOT NULL").groupBy("text_sha256", "normal")
    groups = by_text.agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    ).drop("normal")
    # Join rows to their group on the digest to avoid shuffling the texts a second time.
    is_unique_digest = count("*").over(Window.partitionBy("text_sha256")) == 1
    checked_size = when(is_unique_digest, col("group_size")).otherwise(
        raise_error("Different texts share a SHA-256")
    )
    duplicates = materialize(
        groups.withColumn("group_size", checked_size).where("group_size > 1")
    )
    return skew_aware_join(
        hashed.drop("normal"), duplicates, ["text_sha256"], "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id, doc_id) <=> doc_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, false_suspects: float = 0.001) -> DataFrame:
    """Return exactly one row per distinct normalised text, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, ties are broken by text hash, and
    repeated rows are deduplicated. Empty input returns no rows.
    """
    flagged = _flag_duplicate_candidates(docs, false_suspects)
    first_row = min_by(
        "row", expr("struct(row.doc_id IS NULL, row.doc_id, xxhash64(row.text))")
    ).alias("row")
    deduplicated = flagged.where("suspect").groupBy("normal").agg(first_row)
    return (
        flagged.where("NOT suspect").select("row.*").union(deduplicated.select("row.*"))
    )


def _normalise_whitespace(text: Column) -> Column:
    # Skip single spaces, which make up most whitespace and need no replacement.
    return regexp_replace(text, r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " ")


def _flag_duplicate_candidates(docs: DataFrame, false_suspects: float) -> DataFrame:
    """Return each document as a ``row`` struct with its normalised text (``normal``) and candidate flag (``suspect``)."""
    spark, num_docs = docs.sparkSession, docs.count()
    num_owners = max(
        get_parallelism(spark), math.ceil(num_docs / _FINGERPRINTS_PER_TASK)
    )
    exchange = _FingerprintExchange(
        owned=math.ceil(max(num_docs, 1) / false_suspects / num_owners),
        folder=SharedPath(spark, new_scratch_path(spark, "duplicate-bitmaps")).uri,
    )
    hashed = docs.select(
        struct("*").alias("row"), _normalise_whitespace(text_or_empty()).alias("normal")
    ).withColumns(
        {
            "sender": spark_partition_id(),
            "fingerprint": pmod(xxhash64("normal"), lit(exchange.owned * num_owners)),
        }
    )
    messages = hashed.select("sender", "fingerprint").mapInArrow(
        exchange.send, _MESSAGE_SCHEMA
    )
    messages_by_owner = messages.repartition(num_owners, "owner").groupBy("owner")
    responses = messages_by_owner.applyInArrow(
        exchange.answer, f"{_MESSAGE_SCHEMA}, bitmap binary"
    )
    responses.repartition("sender").write.partitionBy("sender").parquet(exchange.folder)

    @arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return exchange.receive(batches)

    return hashed.select(
        "row", "normal", is_candidate("sender", "fingerprint").alias("suspect")
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """The three-step fingerprint exchange. Each owner handles a range of ``owned`` consecutive fingerprints."""

    owned: int
    folder: str

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _FINGERPRINTS_PER_TASK:
                yield self._messages(pa.concat_batches(buffer))
                buffer = []
        if any(map(len, buffer)):
            yield self._messages(pa.concat_batches(buffer))

    def _messages(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints, frequencies = np.unique(
            batch["fingerprint"].to_numpy(), return_counts=True
        )
        owner_ids, range_offsets = np.divmod(
            np.repeat(fingerprints, np.minimum(frequencies, 2)), self.owned
        )
        owners, starts, counts = np.unique(
            owner_ids, return_index=True, return_counts=True
        )
        codes = [
            golomb_encode(values) for values in np.split(range_offsets, starts[1:])
        ]
        sender = pa.repeat(batch["sender"][0], len(owners))
        return pa.record_batch(
            {"sender": sender, "owner": owners, "count": counts, "code": codes}
        )

    @staticmethod
    def answer(messages: pa.Table) -> pa.Table:
        counts = messages["count"].to_pylist()
        received = np.concatenate(
            list(map(golomb_decode, messages["code"].to_pylist(), counts))
        )
        _, inverse, frequencies = np.unique(
            received, return_inverse=True, return_counts=True
        )
        duplicate_masks = np.split(frequencies[inverse] > 1, np.cumsum(counts)[:-1])
        return messages.append_column(
            "bitmap",
            pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks]),
        )

    def receive(
        self, batches: Iterable[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        unique = None
        for senders, fingerprints in batches:
            if unique is None:
                unique = self._unique_fingerprints(senders[0].as_py())
            values = fingerprints.to_numpy()
            yield pa.array(
                np.searchsorted(unique, values, "left")
                == np.searchsorted(unique, values, "right")
            )

    def _unique_fingerprints(self, sender: int) -> np.ndarray:
        unique_chunks = [np.empty(0, np.int64)]
        for response in read_small_table(f"{self.folder}/sender={sender}"):
            sent = (
                golomb_decode(response["code"], response["count"])
                + response["owner"] * self.owned
            )
            unique_chunks.append(
                sent[
                    np.unpackbits(
                        np.frombuffer(response["bitmap"], np.uint8), count=len(sent)
                    )
                    == 0
                ]
            )
        return np.sort(np.concatenate(unique_chunks))
