"""Bin-pack documents into few training sequences without splitting any document that fits in one.

Pieces are hash-partitioned into *shards* of bounded size, so each has a representative length distribution.
Each shard is packed by an island-model genetic algorithm, with its *islands* running in separate tasks.
After each epoch the populations are materialized, and a shuffle migrates each island's elite to the next
island of its shard. The search shuffles only lengths and bin indices, never tokens.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from tillwatch.llm.columns import cast_id_to_long, sanitize_utf8
from tillwatch.llm.grouping_ga import Island
from tillwatch.llm.memory import with_memory_release, limit_arrow_batch_size
from tillwatch.llm.tokenizing import Encoder, broadcast_vocabulary
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_INDIVIDUAL_SCHEMA = "shard bigint, island bigint, packing array<int>, bins bigint, is_elite boolean, is_optimal boolean"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. A shard stops early once it has a provably optimal packing.

    Sharding wastes about half a sequence per ``shard_pieces`` pieces.
    """

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 4
    generations: int = 40
    epochs: int = 3
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, ``length``, and
    ``ids`` as 32-bit little-endian bytes. Null or empty text yields one piece containing only ``end_id``.
    Null document ids are preserved, and duplicate rows each produce their own pieces. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    tokenize = partial(
        _tokenize_and_split_batches,
        vocabulary=vocabulary,
        end_id=end_id,
        capacity=capacity,
    )
    texts = docs.select(cast_id_to_long(), sanitize_utf8().alias("text"))
    return texts.mapInArrow(
        with_memory_release(tokenize),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack rows by ``length`` into sequences of at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Offsets start at 0 and leave no gaps. Every row, including duplicates, is assigned exactly once; ties
    between rows of equal length are broken arbitrarily. Rows whose length is null, negative or above the
    capacity cannot be packed and get nulls. Empty input returns an empty DataFrame.
    """
    indexed = pieces.select(
        monotonically_increasing_id().alias("item"),
        col("length").cast("long"),
        struct("*").alias("row"),
    )
    is_partial = col("length").between(0, capacity - 1)
    with limit_arrow_batch_size(pieces.sparkSession):
        items, metrics = materialize_with_metrics(indexed, partial=count_if(is_partial))
    shard_id = pmod(
        xxhash64("item"),
        lit(max(math.ceil(metrics["partial"] / evolution.shard_pieces), 1)),
    )
    shard_items = sort_array(collect_list(struct("length", "item"))).alias("items")
    shards = materialize(
        items.where(is_partial).groupBy(shard_id.alias("shard")).agg(shard_items)
    )

    best_packings = _find_best_packings(
        shards.select("shard", col("items.length").alias("lengths")),
        capacity,
        evolution,
    )
    assigned = shards.join(best_packings, "shard").selectExpr(
        "shard", "inline(arrays_zip(items, packing))"
    )
    sequence_window = Window.partitionBy("shard", "packing").orderBy("items.item")
    placements = assigned.select(
        "items.item",
        first("items.item").over(sequence_window).alias("sequence_id"),
        (F.sum("items.length").over(sequence_window) - col("items.length")).alias(
            "offset"
        ),
    )
    is_full = col("length") == capacity
    packed_row = (
        col("row")
        .withField(
            "sequence_id", when(is_full, col("item")).otherwise(col("sequence_id"))
        )
        .withField("offset", when(is_full, 0).otherwise(col("offset")))
    )
    return (
        items.join(placements, "item", "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = (
        packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_and_split_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches):
        encoder = encoder or Encoder(vocabulary.value, end_id)
        ids, token_counts = encoder.encode(batch["text"])
        n_pieces = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(token_counts)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(token_counts), n_pieces)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def _find_best_packings(
    shards: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the best ``packing`` of each shard's ``lengths`` across all of its islands."""
    islands = shards.withColumn(
        "island", expr(f"explode(sequence(0L, {evolution.islands - 1}))")
    )
    island_states = islands.withColumn("packings", lit(None).cast("array<array<int>>"))
    for epoch in range(evolution.epochs):
        evolve = partial(
            _evolve_islands, capacity=capacity, evolution=evolution, epoch=epoch
        )
        evolved = island_states.repartition(
            get_parallelism(shards.sparkSession)
        ).mapInArrow(evolve, _INDIVIDUAL_SCHEMA)
        population, metrics = materialize_with_metrics(
            evolved, searching=count_if(expr("is_elite AND NOT is_optimal"))
        )
        if not metrics["searching"]:
            break
        island_states = islands.join(
            _migrate(population, evolution.islands), ["shard", "island"]
        )
    best_packing = min_by("packing", struct("bins", "island")).alias("packing")
    return population.where("is_elite").groupBy("shard").agg(best_packing)


def _migrate(population: DataFrame, n_islands: int) -> DataFrame:
    """Return each island's ``packings`` plus the elite of the previous island in the ring.

    An optimal packing is copied to every island of its shard, which stops their search.
    """
    target_islands = expr(f"""CASE WHEN is_optimal THEN sequence(0L, {n_islands - 1})
                 WHEN is_elite THEN array(island, (island + 1) % {n_islands})
                 ELSE array(island) END""")
    migrated = population.select(
        "shard", explode(target_islands).alias("island"), "packing"
    )
    return migrated.groupBy("shard", "island").agg(
        sort_array(collect_list("packing")).alias("packings")
    )


def _evolve_islands(
    batches: Iterable[pa.RecordBatch],
    capacity: int,
    evolution: EvolutionConfig,
    epoch: int,
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        shard_id = row["shard"].as_py()
        island_id = row["island"].as_py()
        rng = np.random.default_rng([evolution.seed, shard_id, island_id, epoch])
        island = Island(row["lengths"].values.to_numpy(), capacity, rng)
        previous_packings = [
            packing.values.to_numpy() for packing in row["packings"].values or []
        ]
        packings = island.evolve(
            previous_packings or island.founders(evolution.population),
            evolution.population,
            evolution.generations,
        )
        yield pa.record_batch(
            {
                "shard": [shard_id] * len(packings),
                "island": [island_id] * len(packings),
                "packing": pa.array(packings, pa.list_(pa.int32())),
                "bins": [island.cost(packing)[0] for packing in packings],
                "is_elite": np.arange(len(packings)) == 0,
                "is_optimal": [island.is_optimal(packing) for packing in packings],
            }
        )
