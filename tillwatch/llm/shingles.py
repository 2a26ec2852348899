"""Word shingling and exact Jaccard similarity matching between documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    mode,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.batches import (
    Words,
    concat_ranges,
    split_batches,
    iter_group_batches,
    rolling_hashes,
)
from tillwatch.llm.components import find_local_roots
from tillwatch.operators.skew import skew_aware_join
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_ANCHORS = 8
_CHUNK_ROWS = 96
_TILE_ROWS = 256
_PART_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity settings. Two texts match if their shingles satisfy ``100 * intersection >= percent * union``.

    Words are split on ASCII whitespace (space and tab through carriage return), with A to Z lowercased.
    A shingle is ``width`` consecutive words, or all words of a shorter text, represented by a 64-bit hash.
    A text without words has no shingles.
    """

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError("percent must be from 1 to 100, and width at least 1")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        starts = words.offsets[:-1] + self.width * np.arange(len(texts))
        padded_hashes = np.zeros(len(words.codes) + self.width * len(texts), np.uint64)
        padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
        shingle_hashes = rolling_hashes(padded_hashes, self.width)
        stops = starts + np.maximum(words.counts - self.width + 1, words.counts > 0)
        return [
            _distinct(shingle_hashes[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def find_prefix_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate id pairs that connect all matching ``members`` (``member``, ``doc_id``, ``text``).

    Uses prefix filtering (Xiao et al., 2008), which yields few false positives. With shingles ordered from
    rare to common, the first one shared by two matching sets must be followed by enough others in both.
    Each text is paired with one representative document per prefix shingle, so the work is linear. Texts
    that share only a common passage are not paired.
    """

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                shingles.view(np.int64) for shingles in similarity.sets(batch["text"])
            ]
            yield batch.select(["member", "doc_id"]).append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    shingle_sets = materialize(
        members.mapInArrow(
            compute_shingles, "member bigint, doc_id bigint, shingles array<bigint>"
        )
    )
    postings = shingle_sets.selectExpr(
        "member",
        "doc_id",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("member").orderBy(desc("count"), "shingle")
    ranked = skew_aware_join(
        postings, shared_shingles, ["shingle"], spread_by="member"
    ).withColumn("reach", row_number().over(frequency_window).cast("long"))
    percent = similarity.percent
    prefixes = materialize(
        ranked.where(f"100 * reach >= {percent} * size").drop("count")
    )
    # The overlap must cover a larger fraction of the smaller set in a pair, so a shorter prefix can be indexed.
    index_prefixes = prefixes.where(f"{100 + percent} * reach >= {2 * percent} * size")
    representatives = materialize(
        index_prefixes.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    )
    return skew_aware_join(
        prefixes, representatives, ["shingle"], spread_by="member"
    ).select("doc_id", "hub")


def find_verified_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return id pairs that span each cluster's connected components under exact Jaccard similarity.

    ``members`` is a materialized DataFrame of ``cluster``, a unique ``member``, ``doc_id``, ``text`` and
    ``centrality``. A small cluster is verified in one task. A large one is hash-partitioned into chunks, with
    a few central members replicated to every chunk as *anchors*, which connects a near-duplicate group in
    linear work. Only members outside the largest component are then compared against the whole cluster,
    in tiles of bounded size.
    """
    anchor_bucket = pmod(F.hash("member"), lit(_ANCHORS))
    anchors = [
        max_by("member", when(anchor_bucket == n, struct("centrality", "member")))
        for n in range(_ANCHORS)
    ]
    cluster_stats = members.groupBy("cluster").agg(
        _num_partitions(_CHUNK_ROWS).alias("chunks"), array(*anchors).alias("anchors")
    )
    large_clusters, metrics = materialize_with_metrics(
        cluster_stats.where("chunks > 1"), count=count("*")
    )
    self_labelled = members.withColumn("label", col("doc_id"))
    if not metrics["count"]:
        return _relabel(self_labelled, ["cluster"], similarity).select(
            "doc_id", "label"
        )

    is_anchor = expr("array_contains(anchors, member) IS TRUE")
    chunk_ids = when(is_anchor, _all_partition_ids("chunks")).otherwise(
        array(_hash_partition_id("chunks"))
    )
    chunks = skew_aware_join(
        self_labelled, large_clusters, ["cluster"], "left", spread_by="member"
    ).withColumn("chunk", explode(chunk_ids))
    labels = materialize(
        _relabel(chunks, ["cluster", "chunk"], similarity, first=is_anchor)
    )
    large_cluster_labels = skew_aware_join(
        labels,
        large_clusters.select("cluster"),
        ["cluster"],
        "left_semi",
        spread_by="member",
    )
    labelled_members = members.join(
        large_cluster_labels.groupBy("member").agg(mode("label", True).alias("label")),
        "member",
    )
    return labels.select("doc_id", "label").union(
        _find_residual_edges(materialize(labelled_members), similarity)
    )


def _find_residual_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    component_weights = members.groupBy("cluster", "label").agg(
        F.sum(_weight(_TILE_ROWS)).alias("weight")
    )
    grids = component_weights.groupBy("cluster").agg(
        max_by("label", struct("weight", "label")).alias("main"),
        ceil(F.sum("weight") / _PART_BYTES).alias("rows"),
        ceil((F.sum("weight") - F.max("weight")) / _PART_BYTES).alias("columns"),
    )
    members_with_grid = skew_aware_join(
        members,
        materialize(grids.where("columns > 0")),
        ["cluster"],
        spread_by="member",
    )
    row_tile_ids = transform(
        _all_partition_ids("columns"),
        lambda column: _hash_partition_id("rows") * col("columns") + column,
    )
    column_tile_ids = transform(
        _all_partition_ids("rows"),
        lambda row: row * col("columns") + _hash_partition_id("columns"),
    )
    tile_ids = when(col("label") == col("main"), row_tile_ids).otherwise(
        array_union(row_tile_ids, column_tile_ids)
    )
    tiles = members_with_grid.withColumn("place", explode(tile_ids))
    return _relabel(tiles, ["cluster", "place"], similarity).select("doc_id", "label")


def _weight(max_rows: int) -> Column:
    return greatest(octet_length("text"), lit(_PART_BYTES // max_rows))


def _num_partitions(max_rows: int) -> Column:
    return ceil(F.sum(_weight(max_rows)) / _PART_BYTES)


def _hash_partition_id(partition_count_col: str) -> Column:
    return pmod(xxhash64("member"), col(partition_count_col))


def _all_partition_ids(partition_count_col: str) -> Column:
    return sequence(lit(0), col(partition_count_col) - 1)


def _relabel(
    members: DataFrame,
    group_cols: list[str],
    similarity: SimilarityConfig,
    first: Column | None = None,
) -> DataFrame:
    """Assign each connected component within a group the label of its first member.

    Members are connected if their texts match or they already share a label.
    """

    def relabel_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in iter_group_batches(split_batches(batches), "group"):
            shingle_sets, labels = (
                similarity.sets(batch["text"]),
                batch["label"].to_numpy(),
            )
            merged_labels = [
                _merge_labels(shingle_sets[group], labels[group], similarity.percent)
                for group in groups
            ]
            yield batch.select(["cluster", "member", "doc_id"]).append_column(
                "label", np.concatenate(merged_labels)
            )

    sort_cols = (
        [desc("centrality"), "doc_id"]
        if first is None
        else [first.desc(), desc("centrality"), "doc_id"]
    )
    partitioned = members.withColumn("group", xxhash64(*group_cols)).repartition(
        get_parallelism(members.sparkSession), "group"
    )
    sorted_members = partitioned.sortWithinPartitions("group", *sort_cols).select(
        "group", "cluster", "member", "doc_id", "label", "text"
    )
    return sorted_members.mapInArrow(
        relabel_batches, "cluster bigint, member bigint, doc_id bigint, label bigint"
    )


def _merge_labels(
    shingle_sets: list[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Merge the labels of connected sets, counting intersections on bitmaps of the shingles found in multiple sets."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, inverse, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[inverse] > 1
    row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    bit_idx = np.cumsum(doc_freq > 1)[inverse[is_shared]]
    bitmaps = np.zeros((len(shingle_sets), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        row_idx * bitmaps.shape[1] + bit_idx // 64,
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )

    def has_edge(node: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitmaps[node] & bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = (overlap > 0) & (
            100 * overlap >= percent * (sizes[node] + sizes[candidates] - overlap)
        )
        return is_similar | (labels[candidates] == labels[node])

    return labels[find_local_roots(np.arange(len(shingle_sets)), has_edge)]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
