"""Near-duplicate detection with MinHash (Broder, 1997) and LSH banding.

1. Sketch every text in a single pass. Texts with identical shingle sets are reduced to one representative.
2. Bucket texts that match on a full band of MinHash values. Within each bucket, compare full signatures
   and emit a spanning forest of the candidate pairs.
3. Match texts in oversized buckets by prefix filtering on their rarest shingles. This avoids both
   truncation and all-pairs comparison, and misses no matches.
4. Group the candidates into *clusters* by connected component. Only these texts are verified on their full
   shingle sets, and the connected components of the verified edges are the result.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    struct,
    when,
)

from tillwatch.llm.batches import (
    binary_array,
    list_array,
    split_batches,
    iter_group_batches,
)
from tillwatch.llm.bloom import bloom_anti_join, bloom_prefilter
from tillwatch.llm.columns import cast_id_to_long, text_or_empty
from tillwatch.llm.components import find_local_roots, star_components
from tillwatch.llm.memory import map_and_materialize
from tillwatch.llm.shingles import (
    SimilarityConfig,
    find_verified_edges,
    find_prefix_candidates,
)
from tillwatch.operators.skew import skew_aware_join
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>, signature binary"
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings for finding pairs that meet the ``similarity`` threshold.

    Each band has ``band_rows`` MinHash values. The band count is chosen so that a pair at exactly the threshold
    shares no bucket with probability at most ``miss``; the signature check has the same false negative bound.
    More similar pairs are missed far less often, and the result has no false positives. ``crowded`` is the
    maximum bucket size compared within a single task.
    """

    similarity: SimilarityConfig = SimilarityConfig()
    band_rows: int = 5
    miss: float = 1e-6
    crowded: int = 1024
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of LSH bands. With the defaults, 25 for 85% similarity and 35 for 80%."""
        band_miss_prob = 1 - (self.similarity.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to become a candidate."""
        n = self.bands * self.band_rows
        p = self.similarity.percent / 100
        if p == 1:
            return n
        log_pmf = (
            math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log(1 - p)
            for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(map(math.exp, log_pmf)))
            if cdf > self.miss
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute MinHash sketches using multiply-add-shift hashing, a strongly universal family.

        The signature stores one byte per MinHash value. Byte collisions only add candidates.
        """
        rng = np.random.default_rng(self.seed)
        multipliers, addends, weights = rng.integers(
            1 << 64, size=(3, self.bands * self.band_rows), dtype=np.uint64
        )
        for batch in split_batches(batches):
            shingle_sets = self.similarity.sets(batch["text"])
            minhashes = np.full(
                (len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max
            )
            for shingles, doc_minhashes in zip(shingle_sets, minhashes):
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    hashes = (
                        shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> 32
                    ) * multipliers
                    hashes += addends
                    np.minimum(doc_minhashes, hashes.min(axis=0), out=doc_minhashes)
            minhashes >>= 32
            buckets = (
                ((minhashes + 1) * weights)
                .reshape(-1, self.band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            row_offsets = np.arange(len(shingle_sets) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": list_array(buckets, row_offsets * self.bands),
                    "signature": binary_array(
                        minhashes.astype(np.uint8).ravel(),
                        row_offsets * len(multipliers),
                    ),
                }
            )

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit edges that connect bucket members whose signatures match in at least ``least_agreement`` positions."""
        min_matches = self.least_agreement
        for batch, buckets in iter_group_batches(batches, "bucket"):
            signatures = np.frombuffer(
                b"".join(batch["signature"].to_pylist()), np.uint8
            ).reshape(len(batch), -1)

            def signatures_match(
                row: int, other_rows: np.ndarray, signatures: np.ndarray = signatures
            ) -> np.ndarray:
                return (signatures[other_rows] == signatures[row]).sum(
                    axis=1
                ) >= min_matches

            rows, doc_ids = np.arange(len(batch)), batch["doc_id"].to_numpy()
            roots = np.concatenate(
                [find_local_roots(rows[bucket], signatures_match) for bucket in buckets]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[roots != rows],
                    "other_id": doc_ids[roots[roots != rows]],
                }
            )


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if the row has
    that id. The similarity threshold is inclusive. Null, empty and blank texts never match. Rows with a null id
    never match and have a null component. Rows that share an id are treated as one document, so a match on any
    of them applies to all. Other columns are ignored. Empty input returns no rows.
    """
    sketches, components = _find_components(docs, config)
    joined = skew_aware_join(
        sketches.select("doc_id", "n_shingles", "row"),
        components,
        ["doc_id"],
        "left",
        spread_by="row",
    )
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    _, components = _find_components(docs, config)
    keyed_docs = docs.select(cast_id_to_long(), struct("*").alias("row"))
    duplicate_ids = components.select("doc_id")
    anti_join = partial(
        skew_aware_join,
        table=duplicate_ids,
        keys=["doc_id"],
        how="left_anti",
        spread_by="row.text",
    )
    return bloom_anti_join(keyed_docs, duplicate_ids, anti_join).select("row.*")


def _find_components(
    docs: DataFrame, config: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all sketches and a ``doc_id`` to ``component`` mapping that omits each component's smallest id."""
    texts = docs.select(cast_id_to_long(), text_or_empty().alias("text"))
    sketches = map_and_materialize(texts, config.sketch, _SKETCH_SCHEMA)
    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    first_sketch = F.min(struct("doc_id", "row", "buckets", "signature")).alias("first")
    grouped = eligible.groupBy("set_digest").agg(
        first_sketch, count("*").alias("copies")
    )
    distinct_sketches = materialize(grouped.select("set_digest", "copies", "first.*"))
    canonical = distinct_sketches.where("copies > 1").selectExpr(
        "set_digest", "doc_id AS original_id"
    )
    duplicates = skew_aware_join(
        eligible.select("set_digest", "doc_id", "row"),
        canonical,
        ["set_digest"],
        spread_by="row",
    )

    edges = find_verified_edges(
        _cluster_candidates(texts, distinct_sketches, config), config.similarity
    )
    components = star_components(
        edges.union(duplicates.select("doc_id", "original_id"))
    )
    return sketches, components.withColumnRenamed("node", "doc_id")


def _cluster_candidates(
    texts: DataFrame, sketches: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the candidate texts, clustered so that no matching pair spans two clusters."""
    entries = sketches.select("row", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    is_oversized = col("size") > config.crowded
    shared_buckets, metrics = materialize_with_metrics(
        bucket_sizes.where("size > 1"), crowded=count_if(is_oversized)
    )
    prefiltered = bloom_prefilter(entries, shared_buckets, "bucket")
    collisions = skew_aware_join(
        prefiltered, shared_buckets, ["bucket"], spread_by="row", like=entries
    ).groupBy("row")
    # The text with the most band collisions is the most central in its cluster.
    collision_stats = collisions.agg(
        collect_list(when(~is_oversized, col("bucket"))).alias("buckets"),
        bool_or(is_oversized).alias("is_crowded"),
        F.sum("size").alias("centrality"),
    )
    colliding_docs = materialize(
        collision_stats.join(sketches.select("row", "doc_id", "signature"), "row")
    )

    buckets = colliding_docs.select(
        explode("buckets").alias("bucket"), "doc_id", "signature"
    )
    ordered = buckets.repartition(
        get_parallelism(texts.sparkSession), "bucket"
    ).sortWithinPartitions("bucket", "doc_id")
    candidate_pairs = materialize(
        ordered.mapInArrow(config.verify, "doc_id bigint, other_id bigint").distinct()
    )

    members = _fetch_texts(texts, colliding_docs, candidate_pairs)
    if metrics["crowded"]:
        candidate_pairs = candidate_pairs.union(
            find_prefix_candidates(members.where("is_crowded"), config.similarity)
        )
    clusters = star_components(candidate_pairs).toDF("doc_id", "cluster")
    clustered = skew_aware_join(
        members, clusters, ["doc_id"], "left", spread_by="member"
    )
    return materialize(clustered.withColumn("cluster", coalesce("cluster", "doc_id")))


def _fetch_texts(
    texts: DataFrame, colliding_docs: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Return the texts of documents in a candidate pair or an oversized bucket, each with a unique ``member`` id."""
    paired = candidate_pairs.selectExpr(
        "explode(array(doc_id, other_id)) AS doc_id", "true AS is_paired"
    )
    metadata = colliding_docs.select("doc_id", "is_crowded", "centrality").unionByName(
        paired, allowMissingColumns=True
    )
    merged = metadata.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in metadata.columns[1:]]
    )
    selected = materialize(merged.where("is_paired OR is_crowded").drop("is_paired"))
    joined = skew_aware_join(
        bloom_prefilter(texts, selected, "doc_id"),
        selected,
        ["doc_id"],
        spread_by="text",
        like=texts,
    )
    return materialize(joined.withColumn("member", monotonically_increasing_id()))
