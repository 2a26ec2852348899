"""Detect documents that contain benchmark items, even if the passages are reordered or separated.

A *seed* is a word n-gram of the minimum match length, so every match consists of shared seeds.

1. A single corpus scan checks all seeds against a Bloom filter of the benchmark (at most 32 MB) and
   reduces each document to an *excerpt*: the words covered by matching seeds. Most excerpts are empty.
2. Excerpts are joined to benchmark items on seed. Pairs sharing too few seeds to reach the threshold are pruned.
3. Greedy string tiling runs on each remaining pair. Coverage is the fraction of the item's words in tiles.

Words are lowercased runs of letters and digits; each Chinese or Japanese character counts as one word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.batches import (
    Words,
    list_array,
    concat_ranges,
    split_batches,
    rolling_hashes,
)
from tillwatch.llm.bloom import bloom_anti_join, might_contain, broadcast_bloom_filter
from tillwatch.llm.columns import cast_id_to_long, sanitize_utf8
from tillwatch.llm.memory import map_and_materialize
from tillwatch.llm.tiling import greedy_string_tiling
from tillwatch.operators.skew import skew_aware_join
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_MAX_RARE_SEED_ITEMS = 8
_GAP = 0
_BYTE_TRANSLATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_TILES_TYPE = pa.list_(
    pa.struct({"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()})
)
_TILED_PAIR_SCHEMA = (
    "row bigint, item_id bigint, item_words int, required bigint, covered bigint, "
    "tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    Tiles of at least ``min_match`` words must cover ``percent`` of the item's words, and at least ``min_words``
    words (or the whole item, if it is shorter). Items shorter than ``min_match`` never match.
    """

    percent: int = 50
    min_match: int = 4
    min_words: int = 10

    def required(self, item_words: Column) -> Column:
        """Return the number of an item's words that tiles must cover."""
        return greatest(
            ceil(item_words * self.percent / 100),
            least(item_words, lit(self.min_words)),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched item count ``n_items`` and the best match for each row.

    The best match has the highest coverage and is reported as ``item_id``, ``coverage`` (0 to 1) and ``tiles``
    (measured in words). Clean rows get null, 0 and an empty array. Ties go to the smallest ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text``. Items with the same word sequence are deduplicated. The
    coverage threshold is inclusive. Null and empty texts on either side never match. Ids may be null or
    duplicated, since each row is evaluated on its own text. Other columns are ignored. Empty input returns
    no rows, and an empty benchmark marks every row as clean.
    """
    excerpts, matches = _find_contaminated_pairs(docs, benchmark, config)
    sort_key = expr("struct(-coverage, item_id IS NULL, item_id, tiles)")
    best_match = min_by(struct("item_id", "coverage", "tiles"), sort_key).alias("best")
    match_summary = matches.groupBy("row").agg(count("*").alias("n_items"), best_match)
    return excerpts.join(match_summary, "row", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0D) AS coverage",
        "coalesce(best.tiles, array()) AS tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that ``find_contamination`` marks as clean, with all columns unchanged."""
    excerpts, matches = _find_contaminated_pairs(docs, benchmark, config)
    join_key = struct(cast_id_to_long(), "text_hash").alias("key")
    flagged_keys = materialize(
        excerpts.join(matches, "row", "left_semi").select(join_key).distinct()
    )
    keyed_docs = docs.select("doc_id", _text_hash(), struct("*").alias("row")).select(
        join_key, "row"
    )
    return bloom_anti_join(
        keyed_docs, flagged_keys, lambda df: df.join(flagged_keys, "key", "left_anti")
    ).select("row.*")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all document excerpts, keyed by ``row``, and the (row, item) pairs that meet the threshold."""
    items = _prepare_benchmark_items(benchmark, config)
    seeds = items.select("item", "required", posexplode("seeds").alias("place", "seed"))
    seed_counts, metrics = materialize_with_metrics(
        seeds.groupBy("seed").count(), distinct=count("*")
    )
    bloom = broadcast_bloom_filter(seed_counts.select("seed"), metrics["distinct"])

    texts = docs.select(cast_id_to_long(), _text_hash(), sanitize_utf8().alias("text"))
    excerpts = map_and_materialize(
        texts,
        partial(_extract_excerpts, bloom=bloom, width=config.min_match),
        "doc_id bigint, text_hash bigint, excerpt array<bigint>, places array<bigint>, seeds array<bigint>",
    )

    hits = excerpts.select("row", explode(array_distinct("seeds")).alias("seed"))
    shared_seeds = skew_aware_join(
        hits,
        _build_seed_index(seeds, seed_counts, config.min_match),
        ["seed"],
        spread_by="row",
    )
    overlap = shared_seeds.groupBy("row", "item", "needed").count()
    candidates = materialize(
        overlap.where(col("count") * config.min_match >= col("needed")).select(
            "row", "item"
        )
    )
    with_items = skew_aware_join(
        candidates, items.drop("seeds"), ["item"], spread_by="row"
    )
    with_excerpts = with_items.join(
        excerpts.where("size(seeds) > 0").select("row", "excerpt", "places"), "row"
    )
    repartitioned = with_excerpts.repartition(
        get_parallelism(docs.sparkSession), "row", "item"
    )
    tiled = repartitioned.mapInArrow(
        partial(_tile_pairs, min_match=config.min_match), _TILED_PAIR_SCHEMA
    )
    return excerpts, tiled.where("covered >= required").withColumn(
        "coverage", expr("covered / item_words")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per distinct ``words`` sequence, with a surrogate key ``item`` and its ordered ``seeds``."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, offsets, seeds, seed_starts = _hash_words_and_seeds(
                batch["text"], config.min_match
            )
            seed_lists = list_array(seeds, np.searchsorted(seed_starts, offsets))
            yield pa.record_batch(
                {
                    "item_id": batch[0],
                    "words": list_array(words, offsets),
                    "seeds": seed_lists,
                }
            )

    texts = benchmark.select(cast_id_to_long("item_id"), sanitize_utf8().alias("text"))
    tokenized = texts.mapInArrow(
        tokenize, "item_id bigint, words array<bigint>, seeds array<bigint>"
    )
    distinct_items = (
        tokenized.where("size(seeds) > 0")
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )
    derived_cols = {
        "item": monotonically_increasing_id(),
        "required": config.required(size("words").cast("long")),
    }
    return materialize(distinct_items.withColumns(derived_cols))


def _build_seed_index(
    seeds: DataFrame, seed_counts: DataFrame, width: int
) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``. Indexed seeds must cover ``needed`` words of the item.

    An instruction prefix shared by thousands of items would join all of them to every document that quotes
    it. To limit this fan-out, each item's most frequent seeds are omitted, provided that they cannot reach
    the threshold on their own.
    """

    def prune_frequent_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seed_lists, required = batch["seeds"], batch["required"].to_numpy()
            seed_hashes, frequencies = (
                seed_lists.values.field(name).to_numpy() for name in ("seed", "count")
            )
            indexed_seeds, needed = [], []
            for min_covered, (start, stop) in zip(
                required, pairwise(seed_lists.offsets.to_pylist())
            ):
                max_freq_per_word = sliding_window_view(
                    np.pad(frequencies[start:stop], width - 1), width
                ).max(axis=1)
                cutoff = max(
                    np.sort(max_freq_per_word)[-min_covered], _MAX_RARE_SEED_ITEMS
                )
                indexed_seeds.append(
                    seed_hashes[start:stop][frequencies[start:stop] <= cutoff]
                )
                needed.append(
                    min_covered - np.count_nonzero(max_freq_per_word > cutoff)
                )
            yield pa.record_batch(
                {"item": batch["item"], "needed": needed, "seeds": indexed_seeds}
            )

    grouped = skew_aware_join(seeds, seed_counts, ["seed"], spread_by="item").groupBy(
        "item", "required"
    )
    seeds_by_item = grouped.agg(
        sort_array(collect_list(struct("place", "seed", "count"))).alias("seeds")
    )
    index = seeds_by_item.mapInArrow(
        prune_frequent_seeds, "item bigint, needed bigint, seeds array<bigint>"
    )
    return materialize(index.select(explode("seeds").alias("seed"), "item", "needed"))


def _hash_words_and_seeds(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Tokenize texts into flat arrays of positive word hashes, text offsets, seed hashes and seed start positions."""
    segmented = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]",
        r" \1 ",
    )
    validity, byte_offsets, data = segmented.buffers()
    cleaned_data = pa.py_buffer(_BYTE_TRANSLATION_TABLE[np.frombuffer(data, np.uint8)])
    words = Words.of(
        pa.Array.from_buffers(
            segmented.type, len(segmented), [validity, byte_offsets, cleaned_data]
        )
    )
    hashes = words.hashes()
    seed_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
    )
    word_ids = (hashes >> 2).view(np.int64) + 1
    return (
        word_ids,
        words.offsets,
        rolling_hashes(hashes, width)[seed_starts].view(np.int64),
        seed_starts,
    )


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], bloom: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets, seeds, seed_starts = _hash_words_and_seeds(batch["text"], width)
        is_hit = might_contain(bloom.value, seeds)
        seeds = seeds[is_hit]
        seed_starts = seed_starts[is_hit]
        is_covered = np.zeros(len(words), bool)
        is_covered[seed_starts[:, None] + np.arange(width)] = True
        # Keep one extra position after each covered span as a gap sentinel that tiles cannot cross.
        positions = np.flatnonzero(is_covered | np.roll(is_covered, 1))
        excerpt_offsets = np.searchsorted(positions, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "excerpt": list_array(
                    np.where(is_covered[positions], words[positions], _GAP),
                    excerpt_offsets,
                ),
                "places": list_array(
                    positions - np.repeat(offsets[:-1], np.diff(excerpt_offsets)),
                    excerpt_offsets,
                ),
                "seeds": list_array(seeds, np.searchsorted(seed_starts, offsets)),
            }
        )


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tilings = []
        for words, excerpt, positions in zip(
            batch["words"], batch["excerpt"], batch["places"]
        ):
            tiles = greedy_string_tiling(
                words.values.to_numpy().tolist(),
                excerpt.values.to_numpy().tolist(),
                min_match,
            )
            tilings.append(
                [
                    (item_start, positions[idx].as_py(), length)
                    for item_start, idx, length in sorted(tiles)
                ]
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "item_id": batch["item_id"],
                "item_words": pc.list_value_length(batch["words"]),
                "required": batch["required"],
                "covered": [sum(length for _, _, length in tiles) for tiles in tilings],
                "tiles": pa.array(tilings, _TILES_TYPE),
            }
        )
