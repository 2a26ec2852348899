"""Bloom filters of up to 32 MB that let tasks skip rows that cannot match in a join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from tillwatch.operators.skew import fits_broadcast

_MAX_WORDS = 1 << 22
_SHIFTS = (58, 52, 46, 40)
# With this many hashes, the largest filter has a false positive rate of about 1/6.
_MAX_USEFUL_HASHES = 16 * _MAX_WORDS


def broadcast_bloom_filter(hashes_df: DataFrame, num_items: int) -> Broadcast:
    """Build and broadcast a Bloom filter of ``num_items`` 64-bit hashes.

    Each hash sets four bits in one word. Exceeding the filter's capacity raises the false positive rate.
    """
    bitset = np.zeros(min(4 << num_items.bit_length(), _MAX_WORDS), np.int64)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(value, {shift}) & 63))" for shift in _SHIFTS
    )
    word_index = expr(f"int(value & {len(bitset) - 1})").alias("place")
    nonzero_words = (
        hashes_df.toDF("value")
        .groupBy(word_index)
        .agg(expr(f"bit_or({mask}) AS bits"))
        .toArrow()
    )
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(bitset)


def might_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Check whether each hash might be in the Bloom filter. There are no false negatives."""
    words = bitset[hashes & (len(bitset) - 1)]
    return np.logical_and.reduce(
        [(words >> (hashes >> shift & 63) & 1) == 1 for shift in _SHIFTS]
    )


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Prefilter ``df`` to reduce the shuffle for an inner join with the materialized ``lookup_df`` on ``join_key``."""
    might_match = _screen(lookup_df, join_key)
    return df if might_match is None else df.where(might_match)


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, anti_join: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``anti_join`` to ``df``. The join key is the only column of the materialized ``lookup_df``.

    If the lookup table is too large to broadcast, a plain anti join shuffles every row to drop only a few.
    Instead, only rows that pass a Bloom filter are joined, and a second scan keeps the rest without a shuffle.
    """
    might_match = _screen(lookup_df, *lookup_df.columns)
    return (
        anti_join(df)
        if might_match is None
        else df.where(~might_match).unionByName(anti_join(df.where(might_match)))
    )


def _screen(lookup_df: DataFrame, join_key: str) -> Column | None:
    """Build a Bloom filter predicate on ``join_key``, which must have the same type on both sides.

    Return None if ``lookup_df`` is small enough to broadcast or large enough to saturate the filter.
    """
    if (
        fits_broadcast(lookup_df)
        or (row_count := lookup_df.count()) > _MAX_USEFUL_HASHES
    ):
        return None
    bloom_filter = broadcast_bloom_filter(
        lookup_df.select(xxhash64(join_key)), row_count
    )

    @arrow_udf("boolean")
    def might_contain_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom_filter.value, hashes.to_numpy()))

    return might_contain_udf(xxhash64(join_key))
