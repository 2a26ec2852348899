"""Fixed-size, mergeable approximate aggregates based on Spark's built-in sketches."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from tillwatch.functions.columns import Expression, as_column

# 2 ** 14 registers: 16 KB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequency sketch fills 75% of its slots. Its count error is at most 3.5 / slots times the total row count.
_LOAD_FACTOR = 0.75
_ERROR_BOUND_FACTOR = 3.5


def distinct_sketch(value: Expression) -> Column:
    """Aggregate function: build a HyperLogLog sketch of non-null values, hashed so empty strings are not skipped."""
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def estimate_distinct(sketch: Expression) -> Column:
    """Aggregate function: merge HyperLogLog sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(as_column(sketch)))


def frequency_sketch_size(max_error: float) -> int:
    """Return the frequency sketch size that limits count error to ``max_error`` times the total row count."""
    return math.ceil(_LOAD_FACTOR * _ERROR_BOUND_FACTOR / max_error)


def frequency_sketch(value: Expression, max_items_tracked: int) -> Column:
    """Aggregate function: build a sketch of the most frequent values."""
    return call_function(
        "approx_top_k_accumulate", as_column(value), lit(max_items_tracked)
    )


def estimate_top_k(sketch: Expression, k: int, max_items_tracked: int) -> Column:
    """Aggregate function: merge frequency sketches and return up to ``k`` pairs of ``item`` and ``count``.

    Counts are never underestimated. Values with a count below twice the sketch's error may be omitted.
    """
    merged_sketch = call_function(
        "approx_top_k_combine", as_column(sketch), lit(max_items_tracked)
    )
    return call_function(
        "approx_top_k_estimate", merged_sketch, lit(min(k, max_items_tracked))
    )
