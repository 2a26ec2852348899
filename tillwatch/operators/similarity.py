"""Jaccard set similarity join that avoids comparing all pairs.

Uses prefix filtering (Bayardo et al. 2007; Wang et al. 2012). With each set's members sorted by ascending
frequency, two sets that need an overlap of ``k`` must share ``m`` members within their prefixes of length
``size - k + m``. Only sets of similar size whose prefixes overlap in this way are compared in full.

High-frequency members, such as crawlers, sort last. They are joined only when they fall within the
first ``size - k + 1`` positions, where they alone could make two sets similar. At later positions
they are assumed to match without being checked.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.timeline import Timeline
from tillwatch.sources.scratch import materialize

_SET_COUNT_THRESHOLD = 64


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all set pairs ``a`` < ``b`` with ``similarity`` >= ``threshold``, and their ``shared`` member count.

    ``memberships`` has ``set_id`` and ``member`` and may contain duplicates. Sets below ``min_size`` are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_jaccard = Fraction(str(threshold))
    members = _rank_members_by_frequency(memberships, min_size)
    candidates = materialize(_candidates(members, min_jaccard))
    members_a = skew_aware_join(
        members.selectExpr("set_id AS a", "member"),
        candidates,
        ["a"],
        spread_by="member",
    )
    shared_members = members_a.join(
        members.selectExpr("set_id AS b", "member"), ["b", "member"], "left_semi"
    )
    overlaps = shared_members.groupBy("a", "b", "sizes").agg(count("*").alias("shared"))
    return overlaps.where(
        f"shared >= {_ceil_fraction_sql('sizes', min_jaccard / (1 + min_jaccard))}"
    ).selectExpr(
        "least(a, b) AS a",
        "greatest(a, b) AS b",
        "shared",
        "shared / (sizes - shared) AS similarity",
    )


def _rank_members_by_frequency(memberships: DataFrame, min_size: int) -> DataFrame:
    """Deduplicate memberships and add the set ``size``, member frequency (``sets``) and rank in the set (``place``)."""
    deduped = materialize(memberships.select("set_id", "member").dropna().distinct())
    sizes = (
        deduped.groupBy("set_id")
        .agg(count("*").alias("size"))
        .where(f"size >= {min_size}")
    )
    frequencies = deduped.groupBy("member").agg(count("*").alias("sets"))
    with_size = skew_aware_join(deduped, sizes, ["set_id"], spread_by="member")
    with_frequency = materialize(
        skew_aware_join(
            with_size, frequencies, ["member"], spread_by="set_id", like=deduped
        )
    )
    return materialize(
        Timeline.of(with_frequency, ["set_id"], ["sets", "member"])
        .numbered("place")
        .rows
    )


def _candidates(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the pairs (smaller set ``a``, larger ``b``) that pass the prefix filter, with their summed ``sizes``."""
    columns = ["member", "set_id", "size", "place"]
    overlap_bound = _ceil_fraction_sql("size", 2 * min_jaccard / (1 + min_jaccard))
    prefixes = members.where(_is_in_prefix("place", "size", overlap_bound))
    is_assumed_match = expr(
        f"sets > {_SET_COUNT_THRESHOLD} AND place > size - {overlap_bound} + 1"
    )
    assumed_counts = materialize(
        prefixes.where(is_assumed_match)
        .groupBy("set_id")
        .agg(count("*").alias("assumed"))
    )
    prefixes_a = skew_aware_join(
        prefixes.where(~is_assumed_match),
        assumed_counts,
        ["set_id"],
        "left",
        spread_by="member",
    )
    prefixes_a = prefixes_a.select(*columns, "assumed").fillna(0, ["assumed"])
    prefixes_b = members.where(
        _is_in_prefix("place", "size", _ceil_fraction_sql("size", min_jaccard))
    ).select(*columns)
    min_overlap = _ceil_fraction_sql("size_a + size_b", min_jaccard / (1 + min_jaccard))
    prefix_matches = (
        prefixes_a.toDF("member", "a", "size_a", "place_a", "assumed")
        .join(prefixes_b.toDF("member", "b", "size_b", "place_b"), "member")
        .where(
            f"(size_a < size_b OR (size_a = size_b AND a < b)) AND size_a >= {min_overlap}"
        )
        .where(
            f"{_is_in_prefix('place_a', 'size_a', min_overlap)} AND {_is_in_prefix('place_b', 'size_b', min_overlap)}"
        )
    )
    match_counts = prefix_matches.groupBy(
        "a", "b", "size_a", "size_b", "assumed"
    ).count()
    candidates = match_counts.where(
        f"count + assumed >= {_min_prefix_overlap(min_overlap)}"
    )
    return candidates.selectExpr("a", "b", "size_a + size_b AS sizes")


def _ceil_fraction_sql(count_sql: str, fraction: Fraction) -> str:
    return f"((({count_sql}) * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _min_prefix_overlap(min_overlap: str) -> str:
    """Return SQL for a quarter of ``min_overlap``, rounded up, since large sets can share one member by chance."""
    return _ceil_fraction_sql(min_overlap, Fraction(1, 4))


def _is_in_prefix(position_col: str, size_col: str, min_overlap: str) -> str:
    return f"{position_col} <= {size_col} - {min_overlap} + {_min_prefix_overlap(min_overlap)}"
