"""Removing the lines that a site repeats on many of its pages, such as menus and footers.

Everything here is a built-in expression. Lines are counted by a 64-bit hash and summed up before the
shuffle, so texts are never exploded across the cluster. However many pages a site has, fewer than
``lines per page / max_ratio`` lines can be on more than that share of them. Its boilerplate thus fits
in one short array, which is joined to the pages, salted for large sites, and applied in place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.operators.skew import skew_aware_join
from tillwatch.sources.scratch import materialize

_TRIM_CHARS = " \t\r\x0b\x0c"


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = 0.2, min_pages: int = 3
) -> DataFrame:
    """The ``host``, ``line_hash``, ``pages`` and ``host_pages`` of each line that ``drop_boilerplate`` removes."""
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    sited = pages.select(
        col("host").cast("string"), _lines("text").alias("lines")
    ).where("host != ''")
    totals = materialize(sited.groupBy("host").agg(count("*").alias("host_pages")))
    hashes = array_distinct(transform("lines", _line_hash))
    seen = sited.select("host", explode(hashes).alias("line_hash")).where(
        col("line_hash") != _line_hash(lit(""))
    )
    counts = seen.groupBy("host", "line_hash").agg(count("*").alias("pages"))
    repeated = materialize(counts.where(col("pages") >= min_pages))
    shares = skew_aware_join(repeated, totals, ["host"], spread_by="line_hash")
    return shares.where(col("pages") / col("host_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = 0.2, min_pages: int = 3
) -> DataFrame:
    """Remove from ``text`` the lines that stand on more than ``max_ratio`` of the pages of their ``host``.

    A line must also be on ``min_pages`` pages, or a site of one page would lose everything. Lines end at
    line feeds and are compared without the white space around them; blank ones always stay. A line
    counts once per page, and every occurrence of it goes. A line at exactly the ratio stays.

    Every row is a page, also a repeated one or one with a null text, which stays null. A page with a null
    or empty host belongs to no site and is unchanged. Adds ``n_lines``, as they were, and ``n_removed``;
    both are 0 for a null or empty text. No rows give no rows.
    """
    found = find_boilerplate_lines(pages, max_ratio, min_pages)
    per_host = materialize(
        found.groupBy("host").agg(
            sort_array(collect_list("line_hash")).alias("boilerplate")
        )
    )
    rows = pages.select(col("host").cast("string"), struct("*").alias("row"))
    joined = skew_aware_join(rows, per_host, ["host"], "left", spread_by="row.text")
    split = joined.select("row", "boilerplate", _lines("row.text").alias("lines"))
    kept = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(_line_hash(line), col("boilerplate")),
    )
    cleaned = (
        col("row")
        .withField("text", when(col("row.text").isNotNull(), array_join("kept", "\n")))
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_removed", (size("lines") - size("kept")).cast("long"))
    )
    return split.withColumn("kept", kept).select(cleaned.alias("row")).select("row.*")


def _lines(text: str) -> Column:
    return when(col(text) != "", F.split(text, "\n")).otherwise(array())


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _sorted_array_contains(value: Column, values: Column) -> Column:
    """A binary search, so that a huge page on a site of huge pages is not quadratic. False for a null array."""
    steps = transform(
        sequence(floor(log2(size(values))), lit(0)),
        lambda bit: F.pow(2, bit).cast("int"),
    )
    start = struct(value.alias("value"), lit(0).alias("at"))

    def advance(search: Column, step: Column) -> Column:
        ahead = search["at"] + step
        return when(
            get(values, ahead) <= search["value"], search.withField("at", ahead)
        ).otherwise(search)

    found = aggregate(
        steps,
        start,
        advance,
        lambda search: get(values, search["at"]) == search["value"],
    )
    return coalesce(found, lit(False))
