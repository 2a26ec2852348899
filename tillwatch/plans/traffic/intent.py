"""Visitor intent: purchase attribution by landing page and search term statistics."""

import re
import unicodedata
from contextlib import suppress
from datetime import timedelta
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    pandas_udf,
    substr,
    translate,
)

from tillwatch.functions.time import DAY, period_number, utc_date, within
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.timeline import Timeline, nearest
from tillwatch.plans.traffic.visits import IS_ASSET, VISIT_GAP
from tillwatch.sources.scratch import materialize

_IS_PAGE = f"NOT {IS_ASSET}"


def attribute_purchases(
    requests: DataFrame,
    purchases: DataFrame,
    lookback: timedelta = DAY,
    gap: timedelta = VISIT_GAP,
) -> DataFrame:
    """Attribute each distinct purchase to the landing pages of the buyer's visits within the ``lookback`` window.

    The first and last touches each get one count, and all touches share one unit of linear credit.
    Purchases without a touch are attributed to a null page. Touches are at least ``gap`` apart, so each purchase is
    joined to a small, bounded array regardless of how active the buyer is.
    """
    pages = requests.where(_IS_PAGE).where(
        "string(try_cast(user_id AS bigint)) = user_id"
    )
    timeline = Timeline.of(pages, ["user_id"]).before(previous_ts=nearest("ts"))
    period = period_number("ts", lookback)
    touches = timeline.rows.where(~within("previous_ts", "ts", gap)).select(
        col("user_id").try_cast("bigint"),
        explode(array(period, period + 1)).alias("period"),
        expr("struct(ts, substring_index(url, '?', 1) AS page) AS touch"),
    )
    touches_by_period = materialize(
        touches.groupBy("user_id", "period").agg(
            expr("sort_array(collect_list(touch)) AS touches")
        )
    )
    valid_purchases = purchases.select(
        "user_id", "item_id", "ts", period.alias("period")
    ).dropna()
    joined = skew_aware_join(
        valid_purchases.distinct(),
        touches_by_period,
        ["user_id", "period"],
        "left",
        spread_by="item_id, ts",
        like=valid_purchases,
    )
    touches_in_lookback = F.filter(
        "touches",
        lambda touch: (touch["ts"] <= col("ts")) & within(touch["ts"], "ts", lookback),
    )
    attributed_touches = joined.select(
        touches_in_lookback["page"].alias("pages")
    ).selectExpr(
        "greatest(size(pages), 1) AS shares",
        "posexplode_outer(pages) AS (place, landing_page)",
    )
    return attributed_touches.groupBy("landing_page").agg(
        expr("count_if(coalesce(place, 0) = 0) AS first_touch"),
        expr("count_if(coalesce(place, 0) = shares - 1) AS last_touch"),
        expr("sum(1 / shares) AS linear_credit"),
    )


def aggregate_search_terms(
    requests: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Count searches, distinct IPs and click-throughs (next page is an item page within ``gap``) per day and term."""
    next_request = nearest("struct(ts, startswith(url, '/item/') AS is_item)")
    pages = Timeline.of(requests.where(_IS_PAGE), ["ip"]).after(next=next_request).rows
    query_param = expr(
        "get(filter(split(substring(url, 9), '&'), part -> startswith(part, 'q=')), 0)"
    )
    searches = pages.where(
        col("url").startswith("/search?") & query_param.isNotNull()
    ).select(
        utc_date("ts").alias("search_date"),
        _normalize_search_term(substr(query_param, lit(3))).alias("term"),
        "ip",
        (within("ts", "next.ts", gap) & col("next.is_item")).alias("clicked"),
    )
    totals = searches.groupBy("search_date", "term").agg(
        count("*").alias("searches"),
        count_distinct("ip").alias("searchers"),
        count_if("clicked").alias("clicks"),
    )
    return totals.withColumn("click_rate", expr("clicks / searches"))


def _normalize_search_term(raw_term: Column) -> Column:
    """URL-decode a term if all escapes are valid, then NFKC-normalize and lowercase it. Uses a UDF as Spark lacks NFKC."""

    def normalize(text: str) -> str:
        if not re.search("%(?![0-9A-Fa-f]{2})", text):
            with suppress(UnicodeDecodeError):
                text = unquote(text, errors="strict")
        return unicodedata.normalize("NFKC", text).lower().strip(" ")

    @pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.map(normalize, na_action="ignore")

    return normalize_udf(translate(raw_term, "+", " "))
