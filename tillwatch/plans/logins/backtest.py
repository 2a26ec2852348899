"""Backtest failed-login rules on the archive to find one that detects attacks with few false positives."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, inline, lag, max_by, struct

from tillwatch.functions.time import SECOND, within
from tillwatch.operators.timeline import Timeline
from tillwatch.plans.logins.alerts import IS_FAILURE

_EVENTS_PER_BLOCK = 4096


def backtest_rules(
    logins: DataFrame,
    reviews: DataFrame,
    min_fails: Sequence[int] = (2, 3, 4, 5),
    within_s: Sequence[int] = (2, 5, 10, 60, 600),
) -> DataFrame:
    """Count each rule's alerts and compare the IPs it flags with the latest analyst verdicts.

    A rule fires on each failure that completes ``min_fails`` consecutive failures by a user in under ``within_s``
    seconds. All rules are evaluated as columns in one pass. Each user's events are split into blocks to limit skew.
    """
    failures = Timeline.of(logins, ["user_id"]).numbered("place").rows.where(IS_FAILURE)
    primary_block = f"place DIV {_EVENTS_PER_BLOCK}"
    target_blocks = expr(
        f"explode(sequence({primary_block}, (place + {max(min_fails) - 1}) DIV {_EVENTS_PER_BLOCK}))"
    )
    block_window = Window.partitionBy("user_id", "block").orderBy("place")
    rules = list(product(min_fails, within_s))
    rule_conditions = {
        f"rule_{index}": (
            lag("place", fails - 1).over(block_window) == col("place") - (fails - 1)
        )
        & within(lag("ts", fails - 1).over(block_window), "ts", seconds * SECOND)
        for index, (fails, seconds) in enumerate(rules)
    }
    rule_results = (
        failures.withColumn("block", target_blocks)
        .withColumns(rule_conditions)
        .where(f"block = {primary_block}")
    )
    alerts_per_ip = rule_results.groupBy("ip").agg(
        *[count_if(name).alias(name) for name in rule_conditions]
    )

    latest_verdict = max_by("malicious", struct("reviewed_at", "review_id")).alias(
        "malicious"
    )
    verdicts = reviews.where("malicious IS NOT NULL").groupBy("ip").agg(latest_verdict)
    metric_exprs = [
        f"""struct({fails}L AS min_fails, {seconds}L AS within_s, coalesce(sum({name}), 0) AS alerts,
                   count_if({name} > 0 AND ip IS NOT NULL) AS flagged_ips,
                   count_if({name} > 0 AND malicious) AS true_ips,
                   count_if({name} > 0 AND NOT malicious) AS false_ips,
                   count_if({name} = 0 AND malicious) AS missed_ips)"""
        for name, (fails, seconds) in zip(rule_conditions, rules)
    ]
    totals = alerts_per_ip.join(verdicts, "ip", "left").selectExpr(
        f"array({', '.join(metric_exprs)}) AS rules"
    )
    return totals.select(inline("rules"))
