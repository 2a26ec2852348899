"""Classify each created order as paid or timed out against its payment deadline.

An order's events are sorted by event time, then by arrival order. A ``create`` is paid if the order's
next ``pay`` occurs strictly before the deadline. Other event types are ignored, repeated creates are
evaluated independently, and one payment can match several creates.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.time import DAY, HOUR, MINUTE, seconds_between
from tillwatch.operators.patterns import Step, SequencePattern
from tillwatch.operators.windows import Sliding
from tillwatch.sources.sinks import overwrite_table

DEADLINE = 10 * MINUTE
REMINDER_DEADLINE = 15 * MINUTE

CREATE = Step("created", "event_type = 'create'")
PAY = Step("paid", "event_type = 'pay'")

# A window indicates a payment outage if it meets a minimum order count and most of its orders time out.
OUTAGE_WINDOWS = Sliding(HOUR, 5 * MINUTE)
IS_OUTAGE = "created >= 10 AND 2 * timed_out > created"

_CREATE_COLUMNS = ("created.seq AS create_seq", "order_id", "created.ts AS create_ts")


def timely_payment_pattern(deadline: timedelta) -> SequencePattern:
    """Build the pattern that matches a create followed by a payment within ``deadline``."""
    return SequencePattern(("order_id",), CREATE, PAY, deadline)


def statuses(matches: DataFrame) -> DataFrame:
    """Label payment pattern results as ``paid`` or ``timeout``. ``pay_ts`` is null for timeouts."""
    return matches.selectExpr(
        *_CREATE_COLUMNS,
        "deadline_ts",
        "if(matched, paid.ts, NULL) AS pay_ts",
        "if(matched, 'paid', 'timeout') AS status",
    )


def compute_payment_waits(order_events: DataFrame) -> DataFrame:
    """Match each create to its next payment, even if late. ``pay_ts`` and ``wait_s`` are null if there is none."""
    waits = (
        timely_payment_pattern(DEADLINE)
        .find(order_events)
        .selectExpr(*_CREATE_COLUMNS, "paid.ts AS pay_ts")
    )
    return waits.withColumn("wait_s", seconds_between("create_ts", "pay_ts"))


def write_order_statuses(
    order_events: DataFrame, output: str, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Write every create to ``output/orders/status=paid`` or ``status=timeout``, overwriting both partitions."""
    return overwrite_table(
        statuses(timely_payment_pattern(deadline).find(order_events)),
        f"{output}/orders",
        "status",
    )


def write_unpaid_orders(
    order_events: DataFrame, output: str, deadline: timedelta = REMINDER_DEADLINE
) -> DataFrame:
    """Write the creates that missed the deadline to ``output/unpaid_orders``, with any later payment."""
    timed_out = timely_payment_pattern(deadline).find(order_events).where("NOT matched")
    unpaid = timed_out.selectExpr(
        *_CREATE_COLUMNS, "deadline_ts", "paid.ts AS late_pay_ts"
    )
    return overwrite_table(unpaid, f"{output}/unpaid_orders")


def write_open_orders(
    order_events: DataFrame,
    output: str,
    switch: datetime,
    deadline: timedelta = DEADLINE,
) -> str:
    """Write unpaid creates with a deadline after the cutover time ``switch``, to bootstrap a streaming job.

    Reads only archived events after ``switch - deadline``. Returns the output path.
    """
    recent_events = order_events.where(col("ts") > switch - deadline)
    open_orders = (
        timely_payment_pattern(deadline).find(recent_events).where("paid IS NULL")
    )
    path = f"{output}/open_orders"
    overwrite_table(
        open_orders.select(
            "created.seq", "order_id", "created.event_type", "created.ts"
        ),
        path,
    )
    return path


def find_signup_conversions(
    events: DataFrame, conversion_window: timedelta = DAY
) -> DataFrame:
    """Label each signup in a generic event table by whether a purchase follows within ``conversion_window``.

    The table has timezone-naive timestamps and may contain duplicate ids. A purchase must be strictly
    later by timestamp and id, so it sorts before the signup when both are equal.
    """
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    normalized_events = events.selectExpr(
        "user_id",
        "event_id",
        "event_type",
        "ts AS wall_clock",
        f"timestamp_micros(timestampdiff(MICROSECOND, {epoch}, ts)) AS ts",
    )
    signup = Step("signup", "event_type = 'signup'")
    purchase = Step("purchase", "event_type = 'purchase'")
    matches = SequencePattern(("user_id",), signup, purchase, conversion_window).find(
        normalized_events, order=("ts", "event_id", "event_type")
    )
    return matches.selectExpr(
        "signup.event_id",
        "user_id",
        "signup.wall_clock AS signup_ts",
        "if(matched, purchase.wall_clock, NULL) AS purchase_ts",
        "if(matched, 'matched', 'timeout') AS status",
    )
