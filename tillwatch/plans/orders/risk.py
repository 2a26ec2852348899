"""Predict which orders still unpaid a minute after creation will time out, to target payment reminders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.columns import count_where
from tillwatch.functions.time import MINUTE, floor_to, shift_timestamp, within
from tillwatch.operators.models import Logistic
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.timeline import Timeline, nearest, total
from tillwatch.operators.windows import Sliding
from tillwatch.plans.orders.deadlines import CREATE, DEADLINE, PAY
from tillwatch.sources.scratch import materialize

GRACE_PERIOD = MINUTE

_RECENT_WINDOWS = Sliding(30 * MINUTE, MINUTE)
_LATEST_SPAN = 8 * MINUTE

# Features: the order's event history, then shop-wide payment-to-create ratios, which drop during an outage.
_MODEL = Logistic(
    (
        "CAST(still_active AS int)",
        "CAST(earlier_creates > 0 AS int)",
        "CAST(earlier_payments = 1 AS int)",
        "CAST(earlier_payments > 1 AS int)",
        "least((latest_payments + 2) / (latest_creates + 3), 0.6D)",
        "least((recent_payments + 2) / (recent_creates + 3), 0.6D)",
    )
)


def train(order_events: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit the model on orders whose outcome was known before ``cutoff`` and save it to ``model_path``."""
    features = _build_unpaid_order_features(order_events.where(col("ts") < cutoff))
    _MODEL.train(
        features.where(col("ts") <= cutoff - DEADLINE), "timed_out", model_path
    )


def score(order_events: DataFrame, since: datetime, model_path: str) -> DataFrame:
    """Return the saved model's ``probability`` and the ``timed_out`` label for unpaid creates from ``since`` on."""
    predictions = (
        _build_unpaid_order_features(order_events)
        .where(col("ts") >= since)
        .withColumn("probability", _MODEL.probability(model_path))
    )
    return predictions.selectExpr(
        "seq AS create_seq", "order_id", "ts AS create_ts", "probability", "timed_out"
    )


def _build_unpaid_order_features(order_events: DataFrame) -> DataFrame:
    """Build features for creates still unpaid after the grace period, using only data available at that time."""
    timeline = Timeline.of(order_events, ["order_id"]).before(
        earlier_creates=total(f"CAST({CREATE.where} AS int)"),
        earlier_payments=total(f"CAST({PAY.where} AS int)"),
    )
    events = timeline.after(
        pay_ts=nearest("ts", PAY.where), other_ts=nearest("ts", "event_type = 'other'")
    ).rows
    last_full_window = floor_to(
        shift_timestamp("ts", GRACE_PERIOD), _RECENT_WINDOWS.slide
    )
    unpaid_creates = events.where(
        CREATE.holds & ~within("ts", "pay_ts", GRACE_PERIOD)
    ).withColumns(
        {
            "timed_out": ~within("ts", "pay_ts", DEADLINE),
            "still_active": within("ts", "other_ts", GRACE_PERIOD),
            "window_end": last_full_window,
        }
    )
    all_join_keys = order_events.select(last_full_window.alias("window_end"))
    return skew_aware_join(
        unpaid_creates,
        materialize(_aggregate_shop_activity(order_events)),
        ["window_end"],
        "left",
        like=all_join_keys,
    ).fillna(0)


def _aggregate_shop_activity(order_events: DataFrame) -> DataFrame:
    events_by_pane = order_events.where(
        "order_id IS NOT NULL AND ts IS NOT NULL"
    ).groupBy(_RECENT_WINDOWS.pane())
    is_latest = (col("pane") >= shift_timestamp("window_end", -_LATEST_SPAN)).cast(
        "int"
    )
    return _RECENT_WINDOWS.combine(
        events_by_pane.agg(
            count_where(CREATE.where).alias("creates"),
            count_where(PAY.where).alias("payments"),
        ),
        [],
        *[F.sum(name).alias(f"recent_{name}") for name in ("creates", "payments")],
        *[
            F.sum(is_latest * col(name)).alias(f"latest_{name}")
            for name in ("creates", "payments")
        ],
    )
