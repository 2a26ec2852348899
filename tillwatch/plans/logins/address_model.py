"""Classify IP addresses as malicious from activity features alone, using analyst verdicts as labels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillwatch.functions.columns import count_where
from tillwatch.functions.time import MINUTE, period_number
from tillwatch.operators.models import Logistic
from tillwatch.plans.logins.alerts import IS_FAILURE, IS_SUCCESS
from tillwatch.plans.traffic.visits import IS_ASSET, IS_POST, IS_SIGNED_IN

_COUNT_COLUMNS = (
    "failures",
    "successes",
    "accounts",
    "accounts_only_failed",
    "requests",
    "posts",
    "busiest_minute",
)

_MODEL = Logistic(
    (
        *(f"log1p({name})" for name in _COUNT_COLUMNS),
        "CAST(failures > 0 AS int)",
        "CAST(successes > 0 AS int)",
        "failures / (failures + successes + 1)",
        "accounts_only_failed / greatest(accounts, 1)",
        "assets / (requests + 1)",
        "signed_in / (requests + 1)",
    ),
    penalty=0.01,
)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each IP's latest ``verdict`` and ``first_judged`` timestamp, ignoring undecided reviews."""
    return (
        reviews.where("malicious IS NOT NULL")
        .groupBy("ip")
        .agg(
            expr("max_by(malicious, struct(reviewed_at, review_id)) AS verdict"),
            F.min("reviewed_at").alias("first_judged"),
        )
    )


def aggregate_ip_activity(logins: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row of login and web request counts for each IP in either table."""
    per_account = logins.where("ip IS NOT NULL").groupBy("ip", "user_id")
    per_account = per_account.agg(
        count_where(IS_FAILURE).alias("failures"),
        count_where(IS_SUCCESS).alias("successes"),
    )
    login_counts = per_account.groupBy("ip").agg(
        *[F.sum(name).alias(name) for name in ("failures", "successes")],
        count("user_id").alias("accounts"),
        count_where("user_id IS NOT NULL AND failures > 0 AND successes = 0").alias(
            "accounts_only_failed"
        ),
    )
    conditions = {
        "requests": "true",
        "posts": IS_POST,
        "assets": IS_ASSET,
        "signed_in": IS_SIGNED_IN,
    }
    per_minute = requests.where("ip IS NOT NULL").groupBy(
        "ip", period_number("ts", MINUTE)
    )
    per_minute = per_minute.agg(
        *[count_where(condition).alias(name) for name, condition in conditions.items()]
    )
    request_counts = per_minute.groupBy("ip").agg(
        *[F.sum(name).alias(name) for name in conditions],
        F.max("requests").alias("busiest_minute"),
    )
    return login_counts.join(request_counts, "ip", "full").fillna(0)


def train(
    ip_activity: DataFrame, reviews: DataFrame, cutoff: datetime, model_path: str
) -> None:
    """Fit and save the model, using ``aggregate_ip_activity`` rows for the IPs labeled before ``cutoff``."""
    verdicts = get_latest_verdicts(reviews.where(col("reviewed_at") < cutoff))
    _MODEL.train(ip_activity.join(verdicts, "ip"), "verdict", model_path)


def score(ip_activity: DataFrame, model_path: str) -> DataFrame:
    """Return ``failures`` and the saved model's ``probability`` for each IP from ``aggregate_ip_activity``."""
    return ip_activity.select(
        "ip", "failures", _MODEL.probability(model_path).alias("probability")
    )


def with_verdicts(scores: DataFrame, reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Add the latest ``verdict`` and a ``held_out`` flag for IPs first labeled at or after ``cutoff``."""
    is_held_out = (col("first_judged") >= cutoff).eqNullSafe(True)
    return (
        scores.join(get_latest_verdicts(reviews), "ip", "left")
        .withColumn("held_out", is_held_out)
        .drop("first_judged")
    )
