"""Command-line interface. Each command maps to a library function, with options derived from its parameters."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.catalog import QUERIES
from tillwatch.plans.intake import ingest, merge, publish
from tillwatch.plans.logins import live as logins
from tillwatch.plans.orders import deadlines, risk
from tillwatch.plans.orders import live as orders
from tillwatch.plans.shop import (
    audience,
    forecast,
    rankings,
    recommendations,
    restatement,
    shopper_models,
    visitors,
)
from tillwatch.plans.shop import live as shop
from tillwatch.plans.traffic import rankings as traffic
from tillwatch.plans.traffic import visits
from tillwatch.session import build_session
from tillwatch.sources import lines
from tillwatch.sources.endpoints import Endpoint, endpoint
from tillwatch.sources.tables import SCHEMAS
from tillwatch.streaming.job import Job, RunMode, RunConfig

_LINE_FORMATS = {
    "behaviors": lines.BEHAVIOR_LINE_FORMAT,
    "access-logs": lines.ACCESS_LOG_LINE_FORMAT,
    "logins": lines.LOGIN_LINE_FORMAT,
    "orders": lines.ORDER_LINE_FORMAT,
}
_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def run_query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, tables)


COMMANDS: dict[str, Callable[..., Any]] = {
    "query": run_query,
    "hot-items": shop.hot_items_job,
    "provisional-hot-items": shop.provisional_hot_items_job,
    "item-totals": shop.item_totals_job,
    "abandoned-carts": shop.abandoned_carts_job,
    "visitors-today": visitors.visitors_today_job,
    "backfill-hot-items": rankings.backfill,
    "restate-hot-items": restatement.restate_rankings,
    "daily-reach": audience.write_daily_reach,
    "top-traffic": traffic.top_traffic_job,
    "web-visits": visits.start_visits_job,
    "login-bursts": logins.burst_warnings_job,
    "login-pairs": logins.pair_warnings_job,
    "lockouts": logins.lockout_job,
    "dedup-logins": logins.deduplicate_job,
    "new-addresses": logins.new_ip_logins_job,
    "risky-purchases": logins.risky_purchases_job,
    "order-timeouts": orders.order_timeout_job,
    "timeout-rate": orders.timeout_rate_job,
    "order-state": orders.order_state_job,
    "save-open-orders": deadlines.write_open_orders,
    "resume-orders": orders.resume_open_orders_job,
    "order-status": deadlines.write_order_statuses,
    "unpaid-orders": deadlines.write_unpaid_orders,
    "ingest": ingest.ingest_lines,
    "ingest-live": ingest.ingest_job,
    "land-topic": ingest.land_topic_job,
    "consume-topic": ingest.consume_topic_job,
    "load-whole-files": ingest.load_whole_files,
    "merge-files": merge.merge_late_files,
    "publish-files": publish.publish_files,
    "publish-archive": publish.publish_archive,
    "train-recommendations": recommendations.train,
    "recommend": recommendations.recommend,
    "train-propensity": shopper_models.train_propensity,
    "score-propensity": shopper_models.score_propensity,
    "train-forecast": forecast.train,
    "forecast": forecast.forecast_with_actuals,
    "train-timeout-risk": risk.train,
    "score-timeout-risk": risk.score,
}


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``2s``, ``5m``, ``1h`` or ``7d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 2s, 5m or 1h"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_TYPES = {
    str: str,
    int: int,
    float: float,
    timedelta: parse_duration,
    datetime: parse_timestamp,
    datetime | None: parse_timestamp,
    Endpoint: endpoint,
    DataFrame: str,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Event analytics for an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(function).parameters.values():
            _add_options(subparser, parameter)
        if _only_returns_dataframe(function):
            subparser.add_argument(
                "--output", help="a new folder for the result, which is otherwise shown"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A live streaming job runs until it fails or is interrupted."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args = build_parser().parse_args(argv)
    function, spark = COMMANDS[args.command], spark or build_session()
    parameters = inspect.signature(function).parameters.values()
    result = function(
        **{
            parameter.name: _resolve_argument(spark, parameter, args)
            for parameter in parameters
        }
    )
    if isinstance(result, Job):
        result.wait()
    elif _only_returns_dataframe(function) and args.output:
        result.write.parquet(args.output)
    elif _only_returns_dataframe(function):
        result.show(truncate=False)


def _only_returns_dataframe(function: Callable[..., Any]) -> bool:
    signature = inspect.signature(function)
    return (
        signature.return_annotation is DataFrame
        and "output" not in signature.parameters
    )


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if param_type is RunConfig:
        parser.add_argument(
            "--mode",
            choices=[mode.value for mode in RunMode],
            default=RunMode.LIVE.value,
        )
        parser.add_argument(
            "--strict", action="store_true", help="stop at a malformed line"
        )
        parser.add_argument(
            "--every",
            type=parse_duration,
            default=timedelta(0),
            help="least time between batches",
        )
        parser.add_argument(
            "--echo", action="store_true", help="also print results on the console"
        )
        parser.add_argument(
            "--echo-to", help="print them to text files in this folder instead"
        )
        parser.add_argument(
            "--max-lead",
            type=parse_duration,
            default=RunConfig.max_lead,
            help="how far ahead an event may be",
        )
        parser.add_argument(
            "--shards-per-task",
            type=int,
            default=RunConfig.shards_per_task,
            help="parts of pattern state",
        )
    elif param_type is lines.LineFormat:
        parser.add_argument(flag, choices=_LINE_FORMATS, required=required)
        parser.add_argument(
            "--time-zone", default="UTC", help="zone of the times in access logs"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _OPTION_TYPES:
        settings = {
            "type": _OPTION_TYPES[param_type],
            "required": required,
            "default": parameter.default,
        }
        parser.add_argument(flag, **settings, help=_get_help_text(parameter))


def _get_help_text(parameter: inspect.Parameter) -> str | None:
    if parameter.name in SCHEMAS:
        return "path of that Parquet table"
    if parameter.annotation in (Endpoint, DataFrame):
        return "a folder of text files, kafka://SERVERS/TOPIC, messages:FOLDER, TABLE:FOLDER or socket://HOST:PORT"
    if isinstance(parameter.default, timedelta):
        return (
            f"a duration such as 5m (default: {parameter.default.total_seconds():g}s)"
        )
    return (
        None if parameter.default in (parameter.empty, "") else "default: %(default)s"
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> Any:
    param_type = parameter.annotation
    value = getattr(args, parameter.name, parameter.default)
    if param_type is SparkSession:
        return spark
    if param_type is RunConfig:
        settings = {
            field.name: getattr(args, field.name)
            for field in fields(RunConfig)
            if field.name in args
        }
        return RunConfig(
            **{
                **settings,
                "mode": RunMode(args.mode),
                "echo": args.echo or bool(args.echo_to),
            }
        )
    if param_type is lines.LineFormat:
        return replace(
            _LINE_FORMATS.get(value, parameter.default), time_zone=args.time_zone
        )
    if param_type is DataFrame:
        return endpoint(
            f"{parameter.name}:{value}" if parameter.name in SCHEMAS else value
        ).read(spark)
    return value
