"""Registry of the standard queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.intake import queries as intake
from tillwatch.plans.logins import queries as logins
from tillwatch.plans.orders import queries as orders
from tillwatch.plans.shop import queries as shop
from tillwatch.plans.traffic import queries as traffic

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (intake, orders, logins, traffic, shop)
    for name, query in vars(module).items()
    if inspect.getmodule(query) is module and not name.startswith("_")
}
