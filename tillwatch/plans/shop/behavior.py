"""SQL predicates for the four shopper behavior types. Matching is exact, so ``PV`` does not match ``pv``."""

from pyspark.sql import Column

from tillwatch.functions.columns import count_where

IS_VIEW = "behavior = 'pv'"
IS_CART = "behavior = 'cart'"
IS_FAV = "behavior = 'fav'"
IS_BUY = "behavior = 'buy'"
IS_SAVE = "behavior IN ('cart', 'fav')"

COUNT_CONDITIONS = {
    "page_views": IS_VIEW,
    "carts": IS_CART,
    "favs": IS_FAV,
    "buys": IS_BUY,
}


def tallies(*names: str) -> list[Column]:
    """Return count aggregates for the named behaviors, or for all four if none are given."""
    return [
        count_where(COUNT_CONDITIONS[name]).alias(name)
        for name in names or COUNT_CONDITIONS
    ]
