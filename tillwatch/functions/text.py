"""Column expressions for message templating and URL parsing."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index

from tillwatch.functions.columns import Expression, as_column


def fill_template(template: str, **values: Expression) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with its value cast to string. Values are not escaped."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"Template {template!r} uses {{{name}}}; it may use {sorted(values)}"
            )
        parts.append(as_column(values[name]).cast("string"))
    return concat(*parts)


def url_page(url: Expression) -> Column:
    """Return the URL without its query string."""
    return substring_index(as_column(url), "?", 1)


def url_section(url: Expression) -> Column:
    """Return the page path up to its second slash, e.g. ``/item`` for ``/item/7?a=b``."""
    return substring_index(url_page(url), "/", 2)
