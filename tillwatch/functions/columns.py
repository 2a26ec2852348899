"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, count_if, expr, lit, pmod

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def not_null_sql(*column_names: str) -> str:
    """Build a SQL predicate that checks that all the given columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in column_names)


def count_where(condition: Expression) -> Column:
    """Aggregate function: count the rows that satisfy ``condition``."""
    return count_if(as_column(condition))


def floor_div(dividend: Expression, divisor: int) -> Column:
    """Compute exact floor division, including for negative dividends."""
    dividend = as_column(dividend)
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)
