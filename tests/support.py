"""Helpers for building small test inputs and comparing results."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def to_epoch_seconds(seconds: int) -> int:
    """Convert an offset from ``START`` to Unix epoch seconds, as used in raw input lines."""
    return int(START.timestamp()) + seconds


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows``.

    ``schema`` is either a flat DDL string such as ``a bigint, b string`` or a table name in ``SCHEMAS``.
    """
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a Spark DataFrame from ``rows`` using ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timestamps to seconds since ``START``."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(
            (value - START).total_seconds() if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas, sorted by its non-float columns, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    return table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)


def run_sql(statement: str, tables: str) -> pd.DataFrame:
    """Run a DuckDB statement against the input tables in the ``tables`` directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        return to_pandas(connection.sql(statement).to_arrow_table())


def assert_results_equal(result: DataFrame, expected: pd.DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = to_pandas(result)
    float_cols = list(expected.select_dtypes("float").columns)
    assert list(actual.columns) == list(expected.columns)
    pd.testing.assert_frame_equal(
        actual.drop(columns=float_cols),
        expected.drop(columns=float_cols),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual[float_cols], expected[float_cols], rtol=1e-9, atol=1e-12
    )
