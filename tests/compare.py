"""Helpers for comparing DataFrames with DuckDB query results and plain Python values."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from timepoint.schemas import TABLE_SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, converting timestamps to naive UTC."""

    def normalise(value: object) -> object:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(map(normalise, column.to_pylist()) for column in table.columns)))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column in row order."""
    return [value for (value,) in collect_rows(df, column)]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the column names, types and rows exactly match the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    columns = [
        column[:2] for column in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype in columns
    ]
    container = list if ordered else Counter
    assert container(collect_rows(df)) == container(connection.execute(sql).fetchall())
