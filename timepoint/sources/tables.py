"""Read input tables by name from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.delays import is_delayed
from timepoint.operators.keys import with_global_ids
from timepoint.schemas import STORED_TABLES, TABLE_SCHEMAS
from timepoint.sources import files
from timepoint.sources.published import Table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``, falling back to the published table at ``folder/name``.

    In a table loaded from multiple feed folders, IDs are prefixed with their source folder.
    """
    parquet_path = f"{folder}/{name}.parquet"
    if files.exists(spark, parquet_path):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(parquet_path)
    return with_global_ids(Table(spark, f"{folder}/{name}").read())


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder`` and return them in the same order."""
    return [read_table(spark, folder, name) for name in names]


def read_stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four dimension tables and the arrivals, adding ``is_delayed`` to the arrivals.

    The result is keyed by table name, with parent tables before the tables that reference them.
    """
    tables = {name: read_table(spark, folder, name) for name in STORED_TABLES}
    tables["bus_arrivals"] = tables["bus_arrivals"].withColumn(
        "is_delayed", is_delayed()
    )
    return tables
