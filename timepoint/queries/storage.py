"""Write, query, compact and export the arrival history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from timepoint.execution import create_local_df, runs_locally, scratch_folder
from timepoint.functions.clock import in_time_range, utc
from timepoint.operators.statistics import row_counts, statistic_aggregates
from timepoint.plans import compaction, history, maintenance
from timepoint.plans.database_sync import sync_database
from timepoint.plans.rollups import ROLLUP_KEYS
from timepoint.schemas import EVENT_KEY
from timepoint.sources import files
from timepoint.sources.database import Database
from timepoint.sources.published import Batch, Table
from timepoint.sources.staging import get_backup_folder
from timepoint.sources.store import DATE_COLUMN, Store
from timepoint.sources.tables import read_stored_tables, read_table

DATABASE_URL_SETTING = "spark.timepoint.databaseUrl"

_TOTALS = ("total_arrivals", "delayed_count", "delay_sum", "delay_max")


def write_arrivals_by_date(
    spark: SparkSession,
    data_dir: str,
    appended_from: datetime = utc("2024-01-12"),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the history partitioned by date, append rows loaded later, and return daily totals."""
    initial_arrivals, incremental_arrivals = _split_by_load_time(
        spark, data_dir, appended_from
    )
    table = Store.at(spark, output_dir).arrivals()
    history.write_arrivals(initial_arrivals, table)
    history.append_arrivals(
        incremental_arrivals, table, Batch(f"loaded from {utc(appended_from)}")
    )
    stored_arrivals = table.read()
    daily_stats = stored_arrivals.groupBy(DATE_COLUMN).agg(
        *statistic_aggregates(stored_arrivals),
        F.min("scheduled_time").alias("first_scheduled"),
        F.max("scheduled_time").alias("last_scheduled"),
    )
    return daily_stats.select(
        DATE_COLUMN, *_TOTALS, "first_scheduled", "last_scheduled"
    )


def upsert_latest_arrivals(
    spark: SparkSession,
    data_dir: str,
    merged_from: datetime = utc("2024-01-13"),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the latest record per event, then upsert records loaded at or after ``merged_from``."""
    table = Store.at(spark, output_dir).table("current_arrivals", DATE_COLUMN)
    columns = (*EVENT_KEY, "arrival_id", "route_id", "delay_seconds", "loaded_at")
    for batch in _split_by_load_time(spark, data_dir, merged_from):
        history.upsert_latest(batch.select(*columns), table)
    return table.read().select(*columns)


def scan_arrivals(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc("2024-01-08 06:00"),
    end: datetime = utc("2024-01-10 06:00"),
    route_id: str = "R1",
    stop_id: str = "S1",
    trip_id: str | None = None,
) -> DataFrame:
    """Query a time range of the stored history separately by route, stop, trip and delay status.

    ``trip_id`` defaults to the minimum trip ID in the range.
    """
    table = Store.at(spark).arrivals()
    history.write_arrivals(read_table(spark, data_dir, "bus_arrivals"), table)
    if trip_id is None:
        trip_id = (
            history.within(table.read(), start, end).agg(F.min("trip_id")).first()[0]
        )
    lookups = {
        "route": history.scan_arrivals(table, start, end, route_id=route_id),
        "stop": history.scan_arrivals(table, start, end, stop_id=stop_id),
        "trip": history.scan_arrivals(table, start, end, trip_id=trip_id),
        "delayed": history.scan_arrivals(table, start, end, delayed_only=True),
    }
    columns = (
        "arrival_id",
        "scheduled_time",
        "route_id",
        "trip_id",
        "stop_id",
        "delay_seconds",
    )
    results = (
        df.select(lit(name).alias("access_path"), *columns)
        for name, df in lookups.items()
    )
    return reduce(DataFrame.union, results)


def compact_arrivals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = utc("2024-01-15 12:30"),
    older_than_days: int = 7,
) -> DataFrame:
    """Write the history, compact cold partitions, and aggregate the result by date and route."""
    table = Store.at(spark).arrivals()
    history.write_arrivals(read_table(spark, data_dir, "bus_arrivals"), table)
    compaction.compact_arrivals(table, as_of, older_than_days)
    stored_arrivals = table.read()
    daily_route_stats = stored_arrivals.groupBy(DATE_COLUMN, "route_id").agg(
        *statistic_aggregates(stored_arrivals),
        F.max("scheduled_time").alias("newest_scheduled"),
    )
    return daily_route_stats.select(
        DATE_COLUMN, "route_id", _is_compacted(table), *_TOTALS, "newest_scheduled"
    )


def storage_savings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = utc("2024-01-15 12:30"),
    older_than_days: int = 7,
) -> DataFrame:
    """Write the history uncompressed, compact cold partitions, and report savings per partition."""
    table = Store.at(spark).arrivals()
    history.write_arrivals(
        read_table(spark, data_dir, "bus_arrivals"), table, "uncompressed"
    )
    sizes_before = compaction.day_sizes(table)
    compaction.compact_arrivals(table, as_of, older_than_days)
    savings = compaction.storage_savings(sizes_before, compaction.day_sizes(table))
    return savings.select(
        DATE_COLUMN, _is_compacted(table), *savings.drop(DATE_COLUMN).columns
    )


def maintain_store(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = tuple(
        utc(f"2024-01-{day} 12:30") for day in (11, 13, 15)
    ),
    output_dir: str | None = None,
) -> DataFrame:
    """Run store maintenance at each of ``run_times`` and return statistics per date partition.

    Each run ingests the arrivals loaded since the previous run. The last run ingests all
    remaining arrivals.
    """
    arrivals = read_table(spark, data_dir, "bus_arrivals")
    store = Store.at(spark, output_dir)
    for as_of, load_range in zip(
        run_times, pairwise([None, *run_times[:-1], None]), strict=True
    ):
        maintenance.maintain_store(
            arrivals.filter(in_time_range("loaded_at", *load_range)), store, as_of
        )

    table = store.arrivals()
    run_numbers = {
        utc(as_of): number for number, as_of in enumerate(run_times, start=1)
    }
    compaction_runs = {
        day: run_numbers.get(as_of)
        for day, as_of in compaction.compacted_days(table).items()
    }
    backup_bytes = {
        day: files.size_in_bytes(
            spark, f"{get_backup_folder(table.path)}/{DATE_COLUMN}={day}"
        )
        for day in table.partitions()
    }
    daily_stats = compaction.day_sizes(table, "total_arrivals", "delay_sum")
    daily_stats = daily_stats.withColumn(
        "compacted_in_run", _lookup_by_day(compaction_runs, "int")
    )
    for name in ROLLUP_KEYS:
        column = f"{name}_rollup_arrivals"
        rollup_counts = (
            store.rollup(name)
            .read()
            .groupBy(DATE_COLUMN)
            .agg(F.sum("total_arrivals").alias(column))
        )
        daily_stats = daily_stats.join(rollup_counts, DATE_COLUMN, "left").fillna(
            0, column
        )
    size_columns = {
        "live_bytes": col("bytes"),
        "replaced_bytes": _lookup_by_day(backup_bytes, "bigint"),
    }
    return daily_stats.withColumns(size_columns).drop("rows", "bytes")


def publish_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None, connections: int = 8
) -> DataFrame:
    """Overwrite the five stored tables in a database and return the resulting row counts.

    The JDBC URL comes from ``url`` or the ``spark.timepoint.databaseUrl`` setting. If neither is
    set, an embedded Derby database in scratch space is used. That database is only visible to its
    own process, so it is suitable for testing in local mode but not on a cluster.
    """
    database = _get_database(spark, url, connections)
    published_tables = database.publish(read_stored_tables(spark, data_dir))
    return reduce(DataFrame.union, map(database.row_count, published_tables))


def sync_keyed_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    connections: int = 8,
    first_until: datetime = utc("2024-01-13"),
    output_dir: str | None = None,
) -> DataFrame:
    """Sync twice to a database with key constraints and reconcile row counts per stored table.

    The first sync includes only arrivals loaded before ``first_until``; the second includes all.
    The JDBC URL is resolved as in ``publish_to_database``.
    """
    database = _get_database(spark, url, connections)
    store = Store.at(spark, output_dir)
    tables = read_stored_tables(spark, data_dir)
    initial_arrivals = tables["bus_arrivals"].filter(
        col("loaded_at") < utc(first_until)
    )
    first_results = sync_database(
        tables | {"bus_arrivals": initial_arrivals}, database, store
    )
    sync_counts = (
        {
            "table_name": name,
            "inserted_first": first_results[name].inserted,
            "inserted_second": second_result.inserted,
            "held_back": second_result.held_back,
            "stored_rows": database.row_count(name).first().row_count,
        }
        for name, second_result in sync_database(tables, database, store).items()
    )
    source_counts = row_counts(tables, "table_name", "source_rows")
    return source_counts.join(create_local_df(spark, sync_counts), "table_name")


def _get_database(spark: SparkSession, url: str | None, connections: int) -> Database:
    url = (
        url
        or spark.conf.get(DATABASE_URL_SETTING, None)
        or _embedded_database_url(spark)
    )
    return Database(spark, url, connections=connections)


def _embedded_database_url(spark: SparkSession) -> str:
    if not runs_locally(spark):
        raise ValueError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    folder = urlparse(scratch_folder(spark, "database")).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return f"jdbc:derby:{folder}/transit;create=true"


def _split_by_load_time(
    spark: SparkSession, data_dir: str, moment: datetime
) -> tuple[DataFrame, DataFrame]:
    arrivals = read_table(spark, data_dir, "bus_arrivals")
    is_before_cutoff = col("loaded_at") < utc(moment)
    return arrivals.filter(is_before_cutoff), arrivals.filter(~is_before_cutoff)


def _is_compacted(table: Table) -> Column:
    return (
        col(DATE_COLUMN)
        .cast("string")
        .isin(*compaction.compacted_days(table))
        .alias("compacted")
    )


def _lookup_by_day(values_by_day: Mapping[str, int | None], kind: str) -> Column:
    """Look up each row's partition date in ``values_by_day``, cast to the SQL type ``kind``."""
    days = lit(list(values_by_day)).cast("ARRAY<DATE>")
    return map_from_arrays(
        days, lit(list(values_by_day.values())).cast(f"ARRAY<{kind}>")
    )[col(DATE_COLUMN)]
