"""Queries that load and audit timetable releases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from timepoint.execution import run_concurrently, materialize
from timepoint.operators import quality, timetable
from timepoint.operators.keys import flag_key_exists
from timepoint.operators.statistics import row_counts
from timepoint.operators.validation import (
    ValidatedLines,
    validate_dimension,
    check_routes,
    validate_stop_times,
)
from timepoint.plans import (
    arrivals,
    dimensions,
    end_to_end,
    folders,
    history,
    renumbering,
)
from timepoint.schemas import (
    CALENDAR,
    DIMENSION_FILES,
    ROUTES,
    STOP_TIMES,
    STOPS,
    TRIPS,
    FeedFile,
)
from timepoint.sources.feed import Release, open_feed_folders, read_records
from timepoint.sources.store import DATE_COLUMN, Store
from timepoint.sources.tables import read_stored_tables, read_table, read_tables

SERVICE_DATE = date(2024, 1, 15)
SEED = 42


def load_reference_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a release's routes, stops, trips and calendar, and return load counts per table."""
    store = Store.at(spark, output_dir)
    loads = dimensions.load_dimensions(Release(spark, data_dir), store)
    return reduce(
        DataFrame.union, (store.load_counts(load.table_name).read() for load in loads)
    )


def load_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, validate and store a release's routes."""
    return _load_files_in_order(data_dir, Store.at(spark, output_dir), ROUTES)


def load_stops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, validate and store a release's stops with their coordinates."""
    return _load_files_in_order(data_dir, Store.at(spark, output_dir), STOPS)


def load_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a release's routes, then the trips that reference a loaded route."""
    return _load_files_in_order(data_dir, Store.at(spark, output_dir), ROUTES, TRIPS)


def load_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, validate and store a release's service calendar."""
    return _load_files_in_order(data_dir, Store.at(spark, output_dir), CALENDAR)


def load_arrivals(
    spark: SparkSession,
    data_dir: str,
    service_date: date = SERVICE_DATE,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the full timetable as arrivals for one service date, with simulated delays."""
    release = Release(spark, data_dir)
    store = Store.at(spark, output_dir)
    arrivals.load_arrivals(release, service_date, seed, store, dimensions_dir=data_dir)
    return store.arrivals().read().drop("service_date", "loaded_at", DATE_COLUMN)


def feed_to_reports(
    spark: SparkSession,
    data_dir: str,
    service_date: date = SERVICE_DATE,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw release to reports, and return the stored route rollup."""
    store = Store.at(spark, output_dir)
    end_to_end.feed_to_reports(Release(spark, data_dir), service_date, seed, store)
    enriched_rollup = (
        store.rollup("route").read().join(store.table("routes").read(), "route_id")
    )
    return enriched_rollup.select(
        "hour_bucket",
        "route_id",
        "route_short_name",
        "total_arrivals",
        "delayed_count",
        "delay_sum",
    )


def normalize_schedule(
    spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE
) -> DataFrame:
    """Parse each timetable line's time strings as timestamps and stop sequence as an integer."""
    return timetable.normalize_schedule(
        Release(spark, data_dir).lines(STOP_TIMES), service_date
    )


def timetable_rejects(
    spark: SparkSession,
    data_dir: str,
    service_date: date = SERVICE_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine and return invalid timetable lines for the feed publisher to review."""
    quarantine = Store.at(spark, output_dir).quarantine(STOP_TIMES.name)
    quarantine.replace(_validate_timetable(spark, data_dir, service_date).rejected())
    return quarantine.read().select(
        "line_no", "reason", "trip_id", "stop_id", "arrival_time"
    )


def timetable_order_faults(
    spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE
) -> DataFrame:
    """Return valid timetable lines whose times or stop sequence violate their trip's ordering."""
    return quality.find_timetable_order_violations(
        _validate_timetable(spark, data_dir, service_date)
    )


def dimension_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route, stop, trip and calendar lines that a load would drop, with reasons."""
    dropped_dfs = (
        validated.dropped()
        .withColumnRenamed(feed_file.key, "entity_id")
        .select(lit(feed_file.name).alias("table_name"), "*")
        for feed_file, validated in _validate_dimensions(spark, data_dir).items()
    )
    return reduce(DataFrame.unionByName, dropped_dfs)


def first_accepted_stop_times(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = 500_000,
    service_date: date = SERVICE_DATE,
) -> DataFrame:
    """Return the first ``max_rows`` valid timetable lines, numbered in file order."""
    accepted = _validate_timetable(spark, data_dir, service_date).accepted()
    cols = ("trip_id", "stop_id", "route_id", "scheduled_time")
    calls = timetable.build_calls_for_date(accepted, service_date).select(
        "line_no", *cols
    )
    return timetable.first_in_file_order(calls, max_rows).select(
        "line_no", "load_position", *cols
    )


def weekly_timetable(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_DATE,
    last: date = date(2024, 1, 21),
    output_dir: str | None = None,
) -> DataFrame:
    """Expand the timetable over a date range using the service calendar, and store it by date."""
    release = Release(spark, data_dir)
    store = Store.at(spark, output_dir)
    return arrivals.expand_timetable(
        release, first, last, store, dimensions_dir=data_dir
    ).read()


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a release's new trips into a copy of the trips table, and flag the inserted rows."""
    trips, routes = read_tables(spark, data_dir, "trips", "routes")
    store = Store.at(spark)
    store.table("trips").replace(trips)
    dimensions.merge_new_trips(Release(spark, data_dir), routes, store)
    merged = flag_key_exists(
        store.table("trips").read(), trips, ["trip_id"], "was_stored"
    )
    return merged.selectExpr(*TRIPS.columns, "NOT was_stored AS inserted")


def reload_with_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after a cascading reload of stops in a copy of the store."""
    store = Store.at(spark)

    def copy_table(name: str, df: DataFrame) -> None:
        if name == "bus_arrivals":
            history.write_arrivals(df, store.arrivals())
        else:
            store.table(name).replace(df)

    source_tables = read_stored_tables(spark, data_dir)
    run_concurrently(
        spark, *(partial(copy_table, name, df) for name, df in source_tables.items())
    )
    counts_before = row_counts(
        read_stored_tables(spark, store.path), "table_name", "rows_before"
    )
    counts_before = materialize(counts_before)
    dimensions.load_dimension(STOPS, Release(spark, data_dir), store, cascade=True)
    counts_after = row_counts(
        read_stored_tables(spark, store.path), "table_name", "rows_after"
    )
    return counts_before.join(counts_after, "table_name")


def feed_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes, stops and trips that a release adds, removes or changes, with arrival counts."""
    validated = _validate_dimensions(spark, data_dir, (ROUTES, STOPS, TRIPS))
    bus_arrivals = read_table(spark, data_dir, "bus_arrivals")
    changes = (
        quality.diff_release(
            read_table(spark, data_dir, feed_file.table),
            lines.kept(),
            feed_file.key,
            bus_arrivals,
        ).select(lit(feed_file.table).alias("table_name"), "*")
        for feed_file, lines in validated.items()
    )
    return reduce(DataFrame.unionByName, changes)


def carry_history_to_release(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate the history of routes and stops renumbered by a release to their new IDs."""
    release = Release(spark, feed_dir or data_dir)
    store = Store.at(spark, output_dir)
    return renumbering.migrate_history(data_dir, release, store)


def read_timetable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw timetable files from all feed folders into one DataFrame of string fields."""
    return read_records(open_feed_folders(spark, data_dir), STOP_TIMES)


def audit_feed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, missing columns and field count mismatches for each feed folder."""
    return quality.audit_feed_folders(open_feed_folders(spark, data_dir))


def load_route_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one route catalogue from the route files of all feed folders."""
    source = open_feed_folders(spark, data_dir)
    return folders.load_route_catalogue(source, Store.at(spark, output_dir))


def load_feed_folders(
    spark: SparkSession,
    data_dir: str,
    service_date: date = SERVICE_DATE,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all complete feed folders into shared tables, and return the load counts."""
    source = open_feed_folders(spark, data_dir)
    return folders.load_feed_folders(
        source, service_date, seed, Store.at(spark, output_dir)
    )


def _load_files_in_order(
    data_dir: str, store: Store, *feed_files: FeedFile
) -> DataFrame:
    """Validate all file headers, load the files in order, and return the last file's table."""
    release = Release(store.spark, data_dir)
    release.require(*feed_files)
    for feed_file in feed_files:
        dimensions.load_dimension(feed_file, release, store)
    return store.table(feed_files[-1].table).read()


def _validate_dimensions(
    spark: SparkSession, data_dir: str, feed_files: Sequence[FeedFile] = DIMENSION_FILES
) -> dict[FeedFile, ValidatedLines]:
    release = Release(spark, data_dir)
    routes = materialize(check_routes(release.lines(ROUTES)).kept())
    return {
        file: validate_dimension(file, release.lines(file), routes)
        for file in feed_files
    }


def _validate_timetable(
    spark: SparkSession, data_dir: str, service_date: date
) -> ValidatedLines:
    trips, stops = read_tables(spark, data_dir, "trips", "stops")
    lines = Release(spark, data_dir).lines(STOP_TIMES)
    return validate_stop_times(lines, trips, stops, lit(service_date))
