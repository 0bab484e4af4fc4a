"""Command-line interface: ``python -m timepoint COMMAND``.

Each command is a function below. Its positional parameters are the command's arguments, and its
keyword-only parameters are the options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from timepoint import sql as sql_objects
from timepoint.functions.clock import utc
from timepoint.operators.local_time import operator_zones
from timepoint.plans import (
    arrivals,
    compaction,
    database_sync,
    dimensions,
    end_to_end,
    folders,
    history,
    maintenance,
    renumbering,
    report_suite,
    rollups,
)
from timepoint.queries import (
    analysis,
    feeds,
    models,
    network,
    reports,
    storage,
    streams,
)
from timepoint.queries import rollups as rollup_queries
from timepoint.schemas import DIMENSION_FILES, STORED_TABLES
from timepoint.session import build_session
from timepoint.sources.database import Database
from timepoint.sources.feed import Release, open_feed_folders
from timepoint.sources.published import Batch, ConflictError
from timepoint.sources.store import DATE_COLUMN, Store
from timepoint.sources.tables import read_stored_tables, read_table, read_tables
from timepoint.streaming import ingest, monitors
from timepoint.streaming.rollups import keep_rollups
from timepoint.streaming.stream import Stream

_QUERY_MODULES = (
    reports,
    feeds,
    storage,
    rollup_queries,
    analysis,
    streams,
    network,
    models,
)


def load_dimensions(spark: SparkSession, feed_dir: str, store_dir: str) -> None:
    """Load a release's routes, stops, trips and calendar."""
    dimensions.load_dimensions(Release(spark, feed_dir), Store(spark, store_dir))


def reload(
    spark: SparkSession,
    dimension: Literal["routes", "stops", "trips", "calendar"],
    feed_dir: str,
    store_dir: str,
    *,
    cascade: bool = False,
) -> None:
    """Overwrite one dimension table. With --cascade, also truncate tables that reference it."""
    (feed_file,) = (spec for spec in DIMENSION_FILES if spec.name == dimension)
    release = Release(spark, feed_dir)
    store = Store(spark, store_dir)
    dimensions.load_dimension(feed_file, release, store, cascade=cascade)


def merge_trips(spark: SparkSession, feed_dir: str, store_dir: str) -> None:
    """Insert a release's new trips, leaving existing trips unchanged."""
    routes_df = read_table(spark, store_dir, "routes")
    dimensions.merge_new_trips(
        Release(spark, feed_dir), routes_df, Store(spark, store_dir)
    )


def load_arrivals(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    *,
    service_date: date,
    seed: int,
    max_rows: int | None = None,
) -> None:
    """Overwrite the arrivals with one service day of the timetable, using modelled delays."""
    release = Release(spark, feed_dir)
    store = Store(spark, store_dir)
    arrivals.load_arrivals(release, service_date, seed, store, max_rows=max_rows)


def load_release(
    spark: SparkSession, feed_dir: str, store_dir: str, *, service_date: date, seed: int
) -> None:
    """Run the full pipeline from raw release to reports. A restart skips completed steps."""
    release = Release(spark, feed_dir)
    store = Store(spark, store_dir)
    end_to_end.feed_to_reports(release, service_date, seed, store)


def load_folders(
    spark: SparkSession,
    folders_dir: str,
    store_dir: str,
    *,
    service_date: date,
    seed: int,
) -> DataFrame:
    """Load feed folders from multiple operators into shared tables."""
    source = open_feed_folders(spark, folders_dir)
    return folders.load_feed_folders(
        source, service_date, seed, Store(spark, store_dir)
    )


def expand_timetable(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    *,
    first: date,
    last: date,
    only_missing: bool = False,
) -> None:
    """Write the planned calls (scheduled stop times) for each service date in a range."""
    release = Release(spark, feed_dir)
    store = Store(spark, store_dir)
    arrivals.expand_timetable(release, first, last, store, only_missing=only_missing)


def append(
    spark: SparkSession, parquet_path: str, store_dir: str, *, batch: str
) -> None:
    """Append observed arrivals to the history. Idempotent per batch name."""
    df = spark.read.schema(STORED_TABLES["bus_arrivals"]).parquet(parquet_path)
    history.append_arrivals(df, Store(spark, store_dir).arrivals(), Batch(batch))


def upsert(spark: SparkSession, parquet_path: str, store_dir: str) -> None:
    """Upsert arrival reports into current_arrivals, keeping the latest record for each event."""
    df = spark.read.schema(STORED_TABLES["bus_arrivals"]).parquet(parquet_path)
    history.upsert_latest(
        df, Store(spark, store_dir).table("current_arrivals", DATE_COLUMN)
    )


def scan(
    spark: SparkSession,
    store_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    route_id: str | None = None,
    stop_id: str | None = None,
    trip_id: str | None = None,
    delayed_only: bool = False,
) -> DataFrame:
    """Look up stored arrivals, newest first."""
    id_filters = {"route_id": route_id, "stop_id": stop_id, "trip_id": trip_id}
    table = Store(spark, store_dir).arrivals()
    return history.scan_arrivals(
        table, start, end, delayed_only=delayed_only, **id_filters
    )


def refresh(
    spark: SparkSession,
    store_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    rollup: Literal["all", "route", "stop", "system"] = "all",
) -> None:
    """Recompute the hourly rollups for a time range. Omit a bound to leave it open-ended."""
    store = Store(spark, store_dir)
    if rollup == "all":
        rollups.refresh_all(store.arrivals().read(), store, start, end)
    else:
        rollups.refresh_rollup(store.arrivals().read(), store, rollup, start, end)


def refresh_recent(spark: SparkSession, store_dir: str, *, as_of: datetime) -> None:
    """Refresh the last three days of rollups to include late-arriving data. Run hourly."""
    store = Store(spark, store_dir)
    rollups.refresh_recent(store.arrivals().read(), store, as_of)


def compact(
    spark: SparkSession, store_dir: str, *, as_of: datetime, older_than_days: int = 7
) -> DataFrame:
    """Compact the history's cold date partitions and report the storage savings. Run daily."""
    table = Store(spark, store_dir).arrivals()
    sizes_before_df = compaction.day_sizes(table)
    compacted_days = compaction.compact_arrivals(table, as_of, older_than_days)
    savings_df = compaction.storage_savings(
        sizes_before_df, compaction.day_sizes(table)
    )
    return savings_df.filter(savings_df[DATE_COLUMN].isin(compacted_days))


def maintain(
    spark: SparkSession, parquet_path: str, store_dir: str, *, as_of: datetime
) -> None:
    """Append arrivals not yet in the history, refresh the rollups, and compact cold partitions."""
    df = spark.read.schema(STORED_TABLES["bus_arrivals"]).parquet(parquet_path)
    maintenance.maintain_store(df, Store(spark, store_dir), as_of)


def carry_history(
    spark: SparkSession, tables_dir: str, feed_dir: str, store_dir: str
) -> DataFrame:
    """Migrate the history to a new store, remapping route and stop IDs to match a release."""
    return renumbering.migrate_history(
        tables_dir, Release(spark, feed_dir), Store(spark, store_dir)
    )


def time_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show each operator's time zone, and which lack a valid one and fall back to UTC."""
    return operator_zones(*read_tables(spark, tables_dir, "routes", "operators"))


def publish_reports(spark: SparkSession, tables_dir: str, store_dir: str) -> None:
    """Write the eight standard reports."""
    report_suite.publish_reports(tables_dir, Store(spark, store_dir))


def serve_reports(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    *,
    route_id: str = "R1",
    hour: int = 8,
    wanted: Sequence[str] = tuple(report_suite.SERVED_REPORTS),
) -> None:
    """Write standard reports from a store's rollups, without scanning its arrivals."""
    rollup_queries.serve_reports_from_store(
        spark, store_dir, store_dir, wanted, route_id, hour, output_dir=output_dir
    )


def publish_database(
    spark: SparkSession,
    tables_dir: str,
    jdbc_url: str,
    *,
    properties_file: Path | None = None,
    connections: int = 8,
) -> None:
    """Replace the rows of the five database tables. JDBC properties are read from a JSON file."""
    database = _build_database(spark, jdbc_url, properties_file, connections)
    database.publish(read_stored_tables(spark, tables_dir))


def sync_database(
    spark: SparkSession,
    tables_dir: str,
    jdbc_url: str,
    store_dir: str,
    *,
    properties_file: Path | None = None,
    connections: int = 8,
) -> None:
    """Insert new rows into a database, quarantining those that would violate a key constraint."""
    database = _build_database(spark, jdbc_url, properties_file, connections)
    tables = read_stored_tables(spark, tables_dir)
    database_sync.sync_database(tables, database, Store(spark, store_dir))


def _build_database(
    spark: SparkSession, url: str, properties_file: Path | None, connections: int
) -> Database:
    properties = json.loads(properties_file.read_text()) if properties_file else {}
    return Database(spark, url, properties, connections)


def stream(
    spark: SparkSession,
    job: Literal[
        "arrivals",
        "timetable",
        "unique",
        "rollups",
        "health",
        "board",
        "alerts",
        "spells",
        "jumps",
    ],
    source_dir: str,
    store_dir: str,
    progress_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    service_date: date | None = None,
) -> None:
    """Run a streaming job over the Parquet files in a landing directory."""
    if job == "timetable" and service_date is None:
        raise ValueError("The timetable stream needs --service-date")
    start_query, *job_args = {
        "arrivals": (ingest.store_arrivals, store_dir),
        "timetable": (ingest.load_timetable, store_dir, service_date),
        "unique": (ingest.pass_unique_arrivals,),
        "rollups": (keep_rollups,),
        "health": (monitors.keep_route_health, store_dir),
        "board": (monitors.keep_trip_board,),
        "alerts": (monitors.raise_route_alerts,),
        "spells": (monitors.track_delay_spells,),
        "jumps": (monitors.track_delay_jumps,),
    }[job]
    source = Stream(spark, source_dir, progress_dir, every, files_per_batch)
    start_query(source, Store(spark, store_dir), *job_args).awaitTermination()


def sql(spark: SparkSession, tables_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over the stored tables, their rollups and the report functions."""
    sql_objects.register_folder(spark, tables_dir)
    return spark.sql(statement)


_COMMANDS = (
    load_dimensions,
    reload,
    merge_trips,
    load_arrivals,
    load_release,
    load_folders,
    expand_timetable,
    append,
    upsert,
    scan,
    refresh,
    refresh_recent,
    compact,
    maintain,
    carry_history,
    time_zones,
    publish_reports,
    serve_reports,
    publish_database,
    sync_database,
    stream,
    sql,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each command, and one under ``query`` for each query."""
    parser = argparse.ArgumentParser(
        prog="timepoint", description="Bus punctuality analytics"
    )
    parser.add_argument(
        "--show", type=int, default=30, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as new Parquet"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        _add_subcommand(
            commands.add_parser, command.__name__.replace("_", "-"), command
        )
    queries = commands.add_parser(
        "query", help="Run a ready-made query."
    ).add_subparsers(required=True, metavar="NAME")
    for module in _QUERY_MODULES:
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                _add_subcommand(queries.add_parser, name, query)
    return parser


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, function: Callable
) -> None:
    description = inspect.getdoc(function)
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    parser.set_defaults(function=function)
    hints = get_type_hints(function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        arg_options = _get_argument_options(hints[parameter.name])
        required = parameter.default is parameter.empty
        if required and parameter.kind != parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **arg_options)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option, required=required, default=argparse.SUPPRESS, **arg_options
            )


def _get_argument_options(hint: object) -> dict[str, object]:
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(hint)[0])}
    arg_type = get_args(hint)[0] if get_args(hint) else hint
    return {"type": {date: date.fromisoformat, datetime: utc}.get(arg_type, arg_type)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, log its counts and timings, and show or save any result."""
    args = vars(build_parser().parse_args(argv))
    function, num_rows, save_dir = (
        args.pop(name) for name in ("function", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    try:
        result = function(SparkSession.getActiveSession() or build_session(), **args)
    except (ValueError, FileNotFoundError, ConflictError) as error:
        raise SystemExit(f"timepoint: {error}") from error
    if result is not None and save_dir:
        result.write.parquet(save_dir)
    elif result is not None:
        result.show(num_rows, truncate=40)
