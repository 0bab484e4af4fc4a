"""Load multiple operators' feeds, one per folder, into shared tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod

from timepoint.execution import run_concurrently, materialize
from timepoint.operators.keys import orphans
from timepoint.operators.ordered import OrderedGroups
from timepoint.operators.quality import get_file_statuses
from timepoint.operators.timetable import build_calls_for_date, simulate_arrivals
from timepoint.operators.validation import (
    ValidatedLines,
    validate_dimension,
    check_routes,
    validate_stop_times,
)
from timepoint.schemas import (
    CALENDAR,
    FEED_FILES,
    ROUTES,
    STOP_TIMES,
    STOPS,
    TRIPS,
    FeedFile,
)
from timepoint.sources.csv_files import CsvFiles
from timepoint.sources.feed import read_folder_lines
from timepoint.sources.published import Table
from timepoint.sources.store import Store

# Target input size per shard. Feeds are hash-partitioned into shards because one partition per
# feed would produce a tiny file for each small operator.
_SHARD_BYTES = 2**30
_MAX_SHARDS = 4096
_SHARD_COLUMN = "shard"
# Size of the arrival ID range reserved for each folder.
_IDS_PER_FOLDER = 2**36


def load_route_catalogue(source: CsvFiles, store: Store) -> DataFrame:
    """Overwrite the catalogue of all folders' routes and its quarantine; return the catalogue."""
    validated = check_routes(read_folder_lines(source, ROUTES)).stored()
    catalogue = store.table("route_catalogue")
    run_concurrently(
        store.spark,
        lambda: store.quarantine("route_catalogue").replace(
            _get_rejected_records(validated)
        ),
        lambda: catalogue.replace(validated.kept()),
    )
    return catalogue.read()


def load_feed_folders(
    source: CsvFiles, service_date: date, seed: int, store: Store
) -> DataFrame:
    """Load every complete folder and return record counts per folder and file.

    A folder with a missing file or column is rejected entirely, with the reason recorded in
    ``folder_status``. Existing rows of loaded folders are replaced; other folders are unaffected.
    The tables store each feed's source IDs alongside ``folder``, and ``read_table`` combines them.
    """
    spark = store.spark
    folders = _get_complete_folders(source, store.table("folder_status"))
    shards = min(_MAX_SHARDS, 1 + source.size_in_bytes() // _SHARD_BYTES)

    def read_lines(feed_file: FeedFile) -> DataFrame:
        return materialize(
            _filter_by_folders(folders, read_folder_lines(source, feed_file))
        )

    def publish(validated: ValidatedLines, df: DataFrame) -> DataFrame:
        table, quarantine = _get_target_and_quarantine_tables(
            store, validated.feed_file
        )
        run_concurrently(
            spark,
            partial(_replace_folders, table, df, folders, shards),
            partial(
                _replace_folders,
                quarantine,
                _get_rejected_records(validated),
                folders,
                shards,
            ),
        )
        return table.read()

    def load_dimensions(*feed_files: FeedFile) -> DataFrame:
        parent_df = None
        for feed_file in feed_files:
            validated = validate_dimension(
                feed_file, lines_by_file[feed_file], parent_df
            )
            parent_df = publish(validated, validated.kept())
        return parent_df

    read_tasks = (partial(read_lines, feed_file) for feed_file in FEED_FILES)
    lines_by_file = dict(zip(FEED_FILES, run_concurrently(spark, *read_tasks)))
    trips, stops, _ = run_concurrently(
        spark,
        partial(load_dimensions, ROUTES, TRIPS),
        partial(load_dimensions, STOPS),
        partial(load_dimensions, CALENDAR),
    )
    validated = validate_stop_times(
        lines_by_file[STOP_TIMES], trips, stops, lit(service_date)
    ).stored()
    arrivals = simulate_arrivals(
        build_calls_for_date(validated.accepted(), service_date), seed
    )
    unique_id = col("folder_no") * _IDS_PER_FOLDER + col("line_no")
    numbered_arrivals = arrivals.join(
        _assign_folder_numbers(folders, store.table("folder_numbers")), "folder"
    )
    publish(
        validated,
        numbered_arrivals.withColumn("arrival_id", unique_id).drop("folder_no"),
    )
    counts = (
        _count_records_per_folder(feed_file, lines_by_file[feed_file], folders, store)
        for feed_file in FEED_FILES
    )
    return reduce(DataFrame.union, counts)


def _get_complete_folders(source: CsvFiles, status_table: Table) -> DataFrame:
    status_table.replace(get_file_statuses(source))
    completeness = (
        status_table.read()
        .groupBy("folder")
        .agg(expr("every(status = 'ok') AS complete"))
    )
    return materialize(completeness.filter("complete").select("folder"))


def _assign_folder_numbers(folders: DataFrame, table: Table) -> DataFrame:
    """Assign a stable ``folder_no`` to each new folder and return all folders ever loaded."""
    read_at, existing_count = table.data_files(), 0
    if table.exists():
        folders = orphans(folders, table.read(), ["folder"])
        existing_count = table.read().count()
    numbered_folders = OrderedGroups.of(folders, [], ["folder"]).running_sum(
        folders, "nth", lit(1)
    )
    table.append(
        numbered_folders.selectExpr("folder", f"{existing_count} + nth AS folder_no"),
        read_at=read_at,
    )
    return table.read()


def _get_target_and_quarantine_tables(
    store: Store, feed_file: FeedFile
) -> tuple[Table, Table]:
    return store.table(feed_file.table, _SHARD_COLUMN), store.quarantine(
        feed_file.name, _SHARD_COLUMN
    )


def _filter_by_folders(folders: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(folders, "folder", "left_semi")


def _replace_folders(
    table: Table, rows: DataFrame, folders: DataFrame, shards: int
) -> None:
    """Replace the existing rows of ``folders`` with ``rows``, rewriting only affected shards."""
    rows = rows.withColumn(_SHARD_COLUMN, pmod(F.hash("folder"), lit(shards)))
    stale_shards = (
        table.partitions_in(_filter_by_folders(folders, table.read()))
        if table.exists()
        else set()
    )
    table.merge(
        rows,
        lambda existing, incoming: incoming.unionByName(
            orphans(existing, folders, ["folder"])
        ),
        partitions=stale_shards,
    )


def _get_rejected_records(validated: ValidatedLines) -> DataFrame:
    rejected = validated.rejected().withColumnRenamed("line_no", "record_no")
    return rejected.withColumn("file_name", lit(validated.feed_file.file_name))


def _count_records_per_folder(
    feed_file: FeedFile, lines: DataFrame, folders: DataFrame, store: Store
) -> DataFrame:
    """Count one feed file's records per folder. Output counts come from the written tables."""
    table, quarantine = _get_target_and_quarantine_tables(store, feed_file)
    dfs_by_tag = {"records": lines, "kept": table.read(), "rejected": quarantine.read()}
    tagged_dfs = (
        df.select("folder", lit(tag).alias("tag")) for tag, df in dfs_by_tag.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("folder")
        .agg(*(count_if(col("tag") == tag).alias(tag) for tag in dfs_by_tag))
    )
    return (
        folders.withColumn("file_name", lit(feed_file.file_name))
        .join(counts, "folder", "left")
        .fillna(0)
        .withColumn("duplicates", expr("records - kept - rejected"))
    )
