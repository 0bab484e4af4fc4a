"""Data quality checks for feeds and stored arrivals."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    unix_micros,
    unix_seconds,
    when,
)

from timepoint.execution import materialize
from timepoint.functions.clock import (
    HOUR_SECS,
    MICROS_PER_SECOND,
    hour_of_day,
    seconds_between,
    time_bucket,
    utc_date,
)
from timepoint.functions.delays import DELAY_BANDS
from timepoint.functions.rounding import percent, rounded_ratio
from timepoint.functions.text import parse_position
from timepoint.operators.keys import flag_key_exists
from timepoint.operators.ordered import OrderedGroups
from timepoint.operators.validation import ValidatedLines
from timepoint.schemas import EVENT_KEY, FEED_FILES
from timepoint.sources.csv_files import CsvFiles
from timepoint.sources.feed import (
    get_parent_folder,
    has_parent_folder,
    get_missing_columns,
)

# Start and end, in hours ago, of the window in which the regular refresh recomputes hourly rollups.
LOOKBACK_HOURS = 72
END_OFFSET_HOURS = 1


def get_file_statuses(source: CsvFiles) -> DataFrame:
    """Report whether each of the five required files in every feed folder can be loaded."""
    file_name = substring_index("file_path", "/", -1)
    required_names = [feed_file.file_name for feed_file in FEED_FILES]
    expected_files = (
        source.paths()
        .filter(has_parent_folder())
        .groupBy(get_parent_folder().alias("folder"))
        .agg(
            collect_set(when(file_name.isin(required_names), file_name)).alias(
                "present"
            )
        )
        .withColumn("file_name", explode(lit(required_names)))
        .withColumn("file_path", concat_ws("/", "folder", "file_name"))
    )
    headers = reduce(
        DataFrame.unionByName,
        (
            source.headers(feed_file.file_name).withColumn(
                "missing", get_missing_columns(feed_file)
            )
            for feed_file in FEED_FILES
        ),
    )
    status = (
        when(~array_contains("present", col("file_name")), "missing_file")
        .when(isnull("missing"), "empty_file")
        .when(size("missing") > 0, "missing_column")
        .otherwise("ok")
    )
    return expected_files.join(headers, "file_path", "left").select(
        "file_path",
        "folder",
        "file_name",
        status.alias("status"),
        concat_ws(",", "missing").alias("missing_columns"),
    )


def audit_feed_folders(source: CsvFiles) -> DataFrame:
    """Report each file's status, record count, and records with too few or too many fields."""
    record_dfs = (
        source.records(feed_file.file_name, feed_file.required).select(
            "file_path", "surplus"
        )
        for feed_file in FEED_FILES
    )
    counts = (
        reduce(DataFrame.union, record_dfs)
        .groupBy("file_path")
        .agg(
            count("*").alias("records"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
    )
    return (
        get_file_statuses(source)
        .join(counts, "file_path", "left")
        .drop("file_path")
        .fillna(0)
    )


def diff_release(
    stored: DataFrame, released: DataFrame, key: str, arrivals: DataFrame
) -> DataFrame:
    """Return the dimension ids that a release adds, removes or changes.

    The ``arrivals`` column counts the arrivals referencing each id, showing the change's impact.
    """
    attributes = sorted(name for name in stored.columns if name != key)
    old = stored.select(key, struct(*attributes).alias("old"))
    new = released.select(key, struct(*attributes).alias("new"))
    changed_columns = concat_ws(
        ",",
        *(when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in attributes),
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(changed_columns != "", "changed")
    )
    compared = old.join(new, key, "full").withColumn("change_kind", change_kind)
    changes = compared.dropna(subset="change_kind")
    return changes.join(arrivals.groupBy(key).count(), key, "left").select(
        col(key).alias("entity_id"),
        "change_kind",
        when(col("change_kind") == "changed", changed_columns)
        .otherwise("")
        .alias("changed_columns"),
        coalesce("count", lit(0)).alias("arrivals"),
    )


def find_timetable_order_violations(validated: ValidatedLines) -> DataFrame:
    """Return one row per stop sequence or time order violation in the valid timetable lines.

    These lines pass validation but later show up as impossible changes in delay. Lines with an
    unparseable ``stop_sequence`` are not compared with adjacent lines.
    """
    stop_time_columns = ("position", "arrival_time", "departure_time")
    valid_lines = validated.lines.filter("reason IS NULL")
    valid_lines = valid_lines.withColumn(
        "position", parse_position("raw.stop_sequence")
    )
    lines = materialize(valid_lines.select("line_no", "trip_id", *stop_time_columns))
    trip_groups = OrderedGroups.of(lines, ["trip_id"], ["position", "line_no"])
    violation_conditions = {
        "repeated_position": "position = previous.position",
        "arrives_before_previous_stop": (
            "previous.position IS NOT NULL "
            "AND arrival_time < coalesce(previous.departure_time, previous.arrival_time)"
        ),
        "departs_before_arrival": "departure_time < arrival_time",
    }
    violations = array(
        *(
            when(expr(condition), name)
            for name, condition in violation_conditions.items()
        )
    )
    with_previous = trip_groups.previous(lines, "previous", stop_time_columns)
    return with_previous.select(
        "line_no", "trip_id", explode(violations).alias("problem")
    ).dropna()


def find_arrival_violations(
    arrivals: DataFrame, trips: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return one row per foreign key, uniqueness or consistency violation of each arrival."""
    trip_routes = trips.selectExpr("trip_id", "route_id AS trip_route")
    checked = arrivals.join(trip_routes, "trip_id", "left")
    checked = flag_key_exists(checked, stops, ["stop_id"], "known_stop")
    checked = flag_key_exists(checked, routes, ["route_id"], "known_route")
    observed_delay_micros = unix_micros("actual_time") - unix_micros("scheduled_time")
    reported_delay_micros = col("delay_seconds").cast("bigint") * MICROS_PER_SECOND
    violation_conditions = {
        "unknown_trip": isnull("trip_route"),
        "unknown_stop": ~col("known_stop"),
        "unknown_route": ~col("known_route"),
        "wrong_route": col("trip_route") != col("route_id"),
        "delay_mismatch": ~observed_delay_micros.eqNullSafe(reported_delay_micros),
    }
    violations = explode(
        array(
            *(when(condition, name) for name, condition in violation_conditions.items())
        )
    )
    invalid_arrivals = checked.filter(reduce(or_, violation_conditions.values()))
    row_violations = invalid_arrivals.select(
        "arrival_id", violations.alias("problem")
    ).dropna()

    duplicate_keys = materialize(
        arrivals.groupBy(*EVENT_KEY)
        .agg(F.min("arrival_id").alias("first_id"), count("*").alias("reports"))
        .filter("reports > 1")
    )
    duplicates = arrivals.join(duplicate_keys, list(EVENT_KEY)).filter(
        "arrival_id > first_id"
    )
    return row_violations.unionByName(
        duplicates.selectExpr("arrival_id", "'repeated_event' AS problem")
    )


def within_lookback() -> Column:
    """Return whether an arrival was loaded within the regular refresh's lookback window."""
    deadline = unix_seconds(time_bucket("scheduled_time")) + LOOKBACK_HOURS * HOUR_SECS
    return unix_seconds("loaded_at") < deadline


def late_data_profile(arrivals: DataFrame) -> DataFrame:
    """Summarize ingestion lag per day, measured from the start of each arrival's hour bucket."""
    with_age = arrivals.withColumn(
        "hour_bucket", time_bucket("scheduled_time")
    ).withColumn("age", seconds_between("hour_bucket", "loaded_at"))
    age = col("age")
    first_refresh_secs, day_secs, lookback_secs = (
        hours * HOUR_SECS for hours in (1 + END_OFFSET_HOURS, 24, LOOKBACK_HOURS)
    )
    return with_age.groupBy(utc_date("scheduled_time").alias("scheduled_date")).agg(
        count("*").alias("total_arrivals"),
        count_if(age < first_refresh_secs).alias("prompt_count"),
        count_if((age >= first_refresh_secs) & (age < day_secs)).alias(
            "within_day_count"
        ),
        count_if((age >= day_secs) & (age < lookback_secs)).alias("lookback_count"),
        count_if(age >= lookback_secs).alias("missed_count"),
        percent(f"count_if(age >= {lookback_secs})", "count(*)", 2).alias("missed_pct"),
        F.max(age).alias("max_age_secs"),
    )


def calibrate_delay_bands(arrivals: DataFrame) -> DataFrame:
    """Return each delay band's observed share, assumed share and mean delay by hour of day.

    A delay is assigned to the first band whose upper bound it does not exceed, or else the last.
    """
    delay = col("delay_seconds")
    band_no = 1 + sum((delay > band.high_secs).cast("int") for band in DELAY_BANDS[:-1])
    band_aggregates = (
        struct(
            lit(number).alias("band"),
            lit(band.share_pct).alias("assumed_pct"),
            count_if(col("band_no") == number).alias("arrivals"),
            F.sum(when(col("band_no") == number, delay)).alias("delay_sum"),
        )
        for number, band in enumerate(DELAY_BANDS, start=1)
    )
    hourly_stats = (
        arrivals.filter(delay.isNotNull())
        .withColumn("band_no", band_no)
        .groupBy(hour_of_day("scheduled_time").alias("hour_of_day"))
        .agg(count("*").alias("delays"), array(*band_aggregates).alias("bands"))
    )
    return hourly_stats.select("hour_of_day", "delays", inline("bands")).select(
        "hour_of_day",
        "band",
        "arrivals",
        percent("arrivals", "delays").alias("observed_pct"),
        "assumed_pct",
        rounded_ratio("delay_sum", "arrivals").alias("avg_delay_secs"),
    )
