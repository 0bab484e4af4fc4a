"""Tests for loading a timetable release: CSV ingestion, reruns and failure recovery."""

from collections import Counter
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    row_multiset,
    collect_column,
    collect_rows,
    sql_rows,
)
from tests.conftest import Stopped
from timepoint.operators.timetable import first_in_file_order
from timepoint.plans import arrivals, dimensions, end_to_end
from timepoint.queries import feeds, feeds_sql, reports_sql
from timepoint.schemas import FEED_FILES, ROUTES, STOPS, STORED_TABLES
from timepoint.sources.feed import FeedError, Release
from timepoint.sources.published import ConflictError

MONDAY = date(2024, 1, 15)

# A synthetic release with one example of each kind of data quality issue.
RELEASE = {
    "routes.txt": (
        "\N{BYTE ORDER MARK}route_long_name,route_id\r\n"
        '"Quay,\n""North""", R1 \r\nLater,R1\r\nShort\r\n'
    ),
    "stops.txt": "stop_id,stop_lat\nS1, \nS1,1.5\nS2,\nS3\n",
    "trips.txt": "route_id,trip_id,service_id\nR9,T1,V\nR1,T1,V\nr1,T2,V",
    "calendar.txt": (
        "monday,tuesday,start_date,end_date,service_id\n1,1,20240101,20240122,V\n,1,,,W\n"
    ),
    "stop_times.txt": (
        "trip_id,stop_id,arrival_time\n"
        "T1,S1,08:00:00\nT2,S9,08:01:00\nT1,S9,x\nT1,S2,x\nT1,S2\n\n"
        "T1,S2,25:10:00\nT1,S3,26:00:00\n"
    ),
}


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    (feed_dir / "older").mkdir(parents=True)
    for name, text in {**RELEASE, "older/routes.txt": "route_id\nR9\n"}.items():
        (feed_dir / name).write_bytes(text.encode())
    return str(feed_dir)


@pytest.fixture
def release(spark):
    """Return a factory that opens a fresh Release from a directory, as a new run would."""
    return partial(Release, spark)


def get_table_versions(store):
    """Return each table's schema file path, which changes whenever the table is replaced."""
    return set(Path(store.path).rglob("_schema.*"))


def sizes(store):
    return {name: store.table(name).read().count() for name in STORED_TABLES}


def test_loads_release_by_header_name_with_defaults(release, feed, store):
    result = end_to_end.feed_to_reports(release(feed), MONDAY, 1, store)

    assert result.dimensions == [
        ("routes", 3, 1, 1, 1),
        ("stops", 4, 3, 1, 0),
        ("trips", 3, 1, 2, 0),
        ("calendar", 2, 1, 1, 0),
    ]
    assert collect_rows(store.table("routes").read()) == [
        ("R1", "", "", 'Quay,\n"North"', 3)
    ]
    assert collect_rows(store.table("service_calendar").read()) == [
        ("V", 1, 1, 0, 0, 0, 0, 0, "20240101", "20240122")
    ]
    assert (result.arrivals.inserted, result.arrivals.skipped) == (3, 4)
    assert sorted(
        collect_rows(store.quarantine("stop_times").read(), "line_no", "reason")
    ) == [
        (2, "unknown_trip"),
        (3, "unknown_stop"),
        (4, "bad_arrival_time"),
        (5, "short_line"),
    ]
    assert store.arrivals().partitions() == {"2024-01-15", "2024-01-16"}
    assert result.report_rows.keys() == reports_sql.STANDARD_REPORTS.keys()
    assert result.report_rows["cumulative_delay"] == 3


def test_csv_load_matches_reference_sql_on_source_tables(
    spark, sample, tmp_path, store
):
    for feed_file in FEED_FILES:
        lines = sql_rows(
            sample,
            f"SELECT * EXCLUDE line_no FROM {feed_file.line_table} ORDER BY line_no",
        )
        records = ([field for field in line if field is not None] for line in lines)
        text = made_up.csv_text([feed_file.columns, *records])
        (tmp_path / feed_file.file_name).write_bytes(text.encode())

    rollup_df = feeds.feed_to_reports(spark, str(tmp_path), output_dir=store.path)

    assert_matches_sql(store.table("routes").read(), sample, feeds_sql.LOADED_ROUTES)
    assert_matches_sql(store.table("stops").read(), sample, feeds_sql.LOADED_STOPS)
    assert_matches_sql(store.table("trips").read(), sample, feeds_sql.LOADED_TRIPS)
    assert_matches_sql(
        store.table("service_calendar").read(), sample, feeds_sql.LOADED_CALENDAR
    )
    route_hourly_sql = f"""
        WITH trips AS ({feeds_sql.LOADED_TRIPS}), stops AS ({feeds_sql.LOADED_STOPS})
        SELECT date_trunc('hour', scheduled_time) AS hour_bucket, route_id, route_short_name,
               count(*) AS total_arrivals
        FROM ({feeds_sql.PLANNED_CALLS}) JOIN ({feeds_sql.LOADED_ROUTES}) USING (route_id)
        GROUP BY ALL
    """
    assert_matches_sql(
        rollup_df.drop("delayed_count", "delay_sum"), sample, route_hourly_sql
    )
    delays = collect_column(store.arrivals().read(), "delay_seconds")
    assert sum(collect_column(rollup_df, "delay_sum")) == sum(delays)
    assert sum(collect_column(rollup_df, "delayed_count")) == sum(
        delay > 300 for delay in delays
    )


@pytest.mark.parametrize("text", ["trip_id,ROUTE_ID\nT1,R1\n", ""])
def test_missing_column_fails_before_any_write(release, feed, store, text):
    Path(feed, "trips.txt").write_text(text)
    with pytest.raises(FeedError, match="route_id"):
        dimensions.load_dimensions(release(feed), store)
    assert not Path(store.path).exists()


@pytest.mark.parametrize(
    "header",
    ["\N{BYTE ORDER MARK}route_id", '\N{BYTE ORDER MARK}"route_id"', "\r\n\nroute_id"],
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_finds_required_column_after_bom_or_blank_lines(
    release, feed, header, line_end
):
    Path(feed, "routes.txt").write_bytes(f"{header}{line_end}R1{line_end}".encode())
    assert collect_rows(release(feed).lines(ROUTES)) == [(1, "R1", "", "", "", "3")]


def test_invalid_timetable_header_fails_before_dimensions_are_written(
    release, feed, store
):
    Path(feed, "stop_times.txt").write_text("trip_id,stop_id\nT1,S1\n")
    with pytest.raises(FeedError, match="arrival_time"):
        end_to_end.feed_to_reports(release(feed), MONDAY, 1, store)
    assert not Path(store.path).exists()


def test_missing_file_raises_feed_error(release, tmp_path, store):
    with pytest.raises(FeedError, match="routes.txt"):
        dimensions.load_dimensions(release(str(tmp_path)), store)


def test_restart_skips_completed_tables_unless_seed_changes(
    release, tiny, store, stop_before_publishing
):
    stop_before_publishing("stop_performance_hourly")
    with pytest.raises(Stopped):
        end_to_end.feed_to_reports(release(tiny), MONDAY, 1, store)
    initial_rows = row_multiset(store.arrivals().read())
    partial_versions = get_table_versions(store)

    end_to_end.feed_to_reports(release(tiny), MONDAY, 1, store)
    complete_versions = get_table_versions(store)
    assert partial_versions < complete_versions
    assert len(complete_versions) == 25

    end_to_end.feed_to_reports(release(tiny), MONDAY, 2, store)
    assert (
        len(get_table_versions(store) - complete_versions)
        == len(get_table_versions(store))
        == 25
    )
    assert row_multiset(store.arrivals().read()) != initial_rows

    end_to_end.feed_to_reports(release(tiny), MONDAY, 1, store)
    assert row_multiset(store.arrivals().read()) == initial_rows


def test_arrivals_match_valid_lines_and_have_consistent_delays(spark, data_dir):
    arrivals_df = feeds.load_arrivals(spark, data_dir)
    generated_columns = ("arrival_id", "actual_time", "delay_seconds", "is_delayed")
    assert_matches_sql(
        arrivals_df.drop(*generated_columns), data_dir, feeds_sql.PLANNED_CALLS
    )

    rows = collect_rows(arrivals_df, "scheduled_time", *generated_columns)
    assert len({arrival_id for _, arrival_id, *_ in rows}) == len(rows)
    for scheduled, _, actual, delay, is_delayed in rows:
        assert -120 <= delay <= 3600
        assert (actual, is_delayed) == (
            scheduled + timedelta(seconds=delay),
            delay > 300,
        )


def test_skipped_lines_do_not_count_toward_row_limit(release, feed, store):
    dimensions.load_dimensions(release(feed), store)
    arrivals.load_arrivals(release(feed), MONDAY, 1, store, max_rows=2)
    assert sorted(collect_column(store.arrivals().read(), "line_no")) == [1, 6]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_rows", [0, 1, 777, 19_999, 30_000])
def test_row_limit_is_exact_across_unsorted_partitions(spark, max_rows):
    lines_df = spark.range(20_000, numPartitions=7).selectExpr(
        "xxhash64(id) AS line_no"
    )
    limited_df = first_in_file_order(lines_df, max_rows)
    expected = enumerate(
        sorted(collect_column(lines_df, "line_no"))[:max_rows], start=1
    )
    assert sorted(collect_rows(limited_df, "load_position", "line_no")) == list(
        expected
    )


def test_row_limit_is_exact_for_line_numbers_beyond_double_precision(spark):
    lines_df = spark.range(2**60 - 30, 2**60 + 2000).toDF("line_no")
    line_numbers = collect_column(first_in_file_order(lines_df, 100), "line_no")
    assert sorted(line_numbers) == list(range(2**60 - 30, 2**60 + 70))


def test_detects_timetable_order_violations(spark, tmp_path):
    stop_times = [
        ("backwards", "0", "08:10:00", "08:10:00"),
        ("backwards", "1", "08:05:00", "08:05:00"),
        ("twice", "0", "08:00:00", "08:00:00"),
        ("twice", "00", "08:01:00", "08:01:00"),
        ("all", "4", "08:00:00", "08:09:00"),
        ("all", "4", "08:05:00", "08:04:00"),
        ("unplaced", "x", "09:00:00", "09:00:00"),
        ("unplaced", "", "08:30:00", "08:30:00"),
        ("unplaced", "0", "08:00:00", "08:00:00"),
    ]
    fields = ("trip_id", "stop_sequence", "arrival_time", "departure_time")
    tables = {
        "stops": [made_up.stop("S1")],
        "trips": [
            {"trip_id": trip, "route_id": "R1"}
            for trip in {row[0] for row in stop_times}
        ],
        "feed_stop_times": [
            {"line_no": line_no, "stop_id": "S1", **dict(zip(fields, row))}
            for line_no, row in enumerate(stop_times, start=1)
        ],
    }
    violations_df = feeds.timetable_order_faults(
        spark, made_up.write_tables(tmp_path, tables)
    )
    assert sorted(collect_rows(violations_df, "line_no", "problem")) == [
        (2, "arrives_before_previous_stop"),
        (4, "repeated_position"),
        (6, "arrives_before_previous_stop"),
        (6, "departs_before_arrival"),
        (6, "repeated_position"),
    ]


def test_dependent_tables_are_truncated_only_with_cascade(release, tiny, store):
    dimensions.load_dimensions(release(tiny), store)
    arrivals.load_arrivals(release(tiny), MONDAY, 1, store)
    initial_counts = sizes(store)
    initial_dtypes = store.arrivals().read().dtypes

    dimensions.load_dimension(STOPS, release(tiny), store)
    assert sizes(store) == initial_counts

    dimensions.load_dimension(ROUTES, release(tiny), store, cascade=True)
    assert sizes(store) == initial_counts | {"trips": 0, "bus_arrivals": 0}
    assert store.arrivals().read().dtypes == initial_dtypes


def test_trip_merge_is_idempotent_on_rerun_and_after_failure(
    release, frame, feed, store, stop_before_publishing
):
    existing_trip = {
        "trip_id": "T2",
        "route_id": "gone",
        "service_id": "",
        "shape_id": "",
    }
    store.table("trips").replace(frame("trips", [existing_trip]))
    routes_df = frame("routes", map(made_up.route, ["R1", "r1"]))

    stop_before_publishing("store/trips")
    with pytest.raises(Stopped):
        dimensions.merge_new_trips(release(feed), routes_df, store)
    for _ in range(2):
        dimensions.merge_new_trips(release(feed), routes_df, store)

    assert sorted(collect_rows(store.table("trips").read(), "trip_id", "route_id")) == [
        ("T1", "R1"),
        ("T2", "gone"),
    ]
    assert collect_rows(store.quarantine("trips").read(), "line_no", "reason") == [
        (1, "unknown_route")
    ]


def test_concurrent_merges_do_not_insert_duplicate_trips(
    release, frame, feed, store, monkeypatch
):
    trips_table = store.table("trips")
    original_orphans = dimensions.orphans
    trips_table.replace(frame("trips", []))

    def orphans_with_concurrent_append(*args):
        trips_table.append(frame("trips", [{"trip_id": "T1"}]))
        return original_orphans(*args)

    monkeypatch.setattr(dimensions, "orphans", orphans_with_concurrent_append)
    with pytest.raises(ConflictError):
        dimensions.merge_new_trips(
            release(feed), frame("routes", [made_up.route("R1")]), store
        )
    assert collect_column(trips_table.read(), "trip_id") == ["T1"]


def test_history_migration_remaps_only_unambiguous_ids(
    spark, tmp_path, store, stop_before_publishing
):
    def make_routes(**names):
        return [
            made_up.route(key) | {"route_long_name": name}
            for key, name in names.items()
        ]

    def make_stops(**codes):
        return [
            made_up.stop(key, None, None) | {"stop_code": code}
            for key, code in codes.items()
        ]

    def to_feed_lines(rows):
        string_rows = (
            {name: str(value or "") for name, value in row.items()} for row in rows
        )
        return [line | {"line_no": line_no} for line_no, line in enumerate(string_rows)]

    ids = [("R1", "S1"), ("R2", "S2"), ("R4", "S3"), ("N1", "S1")]
    tables = {
        "routes": make_routes(R1="a", R2="b", R3="b", R4="c"),
        "feed_routes": to_feed_lines(make_routes(N1="a", N2="b", N4="C")),
        "stops": make_stops(S1="1", S2="", S3="3"),
        "feed_stops": to_feed_lines(make_stops(M1="1", M2="", M3="3", M4="3")),
        "bus_arrivals": made_up.arrivals(
            *({"route_id": r, "stop_id": s} for r, s in ids)
        ),
    }
    data_dir = made_up.write_tables(tmp_path / "old", tables)
    carry = partial(feeds.carry_history_to_release, spark, data_dir)
    stop_before_publishing("bus_arrivals")
    with pytest.raises(Stopped):
        carry(output_dir=store.path)

    assert sorted(row[1:] for row in collect_rows(carry(output_dir=store.path))) == [
        ("R1", "renumbered", "N1", 1, 0),
        ("R2", "ambiguous", None, 0, 1),
        ("R3", "ambiguous", None, 0, 0),
        ("R4", "dropped", None, 0, 1),
        ("S1", "renumbered", "M1", 2, 0),
        ("S2", "renumbered", "M2", 1, 0),
        ("S3", "ambiguous", None, 0, 1),
    ]
    migrated_ids = collect_rows(
        store.arrivals().read().orderBy("arrival_id"), "route_id", "stop_id"
    )
    assert migrated_ids == [("N1", "M1"), ("R2", "M2"), ("R4", "S3"), ("N1", "M1")]
    with pytest.raises(ValueError, match="another folder"):
        carry(output_dir=f"{data_dir}/")


def test_rerunning_timetable_expansion_overwrites_only_requested_dates(
    release, feed, store
):
    def expand_and_count_by_day(start_day, end_day, **options):
        table = arrivals.expand_timetable(
            release(feed),
            date(2024, 1, start_day),
            date(2024, 1, end_day),
            store,
            **options,
        )
        return Counter(day.day for day in collect_column(table.read(), "service_date"))

    dimensions.load_dimensions(release(feed), store)
    assert expand_and_count_by_day(15, 21) == {15: 3, 16: 3}
    Path(feed, "stop_times.txt").write_text(
        "trip_id,stop_id,arrival_time\nT1,S1,09:00:00\n"
    )
    assert expand_and_count_by_day(16, 16) == {15: 3, 16: 1}
    assert expand_and_count_by_day(15, 31, only_missing=True) == {15: 3, 16: 1, 22: 1}
