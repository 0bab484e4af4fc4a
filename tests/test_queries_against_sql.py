"""Test that every query expressible in SQL matches its reference SQL in rows, columns and types."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import DATA_FOLDERS, FOLDER_NAMES
from timepoint.queries import (
    analysis,
    analysis_sql,
    feeds,
    feeds_sql,
    models,
    models_sql,
    network,
    network_sql,
    reports,
    reports_sql,
    rollups,
    rollups_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)

ORDERED_REFERENCE_SQL = {
    reports.worst_routes: reports_sql.WORST_ROUTES,
    reports.hourly_delay_pattern: reports_sql.HOURLY_DELAY_PATTERN,
    reports.route_delay_ranking: reports_sql.ROUTE_DELAY_RANKING,
    reports.stop_hotspots: reports_sql.STOP_HOTSPOTS,
    reports.cumulative_delay: reports_sql.CUMULATIVE_DELAY,
    reports.route_severity_quartiles: reports_sql.ROUTE_SEVERITY_QUARTILES,
    reports.system_summary: reports_sql.SYSTEM_SUMMARY,
    reports.worst_stops: reports_sql.WORST_STOPS,
    reports.sql_worst_stops_by_hour: reports_sql.WORST_STOPS_BY_HOUR,
    rollups.worst_routes_from_rollup: reports_sql.WORST_ROUTES,
    rollups.system_summary_from_rollup: reports_sql.ROUTES_AGAINST_NETWORK,
    analysis.approx_frequent_late_stops: analysis_sql.FREQUENT_LATE_STOPS,
}

REFERENCE_SQL = {
    **ORDERED_REFERENCE_SQL,
    reports.trip_delay_propagation: reports_sql.TRIP_DELAY_PROPAGATION,
    reports.route_health_report: reports_sql.ROUTE_HEALTH_REPORT,
    reports.delay_statistics: reports_sql.DELAY_STATISTICS,
    reports.classify_delay: reports_sql.CLASSIFIED_DELAYS,
    reports.local_time_reports: reports_sql.LOCAL_HOURS,
    reports.run_report_suite: reports_sql.REPORT_ROW_COUNTS,
    reports.sql_severity_mix: reports_sql.SEVERITY_MIX,
    reports.sql_route_health_report: reports_sql.ROUTE_HEALTH_REPORT,
    reports.sql_worst_stops: reports_sql.WORST_STOPS,
    reports.sql_all_route_health: reports_sql.ALL_ROUTE_HEALTH,
    feeds.load_reference_feed: feeds_sql.DIMENSION_LOAD_COUNTS,
    feeds.load_routes: feeds_sql.LOADED_ROUTES,
    feeds.load_stops: feeds_sql.LOADED_STOPS,
    feeds.load_trips: feeds_sql.LOADED_TRIPS,
    feeds.load_calendar: feeds_sql.LOADED_CALENDAR,
    feeds.normalize_schedule: feeds_sql.NORMALIZED_SCHEDULE,
    feeds.timetable_rejects: feeds_sql.TIMETABLE_REJECTS,
    feeds.timetable_order_faults: feeds_sql.TIMETABLE_ORDER_VIOLATIONS,
    feeds.dimension_rejects: feeds_sql.DROPPED_DIMENSION_LINES,
    feeds.first_accepted_stop_times: feeds_sql.FIRST_ACCEPTED_STOP_TIMES,
    feeds.weekly_timetable: feeds_sql.WEEKLY_TIMETABLE,
    feeds.merge_new_trips: feeds_sql.MERGED_TRIPS,
    feeds.reload_with_cascade: feeds_sql.SIZES_AROUND_STOP_RELOAD,
    feeds.feed_release_diff: feeds_sql.RELEASE_CHANGES,
    feeds.carry_history_to_release: feeds_sql.RENUMBERED_IDS,
    storage.write_arrivals_by_date: storage_sql.ARRIVALS_PER_DAY,
    storage.upsert_latest_arrivals: storage_sql.LATEST_REPORTS,
    storage.scan_arrivals: storage_sql.ARRIVAL_LOOKUPS,
    storage.compact_arrivals: storage_sql.ROUTE_DAYS_AFTER_COMPACTION,
    storage.publish_to_database: storage_sql.TABLE_SIZES,
    storage.sync_keyed_database: storage_sql.SYNCED_ROWS,
    rollups.serve_reports_from_store: reports_sql.SERVED_METRICS,
    rollups.route_performance_hourly: rollups_sql.ROUTE_HOURS,
    rollups.stop_performance_hourly: rollups_sql.STOP_HOURS,
    rollups.system_performance_hourly: rollups_sql.SYSTEM_HOURS,
    rollups.refresh_all_aggregates: rollups_sql.ROLLUPS_AFTER_SPAN_REFRESH,
    rollups.refresh_recent: rollups_sql.ROLLUPS_AFTER_MAINTENANCE,
    rollups.repair_stale_rollup: rollups_sql.HOURS_MISSED_BY_LOOKBACK,
    rollups.zone_daily_from_rollup: rollups_sql.ZONE_DAYS,
    analysis.hour_of_week_profile: analysis_sql.HOUR_OF_WEEK_PROFILE,
    analysis.route_health_trend: analysis_sql.ROUTE_HEALTH_TREND,
    analysis.route_quartile_shifts: analysis_sql.ROUTE_QUARTILE_SHIFTS,
    analysis.punctuality_subtotals: analysis_sql.PUNCTUALITY_SUBTOTALS,
    analysis.route_hour_anomalies: analysis_sql.ROUTE_HOUR_ANOMALIES,
    analysis.route_delay_percentiles: analysis_sql.ROUTE_DELAY_PERCENTILES,
    analysis.consecutive_late_stops: analysis_sql.CONSECUTIVE_LATE_STOPS,
    analysis.segment_delay_gain: analysis_sql.SEGMENT_DELAY_GAIN,
    analysis.running_time_review: analysis_sql.RUNNING_TIME_REVIEW,
    analysis.trip_run_summary: analysis_sql.TRIP_RUN_SUMMARY,
    analysis.fill_missing_delays: analysis_sql.FILLED_DELAYS,
    analysis.missed_trips: analysis_sql.MISSED_TRIPS,
    analysis.headway_bunching: analysis_sql.HEADWAY_BUNCHING,
    analysis.excess_wait_time: analysis_sql.EXCESS_WAIT_TIME,
    analysis.peak_buses_in_service: analysis_sql.PEAK_BUSES,
    analysis.missed_connections: analysis_sql.MISSED_CONNECTIONS,
    analysis.arrival_integrity_audit: analysis_sql.ARRIVAL_VIOLATIONS,
    analysis.late_data_profile: analysis_sql.LATE_DATA_PROFILE,
    analysis.calibrate_delay_bands: analysis_sql.DELAY_BAND_CALIBRATION,
    streams.stream_store_arrivals: streams_sql.STORED_AND_QUARANTINED,
    streams.stream_hourly_rollups: streams_sql.ROLLUPS_WITHIN_LOOKBACK,
    streams.stream_timetable_load: feeds_sql.PLANNED_CALLS,
    streams.stream_unique_arrivals: streams_sql.FIRST_REPORTS,
    streams.stream_route_health: reports_sql.ALL_ROUTE_HEALTH,
    streams.stream_trip_progress: streams_sql.TRIP_PROGRESS,
    streams.stream_route_alerts: streams_sql.ROUTE_ALERTS,
    streams.stream_stop_delay_spells: streams_sql.STOP_DELAY_SPELLS,
    streams.stream_delay_jumps: streams_sql.DELAY_JUMPS,
    network.stop_neighbourhood_delay: network_sql.STOP_NEIGHBOURHOOD_DELAY,
    models.delay_carryover_by_route: models_sql.DELAY_CARRYOVER,
}

# These queries use standard windows for non-skewed groups; that path must also handle edge cases.
WINDOWED_QUERIES = (
    reports.route_severity_quartiles,
    reports.trip_delay_propagation,
    reports.system_summary,
    feeds.first_accepted_stop_times,
    analysis.route_quartile_shifts,
    analysis.route_delay_percentiles,
    analysis.consecutive_late_stops,
    analysis.segment_delay_gain,
    analysis.fill_missing_delays,
    analysis.headway_bunching,
    analysis.excess_wait_time,
    analysis.missed_connections,
)


@pytest.fixture(scope="module", params=FOLDER_NAMES)
def comparisons(request, spark):
    """Submit the selected comparisons for one data folder and yield their futures by query.

    Small jobs leave most cores idle, so four run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]
    thread_local = threading.local()

    def init_session():
        thread_local.spark = spark.newSession()
        for name, value in DATA_FOLDERS[request.param].items():
            thread_local.spark.conf.set(name, value)

    def run_comparison(query):
        result = query(thread_local.spark, data_dir)
        assert_matches_sql(
            result, data_dir, REFERENCE_SQL[query], query in ORDERED_REFERENCE_SQL
        )

    pool = ThreadPoolExecutor(4, initializer=init_session)
    yield {query: pool.submit(run_comparison, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", WINDOWED_QUERIES)
def test_query_matches_reference_sql_without_group_splitting(spark, awkward, query):
    assert_matches_sql(
        query(spark, awkward),
        awkward,
        REFERENCE_SQL[query],
        query in ORDERED_REFERENCE_SQL,
    )
