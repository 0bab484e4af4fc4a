"""Test that physical plans have the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import expr

from timepoint import sql
from timepoint.functions.clock import utc
from timepoint.operators.quality import find_arrival_violations
from timepoint.plans import history
from timepoint.queries import analysis, feeds, reports
from timepoint.sources.tables import read_table, read_tables

# Maximum number of shuffles allowed in the plan of each query's final DataFrame.
EXPECTED_SHUFFLES = {
    reports.worst_routes: 1,
    reports.hourly_delay_pattern: 2,
    reports.route_delay_ranking: 1,
    reports.stop_hotspots: 1,
    reports.cumulative_delay: 2,
    reports.route_severity_quartiles: 2,
    reports.trip_delay_propagation: 1,
    reports.system_summary: 2,
    reports.route_health_report: 1,
    reports.worst_stops: 1,
    reports.delay_statistics: 1,
    reports.classify_delay: 0,
    reports.sql_severity_mix: 2,
    reports.sql_all_route_health: 1,
    reports.sql_worst_stops_by_hour: 3,
    feeds.normalize_schedule: 0,
    feeds.read_timetable_files: 1,
    analysis.route_health_trend: 2,
    analysis.route_hour_anomalies: 2,
    analysis.route_delay_percentiles: 2,
    analysis.consecutive_late_stops: 1,
    analysis.segment_delay_gain: 2,
    analysis.trip_run_summary: 1,
    analysis.fill_missing_delays: 1,
    analysis.missed_trips: 2,
    analysis.headway_bunching: 3,
    analysis.missed_connections: 2,
    analysis.calibrate_delay_bands: 1,
}


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_queries_run_in_jvm_within_shuffle_limit(spark, sample, plan, query):
    plan_text = plan(query(spark, sample))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)
    assert len(re.findall(r"\bExchange ", plan_text)) <= EXPECTED_SHUFFLES[query]


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_queries_do_not_force_broadcast_joins(spark, sample, plan, configure, query):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search("Broadcast|Cartesian", plan(query(spark, sample)))


def test_report_prunes_unused_columns_and_aggregates(spark, sample, plan):
    plan_text = plan(reports.worst_routes(spark, sample))
    assert "ReadSchema: struct<delay_seconds:int,route_id:string>" in plan_text
    assert "TakeOrderedAndProject" in plan_text
    assert "partial_min" not in plan_text


def test_sql_function_argument_is_pushed_down_to_both_scans(spark, sample, plan):
    sql.register_folder(spark, sample)
    plan_text = plan(spark.sql("SELECT * FROM get_route_health_report('R1')"))
    assert plan_text.count("EqualTo(route_id,R1)") == 2


def test_hourly_worst_stops_apply_window_group_limit_before_shuffle(
    spark, sample, plan
):
    for df in (
        reports.sql_worst_stops_by_hour(spark, sample),
        spark.sql("FROM get_worst_stops(8)"),
    ):
        assert re.search(r"WindowGroupLimit.* 10, Partial", plan(df))


def test_scan_prunes_date_partitions_and_pushes_down_filters(spark, tiny, store, plan):
    history.write_arrivals(read_table(spark, tiny, "bus_arrivals"), store.arrivals())
    arrivals = history.scan_arrivals(
        store.arrivals(), utc("2024-01-08 06:00"), utc("2024-01-10"), stop_id="S1"
    )
    plan_text = plan(arrivals)
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2024-01-08[^\]]*<= 2024-01-09", plan_text
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThan\(scheduled_time[^\]]*EqualTo\(stop_id,S1",
        plan_text,
    )


def test_every_shuffle_join_splits_skewed_partitions(
    spark, sample, tmp_path, plan, configure
):
    arrivals, *dimensions = read_tables(
        spark, sample, "bus_arrivals", "trips", "stops", "routes"
    )
    hot_key = {"trip_id": "'T1'", "stop_id": "'S1'", "route_id": "'R1'"}
    hot_key["scheduled_time"] = "timestamp_seconds(0)"
    skewed_cols = {
        name: expr(f"IF(arrival_id % 2 = 0, {hot_key[name]}, {name})")
        for name in hot_key
    }
    arrivals.withColumns(skewed_cols).repartition(8).write.parquet(f"{tmp_path}/hot")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )
    violations = find_arrival_violations(
        spark.read.parquet(f"{tmp_path}/hot"), *dimensions
    )
    violations.collect()
    assert plan(violations).count("skew=true") == 4
