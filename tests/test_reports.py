"""Tests for the standard reports' business rules, using small, hand-verifiable cases."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.compare import row_multiset, collect_column, collect_rows
from timepoint import sql
from timepoint.operators import reports, runs
from timepoint.operators.statistics import summarize_hourly
from timepoint.sources.tables import read_tables


@pytest.fixture
def network(frame):
    """Build arrivals, routes and stops from delays per ID; each ID is both a route and a stop."""

    def build_network(**delays_by_id):
        overrides = [
            {"route_id": name, "stop_id": name, "trip_id": name, "delay_seconds": delay}
            for name, delays in delays_by_id.items()
            for delay in delays
        ]
        return (
            frame("bus_arrivals", made_up.arrivals(*overrides)),
            frame("routes", map(made_up.route, delays_by_id)),
            frame("stops", map(made_up.stop, delays_by_id)),
        )

    return build_network


def test_arrival_count_thresholds_are_exclusive(network):
    arrivals, routes, stops = network(
        **{f"n{size:02d}": [400] * size for size in (3, 4, 5, 6, 10, 11)}
    )
    reports_by_min_id = {
        "n11": [reports.worst_routes(arrivals, routes)],
        "n06": [
            reports.route_delay_ranking(arrivals, routes),
            reports.route_severity_quartiles(arrivals, routes),
            reports.system_summary(arrivals, routes),
            reports.stop_hotspots(arrivals, stops),
        ],
        "n04": [
            reports.worst_stops(arrivals, stops, hour=8),
            runs.trip_delay_propagation(arrivals).select("trip_id"),
        ],
    }
    for min_id, results in reports_by_min_id.items():
        assert {min(collect_rows(result))[0] for result in results} == {min_id}


def test_null_means_sort_first_and_halves_round_away_from_zero(network):
    arrivals, routes, _ = network(
        early=[-2, -3] * 6, late=[2, 3] * 6, unseen=[None] * 12
    )
    report_df = reports.worst_routes(arrivals, routes)
    assert collect_rows(report_df, "route_id", "avg_delay_seconds") == [
        ("unseen", None),
        ("late", 3),
        ("early", -3),
    ]


def test_means_equal_after_rounding_share_a_rank(network):
    arrivals, routes, _ = network(a=[100] * 9 + [96], b=[100] * 9 + [104], c=[50] * 10)
    ranked_df = reports.route_delay_ranking(arrivals, routes)
    assert collect_rows(ranked_df, "route_id", "delay_rank_in_type") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
    ]


def test_cumulative_delay_sums_rounded_minutes(frame):
    overrides = [
        {
            "scheduled_time": made_up.START + timedelta(hours=10 * index),
            "delay_seconds": delay,
        }
        for index, delay in enumerate([None, 90, 90, None, 90, -300])
    ]
    report_df = reports.cumulative_delay(
        frame("bus_arrivals", made_up.arrivals(*overrides))
    )
    assert collect_column(report_df, "cumulative_delay_mins") == [None, 2, 4, 4, 6, 1]


@pytest.mark.parametrize(
    "quartiles", [[1], [1, 2, 3], [1, 1, 2, 2, 3, 4], [1, 1, 2, 2, 3, 3, 4, 4]]
)
def test_remainder_routes_are_assigned_to_earlier_quartiles(network, quartiles):
    arrivals, routes, _ = network(
        **{f"r{rank}": [-rank] * 6 for rank in range(len(quartiles))}
    )
    report_df = reports.route_severity_quartiles(arrivals, routes)
    assert collect_column(report_df, "severity_quartile") == quartiles


def test_delay_propagation_returns_complete_runs_and_respects_max_runs(network):
    arrivals, _, _ = network(
        a=[400, 500, 600], b=[400, 10, 500, None, 600, 700], c=[900] * 4
    )
    first_run_df = runs.trip_delay_propagation(arrivals, max_runs=1)
    assert collect_column(first_run_df, "delay_change") == [
        None,
        -390,
        490,
        None,
        None,
        100,
    ]
    assert runs.trip_delay_propagation(arrivals).count() == 10


@pytest.mark.parametrize(
    ("usual_routes", "labels"),
    [
        ({}, ["Within normal range"] * 2),
        (
            {"usual": [0] * 6},
            ["Above average delay", "Within normal range", "Below average delay"],
        ),
    ],
)
def test_route_is_outlier_only_beyond_one_standard_deviation(
    network, usual_routes, labels
):
    arrivals, routes, _ = network(high=[10] * 6, low=[-10] * 6, **usual_routes)
    assert (
        collect_column(
            reports.system_summary(arrivals, routes), "performance_vs_system"
        )
        == labels
    )


def test_health_scores_and_labels(network):
    cases = {
        "mixed": ([-30, 0, 60, 61, 300, 301], 85.4, "Healthy"),
        "early": ([-120, -120], 110.0, "Healthy"),
        "just_healthy": ([240, 241], 80.0, "Healthy"),
        "just_not": ([241], 79.9, "Needs attention"),
        "just_passable": ([299, 301], 60.0, "Needs attention"),
        "delayed": ([301], 44.9, "Critical"),
        "half_observed": ([360, None], 55.0, "Critical"),
        "hopeless": ([3600], 0.0, "Critical"),
        "unobserved": ([None], 0.0, "Critical"),
    }
    arrivals, routes, _ = network(**{name: case[0] for name, case in cases.items()})
    health_rows = collect_rows(
        reports.route_health(arrivals, routes),
        "route_id",
        "health_score",
        "health_label",
    )
    assert set(health_rows) == {(name, *case[1:]) for name, case in cases.items()}


def test_route_health_report_logs_only_for_unknown_route(network, caplog):
    arrivals, routes, _ = network(busy=[1], idle=[])
    assert reports.route_health_report(arrivals, routes, "idle").count() == 0
    assert not caplog.messages
    assert reports.route_health_report(arrivals, routes, "BUSY").count() == 0
    assert "no route 'BUSY'" in caplog.text


def test_worst_stops_applies_and_validates_hour_and_limit(network):
    arrivals, _, stops = network(**{f"s{number}": [number] * 4 for number in range(12)})
    assert reports.worst_stops(arrivals, stops, 8).count() == 10
    assert reports.worst_stops(arrivals, stops, 8, limit=None).count() == 12
    assert reports.worst_stops(arrivals, stops, 8, limit=0).count() == 0
    assert reports.worst_stops(arrivals, stops, None).count() == 0
    for hour, limit in [(-1, 10), (24, 10), (8, -1)]:
        with pytest.raises(ValueError, match="must"):
            reports.worst_stops(arrivals, stops, hour, limit)


def test_reports_from_rollups_match_reports_from_arrivals(spark, awkward):
    arrivals, routes, stops = read_tables(
        spark, awkward, "bus_arrivals", "routes", "stops"
    )
    builders_by_grain = {
        "route_id": [
            lambda facts: reports.route_delay_ranking(facts, routes),
            lambda facts: reports.route_severity_quartiles(facts, routes),
            lambda facts: reports.route_health(facts, routes),
            reports.hourly_delay_pattern,
            reports.delay_statistics,
        ],
        "stop_id": [
            lambda facts: reports.stop_hotspots(facts, stops),
            lambda facts: reports.worst_stops(facts, stops, 8),
            reports.cumulative_delay,
        ],
    }
    for key, builders in builders_by_grain.items():
        for build in builders:
            assert row_multiset(build(summarize_hourly(arrivals, key))) == row_multiset(
                build(arrivals)
            )


class TestSqlFunctions:
    @pytest.fixture(autouse=True)
    def registered(self, spark, sample):
        sql.register_folder(spark, sample)

    @pytest.mark.parametrize(
        ("arguments", "hour", "limit"),
        [
            ("8", 8, 10),
            ("17, 3", 17, 3),
            ("8, NULL", 8, None),
            ("NULL", None, 10),
            ("3", 3, 10),
        ],
    )
    def test_worst_stops_matches_python_api(self, spark, arguments, hour, limit):
        expected_df = reports.worst_stops(
            spark.table("bus_arrivals"), spark.table("stops"), hour, limit
        )
        report_df = spark.sql(f"SELECT * FROM get_worst_stops({arguments})")
        assert collect_rows(report_df) == collect_rows(expected_df)

    @pytest.mark.parametrize(
        ("arguments", "message"),
        [("24", "0 to 23"), ("-1", "0 to 23"), ("8, -1", "not be negative")],
    )
    def test_worst_stops_rejects_invalid_arguments(self, spark, arguments, message):
        with pytest.raises(PySparkException, match=message):
            spark.sql(f"SELECT * FROM get_worst_stops({arguments})").collect()

    @pytest.mark.parametrize("route_id", ["R1", "r1"])
    def test_route_health_matches_python_api(self, spark, route_id):
        report_df = spark.sql(f"SELECT * FROM get_route_health_report('{route_id}')")
        tables = spark.table("bus_arrivals"), spark.table("routes")
        assert collect_rows(report_df) == collect_rows(
            reports.route_health_report(*tables, route_id)
        )

    def test_scalar_functions_work_as_grouping_keys(self, spark):
        hourly_df = spark.sql("""
            SELECT time_bucket(INTERVAL 1 HOUR, scheduled_time) AS hour, count_if(is_delayed)
            FROM bus_arrivals GROUP BY hour
        """)
        expected_df = reports.hourly_delay_pattern(spark.table("bus_arrivals"))
        assert row_multiset(hourly_df) == row_multiset(
            expected_df, "hour_bucket", "delayed_count"
        )
        label_counts_df = spark.sql(
            "SELECT classify_delay(delay_seconds), count(*) FROM bus_arrivals GROUP BY 1"
        )
        assert label_counts_df.count() == 6


def test_sql_worst_stops_rejects_invalid_hour_on_empty_input(spark, empty):
    sql.register_folder(spark, empty)
    with pytest.raises(PySparkException, match="0 to 23"):
        spark.sql("SELECT * FROM get_worst_stops(24)").collect()
