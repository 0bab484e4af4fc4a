"""Test missed connections for correctness across midnight and bounded shuffle under skew."""

import random
from datetime import timedelta

from tests import made_up
from tests.compare import assert_matches_sql, collect_rows
from tests.shuffles import get_shuffle_metrics
from timepoint.operators import service
from timepoint.operators.ordered import SLICE_ROWS_SETTING
from timepoint.queries import analysis, analysis_sql


def make_arrival(offset_seconds, route_id, delay=0, dwell=0):
    scheduled = made_up.START + timedelta(seconds=offset_seconds)
    return {
        **{
            "trip_id": route_id,
            "route_id": route_id,
            "stop_id": "hub",
            "delay_seconds": delay,
        },
        "scheduled_time": scheduled,
        "departure_time": (
            None if dwell is None else scheduled + timedelta(seconds=dwell)
        ),
    }


def test_arrivals_at_skewed_stop_are_shuffled_about_twice(spark, tmp_path, configure):
    rng = random.Random(3)
    dwell_times = [0, 0, 60, 900, None, -20_000, 20_000]
    overrides = (
        make_arrival(
            60 * rng.randrange(7200), rng.choice("ABC"), rng.randrange(900), dwell
        )
        for dwell in rng.choices(dwell_times, k=3000)
    )
    data_dir = made_up.write_tables(
        tmp_path, {"bus_arrivals": made_up.arrivals(*overrides)}
    )
    configure({SLICE_ROWS_SETTING: 1000})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "busy stop")
    try:
        report_df = analysis.missed_connections(spark, data_dir)
        assert_matches_sql(report_df, data_dir, analysis_sql.MISSED_CONNECTIONS)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < get_shuffle_metrics(spark, "busy stop").rows < 2.5 * 3000


def test_max_wait_spans_midnight_and_ignores_superseded_departure(frame):
    inbound = make_arrival(86_400 - 121, "A", delay=781, dwell=None)
    superseded = make_arrival(40_000, "B", 900, dwell=46_500)
    latest = make_arrival(40_000, "B", 900)
    at_max_wait = make_arrival(86_400 - 121 + 900, "C")
    arrivals_df = frame(
        "bus_arrivals", made_up.arrivals(inbound, superseded, latest, at_max_wait)
    )
    assert collect_rows(service.missed_connections(arrivals_df)) == [
        ("hub", 1, 1, 100.0)
    ]
