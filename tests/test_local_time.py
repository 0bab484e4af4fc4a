"""Test local-time reports against hand-computed results across a daylight saving transition."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.compare import collect_column, collect_rows
from timepoint.functions.clock import utc
from timepoint.operators.reports import worst_stops
from timepoint.plans.rollups import compute_rollup
from timepoint.queries.reports import local_time_reports


@pytest.fixture
def autumn_night(tmp_path):
    """Write tables spanning the end of DST in Berlin, when the 02:00 hour repeats.

    One operator is in Europe/Berlin and the other has no time zone.
    """
    arrival_rows = [
        {
            "scheduled_time": utc(f"2024-10-27 {time}"),
            "delay_seconds": delay,
            "route_id": route,
        }
        for time, delay, route in [
            ("00:59:59", None, "R1"),
            ("01:00:00", 90, "R1"),
            ("02:00:00", -30, "R1"),
            ("02:00:00", 60, "R2"),
        ]
    ]
    tables = {
        "routes": [made_up.route("R1"), made_up.route("R2", agency_id="B")],
        "operators": [{"agency_id": "A", "agency_timezone": "Europe/Berlin"}],
        "bus_arrivals": made_up.arrivals(*arrival_rows[:2]),
        "season_arrivals": made_up.arrivals(*arrival_rows[2:]),
    }
    return made_up.write_tables(tmp_path, tables)


def test_repeated_dst_hour_is_split_by_offset_in_chronological_order(
    spark, autumn_night, caplog
):
    report = local_time_reports(spark, autumn_night)
    columns = ("time_zone", "local_hour", "utc_offset_mins", "cumulative_delay_mins")
    assert set(collect_rows(report, *columns)) == {
        ("Europe/Berlin", 2, 120, None),
        ("Europe/Berlin", 2, 60, 2),
        ("Europe/Berlin", 3, 60, 1),
        ("UTC", 2, 0, 1),
    }
    assert "['B']" in caplog.text


def test_explicit_time_zone_overrides_operator_time_zones(spark, autumn_night):
    report = local_time_reports(spark, autumn_night, "America/St_Johns")
    assert set(collect_rows(report, "local_date", "utc_offset_mins")) == {
        (date(2024, 10, 26), -150)
    }
    with pytest.raises(ValueError, match="IANA"):
        local_time_reports(spark, autumn_night, "Mars/Olympus")


def test_worst_stops_filters_by_local_hour(frame):
    arrival = {"scheduled_time": utc("2024-07-01 06:20"), "stop_id": "S1"}
    arrivals = frame("bus_arrivals", made_up.arrivals(*[arrival] * 4))
    stops = frame("stops", [made_up.stop("S1")])
    rollup = compute_rollup(arrivals, "stop")
    for facts, hour, zone in (
        (arrivals, 12, "Asia/Kathmandu"),
        (rollup, 8, "Europe/Berlin"),
    ):
        assert collect_column(
            worst_stops(facts, stops, hour, time_zone=zone), "total_arrivals"
        ) == [4]
    with pytest.raises(PySparkException, match="cannot be split"):
        worst_stops(rollup, stops, 12, time_zone="Asia/Kathmandu").collect()
