"""Tests for late-data corrections and exactly-once processing across streaming failures."""

from collections import Counter
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    collect_column,
    connect_duckdb,
    collect_rows,
    sql_rows,
)
from timepoint.plans.rollups import refresh_all, combine_rollups
from timepoint.queries import feeds_sql, reports_sql, streams, streams_sql
from timepoint.streaming import ingest, monitors
from timepoint.streaming.rollups import keep_rollups
from timepoint.streaming.stream import Stream

EIGHT_AM = made_up.START + timedelta(hours=8)


def make_arrival(minute, delay, **overrides):
    return {
        "scheduled_time": EIGHT_AM + timedelta(minutes=minute),
        "delay_seconds": delay,
        **overrides,
    }


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return Stream(spark, f"{tmp_path}/landing", f"{tmp_path}/progress")


@pytest.fixture
def land(stream):
    """Return a function that writes an Arrow table to a new file in the landing directory."""
    file_numbers = count()
    return lambda table: pq.write_table(
        table, f"{stream.source_dir}/{next(file_numbers)}.parquet"
    )


@pytest.fixture
def deliver(stream, store, land):
    """Return a function that lands synthetic arrivals and runs a streaming job to completion."""
    ids = count(1)

    def run(job, *arrivals):
        rows_with_ids = ({"arrival_id": next(ids), **arrival} for arrival in arrivals)
        land(made_up.arrow_table("bus_arrivals", made_up.arrivals(*rows_with_ids)))
        query = job(stream, store)
        query.awaitTermination()
        return query

    return run


@pytest.mark.parametrize(
    ("job", "needs_dimensions", "table", "sql"),
    [
        (
            ingest.pass_unique_arrivals,
            False,
            "unique_arrivals",
            streams_sql.FIRST_REPORTS,
        ),
        (
            monitors.keep_route_health,
            True,
            "route_health",
            reports_sql.ALL_ROUTE_HEALTH,
        ),
        (monitors.keep_trip_board, False, "trip_board", streams_sql.TRIP_PROGRESS),
        (monitors.raise_route_alerts, False, "route_alerts", streams_sql.ROUTE_ALERTS),
        (
            monitors.track_delay_spells,
            False,
            "delay_spells",
            streams_sql.STOP_DELAY_SPELLS,
        ),
        (monitors.track_delay_jumps, False, "delay_jumps", streams_sql.DELAY_JUMPS),
        (
            keep_rollups,
            False,
            "stop_performance_hourly",
            streams_sql.ROLLUPS_WITHIN_LOOKBACK,
        ),
    ],
    ids=["unique", "health", "board", "alerts", "spells", "jumps", "rollups"],
)
def test_stream_processes_rows_exactly_once_after_mid_batch_failure(
    awkward,
    stream,
    store,
    land,
    stop_before_publishing,
    job,
    needs_dimensions,
    table,
    sql,
):
    def run():
        job(stream, store, *[awkward] * needs_dimensions).awaitTermination()

    history = pq.read_table(f"{awkward}/bus_arrivals.parquet")
    history = history.sort_by([("loaded_at", "ascending"), ("arrival_id", "ascending")])
    land(history[:3000])
    run()
    land(history[3000:])
    stop_before_publishing(table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run()
    run()

    result_df = (
        combine_rollups(store) if job is keep_rollups else store.table(table).read()
    )
    if job is monitors.track_delay_spells:
        result_df = result_df.filter("delayed_count > 1")
    columns = connect_duckdb(awkward).sql(sql).columns
    assert Counter(collect_rows(result_df, *columns)) == Counter(sql_rows(awkward, sql))
    if job is keep_rollups:
        assert store.arrivals().read().count() == len(history)


def test_each_arrival_is_stored_or_quarantined_once(
    awkward, stream, store, land, stop_before_publishing
):
    history = pq.read_table(f"{awkward}/bus_arrivals.parquet")
    land(history)
    stop_before_publishing("quarantine/bus_arrivals")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest.store_arrivals(stream, store, awkward).awaitTermination()
    ingest.store_arrivals(stream, store, awkward).awaitTermination()

    quarantined_df = store.quarantine("bus_arrivals").read()
    ids = collect_column(store.arrivals().read(), "arrival_id") + collect_column(
        quarantined_df, "arrival_id"
    )
    assert sorted(ids) == sorted(history["arrival_id"].to_pylist())
    assert set(collect_column(quarantined_df, "reason")) == {
        "unknown_trip",
        "unknown_stop",
        "unknown_route",
    }


def test_running_stream_processes_one_file_per_batch(spark, tiny, stream, store, land):
    stop_times = pq.read_table(f"{tiny}/feed_stop_times.parquet")
    interval_stream = Stream(
        spark, stream.source_dir, stream.progress_dir, "100 milliseconds", 1
    )
    land(stop_times[500:])
    land(stop_times[:500])
    query = ingest.load_timetable(interval_stream, store, tiny, date(2024, 1, 15))
    query.processAllAvailable()
    query.stop()

    planned_calls = store.table("planned_calls")
    assert sum(batch.numInputRows > 0 for batch in query.recentProgress) == 2
    assert planned_calls.read().count() == len(sql_rows(tiny, feeds_sql.PLANNED_CALLS))
    assert planned_calls.read().count() + store.quarantine(
        "planned_calls"
    ).read().count() == len(stop_times)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_trip_progress, streams_sql.TRIP_PROGRESS),
        (streams.stream_delay_jumps, streams_sql.DELAY_JUMPS),
    ],
    ids=["board", "jumps"],
)
def test_replays_table_with_multiple_unordered_files(
    spark, awkward, tmp_path, query, sql
):
    history_df = spark.read.parquet(f"{awkward}/bus_arrivals.parquet")
    history_df.repartition(4).write.parquet(f"{tmp_path}/bus_arrivals.parquet")
    assert_matches_sql(query(spark, str(tmp_path)), awkward, sql)


def test_batch_ids_do_not_collide_when_two_streams_write_one_table(
    spark, tmp_path, store
):
    for depot in ("north", "south"):
        landing_dir = made_up.write_tables(
            tmp_path / depot, {"bus_arrivals": made_up.arrivals({})}
        )
        source = Stream(spark, f"{landing_dir}/bus_*", f"{tmp_path}/progress/{depot}")
        keep_rollups(source, store).awaitTermination()
    assert collect_column(store.rollup("system").read(), "total_arrivals") == [2]


def rollup_totals(store):
    return set(
        collect_column(
            combine_rollups(store).groupBy("rollup_name").sum(), "sum(total_arrivals)"
        )
    )


def test_refresh_between_failure_and_restart_does_not_double_count(
    deliver, store, stop_before_publishing
):
    deliver(keep_rollups, make_arrival(0, 10))
    stop_before_publishing("route_performance_hourly")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        outside_lookback = make_arrival(2, 30, loaded_at=EIGHT_AM + timedelta(days=9))
        deliver(
            keep_rollups, make_arrival(1, 20), outside_lookback, make_arrival(90, 40)
        )
    refresh_all(store.arrivals().read(), store)
    deliver(keep_rollups, make_arrival(91, 50))
    assert rollup_totals(store) == {store.arrivals().read().count()} == {5}


def test_two_streams_on_same_source_store_each_row_once(
    spark, tiny, stream, store, land, tmp_path
):
    history = pq.read_table(f"{tiny}/bus_arrivals.parquet")
    land(history[:1000])
    land(history[1000:])
    per_file_stream = Stream(
        spark, stream.source_dir, f"{tmp_path}/other", files_per_batch=1
    )
    for query in (
        ingest.store_arrivals(stream, store, tiny),
        keep_rollups(per_file_stream, store),
    ):
        query.awaitTermination()
    ids = collect_column(spark.read.parquet(store.arrivals().path), "arrival_id")
    assert sorted(ids) == sorted(history["arrival_id"].to_pylist())
    assert_matches_sql(
        combine_rollups(store), tiny, streams_sql.ROLLUPS_WITHIN_LOOKBACK
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (keep_rollups, "stop_performance_hourly"),
        pytest.param(monitors.keep_trip_board, "trip_board", marks=pytest.mark.slow),
        pytest.param(
            monitors.track_delay_spells, "delay_spells", marks=pytest.mark.slow
        ),
        pytest.param(monitors.track_delay_jumps, "delay_jumps", marks=pytest.mark.slow),
        pytest.param(
            ingest.pass_unique_arrivals, "unique_arrivals", marks=pytest.mark.slow
        ),
    ],
    ids=["rollups", "board", "spells", "jumps", "unique"],
)
def test_small_batch_after_twenty_batches_does_not_rewrite_or_shuffle_whole_day(
    spark, stream, store, land, job, table
):
    def land_trips(minute, trip_numbers):
        arrivals = (
            make_arrival(
                minute + i,
                400 * i,
                trip_id=f"T{trip}",
                stop_id=f"S{trip}-{i}",
                arrival_id=trip,
            )
            for trip in trip_numbers
            for i in (0, 1)
        )
        land(made_up.arrow_table("bus_arrivals", made_up.arrivals(*arrivals)))

    def count_rows_by_file():
        paths = Path(store.path, table).rglob("*.parquet")
        return Counter({path: pq.read_metadata(path).num_rows for path in paths})

    per_file_stream = Stream(
        spark, stream.source_dir, stream.progress_dir, files_per_batch=1
    )
    for batch in range(20):
        land_trips(30 * batch, range(100 * batch, 100 * batch + 100))
    job(per_file_stream, store).awaitTermination()
    counts_before = count_rows_by_file()

    land_trips(30 * 7, [707, 9999])
    query = job(per_file_stream, store)
    query.awaitTermination()

    assert counts_before.total() >= 2000
    assert (
        0 < (count_rows_by_file() - counts_before).total() < counts_before.total() / 15
    )
    assert 0 < count_shuffled_rows(spark, query) < 200


def count_shuffled_rows(spark, query):
    tracker = spark.sparkContext.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_late_row_between_two_arrivals_retracts_delay_jump(deliver, store):
    deliver(
        monitors.track_delay_jumps,
        make_arrival(0, 0, stop_id="A"),
        make_arrival(10, 400, stop_id="C"),
    )
    assert collect_column(store.table("delay_jumps").read(), "delay_change") == [400]
    deliver(monitors.track_delay_jumps, make_arrival(5, 200, stop_id="B"))
    assert store.table("delay_jumps").read().count() == 0


def test_late_row_merges_delay_spells_across_midnight(deliver, store):
    before_midnight = 16 * 60 - 20
    first, middle, last = (
        make_arrival(before_midnight + offset, 400, stop_id="A")
        for offset in (0, 30, 60)
    )
    deliver(monitors.track_delay_spells, first, last)
    assert collect_column(store.table("delay_spells").read(), "delayed_count") == [1, 1]
    deliver(monitors.track_delay_spells, make_arrival(0, 0))
    deliver(monitors.track_delay_spells, middle)
    assert collect_column(store.table("delay_spells").read(), "delayed_count") == [3]


def test_alerts_are_retracted_and_state_expires_by_load_time(deliver, store):
    future_arrival = make_arrival(366 * 24 * 60, 0, loaded_at=EIGHT_AM)
    deliver(monitors.raise_route_alerts, future_arrival, *[make_arrival(0, 400)] * 11)
    assert (
        collect_column(store.table("route_alerts").read(), "delay_pct") == [100.0] * 4
    )

    just_before_cutoff = EIGHT_AM + timedelta(hours=72, microseconds=-1)
    deliver(
        monitors.raise_route_alerts,
        *[make_arrival(0, 0, loaded_at=just_before_cutoff)] * 11,
    )
    assert store.table("route_alerts").read().count() == 0

    query = deliver(monitors.raise_route_alerts, make_arrival(30 * 24 * 60, 0))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 8


def test_late_report_does_not_regress_trip_progress(deliver, store):
    deliver(
        monitors.keep_trip_board,
        make_arrival(10, 100, stop_id="B"),
        make_arrival(20, None, stop_id="C"),
    )
    late_load_time = EIGHT_AM + timedelta(days=30)
    deliver(
        monitors.keep_trip_board,
        make_arrival(0, 900, stop_id="A", loaded_at=late_load_time),
    )
    board_rows = collect_rows(
        store.table("trip_board").read(),
        "stop_id",
        "delay_seconds",
        "reports",
        "peak_delay",
    )
    assert board_rows == [("B", 100, 2, 900)]
