"""Tests that batches too large to broadcast update the rollups with few scans and shuffles."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import assert_matches_sql, collect_rows
from tests.shuffles import count_input_rows, get_shuffle_metrics
from timepoint.plans.rollups import refresh_rollup, combine_rollups
from timepoint.queries.streams_sql import ROLLUPS_WITHIN_LOOKBACK
from timepoint.streaming.rollups import keep_rollups
from timepoint.streaming.stream import Stream

EIGHT_AM = made_up.START + timedelta(hours=8)
LATE_ARRIVAL_FIELDS = {"loaded_at": EIGHT_AM + timedelta(days=9)}


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Return a function that streams synthetic arrivals, scheduled at 08:00 by default."""
    (tmp_path / "landing").mkdir()
    stream = Stream(spark, f"{tmp_path}/landing", f"{tmp_path}/progress")
    file_ids = count()

    def run_batch(*overrides):
        rows = made_up.arrivals(
            *({"scheduled_time": EIGHT_AM, "stop_id": "A", **o} for o in overrides)
        )
        table = made_up.arrow_table("bus_arrivals", rows)
        pq.write_table(table, f"{stream.source_dir}/{next(file_ids)}")
        query = keep_rollups(stream, store)
        query.awaitTermination()
        return query

    return run_batch


def arrival_totals_by_group(store):
    return dict(
        collect_rows(combine_rollups(store).groupBy("group_id").sum("total_arrivals"))
    )


def test_new_hours_are_aggregated_without_a_join(spark, tmp_path, store, configure):
    rows = made_up.arrivals(*({"delay_seconds": delay} for delay in range(2000)))
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    (tmp_path / "landing").mkdir()
    stream = Stream(spark, f"{tmp_path}/landing", f"{tmp_path}/progress")

    for index, batch in enumerate([rows[1:100], rows[:1] + rows[100:]]):
        pq.write_table(
            made_up.arrow_table("bus_arrivals", batch), f"{stream.source_dir}/{index}"
        )
        query = keep_rollups(stream, store)
        query.awaitTermination()
        assert 0 < get_shuffle_metrics(spark, query.runId).rows < 4 * len(batch)

    data_dir = made_up.write_tables(tmp_path / "whole", {"bus_arrivals": rows})
    assert_matches_sql(combine_rollups(store), data_dir, ROLLUPS_WITHIN_LOOKBACK)


def test_rollups_share_batch_and_history_scans(spark, store, deliver):
    batch_size = 1000
    first_query, second_query = (deliver(*[{}] * batch_size) for _ in range(2))
    # The history is scanned twice. A batch is scanned twice, or three times for existing hours.
    assert batch_size < count_input_rows(spark, first_query.runId) < 4.5 * batch_size
    assert batch_size < count_input_rows(spark, second_query.runId) < 7.5 * batch_size
    assert arrival_totals_by_group(store) == dict.fromkeys(
        ["R1", "A", ""], 2 * batch_size
    )


def test_accepts_empty_batches_and_null_ids_or_load_times(store, deliver):
    deliver()
    deliver(LATE_ARRIVAL_FIELDS, {"loaded_at": None})
    deliver(LATE_ARRIVAL_FIELDS)
    assert arrival_totals_by_group(store) == {}

    deliver(
        {"delay_seconds": None},
        {"route_id": None, "stop_id": None, "delay_seconds": None},
    )
    assert store.arrivals().read().count() == 5
    route_totals = collect_rows(
        store.rollup("route").read(), "route_id", "total_arrivals"
    )
    assert dict(route_totals) == {"R1": 1, None: 1}
    assert collect_rows(
        store.rollup("system").read(), "total_arrivals", "delay_sum"
    ) == [(2, None)]


def test_late_arriving_rows_count_only_in_refreshed_rollups(store, deliver):
    deliver(
        {},
        {"scheduled_time": EIGHT_AM + timedelta(hours=1)},
        *[LATE_ARRIVAL_FIELDS] * 3,
    )
    refresh_rollup(store.arrivals().read(), store, "route")
    deliver({})
    assert arrival_totals_by_group(store) == {"R1": 5, "A": 3, "": 3}

    refresh_rollup(store.arrivals().read(), store, "system")
    deliver({"route_id": "R2"})
    assert arrival_totals_by_group(store) == {"R1": 5, "R2": 1, "A": 4, "": 6}
