"""Tests that large batches are deduplicated exactly, with few scans and shuffles."""

import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq

from tests import made_up
from tests.compare import collect_column
from tests.shuffles import count_input_rows, get_shuffle_metrics
from timepoint.operators.keys import flag_possible
from timepoint.plans import history
from timepoint.schemas import EVENT_KEY, REPORT_ORDER
from timepoint.streaming.ingest import pass_unique_arrivals
from timepoint.streaming.stream import Stream


def test_non_duplicate_reports_are_shuffled_once(spark, tmp_path, store, configure):
    # Use long, random trip IDs so that they dominate the shuffle size.
    rng, id_bytes = random.Random(6), 2000
    rows = made_up.arrivals(
        *({"trip_id": rng.randbytes(id_bytes // 2).hex()} for _ in range(999))
    )
    duplicates = [row | {"arrival_id": row["arrival_id"] + 5000} for row in rows[::100]]
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    (tmp_path / "landing").mkdir()
    stream = Stream(spark, f"{tmp_path}/landing", f"{tmp_path}/progress")

    for index, batch in enumerate([rows[:500], duplicates + rows[500:]]):
        pq.write_table(
            made_up.arrow_table("bus_arrivals", batch), f"{stream.source_dir}/{index}"
        )
        query = pass_unique_arrivals(stream, store)
        query.awaitTermination()
        assert (
            0
            < get_shuffle_metrics(spark, query.runId).bytes
            < 1.3 * id_bytes * len(batch)
        )

    stored_ids = collect_column(store.table("unique_arrivals").read(), "arrival_id")
    assert sorted(stored_ids) == [row["arrival_id"] for row in rows]


def test_saturated_bloom_filter_drops_only_true_duplicates(frame, store, monkeypatch):
    monkeypatch.setattr(history, "flag_possible", partial(flag_possible, most_words=1))
    rows = made_up.arrivals(*[{}] * 200)
    duplicates = [row | {"arrival_id": row["arrival_id"] + 5000} for row in rows[::5]]
    for batch in (rows[:100], duplicates + rows[100:]):
        batch_df = frame("bus_arrivals", batch)
        history.append_unstored(
            batch_df, store.arrivals(), EVENT_KEY, first_by=REPORT_ORDER
        )
    assert sorted(collect_column(store.arrivals().read(), "arrival_id")) == list(
        range(1, 201)
    )


def test_batch_for_new_day_is_scanned_at_most_three_times(spark, tmp_path, store):
    (tmp_path / "landing").mkdir()
    stream = Stream(spark, f"{tmp_path}/landing", f"{tmp_path}/progress")
    times = [made_up.START + timedelta(days=day) for day in (0, 1) for _ in range(1000)]
    rows = made_up.arrivals(*({"scheduled_time": time} for time in times))

    for index, batch in enumerate([rows[:1000], rows[1000:]]):
        batch.append(batch[0] | {"arrival_id": 5000 + index})
        pq.write_table(
            made_up.arrow_table("bus_arrivals", batch), f"{stream.source_dir}/{index}"
        )
        query = pass_unique_arrivals(stream, store)
        query.awaitTermination()
        assert len(batch) <= count_input_rows(spark, query.runId) < 3.1 * len(batch)

    stored_ids = collect_column(store.table("unique_arrivals").read(), "arrival_id")
    assert sorted(stored_ids) == [row["arrival_id"] for row in rows]


def test_keeps_first_report_with_duplicates_nulls_and_empty_batches(frame, store):
    next_day = {"scheduled_time": made_up.START + timedelta(days=1)}
    null_delay, null_trip, next_day_row = made_up.arrivals(
        {"delay_seconds": None}, {"trip_id": None}, next_day
    )

    def make_duplicates(row):
        return [
            row | {"arrival_id": arrival_id, "delay_seconds": 7}
            for arrival_id in range(10, 60)
        ]

    first_batch = [
        *make_duplicates(null_delay),
        null_delay,
        null_delay,
        *make_duplicates(null_trip),
        null_trip,
    ]
    second_batch = [
        *make_duplicates(null_delay),
        null_trip,
        *make_duplicates(next_day_row),
        next_day_row,
    ]
    for batch in ([], first_batch, [], second_batch):
        batch_df = frame("bus_arrivals", batch)
        history.append_unstored(
            batch_df, store.arrivals(), EVENT_KEY, first_by=REPORT_ORDER
        )
    # A key containing a null is deduplicated within a batch, but never matches a stored key.
    assert sorted(collect_column(store.arrivals().read(), "arrival_id")) == [1, 2, 2, 3]
