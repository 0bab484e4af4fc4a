"""Tests that store maintenance minimizes reads while still writing each row exactly once."""

import uuid
from datetime import timedelta

import pytest

from tests import made_up
from tests.compare import collect_column, collect_rows
from tests.shuffles import count_input_rows
from timepoint.plans import compaction, history
from timepoint.sources.published import ConflictError
from timepoint.sources.tables import read_table


def make_arrivals_on_day(day, ids, **overrides):
    scheduled_time = made_up.START + timedelta(days=day, hours=8)
    base_row = {"scheduled_time": scheduled_time, "stop_id": "A", **overrides}
    return made_up.arrivals(
        *(base_row | {"arrival_id": arrival_id} for arrival_id in ids)
    )


@pytest.fixture
def rows_read(spark):
    """Return a helper that calls a function and counts the input rows of its Spark jobs."""

    def measure(function, *args):
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            function(*args)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return count_input_rows(spark, job_group)

    return measure


def test_appends_new_rows_without_extra_scans(spark, tmp_path, store, rows_read):
    def append(name, rows):
        tables_dir = made_up.write_tables(tmp_path / name, {"bus_arrivals": rows})
        arrivals_df = read_table(spark, tables_dir, "bus_arrivals")
        return rows_read(history.append_unstored, arrivals_df, store.arrivals())

    assert append("first", make_arrivals_on_day(0, range(1000))) == 1000
    # The batch is scanned twice and the existing partition once, even though one event is resent.
    assert (
        3000
        <= append(
            "second",
            make_arrivals_on_day(0, [1000])
            + make_arrivals_on_day(1, range(1001, 2000)),
        )
        < 3100
    )
    assert sorted(collect_column(store.arrivals().read(), "arrival_id")) == list(
        range(2000)
    )


def test_skips_only_rows_whose_full_key_already_exists(frame, store):
    table = store.arrivals()
    edge_cases = (
        make_arrivals_on_day(0, [1, 1])
        + make_arrivals_on_day(0, [2], trip_id=None)
        + make_arrivals_on_day(0, [3], stop_id="")
    )
    for rows in ([], edge_cases, [], edge_cases + make_arrivals_on_day(1, [1])):
        history.append_unstored(frame("bus_arrivals", rows), table)
    duplicate_df = frame("bus_arrivals", make_arrivals_on_day(0, [1]))
    history.append_unstored(
        duplicate_df.withColumn("arrival_id", duplicate_df.arrival_id.cast("int")),
        table,
    )

    stored_df = table.read().selectExpr("day(scheduled_date)", "arrival_id")
    assert sorted(collect_rows(stored_df)) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 1),
    ]


def test_stored_null_scheduled_time_does_not_block_later_appends(frame, store):
    null_time_rows = [
        row | {"scheduled_time": None} for row in make_arrivals_on_day(0, [1])
    ]
    for rows in (
        null_time_rows + make_arrivals_on_day(0, [2]),
        make_arrivals_on_day(0, [2, 3]),
    ):
        history.append_unstored(frame("bus_arrivals", rows), store.arrivals())
    assert sorted(collect_column(store.arrivals().read(), "arrival_id")) == [1, 2, 3]


@pytest.mark.parametrize("earlier", [[], [1]], ids=["empty", "filled"])
def test_concurrently_created_partition_raises_conflict(
    frame, store, monkeypatch, earlier
):
    table = store.arrivals()
    original_append = history.append_arrivals
    history.write_arrivals(
        frame("bus_arrivals", make_arrivals_on_day(0, earlier)), table
    )
    arrivals_df = frame("bus_arrivals", make_arrivals_on_day(1, [2]))

    def append_after_concurrent_write(*args, **kwargs):
        original_append(arrivals_df, table, None)
        original_append(*args, **kwargs)

    monkeypatch.setattr(history, "append_arrivals", append_after_concurrent_write)
    with pytest.raises(ConflictError):
        history.append_unstored(arrivals_df, table)
    assert sorted(collect_column(table.read(), "arrival_id")) == [*earlier, 2]


def test_computes_sizes_and_statistics_in_one_scan(frame, store, rows_read):
    rows = make_arrivals_on_day(0, [1, 1], delay_seconds=5) + make_arrivals_on_day(
        1, [2], delay_seconds=None
    )
    history.write_arrivals(frame("bus_arrivals", rows), store.arrivals())
    assert rows_read(compaction.day_sizes, store.arrivals(), "delay_sum") == len(rows)
    sizes_df = compaction.day_sizes(store.arrivals(), "delay_sum").orderBy(
        "scheduled_date"
    )
    assert collect_rows(sizes_df, "rows", "delay_sum") == [(2, 10), (1, None)]
