"""Tests for published tables, the arrival history, compaction and rollups."""

from datetime import timedelta
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    row_multiset,
    collect_column,
    collect_rows,
    sql_rows,
)
from tests.conftest import Stopped
from timepoint.functions.clock import utc
from timepoint.plans import compaction, history, maintenance, rollups
from timepoint.plans.report_suite import serve_reports
from timepoint.queries import reports_sql, storage, storage_sql
from timepoint.queries.rollups import worst_routes_from_rollup
from timepoint.sources import files
from timepoint.sources.published import Batch, ConflictError
from timepoint.sources.staging import get_backup_folder
from timepoint.sources.tables import read_table

AS_OF = utc("2024-01-15 12:30")


def data_files(table, day=""):
    return set(Path(table.path).glob(f"*{day}/*.parquet"))


def assert_is_plain_parquet(table):
    """Assert that Parquet readers see each row once and no stale partitions or backups remain."""
    stored_df = table.read()
    assert row_multiset(
        table.spark.read.parquet(table.path), *stored_df.columns
    ) == row_multiset(stored_df)
    [(duckdb_count,)] = duckdb.sql(
        f"SELECT count(*) FROM '{table.path}/**/*.parquet'"
    ).fetchall()
    assert duckdb_count == stored_df.count()
    subdirs = {path.name for path in Path(table.path).iterdir() if path.is_dir()}
    assert subdirs == {
        f"scheduled_date={day}" for (day,) in row_multiset(stored_df, "scheduled_date")
    }
    assert not list(Path(get_backup_folder(table.path)).parent.rglob("*.parquet"))


@pytest.fixture
def at(frame):
    """Build arrivals scheduled at the given January 2024 times, such as ``"05 08:30"``."""

    def build_arrivals(*times, **common_fields):
        overrides = (
            {"scheduled_time": utc(f"2024-01-{time}"), **common_fields}
            for time in times
        )
        return frame("bus_arrivals", made_up.arrivals(*overrides))

    return build_arrivals


@pytest.fixture
def stored_history(spark, tiny, store):
    history.write_arrivals(read_table(spark, tiny, "bus_arrivals"), store.arrivals())
    return store.arrivals()


class TestPublishedTable:
    def test_failed_write_preserves_existing_rows(self, spark, store):
        table = store.table("numbers")
        table.replace(spark.range(3))
        with pytest.raises(PySparkException):
            table.replace(
                spark.range(99).selectExpr("IF(id < 98, id, raise_error('lost')) AS id")
            )
        assert table.read().count() == 3

    def test_replace_backs_up_previous_run_and_preserves_user_files(
        self, spark, store, new_run
    ):
        table = store.table("numbers")
        table.replace(spark.range(3))
        user_file = Path(table.path, "notes.txt")
        user_file.write_text("kept by the owner")

        new_run()
        table.replace(spark.range(4))
        table.replace(spark.range(5))

        assert table.read().count() == 5
        assert spark.read.parquet(get_backup_folder(table.path)).count() == 3
        assert user_file.exists()

    @pytest.mark.parametrize("moves_done", [0, 1, 3, 5, 7])
    def test_commit_interrupted_between_moves_completes_on_next_access(
        self, at, store, new_run, moves_done
    ):
        table = store.arrivals()
        move = files.move_if_present
        moves_left = iter(range(moves_done))
        history.write_arrivals(at("01 08:00", "02 08:00"), table)
        new_run()

        def move_or_fail(*args):
            if next(moves_left, None) is None:
                raise Stopped
            move(*args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(files, "move_if_present", move_or_fail)
            history.write_arrivals(
                at("02 09:00", "03 09:00"), table, batch=Batch("second")
            )
        new_run()

        assert table.has_taken(Batch("second"))
        times = collect_column(store.spark.read.parquet(table.path), "scheduled_time")
        assert sorted(f"{time:%d %H}" for time in times) == ["02 09", "03 09"]
        assert table.partitions() == {"2024-01-02", "2024-01-03"}

    def test_concurrent_writes_to_different_partitions_do_not_conflict(
        self, stored_history, at
    ):
        initial_count = stored_history.read().count()

        def union_with_concurrent_append(stored_df, new_df):
            history.append_arrivals(at("14 08:00"), stored_history, Batch("live"))
            return stored_df.union(new_df)

        stored_history.merge(
            history.add_derived_columns(at("03 08:00")), union_with_concurrent_append
        )
        assert stored_history.read().count() == initial_count + 2
        assert stored_history.has_taken(Batch("live"))

    def test_append_allows_missing_columns_and_rejects_new_columns(self, spark, store):
        table = store.table("numbers")
        table.append(spark.range(1).selectExpr("'first' AS old", "id"))
        table.append(spark.range(1, 2))
        with pytest.raises(ValueError, match="no column new"):
            table.append(spark.range(2, 3).selectExpr("'third' AS new", "id"))
        assert collect_rows(spark.read.parquet(table.path).orderBy("id")) == [
            ("first", 0),
            (None, 1),
        ]

    def test_create_text_does_not_overwrite_existing_file(self, spark, tmp_path):
        files.create_text(spark, f"{tmp_path}/1.json", "first")
        with pytest.raises(FileExistsError):
            files.create_text(spark, f"{tmp_path}/1.json", "second")
        assert files.read_text(spark, f"{tmp_path}/1.json") == "first"

    def test_conflicting_merge_preserves_concurrently_appended_rows(self, spark, store):
        table = store.table("numbers")
        table.replace(spark.range(3))

        def union_with_concurrent_append(stored_df, new_df):
            store.table("numbers").append(spark.range(3, 5))
            return stored_df.union(new_df)

        with pytest.raises(ConflictError):
            table.merge(spark.range(5, 9), union_with_concurrent_append)
        assert store.table("numbers").read().count() == 5

    def test_reading_unpublished_table_fails(self, store):
        with pytest.raises(FileNotFoundError):
            store.table("numbers").read()


class TestHistory:
    def test_table_stays_plain_parquet_after_reruns_and_maintenance(
        self, spark, tiny, store
    ):
        table = store.arrivals()
        for _ in range(2):
            storage.write_arrivals_by_date(spark, tiny, output_dir=store.path)
            rollups.refresh_rollup(table.read(), store, "route")
        assert table.read().count() == read_table(spark, tiny, "bus_arrivals").count()
        assert_is_plain_parquet(table)
        compaction.compact_arrivals(table, AS_OF)
        assert_is_plain_parquet(table)
        rollups.refresh_rollup(
            table.read().limit(0), store, "route", utc("2024-01-05 12:00")
        )
        assert_is_plain_parquet(store.rollup("route"))

    def test_route_filter_skips_row_groups_in_warm_partition(
        self, spark, sample, store, configure
    ):
        configure(
            {"parquet.block.row.count.limit": 100, "spark.sql.adaptive.enabled": False}
        )
        day_df = history.within(
            read_table(spark, sample, "bus_arrivals"), None, utc("2024-01-02")
        )
        history.write_arrivals(day_df, store.arrivals())

        route_df = store.arrivals().read().filter("route_id = 'R1'")
        match_count = len(route_df.collect())

        scan = route_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            0
            < match_count
            <= scan.metrics().apply("numOutputRows").value()
            <= match_count + 200
        )
        assert match_count + 200 < day_df.count() / 4

    def test_append_is_idempotent_after_failure(
        self, at, store, stop_before_publishing
    ):
        table = store.arrivals()
        history.write_arrivals(at("01 08:00", "02 23:59"), table)
        late_df = at("01 09:00", "03 00:00")
        stop_before_publishing("bus_arrivals")
        with pytest.raises(Stopped):
            history.append_arrivals(late_df, table, Batch("late"))
        for _ in range(2):
            history.append_arrivals(late_df, table, Batch("late"))
        assert sorted(
            day.day for day in collect_column(table.read(), "scheduled_date")
        ) == [1, 1, 2, 3]

    def test_upsert_keeps_latest_record_and_leaves_other_partitions_unchanged(
        self, at, store
    ):
        table = store.arrivals()
        history.upsert_latest(at("01 08:00", "02 08:00", delay_seconds=5), table)
        other_partition_files = data_files(table, "02")
        revised_df = at("01 08:00", delay_seconds=None, loaded_at=AS_OF)
        for updates_df in (revised_df, revised_df, at("01 08:00", delay_seconds=9)):
            history.upsert_latest(updates_df, table)
        assert collect_column(
            table.read().orderBy("scheduled_time"), "delay_seconds"
        ) == [None, 5]
        assert data_files(table, "02") == other_partition_files

    def test_scan_uses_half_open_range_and_sorts_newest_first(self, at, store):
        table = store.arrivals()
        history.write_arrivals(
            at("01 07:59", "01 08:00", "02 09:00", "02 09:00", "03 00:00"), table
        )
        range_df = history.scan_arrivals(
            table, utc("2024-01-01 08:00"), utc("2024-01-03")
        )
        assert collect_column(range_df, "arrival_id") == [3, 4, 2]
        stop_df = history.scan_arrivals(table, route_id="R1", stop_id="S5")
        assert collect_column(stop_df, "arrival_id") == [5]
        assert history.scan_arrivals(table, trip_id="").count() == 0

    def test_each_lookup_is_sorted_newest_first(self, spark, sample):
        rows = collect_rows(storage.scan_arrivals(spark, sample))
        for _, lookup_rows in groupby(rows, key=lambda row: row[0]):
            sort_keys = [
                (scheduled, -arrival_id) for _, arrival_id, scheduled, *_ in lookup_rows
            ]
            assert sort_keys == sorted(sort_keys, reverse=True)


class TestCompaction:
    def test_cold_partitions_are_rewritten_sorted_by_route_then_newest_first(
        self, stored_history
    ):
        rows = row_multiset(stored_history.read())
        warm_files = data_files(stored_history, "08")

        compacted_days = compaction.compact_arrivals(stored_history, AS_OF)

        assert compacted_days == {f"2024-01-0{day}" for day in range(1, 8)}
        assert row_multiset(stored_history.read()) == rows
        assert data_files(stored_history, "08") == warm_files
        for path in set().union(
            *(data_files(stored_history, day) for day in compacted_days)
        ):
            file = pq.ParquetFile(path)
            sort_keys = [
                (row["route_id"], AS_OF - row["scheduled_time"])
                for row in file.read().to_pylist()
            ]
            assert sort_keys == sorted(sort_keys)
            scheduled_time_metadata = file.metadata.row_group(0).column(1)
            assert scheduled_time_metadata.compression == "ZSTD"
            assert scheduled_time_metadata.statistics.has_min_max

    def test_only_partitions_with_new_rows_are_recompacted(self, stored_history, at):
        compaction.compact_arrivals(stored_history, AS_OF)
        assert compaction.compact_arrivals(stored_history, AS_OF) == set()
        history.append_arrivals(at("03 08:00"), stored_history, Batch("late"))
        assert compaction.compact_arrivals(stored_history, AS_OF) == {"2024-01-03"}
        assert compaction.compact_arrivals(stored_history, utc("2024-01-16")) == {
            "2024-01-08"
        }

    def test_failure_does_not_lose_or_duplicate_rows(
        self, stored_history, stop_before_publishing
    ):
        rows = row_multiset(stored_history.read())
        stop_before_publishing("bus_arrivals")
        with pytest.raises(Stopped):
            compaction.compact_arrivals(stored_history, AS_OF)
        assert row_multiset(stored_history.read()) == rows
        assert len(compaction.compact_arrivals(stored_history, AS_OF)) == 7
        assert row_multiset(stored_history.read()) == rows

    def test_detects_missing_or_modified_rows(self, stored_history):
        df = stored_history.read()
        changed_df = df.withColumn(
            "stop_sequence", expr("IF(arrival_id = 7, -1, stop_sequence)")
        )
        for corrupted_df in (df.filter("arrival_id != 7"), changed_df):
            with pytest.raises(compaction.CompactionError):
                compaction.require_same_rows(df, corrupted_df)

    def test_storage_savings_match_file_sizes_on_disk(self, stored_history):
        def get_partition_bytes():
            return sum(path.stat().st_size for path in data_files(stored_history, "03"))

        sizes_before = compaction.day_sizes(stored_history)
        bytes_before = get_partition_bytes()
        compaction.compact_arrivals(stored_history, AS_OF)
        savings_df = compaction.storage_savings(
            sizes_before, compaction.day_sizes(stored_history)
        )
        day_df = savings_df.filter("day(scheduled_date) = 3")
        assert collect_rows(day_df, "bytes_before", "bytes_after") == [
            (bytes_before, get_partition_bytes())
        ]

    def test_only_cold_partitions_shrink(self, spark, data_dir):
        savings = collect_rows(storage.storage_savings(spark, data_dir))
        expected = {
            day: rows
            for day, rows, *_ in sql_rows(data_dir, storage_sql.ARRIVALS_PER_DAY)
        }
        assert len(savings) == len(expected)
        for (
            day,
            compacted,
            rows_before,
            rows_after,
            old_size,
            new_size,
            saved_pct,
        ) in savings:
            assert rows_before == rows_after == expected[day]
            assert compacted == (str(day) <= "2024-01-07")
            assert (
                (new_size < old_size or rows_before < 1000)
                if compacted
                else new_size == old_size
            )
            assert saved_pct == pytest.approx(
                100 - 100 * new_size / old_size, abs=0.0501
            )


class TestUpkeep:
    def test_three_maintenance_runs_produce_expected_partitions(
        self, spark, data_dir, store
    ):
        days_df = storage.maintain_store(spark, data_dir, output_dir=store.path)
        assert_matches_sql(
            days_df.drop("live_bytes"), data_dir, storage_sql.DAYS_AFTER_MAINTENANCE
        )
        for day, size in collect_rows(days_df, "scheduled_date", "live_bytes"):
            assert size == sum(
                path.stat().st_size for path in data_files(store.arrivals(), day)
            )

    def test_maintenance_recovers_from_failure_and_handles_replayed_rows(
        self, at, store, stop_before_publishing, new_run
    ):
        times = ["01 08:00", "02 08:00", "14 08:00"]
        stop_before_publishing("system_performance_hourly")
        with pytest.raises(Stopped):
            maintenance.maintain_store(at(*times), store, AS_OF)
        retry = maintenance.maintain_store(at(*times), store, AS_OF)
        assert (retry.compacted_days, retry.replaced_bytes) == (
            ["2024-01-01", "2024-01-02"],
            0,
        )
        assert store.rollup("system").read().count() == 3
        assert_is_plain_parquet(store.arrivals())

        new_run()
        next_run = maintenance.maintain_store(at(*times, "02 09:00"), store, AS_OF)
        assert next_run.compacted_days == ["2024-01-02"]
        assert (
            next_run.bytes_before > next_run.bytes_after > next_run.replaced_bytes > 0
        )
        assert store.spark.read.parquet(store.arrivals().path).count() == 4


class TestServing:
    def test_serves_reports_from_rollups_without_arrivals_table(
        self, spark, tiny, store
    ):
        store.table("routes").replace(read_table(spark, tiny, "routes"))
        rollups.build_rollup(read_table(spark, tiny, "bus_arrivals"), store, "route")
        rollup_files = data_files(store.rollup("route"))

        with pytest.raises(FileNotFoundError, match="system_performance_hourly"):
            serve_reports(
                store, store.path, ["worst_routes", "cumulative_delay"], {}, store
            )
        assert not store.report("worst_routes").exists()
        served_df = serve_reports(store, store.path, ["worst_routes"], {}, store)[
            "worst_routes"
        ]

        for report_df in (
            served_df,
            worst_routes_from_rollup(spark, store.path, store.path),
        ):
            assert_matches_sql(report_df, tiny, reports_sql.WORST_ROUTES)
        assert data_files(store.rollup("route")) == rollup_files


class TestRefresh:
    @staticmethod
    def hours(store, name="system"):
        counts_df = (
            store.rollup(name).read().groupBy("hour_bucket").sum("total_arrivals")
        )
        return {f"{hour:%d %H}": count for hour, count in collect_rows(counts_df)}

    def test_refreshes_only_hours_fully_inside_time_range(self, at, store):
        times = ("01 08:45", "01 09:00", "01 10:59", "01 11:10")
        rollups.build_rollups(at(*times), store)
        for _ in range(2):
            result = rollups.refresh_all(
                at(*times * 2), store, utc("2024-01-01 08:30"), utc("2024-01-01 11:30")
            )
        for name in rollups.ROLLUP_KEYS:
            assert self.hours(store, name) == {
                "01 08": 1,
                "01 09": 2,
                "01 10": 2,
                "01 11": 1,
            }
        assert result[:2] == (utc("2024-01-01 09:00"), utc("2024-01-01 11:00"))
        assert list(result.step_secs) == ["route", "stop", "system"]

    def test_time_range_without_a_full_hour_is_a_noop(self, at, store):
        rollups.build_rollup(at("01 08:20"), store, "system")
        rollups.refresh_rollup(
            at(), store, "system", utc("2024-01-01 08:10"), utc("2024-01-01 08:50")
        )
        assert self.hours(store) == {"01 08": 1}

    def test_removes_empty_hours_and_partitions(self, at, store):
        rollups.build_rollup(
            at("01 08:00", "02 08:00", "02 20:00", "03 08:00", "04 08:00"),
            store,
            "stop",
        )
        first_partition_files = data_files(store.rollup("stop"), "01")
        rollups.refresh_rollup(
            at("04 09:00"), store, "stop", start=utc("2024-01-02 12:00")
        )
        assert self.hours(store, "stop") == {"01 08": 1, "02 08": 1, "04 09": 1}
        assert store.rollup("stop").partitions() == {
            "2024-01-01",
            "2024-01-02",
            "2024-01-04",
        }
        assert data_files(store.rollup("stop"), "01") == first_partition_files

    def test_maintenance_uses_three_day_lookback_and_full_refresh_backfills(
        self, at, store
    ):
        loaded_df = at(
            "10 12:00",
            "13 12:00",
            "15 10:59",
            "15 11:00",
            loaded_at=AS_OF - timedelta(seconds=1),
        )
        arrivals = loaded_df.union(at("14 08:00", loaded_at=AS_OF))
        rollups.refresh_recent(arrivals, store, AS_OF)
        assert self.hours(store) == {"13 12": 1, "15 10": 1}
        assert rollups.repair_rollup(arrivals, store, "system").count() == 3
        assert len(self.hours(store)) == 5

    def test_interrupted_refresh_preserves_existing_hours(
        self, at, store, stop_before_publishing
    ):
        rollups.build_rollups(at("01 08:00", "01 12:00"), store)
        arrivals = at("01 12:00", "01 12:30")
        noon = utc("2024-01-01 12:00")
        stop_before_publishing("stop_performance_hourly")
        with pytest.raises(Stopped):
            rollups.refresh_all(arrivals, store, noon)
        assert self.hours(store, "stop") == {"01 08": 1, "01 12": 1}
        rollups.refresh_all(arrivals, store, noon)
        assert (
            self.hours(store, "stop") == self.hours(store) == {"01 08": 1, "01 12": 2}
        )

    def test_rejects_unknown_rollup(self, at, store):
        with pytest.raises(ValueError, match="route, stop, system"):
            rollups.refresh_rollup(at(), store, "trip")
