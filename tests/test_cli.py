"""End-to-end CLI tests covering the lifecycle of a store."""

import shlex

import pytest

from timepoint.cli import main


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def execute(line):
        main(shlex.split(line))
        return capsys.readouterr().out

    return execute


def test_lifecycle_from_release_load_to_table_maintenance(run, tiny, store, tmp_path):
    store_dir = store.path
    observed_path = f"{tiny}/bus_arrivals.parquet"
    run(f"load-release {tiny} {store_dir} --service-date 2024-01-15 --seed 1")
    modelled_count = store.arrivals().read().count()
    for _ in range(2):
        run(f"append {observed_path} {store_dir} --batch first-fortnight")
    total = modelled_count + store.spark.read.parquet(observed_path).count()

    run(f"refresh-recent {store_dir} --as-of 2024-01-15T12:30")
    run(f"refresh {store_dir} --end 2024-01-16")
    output = run(
        f"sql {store_dir} 'SELECT sum(total_arrivals) AS n FROM system_performance_hourly'"
    )
    assert f"{total}|" in output

    assert run(f"compact {store_dir} --as-of 2024-01-15T12:30").count("2024-01-0") == 7
    run(f"maintain {observed_path} {store_dir} --as-of 2024-01-16T12:30")
    assert store.spark.read.parquet(f"{store_dir}/bus_arrivals").count() == total
    run(f"serve-reports {store_dir} {store_dir}/served --wanted delay_statistics")
    assert store.section("served").report("delay_statistics").read().first()[0] == total
    assert "Europe/Berlin" in run(f"time-zones {tiny}")
    assert "R1" in run(
        f"scan {store_dir} --start 2024-01-03 --route-id R1 --delayed-only"
    )

    run(f"stream health {tiny}/bus_arr*.parquet {store_dir} {tmp_path}/progress")
    assert store.table("route_health").read().count() > 0

    run(f"merge-trips {tiny} {store_dir}")
    run(f"expand-timetable {tiny} {store_dir} --first 2024-01-15 --last 2024-01-16")
    run(f"reload trips {tiny} {store_dir} --cascade")
    assert store.arrivals().read().count() == 0


def test_query_accepts_options_and_saves_result(run, spark, sample, tmp_path):
    run(f"--save {tmp_path}/result query worst_stops {sample} --hour 17 --limit 3")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


@pytest.mark.parametrize(
    "line",
    ["", "query nothing here", "refresh-recent store", "compact store --as-of soon"],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_invalid_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="has no routes.txt"):
        run(f"load-dimensions {tmp_path} {tmp_path}/store")
