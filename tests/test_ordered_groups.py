"""Test that windows over sliced groups match standard windows and spread hot keys across tasks."""

from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_column, collect_rows
from timepoint.operators import ordered
from timepoint.operators.ordered import SLICE, OrderedGroups


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one key, some null keys and mostly null values."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 != 0 THEN STRING(id % 400) END AS key",
        "IF(id % 11 = 0, NULL, id % 3) AS step",
        "id",
        "IF(id % 430 IN (0, 1), id, NULL) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "slice_rows", [pytest.param(1, marks=pytest.mark.slow), 50, 10**6]
)
def test_window_functions_match_python_reference(skewed, keys, slice_rows):
    groups = OrderedGroups.cut(skewed, keys, ["step", "id"], 3000, slice_rows)
    df = groups.previous(skewed, "previous", ["id"])
    df = groups.nearest_before(df, "before", col("value"))
    df = groups.nearest_after(df, "after", col("value"))
    df = groups.running_sum(df, "so_far", col("id"))
    df = groups.total(df, "total", col("id"))

    expected = set()
    sorted_rows = collect_rows(
        skewed.orderBy(*keys, "step", "id"), "id", "value", *keys
    )
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[2:]):
        ids, values, *_ = zip(*group_rows)
        for i, row_id in enumerate(ids):
            before = next(
                (value for value in reversed(values[:i]) if value is not None), None
            )
            after = next(
                (value for value in values[i + 1 :] if value is not None), None
            )
            expected.add(
                (
                    row_id,
                    ids[i - 1] if i else None,
                    before,
                    after,
                    sum(ids[: i + 1]),
                    sum(ids),
                )
            )
    df = df.withColumn("previous", col("previous.id"))
    actual = collect_rows(df, "id", "previous", "before", "after", "so_far", "total")
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_skewed_group_is_split_into_balanced_slices(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "1 AS step", "id"
    )
    groups = OrderedGroups.cut(df, ["key"], ["step", "id"], 300_000, slice_rows=2000)
    assert (
        max(collect_column(groups.sliced(df).groupBy("key", SLICE).count(), "count"))
        < 4000
    )


def test_small_groups_are_not_split(spark):
    df = spark.range(300_000).selectExpr("id % 5000 AS key", "id")
    assert OrderedGroups.cut(df, ["key"], ["id"], 300_000, slice_rows=2000).cuts is None


@pytest.mark.parametrize(("one_row_in", "is_cut"), [(3, True), (30, False)])
def test_only_groups_larger_than_a_partition_are_split_by_default(
    spark, one_row_in, is_cut
):
    df = spark.range(30_000_000).selectExpr(
        f"IF(id % {one_row_in} = 0, 0, id) AS key", "id"
    )
    assert (OrderedGroups.of(df, ["key"], ["id"]).cut_count > 0) == is_cut


def test_slice_size_grows_when_split_point_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 16)
    df = spark.range(50_000)
    groups = OrderedGroups.cut(df, [], ["id"], 50_000, slice_rows=100)
    assert 4 <= groups.cut_count <= 16
    assert (
        groups.running_sum(df, "place", lit(1)).filter("place = id + 1").count()
        == 50_000
    )
