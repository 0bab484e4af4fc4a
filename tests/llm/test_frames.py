"""Tests that the shared DataFrame helpers stay exact with saturated prefilters and skewed keys."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.compare import row_multiset, collect_column
from timepoint.llm import frames


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_prefiltered_join_is_exact_with_saturated_filter(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", 2)
    large_df = spark.range(1000).selectExpr("id AS value", "nullif(id % 700, 0) AS key")
    small_df = spark.range(0, 900, 9).selectExpr("INT(id) AS key", "-id AS other")
    expected_df = large_df.join(small_df, "key", how)
    assert row_multiset(
        frames.prefiltered_join(large_df, small_df, "key", how), *expected_df.columns
    ) == row_multiset(expected_df)


def test_preceding_weight_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(8000).selectExpr("id AS doc_id", "0 AS key")
    result_df = frames.with_preceding_weight(
        skewed_df, "ahead", ["key"], lit(2), ["doc_id"]
    )
    assert sorted(collect_column(result_df, "ahead")) == list(range(0, 16_000, 2))
    partition_sizes = row_multiset(
        result_df.select(spark_partition_id(), col("ahead") >= 0)
    )
    assert max(partition_sizes.values()) < 8000 / 3
