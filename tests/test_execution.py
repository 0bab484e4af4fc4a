"""Tests for scratch storage and concurrent job execution."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from timepoint import execution
from timepoint.execution import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    materialize_with_metrics,
    release,
    scratch_folder,
    scratch_scope,
)
from timepoint.sources import files


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or execution.scratch_root(
        spark
    )
    assert all(urlparse(checkpoint_dir).path in path for path in written_files)


def test_unset_checkpoint_dir_falls_back_to_tmp_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(execution, "CHECKPOINT_SETTING", "spark.timepoint.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert execution.scratch_root(spark).startswith(files.qualify_path(spark, "/tmp"))
    monkeypatch.setattr(execution, "runs_locally", lambda spark: False)
    with pytest.raises(RuntimeError, match="all executors share"):
        materialize(spark.range(3))


def test_release_deletes_only_materialized_results(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(spark.range(3))
    paths = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, materialized_df)
    ]
    release(source_df)
    release(materialized_df)
    assert [path.exists() for path in paths] == [True, False]


def test_concurrent_writes_preserve_session_config(spark, configure):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    run_concurrently(spark, *[lambda: materialize(spark.range(3))] * 3)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_concurrent_jobs_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.job.description", "nightly")
    descriptions = run_concurrently(
        spark, *[lambda: sc.getLocalProperty("spark.job.description")] * 2
    )
    sc.setLocalProperty("spark.job.description", None)
    assert descriptions == ["nightly"] * 2


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    existing_dir = scratch_folder(spark, "earlier")
    with scratch_scope(spark):
        scoped_dirs = run_concurrently(
            spark, *[lambda: scratch_folder(spark, "within")] * 2
        )
    exists = [
        Path(urlparse(folder).path).exists() for folder in (existing_dir, *scoped_dirs)
    ]
    assert exists == [True, False, False]


def test_never_removes_folder_not_owned_by_library(spark, tmp_path):
    files.remove_temporary_folder(spark, str(tmp_path))
    assert not files.remove_if_owned(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize(("limit", "groups", "largest"), [(100, 7, 15), (-1, 0, 0)])
def test_collects_metrics_during_materialization(spark, limit, groups, largest):
    df = spark.range(100).filter(f"id < {limit}").groupBy(expr("id % 7 AS key")).count()
    materialized_df, metrics = materialize_with_metrics(
        df, groups=count("*"), largest=F.max("count")
    )
    assert metrics == {"groups": groups, "largest": largest}
    assert sorted(materialized_df.collect()) == sorted(df.collect())
