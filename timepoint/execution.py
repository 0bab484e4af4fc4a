"""Helpers for shared scratch storage, materialization, caching and concurrent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from timepoint.sources import files
from timepoint.sources.parquet import write_parquet

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, or a per-user fallback on the default file system."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    root = files.qualify_path(spark, f"/tmp/timepoint-{sc.sparkUser()}")
    if root.startswith("file:") and not runs_locally(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder shared by all executors, deleted when its scope or the application ends."""
    folder = files.create_temporary_folder(spark, scratch_root(spark), label)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created within the block on exit. Intended for long-running jobs."""
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            files.remove_temporary_folder(spark, folder)


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size
    statistics. It is also useful for an aggregate that is joined back on its grouping key: Spark
    splits skewed join partitions only if it shuffles both sides for the join itself.
    """
    return materialize_result(rows.sparkSession, lambda: rows, compression)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and observe the named metrics during the write, avoiding an extra job.

    Metrics over empty input are 0. Use them only to plan how work is partitioned, not in results.
    """
    observation = Observation()
    metric_columns = (
        coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()
    )
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], compression: str = "snappy"
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch files."""
    folder = scratch_folder(spark, "step")
    with scratch_scope(spark):
        df = compute()
        write_parquet(df, f"{folder}/rows", compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files of a materialized DataFrame that is no longer needed. No-op for others."""
    if folder := _materialized.pop(df, None):
        files.remove_temporary_folder(df.sparkSession, folder)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate input size from plan statistics, without a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of counts or parameters that needs no Python worker to read."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))
