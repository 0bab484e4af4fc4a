"""Write Parquet files with timestamp statistics that support data skipping."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"

_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_original_timestamp_types: dict[SparkSession, str] = {}


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    **options: str,
) -> None:
    """Write ``rows`` as Parquet to ``path``, which must not already exist."""
    with _use_microsecond_timestamps(rows.sparkSession):
        rows.write.options(**options).parquet(path, partitionBy=partition_by or None)


@contextmanager
def _use_microsecond_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write timestamps as TIMESTAMP_MICROS until the last concurrent write finishes.

    The default INT96 type has no statistics. Spark exposes this only as a session config, not as
    a write option.
    """
    with _lock:
        if not _active_write_counts[spark]:
            _original_timestamp_types[spark] = spark.conf.get(_TIMESTAMP_TYPE_KEY)
            spark.conf.set(_TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS")
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                spark.conf.set(
                    _TIMESTAMP_TYPE_KEY, _original_timestamp_types.pop(spark)
                )
