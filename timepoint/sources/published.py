"""Plain Parquet output tables with safe overwrites and appends.

::

    bus_arrivals/
        scheduled_date=2024-01-14/part-....parquet    data files; each row is stored once
        _schema....                                   table schema, needed to read an empty table
        _batch....                                    marker for a source's last committed batch
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from posixpath import basename, dirname, join
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from timepoint.execution import materialize
from timepoint.sources import files, staging
from timepoint.sources.parquet import write_parquet

# Rows that differ in this column are written to separate files. The column is not stored.
_FILE_COLUMN = "_file"
_locks: dict[str, threading.RLock] = {}


class Batch(NamedTuple):
    """Idempotency key for a table write. Batch numbers must increase for each source.

    ``origin`` identifies the source's upstream input, if other sources might also read from it.
    """

    source: str
    number: int = 0
    origin: str = ""

    @property
    def prefix(self) -> str:
        """Name prefix of the empty marker file that records the source's last batch."""
        origin_hash, source_hash = (
            hashlib.sha256(name.encode()) for name in (self.origin, self.source)
        )
        return f"_batch.{origin_hash.hexdigest()[:16]}.{source_hash.hexdigest()[:32]}"


class ConflictError(RuntimeError):
    """A concurrent job modified the same partitions. Nothing was published; retry this job."""


def partition_of(path: str) -> str:
    """Extract the partition value from a table file's path, as a string."""
    return dirname(path).rpartition("=")[2]


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, optionally partitioned by one date or integer column."""

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return bool(self._list("_schema.*"))

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed to the table."""
        markers = self._list(f"{batch.prefix}.*") if batch else ()
        return any(int(marker.split(".")[3]) >= batch.number for marker in markers)

    def shares_origin(self, batch: Batch) -> bool:
        """Return whether another source has committed rows from the same origin as ``batch``."""
        markers = self._list(f"{batch.prefix.rpartition('.')[0]}.*")
        return not all(marker.startswith(batch.prefix) for marker in markers)

    def data_files(self, partitions: Collection[str] | None = None) -> set[str]:
        """List the data files of the table or the given partitions, relative to the table path."""
        return self._list_in(partitions, "*.parquet")

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {folder.rpartition("=")[2] for folder in self._list("*=*")}

    def partitions_in(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``rows``: one short string per partition."""
        values = rows.select(self.partition_by).distinct()
        return {
            row[0]
            for row in values.select(col(self.partition_by).cast("string")).collect()
        }

    def labels(self) -> dict[str, str]:
        """Return the label of each partition that has not changed since it was labeled."""
        return {
            partition_of(marker): marker.split(".")[-2]
            for marker in self._list("*=*/_label.*")
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is valid until they are replaced."""
        with self._lock:
            if (schema := self._schema()) is None:
                raise FileNotFoundError(f"No table is published at {self.path}")
            if partitions is None:
                return self._read([""], schema)
            return self._read(
                self._list(*(f"*={value}" for value in partitions)), schema
            )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        batch: Batch | None = None,
        read_at: Collection[str] | None = None,
        options: Mapping[str, str] | None = None,
        label: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        also_files: Collection[str] = (),
    ) -> None:
        """Overwrite the whole table, or the given ``partitions`` and ``also_files``, with ``rows``.

        Listed partitions with no new rows are dropped, and rows for other partitions are appended.
        Partial writes enforce the existing schema: missing columns become null, extra ones raise.
        If ``rows`` derive from the table, pass its ``data_files`` from before the read as
        ``read_at`` to detect write conflicts.
        ``audit`` receives the rows read back from the staged files and can raise to abort.
        """
        if self.has_taken(batch):
            return
        schema = None if partitions is None else self._schema()
        if schema is not None:
            rows = self._conformed(rows, schema)
        with staging.changing(self.spark, self.path) as change:
            self._stage(rows, change, options or {})
            if audit:
                audit(self.spark.read.schema(rows.schema).parquet(change.staged))
            changed_partitions = {
                *map(partition_of, [*change.incoming.values(), *also_files])
            }
            changed_partitions = (
                None if partitions is None else changed_partitions.union(partitions)
            )

            stale_patterns = ["_batch.*"] if partitions is None else []
            for folder in {dirname(path) for path in change.incoming.values() if label}:
                change.add_marker(f"{folder}/_label.{label}")
            if batch:
                change.add_marker(f"{batch.prefix}.{batch.number}")
                stale_patterns.append(f"{batch.prefix}.*")
            if schema is None:
                change.add_marker("_schema", rows.drop(_FILE_COLUMN).schema.json())
                stale_patterns.append("_schema.*")

            with self._lock:
                if read_at is not None:
                    self._require_unchanged(read_at, changed_partitions)
                stale_markers = self._list(*stale_patterns) | self._list_in(
                    changed_partitions, "_label.*"
                )
                change.commit(
                    self.data_files(partitions).union(also_files, stale_markers)
                )

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        read_at: Collection[str] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Append ``rows``. The write is idempotent when a ``batch`` is given."""
        self.replace(rows, (), batch=batch, read_at=read_at, options=options)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Rewrite ``partitions`` as ``combine(existing, changes)``. Intended for bulk changes.

        ``changes`` must have the table's columns. ``partitions`` defaults to those in ``changes``.
        """
        if partitions is None and self.partition_by:
            partitions = self.partitions_in(changes) if self.partitions() else ()
        snapshot = self.data_files()
        existing = self.read(partitions) if snapshot else changes.limit(0)
        self.replace(
            self.gathered(combine(existing, changes)), partitions, read_at=snapshot
        )

    def update(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        keys: DataFrame,
        batch: Batch | None = None,
        condition: Column | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace rows matching ``keys`` with ``combine(matched, changes)``, for small upserts.

        Rows are joined on ``condition`` or on all columns of ``keys``, within ``partitions`` (by
        default, those in ``keys``). Only files with a match are rewritten. Their unmatched rows are
        written separately, so files never grow and frequently updated rows end up in small files.
        """
        if self.has_taken(batch):
            return
        keys = materialize(keys.distinct())
        if partitions is None and self.partition_by:
            partitions = self.partitions_in(keys)
        join_on = keys.columns if condition is None else condition

        def read_and_join_keys(paths: Iterable[str], how: str) -> DataFrame:
            existing = self._read(
                paths, changes.schema, f"_metadata.file_name AS {_FILE_COLUMN}"
            )
            return existing.join(keys, join_on, how).select(existing.columns)

        snapshot = self.data_files(partitions)
        matches = (
            read_and_join_keys(snapshot, "left_semi")
            .select(_FILE_COLUMN)
            .distinct()
            .collect()
            if snapshot
            else ()
        )
        matched_names = {row[0] for row in matches}
        touched_files = {path for path in snapshot if basename(path) in matched_names}
        rows = self.gathered(
            combine(
                read_and_join_keys(touched_files, "left_semi").drop(_FILE_COLUMN),
                changes,
            )
        )
        rows = rows.withColumn(_FILE_COLUMN, lit("new")).unionByName(
            read_and_join_keys(touched_files, "left_anti")
        )
        self.replace(rows, (), batch=batch, read_at=snapshot, also_files=touched_files)

    def truncate(self) -> None:
        """Remove all rows from the table, preserving its schema."""
        partition_column = next(
            (folder.partition("=")[0] for folder in self._list("*=*")), None
        )
        if self.data_files():
            Table(self.spark, self.path, partition_column).replace(self.read().limit(0))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition to avoid small files. Large partitions are split."""
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    @property
    def _lock(self) -> threading.RLock:
        return _locks.setdefault(self.path, threading.RLock())

    def _list(self, *patterns: str) -> set[str]:
        with self._lock:
            staging.apply_pending_changes(self.spark, self.path)
            return {
                name
                for pattern in patterns
                for name in files.glob(self.spark, self.path, pattern)
            }

    def _list_in(self, partitions: Collection[str] | None, pattern: str) -> set[str]:
        values = ("", "*") if partitions is None else partitions
        return self._list(
            *(f"*={value}/{pattern}" if value else pattern for value in values)
        )

    def _schema(self) -> StructType | None:
        with self._lock:
            for name in self._list("_schema.*"):
                schema_json = files.read_text(self.spark, f"{self.path}/{name}")
                return StructType.fromJson(json.loads(schema_json))
        return None

    def _read(
        self, relative_paths: Iterable[str], schema: StructType, *extra_exprs: str
    ) -> DataFrame:
        paths = [f"{self.path}/{path}" for path in relative_paths]
        reader = self.spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names, *map(expr, extra_exprs))

    def _conformed(self, rows: DataFrame, schema: StructType) -> DataFrame:
        if unknown_columns := set(rows.columns) - {*schema.names, _FILE_COLUMN}:
            raise ValueError(
                f"{self.path} has no column {', '.join(sorted(unknown_columns))}"
            )
        missing = (field for field in schema if field.name not in rows.columns)
        rows = rows.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing}
        )
        return rows.select(*schema.names, *{_FILE_COLUMN}.intersection(rows.columns))

    def _require_unchanged(
        self, read_at: Iterable[str], partitions: set[str] | None
    ) -> None:
        expected_files = {
            path
            for path in read_at
            if partitions is None or partition_of(path) in partitions
        }
        if expected_files != self.data_files(partitions):
            raise ConflictError(
                f"{self.path} was changed while its rows were being rewritten"
            )

    def _stage(
        self, rows: DataFrame, change: staging.StagedChange, options: Mapping[str, str]
    ) -> None:
        partition_columns = [
            name for name in (self.partition_by, _FILE_COLUMN) if name in rows.columns
        ]
        write_parquet(rows, change.staged, partition_columns, **options)
        staged_files = files.glob(
            self.spark, change.staged, "*/" * len(partition_columns) + "*.parquet"
        )
        for index, path in enumerate(staged_files):
            folder = path.partition("/")[0] if self.partition_by else ""
            change.incoming[path] = join(
                folder, f"part-{change.name}-{index:05d}.parquet"
            )
