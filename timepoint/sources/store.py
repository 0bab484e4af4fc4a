"""Paths and partitioning of the tables in an output folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from timepoint.execution import scratch_folder
from timepoint.sources.published import Table

DATE_COLUMN = "scheduled_date"


@dataclass(frozen=True)
class Store:
    """An output folder of published tables."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> Store:
        """Open the store at ``path``, defaulting to an empty one removed on application exit."""
        return cls(spark, path or scratch_folder(spark, "store"))

    def section(self, name: str) -> Store:
        """Return a store rooted at a subfolder of this one."""
        return Store(self.spark, f"{self.path}/{name}")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table with the given name."""
        return Table(self.spark, f"{self.path}/{name}", partition_by)

    def arrivals(self) -> Table:
        """Return the arrival history table, partitioned by the UTC date of the scheduled time."""
        return self.table("bus_arrivals", DATE_COLUMN)

    def rollup(self, name: str) -> Table:
        """Return the hourly rollup table at the ``route``, ``stop`` or ``system`` level."""
        return self.table(f"{name}_performance_hourly", DATE_COLUMN)

    def quarantine(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table of an input's rejected rows, each with a ``reason``."""
        return self.table(f"quarantine/{name}", partition_by)

    def load_counts(self, name: str) -> Table:
        """Return the table of line counts by outcome for a dimension's latest load."""
        return self.table(f"load_counts/{name}")

    def report(self, name: str) -> Table:
        """Return the table holding the latest published version of a report."""
        return self.table(f"reports/{name}")
