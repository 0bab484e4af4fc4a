"""Rewriting the cold days of the arrival history compactly, and measuring what that saves."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnull, lit

from timepoint.execution import materialize
from timepoint.functions.clock import utc
from timepoint.functions.rounding import percent
from timepoint.operators.statistics import statistic_aggregates, summarize
from timepoint.plans.history import LOOKUP_OPTIONS
from timepoint.sources.published import Table
from timepoint.sources.store import DATE_COLUMN

log = logging.getLogger(__name__)

_LABEL_FORMAT = "compacted-%Y%m%dT%H%M%S%f"


class CompactionError(RuntimeError):
    """The rewritten files do not hold the rows they should. Nothing was published."""


def compacted_days(table: Table) -> dict[str, datetime]:
    """The ``as_of`` with which each day was compacted. A late append takes a day off this list."""
    return {
        day: utc(datetime.strptime(label, _LABEL_FORMAT))
        for day, label in table.labels().items()
    }


def compact_arrivals(
    table: Table, as_of: datetime, older_than_days: int = 7
) -> set[str]:
    """Rewrite the days that ended at least so many days before ``as_of``; return them.

    Within a file a route's rows stand together, newest first. That compresses well and lets a
    lookup by route skip most row groups. Partitioning by range spreads a busy route over several
    files.
    """
    first_warm = (utc(as_of) - timedelta(days=older_than_days)).date()
    loose = table.partitions().difference(compacted_days(table))
    days = {day for day in loose if date.fromisoformat(day) < first_warm}
    if days:
        read_at = table.data_files(days)
        rows = table.read(days)
        order = (DATE_COLUMN, "route_id", desc("scheduled_time"), "arrival_id")
        table.replace(
            rows.repartitionByRange(*order).sortWithinPartitions(*order),
            days,
            read_at=read_at,
            options=LOOKUP_OPTIONS | {"compression": "zstd"},
            label=utc(as_of).strftime(_LABEL_FORMAT),
            audit=partial(require_same_rows, rows),
        )
    log.info("Compacted %d day(s) of %s", len(days), table.path)
    return days


def require_same_rows(original: DataFrame, rewritten: DataFrame) -> None:
    """Raise unless every day has the same number of rows and the same sum of row hashes."""
    # A hash skips nulls, so their places are hashed too.
    row_hash = F.hash(*original.columns, *map(isnull, original.columns)).cast("bigint")

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            DATE_COLUMN, lit(sign).alias("weight"), (sign * row_hash).alias("digest")
        )

    balance = (
        signed(original, 1)
        .unionByName(signed(rewritten, -1))
        .groupBy(DATE_COLUMN)
        .agg(expr("sum(weight) != 0 OR sum(digest) != 0 AS differs"))
    )
    changed = balance.filter("differs").first()
    if changed:
        raise CompactionError(
            f"The rewritten rows of {changed[DATE_COLUMN]} differ from the stored ones"
        )


def day_sizes(table: Table, *statistics: str) -> DataFrame:
    """The ``rows`` of each day and the ``bytes`` of its data files, measured now.

    The named ``statistics`` of ``summarize`` are taken in the same scan.
    """
    data_files = summarize(
        table.read(), DATE_COLUMN, "_metadata.file_path", "_metadata.file_size"
    )
    size = F.sum("file_size").alias("bytes")
    days = data_files.groupBy(DATE_COLUMN).agg(*statistic_aggregates(data_files), size)
    return materialize(
        days.selectExpr(DATE_COLUMN, "total_arrivals AS rows", "bytes", *statistics)
    )


def storage_savings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the ``day_sizes`` of two states of a table."""
    before = before.toDF(DATE_COLUMN, "rows_before", "bytes_before")
    sizes = before.join(
        after.toDF(DATE_COLUMN, "rows_after", "bytes_after"), DATE_COLUMN
    )
    return sizes.select(
        DATE_COLUMN,
        "rows_before",
        "rows_after",
        "bytes_before",
        "bytes_after",
        percent("bytes_before - bytes_after", "bytes_before").alias("saved_pct"),
    )
