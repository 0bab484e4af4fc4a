"""Window functions that stay parallel on skewed data.

A regular window sorts each group in a single task. ``OrderedGroups`` range-partitions oversized
groups into slices, evaluates the window per slice, and joins each slice to a one-row summary of
the others. Groups that are not skewed, normally all of them, use a regular window.

As in a range partitioner, the slice boundaries (cut points) are sampled. Sampling only affects
how balanced the slices are: every row is processed, and results do not depend on the cut points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from timepoint.execution import materialize, shuffle_partitions

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.timepoint.sliceRows"

# Unless a slice size is configured, slicing starts when a group exceeds both this limit and the
# average shuffle partition size. The larger of the two is divided into several slices.
_MAX_UNSLICED_GROUP_ROWS = 250_000
_SLICES_PER_PARTITION = 4

# Limits the cut points and slice summaries, the only data with a broadcast hint. Slices grow
# beyond their target size if needed to stay within this limit.
MAX_CUTS = 2**16
_SAMPLES_PER_SLICE = 24

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order``, ascending, nulls first.

    The sort key must be unique within a group. Empty ``keys`` puts all rows in one group. Methods
    accept any DataFrame with these columns, and may add the helper column ``_slice`` to it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    cut_count: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        coarser: DataFrame | None = None,
    ) -> OrderedGroups:
        """Build a slicing plan for ``rows``, or similarly distributed data, by sampling its keys.

        ``coarser`` can supply a subset of the key columns for each row, if that is cheaper to read.
        """
        fraction = min(
            1.0,
            _SAMPLES_PER_SLICE
            / (_get_configured_slice_rows(rows) or _MAX_UNSLICED_GROUP_ROWS),
        )
        group_keys = rows.select(*keys) if coarser is None else coarser
        sample_counts = (
            group_keys.sample(fraction, seed=1).groupBy(*group_keys.columns).count()
        )
        total, largest = sample_counts.agg(
            F.sum("count") / fraction, F.max("count") / fraction
        ).first()
        return cls.sized(rows, keys, order, total or 0, largest or 0)

    @classmethod
    def sized(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: float,
        largest: float,
    ) -> OrderedGroups:
        """Build a slicing plan from the estimated total row count and largest group size."""
        configured_slice_rows = _get_configured_slice_rows(rows)
        skew_threshold = max(
            _MAX_UNSLICED_GROUP_ROWS, total / shuffle_partitions(rows.sparkSession)
        )
        if largest <= (configured_slice_rows or skew_threshold):
            return cls(keys, order)
        return cls.cut(
            rows,
            keys,
            order,
            total,
            configured_slice_rows or skew_threshold / _SLICES_PER_PARTITION,
        )

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total_rows: float,
        slice_rows: float,
    ) -> OrderedGroups:
        """Build a plan with about ``slice_rows`` rows per slice, given an estimated row count."""
        if total_rows <= slice_rows:
            return cls(keys, order)
        slice_rows = math.ceil(max(slice_rows, 2 * total_rows / MAX_CUTS))
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        cuts = materialize(
            rows.select(*keys, *order)
            .sample(samples_per_slice / slice_rows, seed=1)
            .withColumn(
                "_nth", row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(col("_nth") % samples_per_slice == 0)
            .limit(MAX_CUTS)
            .agg(sort_array(collect_list(struct(*keys, *order))).alias("cuts"))
        )
        cut_count = cuts.select(size("cuts")).first()[0]
        return cls(keys, order, cuts, cut_count) if cut_count else cls(keys, order)

    def reordered(self, rows: DataFrame, order: Sequence[str]) -> OrderedGroups:
        """Build a slicing plan for the same groups with a different sort order."""
        if self.cuts is None:
            return OrderedGroups(self.keys, order)
        return OrderedGroups.of(rows, self.keys, order)

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if any group is sliced, to avoid recomputing an expensive input."""
        return rows if self.cuts is None else materialize(rows)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of cut points that sort before the row."""
        rows = rows.withColumn(SLICE, lit(0))
        sort_key = struct(*self.keys, *self.order)
        # Binary search over the cut points, resolving one bit of the slice index per step.
        for bit in reversed(range(self.cut_count.bit_length())):
            is_after_cut = (
                try_element_at(self.cuts.scalar(), col(SLICE) + 2**bit) < sort_key
            )
            rows = rows.withColumn(
                SLICE, col(SLICE) + when(is_after_cut, 2**bit).otherwise(0)
            )
        return rows

    def previous(self, rows: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
        """Add ``name``: a struct of the previous row's ``columns``, null on a group's first row."""
        value = struct(*columns)
        return self._nearest(
            rows, name, value, lag(value).over(self._window()), forward=False
        )

    def nearest_before(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``name``: the last non-null ``value`` in the preceding rows."""
        local_result = _last_non_null(value).over(
            self._window().rowsBetween(*_PRECEDING_FRAME)
        )
        return self._nearest(rows, name, value, local_result, forward=False)

    def nearest_after(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``name``: the first non-null ``value`` in the following rows."""
        # Spark recomputes an unbounded following frame for every row, so reverse the sort instead.
        local_result = _last_non_null(value).over(
            self._window(desc).rowsBetween(*_PRECEDING_FRAME)
        )
        return self._nearest(rows, name, value, local_result, forward=True)

    def running_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``name``: the inclusive running sum of ``value``, which must not be null."""
        return self._sum(rows, name, value, _CUMULATIVE_FRAME)

    def total(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``name``: the group total of ``value``, which must not be null."""
        return self._sum(rows, name, value, _UNBOUNDED_FRAME)

    def _window(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        partition_columns = self.keys if self.cuts is None else (*self.keys, SLICE)
        return Window.partitionBy(*partition_columns).orderBy(
            *map(direction, self.order)
        )

    def _nearest(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        local_result: Column,
        forward: bool,
    ) -> DataFrame:
        if self.cuts is None:
            return rows.withColumn(name, local_result)
        agg_func, direction = (min_by, desc) if forward else (max_by, asc)
        boundary_value = agg_func(value, when(value.isNotNull(), struct(*self.order)))
        cross_slice_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(*_PRECEDING_FRAME)
        )
        rows = self._with_carry(
            rows, local_result, _last_non_null(boundary_value).over(cross_slice_window)
        )
        return rows.withColumn(name, coalesce("_local", "_carry")).drop(
            "_local", "_carry"
        )

    def _sum(
        self, rows: DataFrame, name: str, value: Column, frame: tuple[int, int]
    ) -> DataFrame:
        local_result = F.sum(value).over(self._window().rowsBetween(*frame))
        if self.cuts is None:
            return rows.withColumn(name, local_result)
        slice_total = F.sum(value)
        cross_slice_window = (
            Window.partitionBy(*self.keys).orderBy(SLICE).rowsBetween(*frame)
        )
        rows = self._with_carry(
            rows,
            local_result,
            F.sum(slice_total).over(cross_slice_window) - slice_total,
        )
        return rows.withColumn(name, expr("_local + nvl(_carry, 0)")).drop(
            "_local", "_carry"
        )

    def _with_carry(
        self, rows: DataFrame, local_result: Column, carry: Column
    ) -> DataFrame:
        """Add the per-slice window result and the value carried over from the other slices."""
        if SLICE not in rows.columns:
            rows = self.sliced(rows)
        # Wrap join keys in structs for null-safe equality, matching how windows partition nulls.
        skewed_rows = rows
        if self.keys:
            group_key = struct(*self.keys)
            skewed_keys = self.cuts.select(inline("cuts")).select(
                group_key.alias("_group")
            )
            join_condition = group_key == col("_group")
            skewed_rows = rows.join(broadcast(skewed_keys), join_condition, "left_semi")
        slice_key = struct(*self.keys, SLICE)
        carry_by_slice = skewed_rows.groupBy(*self.keys, SLICE).agg(
            carry.alias("_carry")
        )
        carry_by_slice = materialize(
            carry_by_slice.select(slice_key.alias("_part"), "_carry")
        )
        rows = rows.withColumn("_local", local_result)
        return rows.join(
            broadcast(carry_by_slice), slice_key == col("_part"), "left"
        ).drop("_part")


def _get_configured_slice_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, "0"))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
