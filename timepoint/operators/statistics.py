"""Delay statistics that add up, and the figures that reports derive from them.

The statistics are exact counts, sums and extremes, so those of hours or routes combine into
those of any coarser group. Whatever takes ``facts`` therefore accepts raw arrivals as well as
a stored rollup, and gives the same answer from both.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from timepoint.functions.clock import time_bucket
from timepoint.functions.delays import DELAYED_SECS, ON_TIME_SECS
from timepoint.functions.rounding import (
    percent,
    rounded_ratio,
    sum_of_products,
    widen_to_decimal,
)

_ARRIVAL_AGGREGATES = {
    "total_arrivals": "count(*)",
    "delay_count": "count(delay_seconds)",
    "delayed_count": f"count_if(delay_seconds > {DELAYED_SECS})",
    "on_time_count": f"count_if(delay_seconds <= {ON_TIME_SECS})",
    "delay_sum": "sum(delay_seconds)",
    "delay_sum_sq": sum_of_products("delay_seconds", "delay_seconds"),
    "delay_min": "min(delay_seconds)",
    "delay_max": "max(delay_seconds)",
}
_ROLLUP_AGGREGATES = {
    "total_arrivals": "coalesce(sum(total_arrivals), 0)",
    "delay_count": "coalesce(sum(delay_count), 0)",
    "delayed_count": "coalesce(sum(delayed_count), 0)",
    "on_time_count": "coalesce(sum(on_time_count), 0)",
    "delay_sum": "sum(delay_sum)",
    "delay_sum_sq": "sum(delay_sum_sq)",
    "delay_min": "min(delay_min)",
    "delay_max": "max(delay_max)",
}

# The least health score of each label; anything lower is critical.
HEALTHY_SCORE = 80
NEEDS_ATTENTION_SCORE = 60


def statistic_aggregates(facts: DataFrame) -> list[Column]:
    """The aggregates that turn ``facts`` into their counts, sums and extremes."""
    if "folder" in facts.columns:
        raise ValueError(
            "These ids match only within a feed folder; read them with read_table"
        )
    formulas = (
        _ROLLUP_AGGREGATES if "delay_sum" in facts.columns else _ARRIVAL_AGGREGATES
    )
    return [expr(f"{formula} AS {name}") for name, formula in formulas.items()]


def summarize(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """The statistics of each group. Those that a caller does not select are never computed."""
    return facts.groupBy(*keys).agg(*statistic_aggregates(facts))


def time_column(facts: DataFrame) -> str:
    """The name of the column that places a row of ``facts`` in time."""
    return "hour_bucket" if "hour_bucket" in facts.columns else "scheduled_time"


def summarize_hourly(facts: DataFrame, *keys: str) -> DataFrame:
    """The statistics of each ``hour_bucket`` and group."""
    return summarize(facts, time_bucket(time_column(facts)).alias("hour_bucket"), *keys)


def row_counts(tables: Mapping[str, DataFrame], name: str, count: str) -> DataFrame:
    """One row per table, with its key in the column ``name`` and its size in ``count``."""
    sizes = (rows.agg(lit(key), F.count("*")) for key, rows in tables.items())
    return reduce(DataFrame.union, sizes).toDF(name, count)


def mean_delay_secs() -> Column:
    """The mean of the known delays, in whole seconds."""
    return rounded_ratio("delay_sum", "delay_count")


def mean_delay_mins(places: int) -> Column:
    """The mean of the known delays, in minutes."""
    return rounded_ratio("delay_sum", "60 * delay_count", places)


def delayed_pct() -> Column:
    """Delayed arrivals as a percentage of all arrivals, observed or not."""
    return percent("delayed_count", "total_arrivals")


def on_time_pct() -> Column:
    """Early and punctual arrivals as a percentage of all arrivals, observed or not."""
    return percent("on_time_count", "total_arrivals")


def health_score() -> Column:
    """100, less 5 per minute of mean delay and 0.3 per percent of delayed arrivals.

    The score is never negative, is 0 without any known delay, and exceeds 100 for a route that
    runs early. The three terms are brought to one denominator so that the result is exact.
    """
    rows = widen_to_decimal("total_arrivals")
    known = widen_to_decimal("delay_count")
    points = (
        f"1200 * {rows} * {known} - {rows} * delay_sum - 360 * {known} * delayed_count"
    )
    return rounded_ratio(
        f"greatest({points}, 0)", f"greatest(12 * {rows} * {known}, 1)", 1
    )


def health_label(score: str) -> Column:
    """The label of a rounded health score."""
    return expr(
        f"CASE WHEN {score} >= {HEALTHY_SCORE} THEN 'Healthy' "
        f"WHEN {score} >= {NEEDS_ATTENTION_SCORE} THEN 'Needs attention' ELSE 'Critical' END"
    )
