"""Forecast each route's hourly mean delay from its hourly history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, lit, sinh

from timepoint.execution import materialize
from timepoint.functions.clock import hour_of_day, utc, utc_date
from timepoint.models.additive import AdditiveModel, is_weekend, publish_predictions
from timepoint.operators.statistics import summarize_hourly
from timepoint.sources.store import Store

_GROUPINGS = (("route_id",), ("weekend", "hour"), ("route_id", "weekend", "hour"))

# Effects are additive on an asinh scale: roughly linear below this delay and logarithmic above.
# Peak hours therefore multiply a route's usual delay, and a single outlier has little influence.
_LINEAR_SECS = 120


def compute_hourly_means(facts: DataFrame) -> DataFrame:
    """Return the count and mean of non-null delays per route and hour."""
    hourly_stats = summarize_hourly(facts, "route_id").filter("delay_count > 0")
    return hourly_stats.selectExpr(
        "route_id",
        "hour_bucket",
        "delay_count",
        "delay_sum / delay_count AS actual_avg_delay",
    )


def fit(history: DataFrame, store: Store) -> None:
    """Fit and save each route's level and weekly seasonality from ``compute_hourly_means``."""
    _build_model(store).fit(
        _add_features(history), asinh(col("actual_avg_delay") / _LINEAR_SECS)
    )


def predict(route_hours: DataFrame, store: Store) -> DataFrame:
    """Add ``forecast_avg_delay`` to rows that have a ``route_id`` and an ``hour_bucket``."""
    forecast = (sinh("level") * _LINEAR_SECS).alias("forecast_avg_delay")
    predictions = _build_model(store).predict(_add_features(route_hours), "level")
    return predictions.select(*route_hours.columns, forecast)


def backtest(facts: DataFrame, first_test_hour: datetime, store: Store) -> Row:
    """Train before ``first_test_hour`` and test on the rest, against a training-mean baseline."""
    hourly_means = materialize(compute_hourly_means(facts))
    is_train = col("hour_bucket") < utc(first_test_hour)
    fit(hourly_means.filter(is_train), store)
    actual = col("actual_avg_delay")
    train_mean = hourly_means.filter(is_train).agg(avg(actual)).first()[0]
    return publish_predictions(
        predict(hourly_means.filter(~is_train), store),
        store,
        model_loss=F.abs(actual - col("forecast_avg_delay")),
        baseline_loss=F.abs(actual - lit(train_mean)),
    )


def _build_model(store: Store) -> AdditiveModel:
    return AdditiveModel(store.section("model"), _GROUPINGS, prior_rows=3)


def _add_features(route_hours: DataFrame) -> DataFrame:
    return route_hours.withColumns(
        {
            "weekend": is_weekend(utc_date("hour_bucket")),
            "hour": hour_of_day("hour_bucket"),
        }
    )
