"""Predict an in-service bus's delay at its next stop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from timepoint.functions.clock import hour_of_day
from timepoint.models.additive import (
    AdditiveModel,
    clip,
    is_weekend,
    publish_predictions,
)
from timepoint.operators.runs import build_hops
from timepoint.sources.store import Store

_GROUPINGS = (
    ("from_stop_id", "stop_id"),
    ("route_id", "from_stop_id", "stop_id"),
    ("route_id", "weekend", "hour"),
    ("lateness_step",),
)

# Larger delay changes on one hop come from incidents, which a link's history predicts poorly.
_TYPICAL_CHANGE_SECS = 90


def fit(arrivals: DataFrame, store: Store) -> None:
    """Fit the delay change on each link by route, time of week and current delay."""
    delay_change = clip(
        "BIGINT(delay_seconds) - prev_stop_delay",
        -_TYPICAL_CHANGE_SECS,
        _TYPICAL_CHANGE_SECS,
    )
    _build_model(store).fit(
        _add_features(arrivals).dropna(subset="delay_seconds"), delay_change
    )


def predict(arrivals: DataFrame, store: Store) -> DataFrame:
    """Return the saved model's ``predicted_delay`` for each arrival following an observed one."""
    predictions = _build_model(store).predict(_add_features(arrivals), "change")
    return predictions.selectExpr(
        "arrival_id",
        "prev_stop_delay",
        "delay_seconds",
        "prev_stop_delay + change AS predicted_delay",
    )


def backtest(arrivals: DataFrame, first_test_date: date, store: Store) -> Row:
    """Train before ``first_test_date`` and test on the rest, against a no-change baseline."""
    is_train = col("service_date") < first_test_date
    fit(arrivals.filter(is_train), store)
    return publish_predictions(
        predict(arrivals.filter(~is_train), store).dropna(subset="delay_seconds"),
        store,
        model_loss=expr("abs(predicted_delay - delay_seconds)"),
        baseline_loss=expr("abs(DOUBLE(prev_stop_delay) - delay_seconds)"),
    )


def _build_model(store: Store) -> AdditiveModel:
    return AdditiveModel(store.section("model"), _GROUPINGS, prior_rows=8)


def _add_features(arrivals: DataFrame) -> DataFrame:
    features = {
        "from_stop_id": col("previous.stop_id"),
        "prev_stop_delay": col("previous.delay_seconds"),
        "lateness_step": clip("floor(previous.delay_seconds / 120)", -3, 15),
        "weekend": is_weekend("service_date"),
        "hour": hour_of_day("scheduled_time"),
    }
    return (
        build_hops(arrivals, "delay_seconds")
        .withColumns(features)
        .dropna(subset="prev_stop_delay")
    )
