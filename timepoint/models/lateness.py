"""Predict, before departure, the probability that a scheduled arrival will be delayed.

An additive model estimates the expected delay from the route, stop, trip and time of week. A
logistic regression calibrates that estimate into a probability.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp

from timepoint.execution import create_local_df, materialize
from timepoint.functions.clock import hour_of_day
from timepoint.functions.delays import DELAYED_SECS, is_delayed
from timepoint.models.additive import (
    AdditiveModel,
    clip,
    is_weekend,
    publish_predictions,
)
from timepoint.sources.store import Store

_GROUPINGS = (
    ("route_id",),
    ("route_id", "stop_id", "stop_sequence"),
    ("route_id", "weekend", "hour"),
    ("trip_id",),
)


def fit(arrivals: DataFrame, store: Store) -> None:
    """Fit the model on observed arrivals and save it."""
    train_df = _add_features(arrivals.dropna(subset="delay_seconds"))
    model = _build_model(store)
    model.fit(train_df, clip("delay_seconds", -DELAYED_SECS, 2 * DELAYED_SECS))

    # Pre-aggregate so the regression iterates over a few thousand rows instead of every arrival.
    histogram = materialize(
        model.predict(train_df, "expected")
        .groupBy(
            F.round("expected").alias("expected"),
            is_delayed().cast("double").alias("label"),
        )
        .count()
    )
    model.store.table("curve").replace(
        create_local_df(store.spark, [_fit_curve(histogram)])
    )


def predict(scheduled: DataFrame, store: Store) -> DataFrame:
    """Add ``late_probability`` from the saved model, using only ids and scheduled times."""
    model = _build_model(store)
    curve = model.store.table("curve").read().first()
    odds_against = exp(-(curve.intercept + curve.slope * col("expected")))
    scored = model.predict(_add_features(scheduled), "expected")
    return scored.select(
        *scheduled.columns, (1 / (1 + odds_against)).alias("late_probability")
    )


def backtest(arrivals: DataFrame, first_test_date: date, store: Store) -> Row:
    """Train before ``first_test_date`` and test on the rest, against the training delay rate."""
    is_train = col("service_date") < first_test_date
    fit(arrivals.filter(is_train), store)
    base_rate = _build_model(store).store.table("curve").read().first().delayed_share
    test_df = arrivals.filter(~is_train).dropna(subset="delay_seconds")
    label = col("is_delayed").cast("int")
    return publish_predictions(
        predict(test_df, store).select(
            "arrival_id", is_delayed().alias("is_delayed"), "late_probability"
        ),
        store,
        model_loss=(label - col("late_probability")) ** 2,
        baseline_loss=(label - base_rate) ** 2,
    )


def _fit_curve(histogram: DataFrame) -> dict[str, float]:
    class_counts = dict(histogram.groupBy("label").sum("count").collect())
    positives = class_counts.get(1, 0)
    negatives = class_counts.get(0, 0)
    if positives and negatives:
        vectors = histogram.withColumn("features", array_to_vector(array("expected")))
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            vectors
        )
        slope = float(model.coefficients[0])
        intercept = model.intercept
    else:
        # Logistic regression needs both classes, so fall back to Laplace-smoothed log-odds.
        slope = 0.0
        intercept = math.log((positives + 1) / (negatives + 1))
    base_rate = positives / max(positives + negatives, 1)
    return {"slope": slope, "intercept": intercept, "delayed_share": base_rate}


def _build_model(store: Store) -> AdditiveModel:
    return AdditiveModel(store.section("model"), _GROUPINGS, prior_rows=10)


def _add_features(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumns(
        {"weekend": is_weekend("service_date"), "hour": hour_of_day("scheduled_time")}
    )
