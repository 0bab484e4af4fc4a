"""An additive group-effects model and its evaluation against a baseline.

There are millions of routes, stops and links, too many for a coefficient vector. Their effects are
stored as tables instead, fitted with aggregations and applied with joins.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, try_divide, weekday

from timepoint.execution import materialize
from timepoint.sources.published import Table
from timepoint.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts the global mean plus one effect for each of ``groupings``.

    Each grouping is fitted to the residuals of the previous ones. Effects are shrunk toward zero
    by adding ``prior_rows`` zero-effect pseudo-observations per group, so rare groups contribute
    little and unseen groups contribute nothing. The model is persisted in ``store``.
    """

    store: Store
    groupings: Sequence[Sequence[str]]
    prior_rows: float

    def fit(self, train_df: DataFrame, target: Column) -> None:
        """Fit the model to ``target`` with a single scan of ``train_df``, and save it."""
        features = sorted(
            {feature for grouping in self.groupings for feature in grouping}
        )
        stats = materialize(
            train_df.groupBy(features).agg(
                count("*").alias("rows"), F.sum(target).alias("total")
            )
        )
        mean = stats.selectExpr("coalesce(sum(total) / sum(rows), 0D) AS mean")
        self.store.table("mean").replace(mean)
        stats = stats.withColumn("explained", lit(self.mean()))
        for grouping in self.groupings:
            effect = F.expr("sum(total - rows * explained)") / (
                F.sum("rows") + self.prior_rows
            )
            self._effects(grouping).replace(
                stats.groupBy(*grouping).agg(effect.alias("effect"))
            )
            stats = self._add_effect(stats, grouping, "explained")

    def mean(self) -> float:
        """Return the mean training target, or 0 if the training set was empty."""
        return self.store.table("mean").read().first().mean

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's prediction as ``output_col``. Predictions are never null."""
        df = df.withColumn(output_col, lit(self.mean()))
        for grouping in self.groupings:
            df = self._add_effect(df, grouping, output_col)
        return df

    def _effects(self, grouping: Sequence[str]) -> Table:
        return self.store.table("-".join(grouping))

    def _add_effect(
        self, df: DataFrame, grouping: Sequence[str], output_col: str
    ) -> DataFrame:
        joined = df.join(self._effects(grouping).read(), list(grouping), "left")
        return joined.withColumn(
            output_col, F.expr(f"{output_col} + coalesce(effect, 0)")
        ).drop("effect")


def clip(expr: str, low: int, high: int) -> Column:
    """Clip ``expr`` to ``[low, high]`` so that outliers do not dominate a mean."""
    return F.expr(f"least(greatest({expr}, {low}), {high})")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5


def publish_predictions(
    predictions: DataFrame, store: Store, model_loss: Column, baseline_loss: Column
) -> Row:
    """Write ``predictions`` and an ``evaluation`` of both mean losses, and return the metrics."""
    predictions_table = store.table("predictions")
    evaluation_table = store.table("evaluation")
    predictions_table.replace(predictions)
    evaluation_table.replace(
        predictions_table.read().agg(
            count("*").alias("predictions"),
            avg(model_loss).alias("model_error"),
            avg(baseline_loss).alias("baseline_error"),
            try_divide(avg(model_loss), avg(baseline_loss)).alias("error_ratio"),
        )
    )
    metrics = evaluation_table.read().first()
    log.info("Evaluated %s: %s", predictions_table.path, metrics.asDict())
    return metrics
