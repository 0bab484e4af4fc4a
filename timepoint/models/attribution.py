"""Delay attribution: route and stop effects, and delay carryover between stops."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from timepoint.execution import materialize, release
from timepoint.functions.rounding import sum_of_products, widen_to_decimal
from timepoint.operators.runs import build_observed_hops
from timepoint.operators.statistics import summarize


def fit_route_and_stop_effects(
    arrivals: DataFrame, penalty: float = 10, tolerance_secs: float = 0.5
) -> DataFrame:
    """Fit ``delay = mean + route effect + stop effect`` by ridge regression.

    With route effects fixed, the optimal stop effects are penalized means, and vice versa. Both
    are computed from one row per route and stop. The fit converges when another backfitting sweep
    (stops, then routes) would change every route effect by less than ``tolerance_secs``.
    """
    if penalty <= 0 or tolerance_secs <= 0:
        raise ValueError("The penalty and the tolerance must be positive")
    summary = summarize(arrivals.dropna(subset="delay_seconds"), "route_id", "stop_id")
    stats = materialize(
        summary.select("route_id", "stop_id", "delay_count", "delay_sum")
    )
    mean = stats.selectExpr("nvl(sum(delay_sum) / sum(delay_count), 0D)").first()[0]
    centered_sum = col("delay_sum") - col("delay_count") * mean

    def fit_effects(
        key: str, fixed_key: str, fixed_effects: DataFrame, target: Column
    ) -> DataFrame:
        weight = F.sum("delay_count") + penalty
        effect = F.sum(target - col("delay_count") * col("effect")) / weight
        return (
            stats.join(fixed_effects.select(fixed_key, "effect"), fixed_key)
            .groupBy(key)
            .agg(
                F.sum("delay_count").alias("rows"),
                weight.alias("weight"),
                effect.alias("effect"),
            )
        )

    def backfit(routes: DataFrame, target: Column) -> DataFrame:
        stops = fit_effects("stop_id", "route_id", routes, target)
        return fit_effects("route_id", "stop_id", stops, target)

    initial_residual = backfit(
        stats.selectExpr("route_id", "0D AS effect").distinct(), centered_sum
    )
    routes = _solve_fixed_point(
        initial_residual, partial(backfit, target=lit(0)), tolerance_secs
    )
    effects = {
        "route": routes,
        "stop": fit_effects("stop_id", "route_id", routes, centered_sum),
    }
    labelled_effects = (
        df.selectExpr(
            f"'{kind}' AS entity_kind",
            f"{kind}_id AS entity_id",
            "rows AS delay_count",
            "effect AS effect_secs",
        )
        for kind, df in effects.items()
    )
    return reduce(DataFrame.union, labelled_effects)


def _solve_fixed_point(
    initial_residual: DataFrame,
    linear_operator: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve ``effect = initial_residual + linear_operator(effect)`` for the route effects.

    Uses conjugate gradients. Plain backfitting would also converge, but it redistributes delay
    between routes and their stops very slowly.
    """
    route_cols = ("route_id", "rows", "weight")
    state = initial_residual.selectExpr(
        *route_cols, "effect AS move", "effect AS direction", "0D AS effect"
    )
    previous_state = state
    while True:
        transformed = linear_operator(
            state.selectExpr("route_id", "direction AS effect")
        )
        state = state.join(
            transformed.selectExpr("route_id", "effect AS echo"), "route_id"
        )
        state = materialize(state.withColumn("response", expr("direction - echo")))
        release(previous_state)
        previous_state = state
        sums = state.selectExpr(
            "nvl(max(abs(move)), 0D) AS largest_move",
            "sum(weight * move * move) AS move_move",
            "sum(weight * move * response) AS move_response",
            "sum(weight * response * response) AS response_response",
        ).first()
        if sums.largest_move < tolerance:
            return state
        step_size = sums.move_move / sums.move_response
        beta = step_size * sums.response_response / sums.move_response - 1
        residual = col("move") - step_size * col("response")
        state = state.select(
            *route_cols,
            residual.alias("move"),
            (residual + beta * col("direction")).alias("direction"),
            (col("effect") + step_size * col("direction")).alias("effect"),
        )


def fit_delay_carryover(arrivals: DataFrame, count_threshold: int = 10) -> DataFrame:
    """Fit a per-route least-squares regression of each stop's delay on the previous stop's delay.

    The moments are exact integers, so the result does not depend on summation order.
    """

    def moment(left: str, right: str) -> Column:
        raw_sql = f"count(*) * {sum_of_products(left, right)}"
        return expr(
            f"DOUBLE({raw_sql} - {widen_to_decimal(f'sum({left})')} * sum({right})) AS {left}{right}"
        )

    moments = (
        build_observed_hops(arrivals)
        .selectExpr("route_id", "previous.delay_seconds AS x", "delay_seconds AS y")
        .groupBy("route_id")
        .agg(
            count("*").alias("hops"),
            F.sum("x").alias("sum_x"),
            F.sum("y").alias("sum_y"),
            moment("x", "x"),
            moment("x", "y"),
            moment("y", "y"),
        )
    )
    return moments.filter(f"hops > {count_threshold:d} AND xx > 0").selectExpr(
        "route_id",
        "hops",
        "xy / xx AS slope",
        "(sum_y - xy / xx * sum_x) / hops AS intercept_secs",
        "xy / xx * try_divide(xy, yy) AS r_squared",
    )
