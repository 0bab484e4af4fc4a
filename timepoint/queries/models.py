"""Delay model queries. Predictions are backtests: train on earlier dates and test on later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.clock import utc
from timepoint.models import attribution, forecast, lateness, next_stop, profiles
from timepoint.sources.store import Store
from timepoint.sources.tables import read_table, read_tables

FIRST_TEST_DATE = date(2024, 1, 11)


def route_and_stop_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay attributable to each route and each stop."""
    return attribution.fit_route_and_stop_effects(
        read_table(spark, data_dir, "bus_arrivals")
    )


def delay_carryover_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much delay carries over to the next stop on each route."""
    return attribution.fit_delay_carryover(read_table(spark, data_dir, "bus_arrivals"))


def predict_next_stop_delay(
    spark: SparkSession,
    data_dir: str,
    first_test_date: date = FIRST_TEST_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the delay at the next stop for trips in progress."""
    store = Store.at(spark, output_dir).section("next_stop_delay")
    next_stop.backtest(
        read_table(spark, data_dir, "bus_arrivals"), first_test_date, store
    )
    return store.table("predictions").read()


def predict_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    first_test_date: date = FIRST_TEST_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each scheduled arrival's delay probability from features known before departure."""
    store = Store.at(spark, output_dir).section("late_arrivals")
    lateness.backtest(
        read_table(spark, data_dir, "bus_arrivals"), first_test_date, store
    )
    return store.table("predictions").read()


def forecast_route_hourly_delay(
    spark: SparkSession,
    data_dir: str,
    first_test_date: date = FIRST_TEST_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each route's hourly mean delay, and return forecasts alongside actuals."""
    store = Store.at(spark, output_dir).section("route_hourly_delay")
    arrivals = read_table(spark, data_dir, "bus_arrivals")
    forecast.backtest(arrivals, utc(first_test_date.isoformat()), store)
    return store.table("predictions").read()


def cluster_route_profiles(
    spark: SparkSession, data_dir: str, seed: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Group routes into four clusters by their delay severity distribution."""
    arrivals, routes = read_tables(spark, data_dir, "bus_arrivals", "routes")
    assignments = profiles.cluster_routes(
        arrivals, routes, Store.at(spark, output_dir), seed=seed
    )
    return assignments.select("route_id", "delay_count", "cluster_no")
