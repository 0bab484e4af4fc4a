"""Test models and estimates for accuracy on held-out days and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests import made_up
from tests.compare import row_multiset, collect_column, collect_rows, sql_rows
from timepoint.functions.clock import utc
from timepoint.models import forecast, lateness, next_stop, profiles
from timepoint.queries import analysis, models
from timepoint.queries.common_sql import ARRIVALS, HOPS
from timepoint.sources.tables import read_table

FIRST_TEST_DATE = date(2024, 1, 11)
OBSERVED_ARRIVALS = f"(SELECT * FROM {ARRIVALS} WHERE delay_seconds IS NOT NULL)"


def read_error_ratio(store, model_name):
    return store.section(model_name).table("evaluation").read().first().error_ratio


def test_next_stop_predictions(spark, data_dir, sample, store):
    rows = collect_rows(
        models.predict_next_stop_delay(spark, data_dir, output_dir=store.path)
    )
    holdout_sql = f"""SELECT arrival_id, from_delay, delay_seconds FROM {HOPS}
                   WHERE gain IS NOT NULL AND service_date >= '{FIRST_TEST_DATE}'"""
    assert Counter(row[:3] for row in rows) == Counter(sql_rows(data_dir, holdout_sql))
    assert np.isfinite([row[3] for row in rows]).all()
    if data_dir == sample:
        _, previous, actual, predicted = np.array(rows).T
        mae_ratio = np.abs(predicted - actual).mean() / np.abs(previous - actual).mean()
        assert mae_ratio < 0.8
        assert read_error_ratio(store, "next_stop_delay") == pytest.approx(mae_ratio)


def test_late_probabilities(spark, data_dir, sample, store):
    rows = collect_rows(
        models.predict_late_arrivals(spark, data_dir, output_dir=store.path)
    )
    label_sql = f"SELECT arrival_id, delay_seconds > 300 FROM {OBSERVED_ARRIVALS} WHERE service_date"
    holdout_rows = sql_rows(data_dir, f"{label_sql} >= '{FIRST_TEST_DATE}'")
    assert Counter(row[:2] for row in rows) == Counter(holdout_rows)
    assert all(0 <= row[2] <= 1 for row in rows)
    if data_dir == sample:
        base_rate = np.mean(
            [
                late
                for _, late in sql_rows(data_dir, f"{label_sql} < '{FIRST_TEST_DATE}'")
            ]
        )
        _, late, probability = np.array(rows).T
        brier_ratio = (
            np.square(probability - late).mean() / np.square(base_rate - late).mean()
        )
        assert brier_ratio < 0.7
        assert read_error_ratio(store, "late_arrivals") == pytest.approx(brier_ratio)


def test_hourly_forecasts(spark, data_dir, sample, store):
    rows = collect_rows(
        models.forecast_route_hourly_delay(spark, data_dir, output_dir=store.path)
    )
    hourly_sql = f"""SELECT route_id, hour_bucket, count(*), sum(delay_seconds) / count(*)
                FROM {OBSERVED_ARRIVALS} GROUP BY ALL"""
    hourly = sql_rows(data_dir, hourly_sql)
    cutoff = datetime(2024, 1, 11)
    assert Counter(row[:4] for row in rows) == Counter(
        row for row in hourly if row[1] >= cutoff
    )
    assert np.isfinite([row[4] for row in rows]).all()
    if data_dir == sample:
        baseline = np.mean([row[3] for row in hourly if row[1] < cutoff])
        actual, predicted = np.array([row[3:] for row in rows]).T
        mae_ratio = np.abs(predicted - actual).mean() / np.abs(baseline - actual).mean()
        assert mae_ratio < 0.6
        assert read_error_ratio(store, "route_hourly_delay") == pytest.approx(mae_ratio)


@pytest.mark.parametrize(
    ("model", "split", "key", "prediction"),
    [
        (next_stop, FIRST_TEST_DATE, "arrival_id", "predicted_delay"),
        (lateness, FIRST_TEST_DATE, "arrival_id", "late_probability"),
        (forecast, utc("2024-01-11"), "route_id || hour_bucket", "forecast_avg_delay"),
    ],
    ids=["next stop", "lateness", "forecast"],
)
def test_predictions_have_no_target_leakage(
    spark, tiny, store, model, split, key, prediction
):
    def run_backtest(arrivals):
        model.backtest(arrivals, split, store)
        return dict(
            collect_rows(store.table("predictions").read().selectExpr(key, prediction))
        )

    arrivals = read_table(spark, tiny, "bus_arrivals")
    rank_from_end = """row_number() OVER (PARTITION BY service_date, trip_id
                    ORDER BY scheduled_time DESC, stop_sequence DESC, arrival_id DESC)"""
    is_holdout_last_stop = expr(
        f"{rank_from_end} = 1 AND service_date >= '{FIRST_TEST_DATE}'"
    )
    perturbed_delay = col("delay_seconds") + when(is_holdout_last_stop, 5000).otherwise(
        0
    )
    perturbed_arrivals = arrivals.withColumn("delay_seconds", perturbed_delay)
    assert run_backtest(perturbed_arrivals) == pytest.approx(run_backtest(arrivals))


@pytest.mark.parametrize(
    ("delays", "low", "high"),
    [([], 0.4, 0.6), ([0] * 50, 0, 0.1), ([900] * 50, 0.9, 1)],
)
def test_lateness_model_handles_empty_or_single_class_training_data(
    frame, store, delays, low, high
):
    lateness.fit(
        frame(
            "bus_arrivals", made_up.arrivals(*({"delay_seconds": d} for d in delays))
        ),
        store,
    )
    unseen = frame(
        "bus_arrivals", made_up.arrivals({"route_id": "new", "delay_seconds": None})
    )
    (probability,) = collect_column(lateness.predict(unseen, store), "late_probability")
    assert low <= probability <= high


def test_effects_satisfy_ridge_normal_equations(spark, data_dir):
    delays = sql_rows(
        data_dir, f"SELECT route_id, stop_id, delay_seconds FROM {OBSERVED_ARRIVALS}"
    )
    fitted = collect_rows(models.route_and_stop_effects(spark, data_dir))
    effects = {
        (entity_type, entity_id): value for entity_type, entity_id, _, value in fitted
    }
    mean = sum(delay for *_, delay in delays) / max(len(delays), 1)
    residuals_by_entity = defaultdict(list)
    for route_id, stop_id, delay in delays:
        residuals_by_entity["route", route_id].append(
            delay - mean - effects["stop", stop_id]
        )
        residuals_by_entity["stop", stop_id].append(
            delay - mean - effects["route", route_id]
        )

    assert sorted(fitted) == [
        (
            *entity,
            len(residuals),
            pytest.approx(sum(residuals) / (len(residuals) + 10), abs=0.5),
        )
        for entity, residuals in sorted(residuals_by_entity.items())
    ]


def test_routes_are_assigned_to_nearest_centroid(spark, sample, store, configure):
    delays = f"""SELECT route_id, list(delay_seconds) FROM {OBSERVED_ARRIVALS} JOIN routes USING (route_id)
                 GROUP BY ALL HAVING count(*) > 10 ORDER BY route_id"""
    delays = dict(sql_rows(sample, delays))
    bins = [-np.inf, 0, 61, 301, 901, 1801, np.inf]
    points = np.array(
        [np.histogram(values, bins)[0] / len(values) for values in delays.values()]
    )

    clustered = sorted(
        collect_rows(
            models.cluster_route_profiles(spark, sample, output_dir=store.path)
        )
    )

    assert [row[:2] for row in clustered] == [
        (route_id, len(values)) for route_id, values in delays.items()
    ]
    labels = np.array([row[2] for row in clustered]) - 1
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum()
        < 0.4 * np.square(points - points.mean(axis=0)).sum()
    )
    stored = np.array(sorted(collect_rows(store.table("cluster_centres").read())))
    assert stored[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(labels), centroids])
    )

    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        sorted(collect_rows(models.cluster_route_profiles(spark, sample))) == clustered
    )


@pytest.mark.parametrize("delays", [{}, {"a": 0}, {"a": 0, "b": 0, "c": 999}])
def test_clustering_handles_fewer_profiles_than_clusters(frame, store, delays):
    rows = [
        {"route_id": route, "delay_seconds": delay} for route, delay in delays.items()
    ] * 11
    arrivals = frame("bus_arrivals", made_up.arrivals(*rows))
    members = profiles.cluster_routes(
        arrivals, frame("routes", map(made_up.route, delays)), store
    )
    labels = dict(collect_rows(members, "route_id", "cluster_no"))
    assert len({(delays[route], labels[route]) for route in delays}) == len(
        set(delays.values())
    )
    assert len(set(labels.values())) == len(set(delays.values()))


def test_approximate_percentiles_are_within_rank_error_bounds(spark, data_dir):
    delays = dict(
        sql_rows(
            data_dir,
            f"SELECT stop_id, list(delay_seconds) FROM {OBSERVED_ARRIVALS} GROUP BY ALL",
        )
    )
    estimates = analysis.approx_stop_delay_percentiles(spark, data_dir)
    assert row_multiset(estimates, "stop_id", "delay_count") == Counter(
        (s, len(delays[s])) for s in delays
    )
    for stop_id, count, *percentiles in collect_rows(estimates):
        values = np.array(delays[stop_id])
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_approximate_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    exact_sql = """
        SELECT agency_id, coalesce(service_date::TEXT, 'all'), count(*), count(DISTINCT trip_id),
               count(DISTINCT stop_id)
        FROM bus_arrivals JOIN routes USING (route_id) WHERE delay_seconds > 300
        GROUP BY agency_id, ROLLUP (service_date)
    """
    assert sorted(collect_rows(analysis.approx_delay_reach(spark, data_dir))) == [
        (*row[:3], *(pytest.approx(count, rel=0.03) for count in row[3:]))
        for row in sorted(sql_rows(data_dir, exact_sql))
    ]
