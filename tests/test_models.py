"""Tests for ML models: holdout accuracy, data leakage, reproducibility and degenerate training data."""

import json
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import items, orders
from tests.comparing import assert_frames_equal, query, collect_sorted_rows
from tillroll.functions.dates import month_starts
from tillroll.marts import customer_features
from tillroll.marts.demand import compute_weekly_sales
from tillroll.models import (
    churn,
    cycle,
    explain,
    pooled_demand,
    recommending,
    registry,
    segments,
    training,
)
from tillroll.plans import demand, models, models_sql
from tillroll.plans.customers_sql import SNAPSHOT_FEATURES
from tillroll.plans.demand_sql import WEEKLY_SALES
from tillroll.plans.sales_sql import SALES
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint
from tillroll.runtime.tally import row_count
from tillroll.sources.dataset import Dataset

APRIL, JULY, OCTOBER = (date(2023, month, 1) for month in (4, 7, 10))
FIRST_WEEK = date(2023, 12, 4)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    scores = scores.to_numpy(float)
    labels = labels.to_numpy(bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.fixture(scope="module")
def truth(medium_dir) -> pd.DataFrame:
    return query(medium_dir, SNAPSHOT_FEATURES).to_pandas().drop(columns="churn_score")


@pytest.fixture(scope="module")
def before_october(spark, medium_dir, tmp_path_factory) -> str:
    """Write a repartitioned copy of the medium dataset, excluding orders and cancellations from October onward."""
    data = Dataset(spark, medium_dir)
    output_dir = tmp_path_factory.mktemp("before_october")
    for name in ("stored_orders", "cancelled_lines"):
        data.table(name).filter("invoice_date < '2023-10-01'").repartition(
            3
        ).write.parquet(f"{output_dir}/{name}.parquet")
    data.items.repartition(3).write.parquet(f"{output_dir}/stored_order_items.parquet")
    return str(output_dir)


def test_churn_scores_generalize_to_holdout_snapshot_without_leakage(
    spark, medium_dir, before_october, truth
):
    scores_df = models.churn_score(spark, medium_dir)
    scored_pdf = scores_df.toPandas().merge(
        truth[truth.snapshot_date == OCTOBER], how="outer"
    )
    assert scored_pdf.churn_score.between(0, 1).all()
    assert (
        auc(scored_pdf.churn_score, scored_pdf.churn_label)
        >= auc(scored_pdf.recency_days, scored_pdf.churn_label) - 0.03
    )
    assert scored_pdf.churn_score.astype(float).mean() == pytest.approx(
        scored_pdf.churn_label.mean(), abs=0.12
    )
    assert_frames_equal(models.churn_score(spark, before_october), scores_df)


def test_tuning_validation_auc_matches_returned_scores(
    spark, medium_dir, before_october, truth
):
    # Simulate a prior load: once the session has observed metrics, it cannot be serialized to executors with a model.
    checkpoint(spark.range(1), row_count())
    scores_df = models.tune_churn_model(spark, medium_dir)
    (_, july_pdf), (_, october_pdf) = (
        scores_df.toPandas().merge(truth).groupby("snapshot_date")
    )
    assert list(october_pdf.validation_auc.unique()) == [
        pytest.approx(auc(july_pdf.churn_score, july_pdf.churn_label))
    ]
    assert (
        auc(october_pdf.churn_score, october_pdf.churn_label)
        >= auc(october_pdf.recency_days, october_pdf.churn_label) - 0.05
    )
    assert_frames_equal(models.tune_churn_model(spark, before_october), scores_df)


@pytest.mark.parametrize(("label", "score"), [(True, 1), (False, 0), (None, 0.5)])
def test_single_class_or_null_labels_produce_constant_score(
    spark, warehouse, label, score
):
    rows = [
        (customer_id, snapshot_date, label)
        for customer_id in "ab"
        for snapshot_date in (APRIL, JULY)
    ]
    labels_df = create_arrow_dataframe(
        spark, rows, "customer_id STRING, snapshot_date DATE, churn_label BOOLEAN"
    )
    warehouse.customer_features.replace(labels_df)
    run, _ = churn.tune(warehouse, APRIL, JULY)
    assert (run.parameters["candidate"], run.metrics["validation_auc"]) == (
        churn.CANDIDATE_CONFIGS[0].name,
        None,
    )
    logged_candidates = [
        json.loads(params_json)["candidate"]
        for (params_json,) in collect_sorted_rows(
            warehouse.model_runs.read(), "parameters"
        )
    ]
    assert sorted(logged_candidates) == sorted(
        candidate.name for candidate in churn.CANDIDATE_CONFIGS
    )
    scored_df = churn.score_snapshots(
        warehouse, churn.load_model(warehouse, run.run_id), [JULY]
    )
    assert collect_sorted_rows(scored_df, "churn_score") == [(score,)] * 2
    forest_location = registry.model_location(
        warehouse, churn.train(warehouse, APRIL, churn.FOREST_CONFIG)
    )
    explanations_df = explain.explain(scored_df, forest_location)
    assert (
        collect_sorted_rows(explanations_df, "churn_score", "base_score", "main_reason")
        == [(score, score, None)] * 2
    )


def test_contributions_sum_to_score_and_main_reason_is_top_feature(
    spark, medium_dir, truth
):
    explanations_pdf = models.explain_churn_scores(spark, medium_dir).toPandas()
    contributions_pdf = explanations_pdf[list(explain.CONTRIBUTION_COLUMNS)]
    assert len(explanations_pdf) == (truth.snapshot_date == OCTOBER).sum()
    np.testing.assert_allclose(
        explanations_pdf.base_score + contributions_pdf.sum(axis=1),
        explanations_pdf.churn_score,
        atol=1e-7,
    )
    assert (
        explanations_pdf.main_reason + "_contribution"
        == contributions_pdf.abs().idxmax(axis=1)
    ).all()
    assert (
        explanations_pdf.merge(truth)[["recency_days", "recency_days_contribution"]]
        .corr()
        .iloc[0, 1]
        > 0.5
    )


def test_precomputed_contributions_match_shapley_values():
    cover_fractions = np.array([[0.3, 1.0, 0.6, 0.05]])
    contributions = explain.ForestLeaves(
        np.array([0.8]), cover_fractions, cover_fractions, cover_fractions
    ).effects_by_pattern()[0]
    for pattern, actual in enumerate(contributions):
        expected = np.zeros(4)
        for feature_order in permutations(range(4)):
            factors = cover_fractions[0].copy()
            for feature in feature_order:
                previous_product = factors.prod()
                factors[feature] = pattern >> feature & 1
                expected[feature] += 0.8 * (factors.prod() - previous_product) / 24
        np.testing.assert_allclose(actual, expected, atol=1e-12)


@pytest.mark.parametrize(("limit", "trainings"), [(0.3, 5), (0.5, 3)])
def test_cycle_retrains_on_drift_and_resumes_after_restart(
    spark, warehouse, medium_dir, limit, trainings
):
    data = Dataset(spark, medium_dir)
    months = month_starts(date(2023, 5, 1), date(2023, 9, 1))
    snapshot_dates = month_starts(date(2023, 1, 1), months[-1])
    customer_features.build_feature_mart(
        warehouse, data.orders, data.items, data.cancellations, snapshot_dates
    )
    cycle.run_cycle(warehouse, months[:1], limit)
    completed_rows = collect_sorted_rows(cycle.run_cycle(warehouse, months[:2], limit))
    cycle_log_df = cycle.run_cycle(warehouse, [*months, OCTOBER], limit)
    assert collect_sorted_rows(cycle_log_df)[:2] == completed_rows

    expected = []
    baseline_date = months[0]
    trained_on = None
    for month in months:
        sql = f"SELECT max(psi_score) FROM ({models_sql.feature_stability_sql(baseline_date)}) WHERE report_date = '{month}'"
        max_psi = query(medium_dir, sql)[0][0].as_py()
        retrained = month == months[0] or max_psi > limit
        trained_on = (
            max(day for day in snapshot_dates if (month - day).days >= 90)
            if retrained
            else trained_on
        )
        expected.append((month, baseline_date, max_psi, retrained, trained_on))
        baseline_date = month if retrained else baseline_date
    assert (
        collect_sorted_rows(
            cycle_log_df,
            "snapshot_date",
            "baseline_date",
            "max_psi",
            "retrained",
            "trained_on",
        )
        == expected
    )
    assert (
        warehouse.model_runs.read().count()
        == sum(row[3] for row in expected)
        == trainings
    )
    assert collect_sorted_rows(warehouse.drift_reports.read(), "report_date") == [
        (month,) for month in months
    ]
    scored_counts_df = (
        warehouse.customer_features.read()
        .filter("churn_score IS NOT NULL")
        .groupBy("snapshot_date")
        .count()
    )
    assert collect_sorted_rows(scored_counts_df) == collect_sorted_rows(
        cycle_log_df, "snapshot_date", "scored_customers"
    )


def test_pooled_forecasts_generalize_to_holdout_weeks(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecasts_pdf = demand.learned_demand_forecast(spark, data_dir).toPandas()
    eval_pdf = forecasts_pdf.merge(
        query(data_dir, WEEKLY_SALES).to_pandas(), how="left"
    ).fillna({"units_sold": 0})
    assert (
        (0 <= eval_pdf.forecast_lower)
        & eval_pdf.forecast_units.between(
            eval_pdf.forecast_lower, eval_pdf.forecast_upper
        )
    ).all()
    model_mae, baseline_mae = (
        eval_pdf[["forecast_units", "baseline_units"]]
        .sub(eval_pdf.units_sold, axis=0)
        .abs()
        .mean()
    )
    assert model_mae <= 1.1 * baseline_mae
    assert 0.6 <= eval_pdf.forecast_units.sum() / eval_pdf.units_sold.sum() <= 1.5
    assert (
        0.85
        <= eval_pdf.units_sold.between(
            eval_pdf.forecast_lower, eval_pdf.forecast_upper
        ).mean()
        <= 0.995
    )


def test_pooled_forecasts_ignore_future_weeks_and_are_written_to_mart(
    spark, warehouse, awkward_dir
):
    data = Dataset(spark, awkward_dir)
    weekly_df = compute_weekly_sales(data.orders, data.items)
    history_df = weekly_df.filter(F.col("week_start") < FIRST_WEEK)
    forecasts_df = pooled_demand.forecast(warehouse, weekly_df, FIRST_WEEK)
    assert_frames_equal(
        pooled_demand.forecast(warehouse, history_df.repartition(3), FIRST_WEEK),
        forecasts_df,
    )
    assert (
        forecasts_df.dropna().count()
        == 4 * history_df.select("stock_code").distinct().count()
    )
    expected_df = forecasts_df.drop("baseline_units")
    assert_frames_equal(
        warehouse.demand_weekly.read().select(expected_df.columns), expected_df
    )
    assert warehouse.model_runs.read().count() == 2


def test_forecasts_from_single_week_of_sales(spark, warehouse):
    rows = [("a", FIRST_WEEK - timedelta(7), 8)]
    weekly_df = create_arrow_dataframe(
        spark, rows, "stock_code STRING, week_start DATE, units_sold LONG"
    )
    forecasts_df = pooled_demand.forecast(warehouse, weekly_df, FIRST_WEEK).drop(
        "stock_code", "week_start"
    )
    assert collect_sorted_rows(forecasts_df) == [(1.0, 1, 0, 4)] * 4


def test_fit_is_stable_with_more_samples_and_uses_oldest_weeks(spark, warehouse):
    def fit_and_forecast(series: list[int], stock_codes: str) -> tuple[int, dict]:
        rows = [
            (code, FIRST_WEEK - timedelta(weeks=lag), units)
            for code in stock_codes
            for lag, units in enumerate(series[::-1], 1)
        ]
        weekly_df = create_arrow_dataframe(
            spark, rows, "stock_code STRING, week_start DATE, units_sold LONG"
        )
        warehouse.model_runs.replace(None)
        forecast_units = collect_sorted_rows(
            pooled_demand.forecast(warehouse, weekly_df, FIRST_WEEK),
            "week_start",
            "forecast_units",
        )[0][1]
        return (
            forecast_units,
            json.loads(warehouse.model_runs.read().first().parameters)["weights"],
        )

    rising_series = list(range(5, 105, 5))
    long_series = [10 + week % 7 for week in range(100)]
    assert fit_and_forecast(rising_series, "a")[0] == pytest.approx(
        fit_and_forecast(rising_series, "ab")[0], abs=2
    )
    assert (
        fit_and_forecast(long_series, "a")[1]
        != fit_and_forecast([90, *long_series[1:]], "a")[1]
    )


def test_seeded_models_are_independent_of_shuffle_partition_count(
    spark, warehouse, configure, monkeypatch
):
    monkeypatch.setattr(training, "TASK_ROWS", 1_500)
    feature_exprs = {
        name: F.abs(F.hash("id", F.lit(name))) % 300 for name in segments.MEASURES
    }
    features_df = spark.range(4_200).withColumns(
        {"customer_id": F.hex("id"), "snapshot_date": F.lit(APRIL), **feature_exprs}
    )
    features_df = features_df.withColumn(
        "churn_label", F.col("recency_days") + F.hash("id") % 100 > 150
    )
    results = []
    for num_partitions in ("2", "8"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        warehouse.customer_features.replace(features_df)
        forest = churn.load_model(
            warehouse, churn.train(warehouse, APRIL, churn.FOREST_CONFIG)
        )
        scores = collect_sorted_rows(
            forest.score(warehouse.customer_features.read()), "customer_id", "score"
        )
        clusters = collect_sorted_rows(
            segments.cluster_customers(warehouse, features_df, starts=2),
            "customer_id",
            "cluster_no",
        )
        results.append((scores, clusters))
    assert results[0] == results[1]


def test_customer_value_forecast_is_competitive_with_last_quarter_baseline(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    sql = f"""SELECT customer_id, count(DISTINCT invoice_no) AS orders, sum(worth)::DOUBLE AS spend FROM ({SALES})
              WHERE invoice_date >= '2023-10-01' AND invoice_date < '2023-12-30' GROUP BY ALL"""
    forecasts_pdf = (
        models.forecast_customer_value(spark, data_dir)
        .toPandas()
        .astype({"baseline_spend": float})
    )
    eval_pdf = forecasts_pdf.merge(query(data_dir, sql).to_pandas(), how="left").fillna(
        0
    )
    assert 0.6 <= eval_pdf.expected_orders.sum() / eval_pdf.orders.sum() <= 1.5
    assert 0.6 <= eval_pdf.expected_spend.sum() / eval_pdf.spend.sum() <= 1.5
    model_mae, baseline_mae = (
        eval_pdf[["expected_spend", "baseline_spend"]]
        .sub(eval_pdf.spend, axis=0)
        .abs()
        .mean()
    )
    assert model_mae <= 1.1 * baseline_mae
    model_top_pdf, baseline_top_pdf = (
        eval_pdf.nlargest(len(eval_pdf) // 5, name)
        for name in ("expected_spend", "baseline_spend")
    )
    assert model_top_pdf.spend.sum() >= baseline_top_pdf.spend.sum()


@pytest.mark.parametrize(
    "job", [models.forecast_customer_value, models.recommend_products]
)
def test_customer_value_and_recommendations_ignore_future_orders_and_partitioning(
    spark, medium_dir, before_october, job
):
    assert collect_sorted_rows(job(spark, medium_dir)) == collect_sorted_rows(
        job(spark, before_october)
    )


@pytest.mark.parametrize(
    "job",
    [
        models.forecast_customer_value,
        models.recommend_products,
        demand.reconcile_forecasts,
    ],
)
def test_results_are_finite_for_extreme_values_and_empty_for_empty_input(
    spark, awkward_dir, empty_dir, job
):
    result_pdf, empty_result_df = run_in_parallel(
        spark,
        [lambda: job(spark, awkward_dir).toPandas(), lambda: job(spark, empty_dir)],
    )
    floats_pdf = result_pdf.select_dtypes(float)
    assert (
        len(result_pdf)
        and result_pdf.notna().all(axis=None)
        and (np.isfinite(floats_pdf) & (floats_pdf >= 0)).all(axis=None)
    )
    assert empty_result_df.isEmpty()


def test_recommends_neighbours_first_and_falls_back_to_popular_products(
    spark, warehouse
):
    purchases = {
        "1": "ab",
        "2": "ab",
        "3": "ab",
        "4": "a",
        "5": "y",
        "6": "y",
        "7": "y",
        "8": "y",
        "9": "z",
    }
    orders_df = orders(
        spark, *({"customer_id": customer_id} for customer_id in purchases)
    )
    items_df = items(
        spark,
        *(
            {"order_id": int(customer_id), "stock_code": code}
            for customer_id in purchases
            for code in purchases[customer_id]
        ),
    )
    recommendations = defaultdict(str)
    for customer_id, _, code, _ in collect_sorted_rows(
        recommending.recommend(
            warehouse, orders_df, items_df, date(2030, 1, 1), count=3
        )
    ):
        recommendations[customer_id] += code
    assert (
        recommendations["1"],
        recommendations["4"],
        recommendations["5"],
        recommendations["9"],
    ) == ("yz", "byz", "abz", "ayb")


def best_kmeans_cost(points: np.ndarray) -> float:
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_compact_ordered_by_spend_and_reproducible(
    spark, medium_dir, truth
):
    clusters_df = models.customer_clusters(spark, medium_dir)
    clustered_pdf = clusters_df.toPandas().merge(
        truth[truth.snapshot_date == OCTOBER], how="outer"
    )
    log_features = np.log1p(clustered_pdf[list(segments.MEASURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids_pdf = pd.DataFrame(points).groupby(clustered_pdf.cluster_no).mean()
    distances = np.linalg.norm(points[:, None] - centroids_pdf.to_numpy(), axis=2)
    assert list(centroids_pdf.sort_values(2).index) == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(
        clustered_pdf.distance,
        distances[clustered_pdf.index, clustered_pdf.cluster_no - 1],
    )
    assert (distances.argmin(axis=1) + 1 == clustered_pdf.cluster_no).mean() >= 0.98
    assert (clustered_pdf.distance**2).sum() <= 1.2 * best_kmeans_cost(points)
    assert_frames_equal(models.customer_clusters(spark, medium_dir), clusters_df)


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_cluster_count_is_capped_by_distinct_feature_vectors(
    spark, warehouse, distinct
):
    rows = [
        (f"{i}{suffix}", 7, None, Decimal(10**i))
        for i in range(distinct)
        for suffix in "ab"
    ]
    rfm_df = create_arrow_dataframe(
        spark,
        rows,
        "customer_id STRING, recency_days INT, frequency INT, monetary_value DECIMAL(12,2)",
    )
    cluster_ids = [
        cluster_id
        for _, cluster_id, _ in collect_sorted_rows(
            segments.cluster_customers(warehouse, rfm_df)
        )
    ]
    assert cluster_ids[::2] == cluster_ids[1::2] == sorted(cluster_ids[::2])
    assert set(cluster_ids) == set(range(1, min(distinct, 5) + 1))
    assert warehouse.table(segments.CLUSTER_CENTRES).read().count() == min(distinct, 5)
