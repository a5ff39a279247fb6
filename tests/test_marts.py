"""Tests for mart and log invariants under incremental updates and full rebuilds."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import items, lines, orders, table
from tests.comparing import assert_frames_equal, get_executed_plan, collect_sorted_rows
from tillroll.marts import customer_features, demand, sales
from tillroll.models import registry
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.sources.dataset import Dataset
from tillroll.warehouse.table import Table

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def test_features_do_not_leak_future_data(data):
    cutoff_filter = "invoice_date < '2023-02-01'"
    full_history_df = customer_features.features(
        data.orders, data.items, data.cancellations, [JANUARY, FEBRUARY]
    )
    point_in_time_df = customer_features.features(
        data.orders.filter(cutoff_filter),
        data.items,
        data.cancellations.filter(cutoff_filter),
        [JANUARY, FEBRUARY],
    )
    assert_frames_equal(
        full_history_df.drop("churn_label"), point_in_time_df.drop("churn_label")
    )


@pytest.mark.parametrize(("days_later", "label"), [(88, None), (89, False), (90, True)])
def test_churn_window_spans_90_full_days(spark, days_later, label):
    timestamps = datetime(2022, 12, 31, 23, 59), datetime(2023, 1, 1) + timedelta(
        days_later
    )
    orders_df = orders(spark, *({"invoice_date": ts} for ts in timestamps))
    assert collect_sorted_rows(
        customer_features.compute_churn_labels(orders_df, [JANUARY])
    ) == [("1", JANUARY, label)]


def test_snapshot_uses_predicate_pushdown_and_column_pruning(data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        customer_features.compute_rfm(data.orders, data.items, JANUARY)
    )
    assert "LessThan(invoice_date,2023-01-01" in plan
    assert "country" not in plan


def test_rebuilding_a_snapshot_replaces_only_its_rows(warehouse, data):
    def build_mart(orders_df, *snapshot_dates):
        return customer_features.build_feature_mart(
            warehouse, orders_df, data.items, data.cancellations, snapshot_dates
        )

    initial_df = build_mart(data.orders, JANUARY, FEBRUARY)
    rebuilt_df = build_mart(data.orders.filter("customer_id = '1'"), FEBRUARY)
    in_january = F.col("snapshot_date") == JANUARY
    assert_frames_equal(rebuilt_df.filter(in_january), initial_df.filter(in_january))
    assert collect_sorted_rows(rebuilt_df.filter(~in_january), "customer_id") == [
        ("1",)
    ]
    assert rebuilt_df.select("feature_id").distinct().count() == rebuilt_df.count()


def test_republishing_a_month_replaces_only_that_month(warehouse, data):
    facts_df = sales.order_facts(**data.sales_tables())
    sales.publish_order_facts(warehouse, facts_df)
    republished_df = sales.publish_order_facts(
        warehouse, facts_df.filter("quantity = 1"), [FEBRUARY]
    )
    assert_frames_equal(
        republished_df,
        facts_df.filter((F.col("month_start") != FEBRUARY) | (F.col("quantity") == 1)),
    )


def test_orders_are_merged_exactly_once_after_failure_and_rerun(
    warehouse, data, monkeypatch
):
    def fail_merge(*_, **__):
        raise OSError("power cut")

    demand.merge_new_orders(warehouse, data.orders.filter("order_id < 400"), data.items)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "merge", fail_merge)
        demand.merge_new_orders(warehouse, data.orders, data.items)
    for _ in range(2):
        demand.merge_new_orders(warehouse, data.orders, data.items)
    mart_df = (
        warehouse.table(demand.RUNNING_DEMAND).read().drop("first_merge", "last_merge")
    )
    assert_frames_equal(mart_df, demand.compute_weekly_sales(data.orders, data.items))


def test_merge_includes_late_arriving_items(warehouse, data):
    demand.merge_new_orders(
        warehouse, data.orders, data.items.filter("item_id % 10 != 0")
    )
    demand.merge_new_orders(warehouse, data.orders, data.items)
    mart_df = (
        warehouse.table(demand.RUNNING_DEMAND).read().drop("first_merge", "last_merge")
    )
    assert_frames_equal(mart_df, demand.compute_weekly_sales(data.orders, data.items))


def test_evaluations_are_upserted_by_run_id(spark, warehouse):
    existing_run = {
        "run_id": "a",
        "model_name": "mine",
        "metrics": '{"val_loss": 0.5, "auc": 0.1}',
        "status": "killed",
    }
    warehouse.restore(model_runs=table(spark, "model_runs", existing_run))
    metrics_df = create_arrow_dataframe(
        spark, [("a", 0.75), ("b", None)], "run_id STRING, auc DOUBLE"
    )
    for _ in range(2):
        registry.log_evaluations(warehouse, metrics_df, "churn", {"threshold": 0.5})
    logged_runs = collect_sorted_rows(
        warehouse.model_runs.read(),
        "run_id",
        "model_name",
        "status",
        "metrics",
        "parameters",
    )
    assert [(*row[:3], *map(json.loads, row[3:])) for row in logged_runs] == [
        ("a", "mine", "killed", {"val_loss": 0.5, "auc": 0.75}, {"threshold": 0.5}),
        ("b", "churn", "finished", {"auc": None}, {"threshold": 0.5}),
    ]
