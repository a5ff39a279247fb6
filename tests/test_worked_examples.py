"""Tests comparing reports on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.building import items, orders, table
from tests.comparing import collect_sorted_rows
from tillroll.analytics import customers, products
from tillroll.models import evaluation, forecasting, hierarchy
from tillroll.runtime.frames import create_arrow_dataframe

MONDAY = date(2024, 1, 1)


def date_at_offset(days: int) -> date:
    return MONDAY + timedelta(days)


def sold(spark, *sales: tuple) -> tuple:
    """Build orders and items DataFrames with one order per (day offset, stock code, quantity, price) tuple."""
    order_rows = [
        {"invoice_date": datetime(2024, 1, 1) + timedelta(day)} for day, *_ in sales
    ]
    item_rows = [
        {
            "order_id": order_id,
            "stock_code": code,
            "quantity": quantity,
            "unit_price": Decimal(price),
        }
        for order_id, (_, code, quantity, price) in enumerate(sales, 1)
    ]
    return orders(spark, *order_rows), items(spark, *item_rows)


def make_weekly_demand(spark, **series: list[int]):
    rows = [
        (code, date_at_offset(7 * week), units)
        for code in series
        for week, units in enumerate(series[code])
        if units
    ]
    return create_arrow_dataframe(
        spark, rows, "stock_code STRING, week_start DATE, units_sold BIGINT"
    )


def make_rfm(spark, *rows: tuple):
    schema = "customer_id STRING, recency_days INT, frequency INT, monetary_value DECIMAL(12,2)"
    return create_arrow_dataframe(
        spark, [(*row[:3], Decimal(row[3])) for row in rows], schema
    )


def test_reverting_to_previous_price_starts_new_period(spark):
    days_and_prices = [(0, 2), (0, 2), (0, 9), (5, 2), (6, 2), (6, 3), (9, 2)]
    history_df = products.build_price_history(
        *sold(spark, *((day, "a", 1, price) for day, price in days_and_prices))
    )
    assert collect_sorted_rows(history_df) == [
        ("a", date_at_offset(0), date_at_offset(6), 2, 2),
        ("a", date_at_offset(6), date_at_offset(9), 3, 1),
        ("a", date_at_offset(9), None, 2, 1),
    ]


def test_elasticity_is_minus_two_when_doubling_price_quarters_demand(spark):
    elastic_sales = [
        (7 * week, "a", *[(40, 1), (10, 2)][week % 2]) for week in range(8)
    ]
    short_history_sales = [(7 * week, "b", 1, week + 1) for week in range(7)]
    constant_price_sales = [(7 * week, "c", week + 1, 1) for week in range(8)]
    assert collect_sorted_rows(
        products.estimate_price_elasticity(
            *sold(spark, *elastic_sales, *short_history_sales, *constant_price_sales)
        )
    ) == [("a", 8, -2)]


def test_rfm_scores_segments_and_segment_migration(spark):
    previous_df = make_rfm(
        spark,
        ("a", 1, 9, 50),
        ("b", 5, 1, 10),
        ("c", 9, 1, 10),
        ("d", 70, 7, 30),
        ("e", 80, 2, 20),
    )
    assert collect_sorted_rows(customers.assign_rfm_segments(previous_df)) == [
        ("a", 5, 5, 5, "best"),
        ("b", 4, 1, 1, "regular"),
        ("c", 3, 1, 1, "regular"),
        ("d", 2, 4, 4, "at_risk"),
        ("e", 1, 3, 3, "lapsed"),
    ]
    current_df = make_rfm(
        spark,
        ("b", 1, 8, 70),
        ("c", 99, 1, 10),
        ("f", 2, 1, 5),
        ("g", 3, 1, 6),
        ("h", 98, 1, 4),
    )
    assert collect_sorted_rows(
        customers.compute_segment_migration(previous_df, current_df)
    ) == [
        ("new", "lapsed", 1, 4, pytest.approx(1 / 3)),
        ("new", "regular", 2, 11, pytest.approx(2 / 3)),
        ("regular", "best", 1, 70, 0.5),
        ("regular", "lapsed", 1, 10, 0.5),
    ]


def test_open_intervals_are_at_risk_only_until_censored(spark):
    # Observed repurchase intervals are 2, 2 and 8 days; right-censored intervals are 0, 3 and 10 days.
    purchase_days = {"a": [0, 0, 2, 10], "b": [5, 7], "c": [0]}
    rows = [
        {"customer_id": customer_id, "invoice_date": datetime(2024, 1, 1 + day)}
        for customer_id in purchase_days
        for day in purchase_days[customer_id]
    ]
    survival = collect_sorted_rows(
        customers.compute_repurchase_survival(orders(spark, *rows))
    )
    assert survival == [(2, 5, 2, pytest.approx(0.6)), (8, 2, 1, pytest.approx(0.3))]


def test_lift_assigns_four_predictions_to_distinct_deciles(spark):
    predictions = [
        ("a", 0.9, True),
        ("b", 0.5, False),
        ("c", 0.5, True),
        ("d", 0.1, False),
    ]
    schema = "run_id STRING, snapshot_date DATE, customer_id STRING, score DOUBLE, churned BOOLEAN"
    deciles_df = evaluation.compute_lift_deciles(
        create_arrow_dataframe(
            spark, [("r", MONDAY, *row) for row in predictions], schema
        )
    )
    expected = [(1, 0.9, 2, 0.5), (3, 0.5, 0, 0.5), (6, 0.5, 2, 1), (8, 0.1, 0, 1)]
    assert (
        collect_sorted_rows(
            deciles_df, "decile", "mean_score", "lift", "captured_share"
        )
        == expected
    )


def test_classifies_each_demand_pattern(spark):
    demand_df = make_weekly_demand(
        spark, a=[4, 6, 4, 6], b=[1, 9, 1, 9], c=[5, 0, 0, 5], d=[1, 0, 9, 0]
    )
    assert collect_sorted_rows(forecasting.classify_demand_patterns(demand_df)) == [
        ("a", 4, 1, 0.04, "smooth"),
        ("b", 4, 1, 0.64, "erratic"),
        ("c", 2, 2, 0, "intermittent"),
        ("d", 2, 2, 0.64, "lumpy"),
    ]


def test_reconcile_allocates_store_forecast_top_down(spark):
    # With two weeks of data, all smoothing factors give the same error, so the smallest (0.1) is used to update the level.
    demand_df = make_weekly_demand(spark, a=[10, 20], b=[0, 10], c=[-5, -5], d=[0, 6])
    families_df = create_arrow_dataframe(
        spark, ["aa", "ba", "cc", "dd"], "stock_code STRING, family_code STRING"
    )
    actual = collect_sorted_rows(hierarchy.reconcile(demand_df, families_df))
    assert {row[:3]: row[3:] for row in actual} == {
        ("store", "", ""): pytest.approx((7.6, 7.6)),
        ("family", "a", ""): pytest.approx((12, 7.6 * 12 / 18)),
        ("family", "c", ""): (0, 0),
        ("family", "d", ""): pytest.approx((6, 7.6 * 6 / 18)),
        ("product", "a", "a"): pytest.approx((11, 7.6 * 12 / 18 * 11 / 21)),
        ("product", "a", "b"): pytest.approx((10, 7.6 * 12 / 18 * 10 / 21)),
        ("product", "c", "c"): (0, 0),
        ("product", "d", "d"): pytest.approx((6, 7.6 * 6 / 18)),
    }
