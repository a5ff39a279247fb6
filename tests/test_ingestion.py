"""End-to-end ingestion tests: reruns, restarts, replays and rejected records."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.building import items, lines, orders, make_long_description_lines, workbook
from tests.comparing import measure_io_bytes, collect_sorted_rows
from tillroll.warehouse import loading

LOAD_TIME = datetime(2026, 1, 5, 2)


def test_sequential_item_ids_are_stored_compactly(spark, warehouse):
    items_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS item_id", "1 AS order_id", "2 AS quantity", "3 unit_price"
    )
    assert (
        measure_io_bytes(spark, lambda: warehouse.order_items.append(items_df))
        < 200_000
    )
    assert warehouse.order_items.read().count() == 100_000


def test_existing_products_are_counted_without_shuffling_descriptions(spark, tmp_path):
    raw_df = make_long_description_lines(spark, tmp_path / "raw", 5_000).drop(
        "delivery_no"
    )
    raw_df = raw_df.withColumn("stock_code", raw_df["src_pos"].cast("string"))
    existing_df = raw_df.filter("src_pos > 0")
    results = []
    assert (
        measure_io_bytes(
            spark,
            lambda: results.append(loading.classify_products(raw_df, existing_df)),
        )
        < 500_000
    )
    assert [results[0].count(outcome) for outcome in loading.OUTCOMES] == [1, 4_999, 0]
    assert collect_sorted_rows(
        results[0].having(loading.INSERTED), "stock_code", "unit_price"
    ) == [("0", Decimal("1.50"))]
