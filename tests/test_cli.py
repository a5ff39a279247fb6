"""End-to-end CLI tests, from raw file ingestion to warehouse reports."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import table, workbook
from tests.comparing import collect_sorted_rows
from tillroll.cli import main
from tillroll.sources.lines import SOURCE_HEADERS
from tillroll.streaming.inbox import build_inbox_report

HEADER = ",".join(SOURCE_HEADERS)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_builds_marts_and_reports_from_csv_exports(
    spark, run, warehouse, tmp_path, capsys
):
    first_csv = tmp_path / "z.csv"
    second_csv = tmp_path / "a.csv"
    warehouse_uri = warehouse.folder.uri
    first_csv.write_text(f"{HEADER}\n1,007,MUG,4,2024-01-03 10:00:00,2.5,17,Norland\n")
    second_csv.write_text(
        f"{HEADER}\n1,007,MUG,4,2024-01-03 10:00:00,2.5,18,Sudmark\nC2,007,MUG,-1,2024-01-09 10:00:00,2.5,17,Norland\n"
    )
    run("profile", second_csv, "--format", "csv")
    assert "First distinct values" in capsys.readouterr().out

    run(
        "ingest",
        first_csv,
        second_csv,
        warehouse_uri,
        "--format",
        "csv",
        "--load-time",
        "2024-02-01T00:00",
    )
    run("features", warehouse_uri, "2024-02-01")
    run("cycle", warehouse_uri, "2024-02-01")
    features = collect_sorted_rows(
        warehouse.customer_features.read(), "customer_id", "return_rate", "churn_score"
    )
    assert features == [("17", Decimal("0.5"), Decimal("0.5"))]

    run("demand", warehouse_uri, "--moving-mean")
    run(
        "sql",
        warehouse_uri,
        "SELECT week_start, revenue FROM demand_weekly",
        "--output",
        tmp_path / "revenue",
    )
    spark.catalog.setCurrentDatabase("default")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/revenue")) == [
        (date(2024, 1, 1), 10),
        (date(2024, 1, 8), None),
    ]

    run("run", "allocate_returns", warehouse_uri, "--output", tmp_path / "returns")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/returns")) == [
        (1, "17", "007", 4, 1, 3)
    ]


def test_reset_restores_or_truncates_warehouse(spark, run, warehouse, small_dir):
    run("reset", warehouse.folder.uri, "--restore", small_dir)
    assert (
        warehouse.orders.read().count()
        == spark.read.parquet(f"{small_dir}/stored_orders.parquet").count()
    )
    run("reset", warehouse.folder.uri)
    assert warehouse.orders.read().count() == 0


def test_maintenance_commands_update_warehouse(run, warehouse, small_dir):
    warehouse_uri = warehouse.folder.uri
    run("reset", warehouse_uri, "--restore", small_dir)
    initial_items_df = warehouse.order_items.read()
    initial_products_df = warehouse.products.read()
    run("repair", "doubled-items", warehouse_uri)
    run(
        "refresh",
        f"{small_dir}/invoice_lines.parquet",
        warehouse_uri,
        "2025-07-01",
        "--format",
        "parquet",
    )
    run("apply", "demand", f"{small_dir}/demand_predictions.parquet", warehouse_uri)
    assert warehouse.order_items.read().count() < initial_items_df.count()
    assert warehouse.products.read().count() > initial_products_df.count()
    assert not warehouse.demand_weekly.read().filter("forecast_units > 0").isEmpty()


def test_watch_exits_after_processing_available_files(run, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.xlsx").write_bytes(workbook([SOURCE_HEADERS, [1]]))
    run("watch", "workbooks", tmp_path / "inbox", warehouse.folder.uri)
    assert collect_sorted_rows(build_inbox_report(warehouse)) == [
        ("a.xlsx", "passed", None, 1)
    ]


def test_export_requires_jdbc_url(run, warehouse, monkeypatch):
    monkeypatch.delenv("TILLROLL_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="TILLROLL_JDBC_URL"):
        run("export", warehouse.folder.uri)
