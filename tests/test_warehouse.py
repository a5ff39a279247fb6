"""Tests for warehouse tables, the catalog, scratch storage, maintenance jobs and the database export."""

from datetime import UTC, date, datetime
from decimal import Decimal
from operator import add

import pytest
from pyspark.sql import functions as F

from tests.building import NOON, items, lines, orders, table
from tests.comparing import get_executed_plan, collect_sorted_rows, count_shuffled_rows
from tillroll.runtime import scratch
from tillroll.runtime.folders import HadoopDirectory
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.parallel import run_in_parallel
from tillroll.sources.dataset import Dataset
from tillroll.warehouse import Warehouse, quarantine, upkeep
from tillroll.warehouse.table import Table

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)
DEMAND_COLUMNS = ("stock_code", "week_start", "units_sold")


def demand(spark, *rows):
    return create_arrow_dataframe(
        spark, rows, "stock_code STRING, week_start DATE, units_sold INT"
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.customers.append(
        create_arrow_dataframe(spark, [("old",)], "customer_id STRING")
    )
    fail_in_last_task = F.when(F.col("id") < 31, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    for write in (warehouse.customers.append, warehouse.customers.replace):
        with pytest.raises(Exception, match="disk full"):
            write(
                spark.range(0, 32, 1, 16).select(fail_in_last_task.alias("customer_id"))
            )
    assert collect_sorted_rows(warehouse.customers.read(), "customer_id") == [("old",)]


def test_tagged_write_is_idempotent_and_can_be_excluded_from_reads(spark, warehouse):
    for customer_id, tag in (
        ("1", None),
        ("2", "batch-1"),
        ("2 again", "batch-1"),
        ("3", "batch-10"),
    ):
        warehouse.customers.append(
            create_arrow_dataframe(spark, [(customer_id,)], "customer_id STRING"), tag
        )
    assert collect_sorted_rows(warehouse.customers.read(), "customer_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_rows(
        warehouse.customers.read(without="batch-1"), "customer_id"
    ) == [("1",), ("3",)]


def test_highest_id_does_not_scan_table(spark, warehouse, monkeypatch):
    orders_table = warehouse.orders
    monkeypatch.delattr(Table, "read")
    assert orders_table.highest_id() == 0
    for ids, tag in (
        ([9, 10], None),
        ([], None),
        ([None], None),
        ([12], "late"),
        ([4], None),
    ):
        orders_table.append(
            create_arrow_dataframe(spark, zip(ids), "order_id BIGINT"), tag
        )
    assert (orders_table.highest_id(), orders_table.highest_id(without="late")) == (
        12,
        10,
    )
    orders_table.replace(create_arrow_dataframe(spark, [(-3,)], "order_id BIGINT"))
    assert orders_table.highest_id() == -3


def test_highest_id_falls_back_to_scan_when_metadata_is_missing(spark, warehouse):
    orders_table = warehouse.orders
    create_arrow_dataframe(spark, [(20,)], "order_id BIGINT").write.parquet(
        (orders_table.current_version() / "000000-add").uri
    )
    orders_table.append(create_arrow_dataframe(spark, [(7,)], "order_id BIGINT"))
    assert orders_table.highest_id() == 20


def test_replace_partitions_does_not_affect_other_partitions_or_existing_readers(
    spark, warehouse
):
    mart = warehouse.demand_weekly
    mart.replace(demand(spark, ("a", FIRST, 1), ("a", SECOND, 2), ("b", SECOND, 3)))
    snapshot_df = mart.read()
    mart.replace_partitions(demand(spark, ("c", SECOND, 4)))
    assert collect_sorted_rows(mart.read(), *DEMAND_COLUMNS) == [
        ("a", FIRST, 1),
        ("c", SECOND, 4),
    ]
    assert "PartitionFilters: [isnotnull(week_start" in get_executed_plan(
        mart.read().filter(F.col("week_start") == FIRST)
    )
    mart.replace_partitions(demand(spark), also=[FIRST])
    assert collect_sorted_rows(mart.read(), *DEMAND_COLUMNS) == [("c", SECOND, 4)]
    assert snapshot_df.count() == 3


def test_merge_preserves_ids_and_rewrites_only_affected_partitions(spark, warehouse):
    mart = warehouse.demand_weekly
    mart.replace(demand(spark, ("a", FIRST, 1), ("a", SECOND, 2), ("b", SECOND, 3)))
    original_ids = collect_sorted_rows(mart.read(), "demand_id", "stock_code")
    unaffected_files = mart.read(partitions=[FIRST]).inputFiles()
    for _ in range(2):
        mart.merge(
            demand(spark, ("a", SECOND, 10), ("c", SECOND, 20)),
            {"units_sold": add},
            tag="late",
        )
    assert collect_sorted_rows(mart.read(), *DEMAND_COLUMNS) == [
        ("a", FIRST, 1),
        ("a", SECOND, 12),
        ("b", SECOND, 3),
        ("c", SECOND, 20),
    ]
    *retained_ids, (new_id, _) = collect_sorted_rows(
        mart.read(), "demand_id", "stock_code"
    )
    assert retained_ids == original_ids
    assert new_id > original_ids[-1][0]
    assert mart.read(partitions=[FIRST]).inputFiles() == unaffected_files


@pytest.fixture
def declared(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database="shop")
    warehouse.reset()
    yield warehouse
    spark.sql("DROP DATABASE shop CASCADE")


def test_catalog_exposes_types_comments_and_defaults(spark, declared):
    assert len(spark.catalog.listTables("shop")) == 8
    assert spark.catalog.getTable("shop.customers").description
    assert spark.catalog.getTable("shop.products").description
    column, data_type, comment = spark.sql("DESCRIBE shop.customers").first()
    assert (column, data_type, bool(comment)) == ("customer_id", "varchar(50)", True)

    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    spark.sql(
        "INSERT INTO shop.products (stock_code, description) VALUES ('a', 'By SQL')"
    )
    declared.products.append(
        create_arrow_dataframe(
            spark, [("b", "By append")], "stock_code STRING, description STRING"
        )
    )
    products = collect_sorted_rows(
        declared.products.read(), "stock_code", "is_active", "created_at"
    )
    assert [
        (code, is_active, created_at >= started_at)
        for code, is_active, created_at in products
    ] == [("a", True, True), ("b", True, True)]


def test_catalog_reflects_writes_and_resets(spark, declared):
    declared.restore(
        orders=orders(spark, {"invoice_date": datetime(1970, 1, 1, 0, 1)}),
        order_items=items(spark, {}),
    )
    declared.demand_weekly.replace(demand(spark, ("a", FIRST, 1), ("a", SECOND, 2)))
    declared.demand_weekly.merge(demand(spark, ("a", SECOND, 5)))
    sales_sql = "SELECT unix_seconds(invoice_date), line_total FROM shop.orders JOIN shop.order_items USING (order_id)"
    assert collect_sorted_rows(spark.sql(sales_sql)) == [(60, Decimal("3.00"))]
    assert collect_sorted_rows(spark.table("shop.demand_weekly"), *DEMAND_COLUMNS) == [
        ("a", FIRST, 1),
        ("a", SECOND, 5),
    ]
    declared.reset()
    assert (
        spark.table("shop.orders").count()
        == spark.table("shop.demand_weekly").count()
        == 0
    )


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        (scoped_df,) = run_in_parallel(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
        scoped_file = HadoopDirectory(spark, scoped_df.inputFiles()[0])
        assert scoped_file.uri.startswith(
            HadoopDirectory(spark, scratch.get_checkpoint_dir(spark)).uri
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_refresh_products_preserves_created_at_and_is_idempotent(spark, warehouse):
    created_at = datetime(2020, 1, 1)
    now = datetime(2026, 1, 1)
    base_product = {"description": "Old", "is_active": True, "created_at": created_at}
    existing_products = [base_product | {"stock_code": code} for code in ("007", "x")]
    warehouse.restore(products=table(spark, "stored_products", *existing_products))
    null_description = {"description": None}
    incoming_df = lines(
        spark,
        null_description,
        {"stock_code": "new"},
        null_description | {"stock_code": "nameless"},
    )
    outcomes = [
        collect_sorted_rows(
            upkeep.refresh_products(warehouse, incoming_df, FIRST, now), "outcome"
        )
        for _ in range(2)
    ]
    assert outcomes == [
        [("inserted",), ("updated",), ("updated",)],
        [("unchanged",)] * 3,
    ]
    assert collect_sorted_rows(warehouse.products.read()) == [
        ("007", "Old", Decimal("1.50"), True, created_at),
        ("new", "Blue Mug", Decimal("1.50"), True, now),
        ("x", "Old", None, False, created_at),
    ]


def test_repair_doubled_items_is_idempotent(spark, warehouse):
    legitimate_repeats = [
        {"order_id": 2},
        {"order_id": 2},
        {"order_id": 2, "quantity": 9},
    ]
    warehouse.restore(
        order_items=items(spark, *[{"stock_code": None}] * 4, *legitimate_repeats)
    )
    for _ in range(2):
        assert collect_sorted_rows(
            upkeep.repair_doubled_items(warehouse), "item_id", "kept_item_id"
        ) == [(3, 1), (4, 2)]
        assert collect_sorted_rows(warehouse.order_items.read(), "item_id") == [
            (1,),
            (2,),
            (5,),
            (6,),
            (7,),
        ]


def test_repair_preserves_new_item_that_reuses_a_deleted_id(spark, warehouse):
    warehouse.restore(order_items=items(spark, {}, {}))
    upkeep.repair_doubled_items(warehouse)
    warehouse.order_items.append(items(spark, {"item_id": 2, "order_id": 2}))
    upkeep.repair_doubled_items(warehouse)
    assert collect_sorted_rows(warehouse.order_items.read(), "item_id", "order_id") == [
        (1, 1),
        (2, 2),
    ]


def test_merge_duplicate_orders_reassigns_items_to_first_order_of_same_customer(
    spark, warehouse
):
    existing_items_df = items(
        spark, *({"order_id": order_id} for order_id in (1, 2, 3, None))
    )
    warehouse.restore(
        orders=orders(spark, {}, {}, {"customer_id": "2"}),
        order_items=existing_items_df,
    )
    for _ in range(2):
        assert collect_sorted_rows(
            upkeep.merge_duplicate_orders(warehouse), "order_id", "kept_order_id"
        ) == [(2, 1)]
    assert collect_sorted_rows(warehouse.orders.read(), "order_id", "invoice_date") == [
        (1, NOON),
        (3, NOON),
    ]
    assert collect_sorted_rows(warehouse.order_items.read(), "item_id", "order_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, None),
    ]


def test_quarantined_items_are_reloaded_exactly_once_when_product_exists(
    spark, warehouse, monkeypatch
):
    line = {
        "load_no": 1,
        "invoice_no": "100",
        "stock_code": "007",
        "quantity": 2,
        "unit_price": Decimal("1.50"),
    }
    rejected_df = table(
        spark,
        "quarantined_items",
        line,
        line,
        line | {"load_no": 2},
        line | {"invoice_no": "lost"},
    )
    warehouse.restore(orders=orders(spark, {}), order_items=items(spark, {}))
    quarantine.quarantine_items(warehouse, rejected_df)
    outcomes = collect_sorted_rows(
        quarantine.reload_quarantined_items(warehouse), "reject_id", "outcome"
    )
    assert outcomes == [
        (1, "replay"),
        (2, "no_product"),
        (3, "replay"),
        (4, "no_order"),
    ]

    def fail_write(*_):
        raise OSError("power cut")

    warehouse.restore(products=table(spark, "stored_products", {"stock_code": "007"}))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "replace", fail_write)
        quarantine.reload_quarantined_items(warehouse)
    quarantine.reload_quarantined_items(warehouse)
    assert collect_sorted_rows(warehouse.order_items.read(), "item_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        warehouse.table(quarantine.QUARANTINED_ITEMS).read(), "reject_id", "reason"
    ) == [(4, "no_order")]


def test_correct_first_purchases_only_backdates_and_is_idempotent(spark, warehouse):
    first_purchases = {"1": date(2025, 1, 1), "2": FIRST, "no orders": None}
    customers_df = table(
        spark,
        "stored_customers",
        *(
            {"customer_id": customer_id, "first_purchase": first_purchases[customer_id]}
            for customer_id in first_purchases
        ),
    )
    warehouse.restore(
        customers=customers_df, orders=orders(spark, {}, {"customer_id": "2"})
    )
    assert [upkeep.correct_first_purchases(warehouse).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert dict(
        collect_sorted_rows(warehouse.customers.read(), "customer_id", "first_purchase")
    ) == first_purchases | {"1": NOON.date()}


@pytest.mark.usefixtures("spread_out")
def test_archive_files_are_sorted_by_time(spark, awkward_dir, tmp_path):
    archive_df = upkeep.archive_by_time(
        Dataset(spark, awkward_dir).lines, str(tmp_path / "archive")
    )
    rows_in_file_order = collect_sorted_rows(
        archive_df, "_metadata.file_name", "_metadata.row_index", "time_rank"
    )
    assert [row[-1] for row in rows_in_file_order] == list(
        range(1, len(rows_in_file_order) + 1)
    )
    assert len(archive_df.inputFiles()) > 1


@pytest.mark.usefixtures("spread_out")
def test_merge_joins_only_rows_in_existing_partitions(spark, warehouse):
    mart = warehouse.demand_weekly
    mart.replace(demand(spark, ("a", FIRST, 1), ("b", FIRST, 2)))
    stock_codes = F.explode(F.sequence(F.lit(1), F.lit(5_000)).cast("array<string>"))
    updates_df = (
        demand(spark, ("a", SECOND, 3))
        .withColumn("stock_code", stock_codes)
        .union(demand(spark, ("a", FIRST, 4)))
    )
    # Rows in the new week's partition are shuffled once, to repartition them for the write.
    assert count_shuffled_rows(spark, lambda: mart.merge(updates_df)) < 5_100
    assert collect_sorted_rows(mart.read(partitions=[FIRST]), *DEMAND_COLUMNS) == [
        ("a", FIRST, 4),
        ("b", FIRST, 2),
    ]
    assert mart.read(partitions=[SECOND]).count() == 5_000
