"""Jobs that create, load, repair and export a warehouse. Each works on its own copy of the stored tables."""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext, suppress
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_starts
from tillroll.marts import predictions, refresh
from tillroll.marts.sales import join_item_details
from tillroll.models import drift
from tillroll.operators.cleaning import clean
from tillroll.operators.joins import lookup_join
from tillroll.operators.normalize import build_order_items
from tillroll.plans.settings import LOAD_TIME, SNAPSHOTS
from tillroll.runtime.scratch import checkpoint, materialize, new_scratch_path
from tillroll.sources.dataset import Dataset
from tillroll.warehouse import (
    Warehouse,
    database,
    loading,
    publishing,
    quarantine,
    upkeep,
)
from tillroll.warehouse.ingestion import Loader, TableLoad, ingest
from tillroll.warehouse.schema import MARTS, TABLES

NEW_SNAPSHOTS = tuple(month_starts(date(2024, 1, 1), date(2025, 12, 1)))


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse, restore the saved rows, and summarize its eight tables from the catalog."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        database=f"tillroll_{uuid.uuid4().hex}",
    )
    warehouse.reset()
    warehouse.restore(**dataset.sales_tables(), model_runs=dataset.model_runs)

    def describe_table(name: str) -> DataFrame:
        table = spark.table(f"{warehouse.database}.{name}")
        return table.agg(
            F.lit(name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            F.lit(table.columns[0]).alias("first_column"),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, (describe_table(spec.name) for spec in TABLES))


def load_customers(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Insert new customers from the raw lines and return the updated customers table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, customers=dataset.customers)
    classified = loading.classify_customers(
        clean(dataset.lines), warehouse.customers.read()
    )
    return _flag_new_rows_by_key(
        Loader(warehouse, load_time).commit(warehouse.customers, classified),
        "customer_id",
    )


def load_products(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Insert new products from the raw lines and return the updated products table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, products=dataset.products)
    classified = loading.classify_products(
        clean(dataset.lines, recase=False), warehouse.products.read()
    )
    return _flag_new_rows_by_key(
        Loader(warehouse, load_time).commit(warehouse.products, classified),
        "stock_code",
    )


def load_orders(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Insert new customers, then orders for new invoices, and return the updated orders table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, customers=dataset.customers, orders=dataset.orders
    )
    loader = Loader(warehouse, load_time)
    lines = _prepare_order_lines(dataset)
    existing = warehouse.orders.read()
    customers = loading.classify_customers(lines, warehouse.customers.read())
    loader.commit(warehouse.customers, customers)
    orders = loading.assign_order_ids(
        loading.classify_orders(lines, existing, customers),
        warehouse.orders.highest_id(),
    )
    return _flag_new_rows_by_id(loader.commit(warehouse.orders, orders), "order_id")


def load_order_items(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest the raw lines end to end and return the updated order items table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, **dataset.sales_tables())
    return _flag_new_rows_by_id(
        ingest(dataset.lines, warehouse, load_time).loads[-1], "item_id"
    )


def scan_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored invoice to the order ID that a load assigns to its lines."""
    return loading.get_order_keys(Dataset(spark, data_dir).orders)


def resolve_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning each cleaned line as an order item with its order ID, or null if unresolved."""
    dataset = Dataset(spark, data_dir)
    lines = _prepare_order_lines(dataset)
    orders = loading.classify_orders(
        lines, dataset.orders, loading.classify_customers(lines, dataset.customers)
    )
    max_order_id = dataset.orders.agg(F.max("order_id")).first()[0] or 0
    return loading.resolve_order_ids(
        build_order_items(lines), loading.assign_order_ids(orders, max_order_id)
    )


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned lines that a load would drop because no parent order exists or can be created."""
    dataset = Dataset(spark, data_dir)
    lines = _prepare_order_lines(dataset)
    customers = loading.classify_customers(lines, dataset.customers)
    return loading.find_orphan_items(
        lines, loading.classify_orders(lines, dataset.orders, customers)
    )


def run_ingestion(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the raw lines into the stored tables and return each table's input row counts by outcome."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.lines
    return ingest(
        lines, Warehouse.scratch(spark, **dataset.sales_tables()), load_time
    ).to_frame(spark)


def resume_ingestion(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Test recovery: interrupt a load after the orders commit, rerun it twice, and return item totals per order."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.lines
    warehouse = Warehouse.scratch(spark, **dataset.sales_tables())

    def interrupt_after_orders(load: TableLoad) -> None:
        if load.table_name == "orders":
            raise InterruptedError

    with suppress(InterruptedError):
        ingest(lines, warehouse, load_time, on_commit=interrupt_after_orders)
    ingest(lines, warehouse, load_time)
    if any(load.inserted for load in ingest(lines, warehouse, load_time).loads):
        raise RuntimeError("Repeating a finished load inserted rows")

    totals = (
        warehouse.order_items.read()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").cast("decimal(28,2)").alias("order_total"),
            F.max("item_id").alias("last_item_id"),
        )
    )
    orders = (
        warehouse.orders.read()
        .select("order_id", "invoice_no", "customer_id")
        .join(totals, "order_id", "left")
    )
    return orders.withColumns(
        {name: F.zeroifnull(name) for name in ("item_count", "units", "order_total")}
    )


def refresh_products(
    spark: SparkSession, data_dir: str, active_since: date = date(2025, 7, 1)
) -> DataFrame:
    """Merge new names, prices and active status into the products table and return it with each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, products=dataset.products)
    outcomes = upkeep.refresh_products(
        warehouse, clean(dataset.lines, recase=False), active_since, LOAD_TIME
    )
    return warehouse.products.read().drop("created_at").join(outcomes, "stock_code")


def repair_doubled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the items of orders that were loaded twice and return the removed rows."""
    removed = upkeep.repair_doubled_items(
        Warehouse.scratch(spark, order_items=Dataset(spark, data_dir).items)
    )
    return removed.select(
        "item_id", "kept_item_id", "order_id", "stock_code", "quantity", "unit_price"
    )


def merge_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders that share an invoice; return each duplicate with the surviving order's ID and ``items`` count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, orders=dataset.orders, order_items=dataset.items
    )
    merged = upkeep.merge_duplicate_orders(warehouse)
    item_counts = (
        warehouse.order_items.read()
        .groupBy(F.col("order_id").alias("kept_order_id"))
        .count()
    )
    return lookup_join(merged, item_counts, ["kept_order_id"]).select(
        "order_id",
        "kept_order_id",
        "invoice_no",
        "customer_id",
        F.zeroifnull("count").alias("items"),
    )


def correct_first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct first purchase dates that are null or after the customer's first order; return old and new dates."""
    dataset = Dataset(spark, data_dir)
    return upkeep.correct_first_purchases(
        Warehouse.scratch(spark, customers=dataset.customers, orders=dataset.orders)
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the cleaned lines in chronological order and return each line's rank."""
    archive = upkeep.archive_by_time(
        clean(Dataset(spark, data_dir).lines), new_scratch_path(spark, "archive")
    )
    return archive.select(
        "src_pos", "time_rank", "invoice_date", "invoice_no", "stock_code"
    )


def export_to_database(
    spark: SparkSession, data_dir: str, target: database.Database | None = None
) -> DataFrame:
    """Export the stored tables twice and return control totals from the target database.

    Falls back to an embedded database if no ``target`` is passed or configured in the environment.
    """
    tables = Dataset(spark, data_dir).sales_tables()
    with _connect_database(spark, target) as db:
        database.export(tables, db)
        database.export(tables, db)
        return checkpoint(
            reduce(
                DataFrame.union,
                (database.summarize(spark, db, name) for name in tables),
            )
        )


def ingest_to_database(
    spark: SparkSession,
    data_dir: str,
    target: database.Database | None = None,
    first_deliveries: int = 12,
) -> DataFrame:
    """Load the raw lines in two batches into a database that enforces the schema; return its denormalized items.

    The second batch is replayed to verify idempotency. ``target`` is resolved as in ``export_to_database``.
    """
    lines = Dataset(spark, data_dir).lines
    warehouse = Warehouse.scratch(spark)
    is_first_batch = F.col("delivery_no") <= first_deliveries
    with _connect_database(spark, target) as db:
        for batch_filter in (is_first_batch, ~is_first_batch, ~is_first_batch):
            report = publishing.ingest_into(db, lines.filter(batch_filter), warehouse)
        if any(load.inserted for load in report.loads):
            raise RuntimeError("Repeating a finished load inserted rows")
        return checkpoint(
            join_item_details(
                *(db.read(spark, load.table_name) for load in report.loads)
            )
        )


def publish_marts_to_database(
    spark: SparkSession, data_dir: str, target: database.Database | None = None
) -> DataFrame:
    """Publish the marts and return control totals from the target database.

    Publishes before and after applying churn scores and demand forecasts, then once more to verify idempotency.
    """
    dataset = Dataset(spark, data_dir)
    with _connect_database(spark, target) as db:
        database.export(
            {"customers": dataset.customers, "products": dataset.products},
            db,
            declared=True,
        )
        warehouse = _build_warehouse_with_marts(dataset, model_runs=dataset.model_runs)
        drift.file_reports(
            warehouse,
            drift.score_drift(dataset.churn_predictions, dataset.model_runs),
            F.col("model_name"),
        )
        publishing.publish_marts(warehouse, db)

        predictions.apply_churn_scores(
            warehouse, dataset.churn_predictions, dataset.model_runs
        )
        predictions.apply_demand_forecasts(
            warehouse, dataset.demand_predictions, dataset.model_runs, dataset.products
        )
        publishing.publish_marts(warehouse, db)
        if any(
            counts["inserted"] or counts["updated"]
            for counts in publishing.publish_marts(warehouse, db).values()
        ):
            raise RuntimeError("Repeating a finished publication changed rows")

        def compute_control_totals(name: str, serial_column: str | None) -> DataFrame:
            df = db.read(spark, name).drop("details", *filter(None, [serial_column]))
            return database.summarize_columns(df).select(
                F.lit(name).alias("table_name"), "*"
            )

        return checkpoint(
            reduce(
                DataFrame.union,
                (compute_control_totals(spec.name, spec.serial) for spec in MARTS),
            )
        )


def ingest_and_refresh_marts(
    spark: SparkSession, data_dir: str, new_snapshots: Sequence[date] = NEW_SNAPSHOTS
) -> DataFrame:
    """Ingest the raw lines, refresh both marts, and return the feature mart with each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse_with_marts(
        dataset, customers=dataset.customers, products=dataset.products
    )
    in_old_partition = warehouse.customer_features.in_partitions(
        warehouse.customer_features.partition_values()
    )
    changes = refresh.ingest_and_refresh(
        dataset.lines, warehouse, new_snapshots, LOAD_TIME
    )["customer_features"]
    keys = ["customer_id", "snapshot_date"]
    mart = warehouse.customer_features.read().drop("feature_id", "churn_score")
    existing = mart.filter(in_old_partition).join(
        changes.filter(in_old_partition).select(*keys, "outcome"), keys, "left"
    )
    inserted = mart.filter(~in_old_partition).withColumn("outcome", F.lit("inserted"))
    return existing.fillna({"outcome": "unchanged"}).unionByName(inserted)


def reload_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the quarantined lines against the current warehouse state and return each line's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark,
        products=dataset.products,
        orders=dataset.orders,
        order_items=dataset.items,
    )
    quarantine.quarantine_items(warehouse, dataset.table("quarantined_items"))
    return quarantine.reload_quarantined_items(warehouse)


def _connect_database(
    spark: SparkSession, target: database.Database | None
) -> AbstractContextManager[database.Database]:
    target = target or database.Database.from_environment()
    return nullcontext(target) if target else database.Database.embedded(spark)


def _build_warehouse_with_marts(
    dataset: Dataset, **extra_tables: DataFrame
) -> Warehouse:
    """Copy the stored orders, items, cancellations and ``extra_tables`` to a scratch warehouse and build both marts."""
    warehouse = Warehouse.scratch(
        dataset.spark, orders=dataset.orders, order_items=dataset.items, **extra_tables
    )
    warehouse.removed_lines.append(
        dataset.cancellations.withColumn("reason", F.lit("cancellation"))
    )
    refresh.refresh_marts(warehouse, SNAPSHOTS)
    return warehouse


def _prepare_order_lines(dataset: Dataset) -> DataFrame:
    return materialize(clean(dataset.lines).drop("description"))


def _flag_new_rows_by_key(load: TableLoad, key: str) -> DataFrame:
    inserted = load.new_rows.select(key, F.lit(True).alias("is_new"))
    return load.after.join(inserted, key, "left").fillna({"is_new": False})


def _flag_new_rows_by_id(load: TableLoad, serial_column: str) -> DataFrame:
    """Flag rows above the previous maximum ID as new. Serial IDs increase monotonically, so no join is needed."""
    previous_max_id = load.before.agg(F.max(serial_column)).scalar()
    return load.after.withColumn(
        "is_new", F.coalesce(F.col(serial_column) > previous_max_id, F.lit(True))
    )
