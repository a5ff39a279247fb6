"""Maintenance jobs that correct or archive existing rows, which regular loads never do."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_lit
from tillroll.operators.joins import lookup_join, salted_lookup_join, salt_bitmask
from tillroll.operators.ordering import add_row_numbers_per_key, add_row_numbers
from tillroll.runtime.scratch import checkpoint, materialize
from tillroll.warehouse import loading
from tillroll.warehouse.schema import ORDER_ITEMS, ORDERS, TableSpec
from tillroll.warehouse.store import Warehouse

DUPLICATE_ITEMS = TableSpec(
    "doubled_items",
    {**ORDER_ITEMS.columns, "kept_item_id": "BIGINT"},
    key=("item_id",),
    generated=ORDER_ITEMS.generated,
    comment="Second copies that were taken out of order_items",
)
MERGED_ORDERS = TableSpec(
    "merged_orders",
    {**ORDERS.columns, "kept_order_id": "BIGINT"},
    key=("order_id", "kept_order_id"),
    comment="Orders that repeated an invoice, and the order that took over their items",
)
_ITEM_MATCH_KEY = ("order_id", "stock_code", "quantity", "unit_price")


def refresh_products(
    warehouse: Warehouse,
    lines_df: DataFrame,
    active_since: date,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert product descriptions and prices from trimmed lines, and return each stock code's ``outcome``.

    A product is active if it has a line on or after ``active_since``. No rows are deleted, nulls never
    overwrite values, and existing products keep their ``created_at``.
    """
    lines_df = materialize(
        lines_df.select(
            "src_pos", "stock_code", "description", "invoice_date", "unit_price"
        )
    )
    candidates_df = loading.build_product_candidates(lines_df)
    for overflows in loading.product_overflow_checks().values():
        candidates_df = candidates_df.filter(~overflows)
    active_codes_df = (
        lines_df.filter(F.col("invoice_date") >= timestamp_ntz_lit(active_since))
        .select("stock_code")
        .distinct()
    )

    old, new = F.col("old"), F.col("new")
    updates = {
        "description": F.coalesce(new["description"], old["description"]),
        "unit_price": F.coalesce(new["unit_price"], old["unit_price"]),
        "is_active": F.col("sells").isNotNull(),
    }
    is_unchanged = F.struct(*updates.values()) == F.struct(
        *(old[name] for name in updates)
    )
    created_at = timestamp_ntz_lit(load_time or datetime.now(UTC))
    refreshed_df = checkpoint(
        warehouse.products.read()
        .select("stock_code", F.struct("*").alias("old"))
        .join(
            candidates_df.select("stock_code", F.struct("*").alias("new")),
            "stock_code",
            "full",
        )
        .join(active_codes_df.withColumn("sells", F.lit(True)), "stock_code", "left")
        .filter(old.isNotNull() | new["description"].isNotNull())
        .select(
            "stock_code",
            *(value.alias(name) for name, value in updates.items()),
            F.when(old.isNull(), created_at)
            .otherwise(old["created_at"])
            .alias("created_at"),
            F.when(old.isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
            .alias("outcome"),
        )
    )
    warehouse.products.replace(refreshed_df)
    return refreshed_df.select("stock_code", "outcome")


def doubled_items(items_df: DataFrame) -> DataFrame:
    """Return the duplicate items in double-loaded orders, each with the original's id as ``kept_item_id``.

    An order is considered double-loaded if each of its distinct items occurs an even number of times.
    """
    double_loaded_df = materialize(
        items_df.filter(F.col("order_id").isNotNull())
        .groupBy(*_ITEM_MATCH_KEY)
        .count()
        .groupBy("order_id")
        .agg(F.every(F.col("count") % 2 == 0).alias("doubled"))
        .filter("doubled")
    )
    candidates_df = checkpoint(
        lookup_join(
            items_df.select("item_id", *_ITEM_MATCH_KEY),
            double_loaded_df,
            ["order_id"],
            "left_semi",
        )
    )
    numbered_df = add_row_numbers_per_key(
        candidates_df, _ITEM_MATCH_KEY, "item_id", "copy", totals=True
    )
    original_count = F.expr("copy_total div 2")
    return (
        numbered_df.groupBy(*_ITEM_MATCH_KEY, (F.col("copy") - 1) % original_count)
        .agg(F.max("item_id").alias("item_id"), F.min("item_id").alias("kept_item_id"))
        .select("item_id", "kept_item_id", *_ITEM_MATCH_KEY)
    )


def repair_doubled_items(warehouse: Warehouse) -> DataFrame:
    """Remove double-loaded duplicates from ``order_items``, and return the audit table of removed items.

    Each order is deduplicated only once, because legitimate repeats can leave its item counts even again.
    """
    items_df = warehouse.order_items.read()
    audit_table = warehouse.table(DUPLICATE_ITEMS)
    repaired_orders_df = audit_table.read().select("order_id").distinct()
    audit_table.append(
        doubled_items(
            lookup_join(items_df, repaired_orders_df, ["order_id"], "left_anti")
        )
    )
    # A later load may have reused a removed id, so item_id alone does not identify a duplicate.
    duplicates_df = audit_table.read().select("item_id", *_ITEM_MATCH_KEY)
    warehouse.order_items.replace(
        lookup_join(
            items_df,
            duplicates_df,
            duplicates_df.columns,
            "left_anti",
            match_nulls=True,
        )
    )
    return audit_table.read()


def merge_duplicate_orders(warehouse: Warehouse) -> DataFrame:
    """Deduplicate orders by invoice number and customer, keeping the lowest id, and return the audit table.

    Items are reassigned to the surviving order. Duplicates are deleted last, so an interrupted job is safe to rerun.
    """
    orders_df = warehouse.orders.read()
    audit_table = warehouse.table(MERGED_ORDERS)
    invoice_key = ["invoice_no", "customer_id"]
    duplicate_keys_df = (
        orders_df.groupBy(*invoice_key)
        .agg(
            F.min("order_id").alias("kept_order_id"),
            F.count("*").alias("copies"),
            salt_bitmask("order_id"),
        )
        .filter(F.col("copies") > 1)
    )
    matched_df = salted_lookup_join(
        orders_df,
        duplicate_keys_df,
        invoice_key,
        "inner",
        match_nulls=True,
        serial="order_id",
    )
    duplicates_df = materialize(
        matched_df.filter(F.col("order_id") != F.col("kept_order_id"))
    )

    audit_table.insert_missing(duplicates_df)
    items_df = lookup_join(
        warehouse.order_items.read(),
        duplicates_df.select("order_id", "kept_order_id"),
        ["order_id"],
    )
    warehouse.order_items.replace(
        items_df.withColumn("order_id", F.coalesce("kept_order_id", "order_id"))
    )
    warehouse.orders.replace(orders_df.join(duplicates_df, "order_id", "left_anti"))
    return audit_table.read()


def correct_first_purchases(warehouse: Warehouse) -> DataFrame:
    """Backdate ``first_purchase`` to the customer's earliest order, and return the changes with the old ``stored_date``.

    Loads never update existing customers, so a late-arriving invoice can leave the date too recent.
    """
    first_orders_df = (
        warehouse.orders.read()
        .groupBy("customer_id")
        .agg(F.to_date(F.min("invoice_date")))
    )
    stored_date = F.col("stored_date")
    changes_df = checkpoint(
        warehouse.customers.read()
        .select("customer_id", F.col("first_purchase").alias("stored_date"))
        .join(first_orders_df.toDF("customer_id", "first_purchase"), "customer_id")
        .filter(stored_date.isNull() | (stored_date > F.col("first_purchase")))
    )
    warehouse.customers.merge(changes_df)
    return changes_df


def archive_by_time(lines_df: DataFrame, path: str) -> DataFrame:
    """Write lines to a new directory sorted by ``invoice_date``, nulls last, and read them back with a ``time_rank``."""
    ranked_df = add_row_numbers(
        lines_df, [F.asc_nulls_last("invoice_date"), "src_pos"], "time_rank"
    )
    ranked_df.write.parquet(path)
    return lines_df.sparkSession.read.schema(ranked_df.schema).parquet(path)
