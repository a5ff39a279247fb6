"""Quarantine rejected order lines and reload them once their order or product arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_total
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import add_row_numbers_per_key, add_row_numbers
from tillroll.runtime.scratch import materialize
from tillroll.runtime.tally import WriteMetrics
from tillroll.warehouse.loading import INSERTED, NO_ORDER, get_order_keys
from tillroll.warehouse.replays import KIND
from tillroll.warehouse.schema import TableSpec
from tillroll.warehouse.store import Warehouse

REPLAY = "replay"
QUARANTINED_ITEMS = TableSpec(
    "quarantined_items",
    {
        "reject_id": "BIGINT",
        "load_no": "INT",
        "invoice_no": "STRING",
        "stock_code": "STRING",
        "quantity": "INT",
        "unit_price": "DECIMAL(10,2)",
        "occurrence": "BIGINT",
        "reason": "STRING",
    },
    key=("reject_id",),
    comment="Refused lines, each numbered among the like lines of its load",
)
_STORED_ITEM_MATCH_KEY = ["order_id", *KIND[1:]]


def quarantine_items(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    """Quarantine the rejected lines of complete loads, skipping any that are already quarantined.

    Identical lines get their occurrence number here. If they were numbered at reload time, a legitimate repeat
    would be mistaken for a replay once the earlier occurrences had left the quarantine.
    """
    numbered_df = add_row_numbers_per_key(
        rejected_df, ["load_no", *KIND], "reject_id", "occurrence"
    )
    warehouse.table(QUARANTINED_ITEMS).insert_missing(numbered_df)


def reload_quarantined_items(warehouse: Warehouse) -> DataFrame:
    """Reload quarantined lines into ``order_items`` in load order, and return each line's ``outcome``.

    Inserted lines and replays of existing items leave the quarantine. The rest remain with an updated reason:
    ``no_order``, ``bad_value`` or ``no_product``. Items are appended before the quarantine is overwritten, so
    a rerun after an interruption detects them as replays.
    """
    quarantine = warehouse.table(QUARANTINED_ITEMS)
    existing_df = warehouse.order_items.read()
    products_df = warehouse.products.read().select(
        "stock_code", F.lit(True).alias("is_listed")
    )
    resolved_df = lookup_join(
        quarantine.read(), get_order_keys(warehouse.orders.read()), ["invoice_no"]
    )
    is_unknown_product = F.col("stock_code").isNotNull() & F.col("is_listed").isNull()
    reason = F.when(line_total().isNull(), "bad_value").when(
        is_unknown_product, "no_product"
    )
    candidates_df = materialize(
        lookup_join(resolved_df, products_df, ["stock_code"])
        .withColumn("reason", reason)
        .drop("is_listed")
    )

    outcome = F.when(F.col("order_id").isNull(), NO_ORDER).when(
        F.col("occurrence") <= F.col("held"), REPLAY
    )
    with_counts_df = lookup_join(
        candidates_df,
        _count_existing_items(candidates_df, existing_df),
        [*_STORED_ITEM_MATCH_KEY, "load_no"],
        match_nulls=True,
    )
    is_new = F.col("outcome") == INSERTED
    metrics = WriteMetrics(new=F.count_if(F.col("outcome") == INSERTED))
    classified_df = materialize(
        with_counts_df.withColumn(
            "outcome", F.coalesce(outcome, "reason", F.lit(INSERTED))
        ),
        metrics,
    )

    max_id = warehouse.order_items.highest_id()
    new_items_df = add_row_numbers(
        classified_df.filter(is_new),
        ["load_no", "reject_id"],
        "item_id",
        first=max_id + 1,
    )
    if metrics["new"]:
        warehouse.order_items.append(new_items_df)
    quarantine.replace(
        classified_df.filter(~F.col("outcome").isin(INSERTED, REPLAY)).withColumn(
            "reason", F.col("outcome")
        )
    )
    lines_df = new_items_df.unionByName(
        classified_df.filter(~is_new), allowMissingColumns=True
    )
    return lines_df.select(
        "reject_id", "outcome", "order_id", "item_id", line_total().alias("line_total")
    )


def _count_existing_items(
    candidates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Count items per match key before each load. This is a running max, as a load inserts only its extra valid lines."""
    candidates_df = candidates_df.filter(F.col("order_id").isNotNull())
    existing_df = lookup_join(
        existing_df,
        candidates_df.select("order_id").distinct(),
        ["order_id"],
        "left_semi",
    )
    # Existing items have a null load_no, which sorts first.
    prior_loads_window = (
        Window.partitionBy(*_STORED_ITEM_MATCH_KEY)
        .orderBy("load_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*_STORED_ITEM_MATCH_KEY, "load_no")
        .agg(F.count_if(F.col("reason").isNull()).alias("sound"))
        .select(
            *_STORED_ITEM_MATCH_KEY,
            "load_no",
            F.max("sound").over(prior_loads_window).alias("held")
        )
    )
