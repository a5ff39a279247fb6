"""Streaming jobs that maintain per-customer aggregates from orders and order items.

Each batch appends new versions for the affected customers instead of rewriting the whole table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import total, line_amount
from tillroll.marts.customer_features import CHURN_DAYS
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint
from tillroll.sources.dataset import SCHEMAS
from tillroll.streaming.batches import MicroBatch, start, watch
from tillroll.streaming.state import BATCH_NO, SHARD, StateTable
from tillroll.warehouse.schema import TableSpec
from tillroll.warehouse.store import Warehouse

CUSTOMER_TOTALS = TableSpec(
    "customer_totals",
    {
        "customer_id": "STRING",
        "first_order": "TIMESTAMP_NTZ",
        "last_order": "TIMESTAMP_NTZ",
        "frequency": "BIGINT",
        "monetary_value": "DECIMAL(28,2)",
        BATCH_NO: "BIGINT",
        SHARD: "INT",
    },
    partition_by=SHARD,
    comment="Each customer's totals after each batch that changed them",
)
COUNTED_INVOICES = TableSpec(
    "customer_totals_invoices",
    {"customer_id": "STRING", "invoice_no": "STRING", SHARD: "INT"},
    partition_by=SHARD,
    comment="The invoices in each customer's frequency",
)
ARRIVED_ORDERS = TableSpec(
    "customer_totals_orders",
    {
        "order_id": "BIGINT",
        "customer_id": "STRING",
        "monetary_value": "DECIMAL(28,2)",
        SHARD: "INT",
    },
    partition_by=SHARD,
    comment="The customer of each order that has arrived, and the worth of items that came before their order",
)
CUSTOMER_SPELLS = TableSpec(
    "customer_spells",
    {
        "customer_id": "STRING",
        "spell_start": "DATE",
        "spell_end": "DATE",
        "order_count": "BIGINT",
        BATCH_NO: "BIGINT",
        SHARD: "INT",
    },
    partition_by=SHARD,
    comment="Each customer's spells of activity after each batch that changed them",
)


def read_orders_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream orders from Parquet files."""
    return watch(spark, folder, SCHEMAS["stored_orders"], **options)


def read_items_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream order items from Parquet files."""
    return watch(spark, folder, SCHEMAS["stored_order_items"], **options)


def start_totals_stream(
    orders: DataFrame, items: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``customer_totals``. An item is counted once both it and its order have arrived, in any sequence."""
    invoice_key = ["customer_id", "invoice_no"]
    totals_state = _get_customer_state(warehouse, CUSTOMER_TOTALS)
    invoice_state = StateTable(warehouse.table(COUNTED_INVOICES), invoice_key)
    order_state = StateTable(warehouse.table(ARRIVED_ORDERS), ["order_id"])

    def process_batch(batch: MicroBatch) -> None:
        is_item = F.col("item_id").isNotNull()
        has_spend = F.col("monetary_value").isNotNull()
        new_orders = batch.rows.filter(~is_item)
        prior_state = order_state.touched_by(batch, batch.rows)
        order_customers = new_orders.select("order_id", "customer_id")

        known_orders = order_customers.union(
            prior_state.filter(~has_spend).select(order_customers.columns)
        )
        new_spend = (
            batch.rows.filter(is_item)
            .groupBy("order_id")
            .agg(total(line_amount()).alias("monetary_value"))
        )
        new_spend = checkpoint(
            new_spend.join(
                known_orders.withColumn("has_order", F.lit(True)), "order_id", "left"
            )
        )
        unmatched_spend = new_spend.filter(F.col("has_order").isNull())
        resolved_spend = (
            prior_state.filter(has_spend)
            .drop("customer_id")
            .join(order_customers, "order_id")
        )

        new_invoices = checkpoint(
            new_orders.select(invoice_key).subtract(
                invoice_state.touched_by(batch, new_orders)
            )
        )
        frequencies = new_invoices.withColumn("frequency", F.lit(1))
        order_times = new_orders.selectExpr(
            "customer_id", "invoice_date AS first_order", "invoice_date AS last_order"
        )

        deltas = checkpoint(
            _aggregate_totals(order_times, frequencies, new_spend, resolved_spend)
        )
        writes = [
            lambda: totals_state.append(
                batch, _aggregate_totals(deltas, totals_state.touched_by(batch, deltas))
            ),
            lambda: invoice_state.append(batch, new_invoices),
            lambda: order_state.append(
                batch,
                order_customers.unionByName(unmatched_spend, allowMissingColumns=True),
            ),
        ]
        run_in_parallel(warehouse.spark, writes)

    return start(
        orders.unionByName(items, allowMissingColumns=True),
        warehouse,
        CUSTOMER_TOTALS.name,
        process_batch,
        every,
    )


def get_current_totals(warehouse: Warehouse) -> DataFrame:
    """Return each customer's first and last order time, distinct invoice count and spend to date."""
    return _get_customer_state(warehouse, CUSTOMER_TOTALS).current()


def start_spells_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    churn_days: int = CHURN_DAYS,
) -> StreamingQuery:
    """Maintain ``customer_spells`` by sessionizing orders into spells with gaps of at most ``churn_days``.

    Each new order date becomes a one-day spell that is merged with the existing ones, so a late order can
    extend a spell or merge two. Orders without a customer are retained because they advance event time.
    """
    spell_state = _get_customer_state(warehouse, CUSTOMER_SPELLS)
    customer_window = Window.partitionBy("customer_id").orderBy(
        "spell_start", "spell_end"
    )
    max_prior_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def process_batch(batch: MicroBatch) -> None:
        day = F.to_date("invoice_date")
        daily_spells = batch.rows.groupBy(
            "customer_id", day.alias("spell_start"), day.alias("spell_end")
        ).agg(F.count("*").alias("order_count"))
        merged = (
            daily_spells.unionByName(spell_state.touched_by(batch, batch.rows))
            .withColumn(
                "after_silence", F.datediff("spell_start", max_prior_end) > churn_days
            )
            .withColumn("spell_no", F.count_if("after_silence").over(customer_window))
            .groupBy("customer_id", "spell_no")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("order_count").alias("order_count"),
            )
        )
        spell_state.append(batch, merged)

    return start(orders, warehouse, CUSTOMER_SPELLS.name, process_batch, every)


def get_churn_events(warehouse: Warehouse, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each activity spell with its churn date, if any, and whether the customer later reactivated."""
    spell_state = _get_customer_state(warehouse, CUSTOMER_SPELLS)
    as_of_date = spell_state.table.read().agg(F.max("spell_end")).scalar()
    churn_date = F.date_add("spell_end", churn_days + 1)
    next_start = F.lead("spell_start").over(
        Window.partitionBy("customer_id").orderBy("spell_start")
    )
    churn_columns = {
        "churned_on": F.when(churn_date <= as_of_date, churn_date),
        "came_back": next_start.isNotNull(),
    }
    return (
        spell_state.current()
        .filter(F.col("customer_id").isNotNull())
        .withColumns(churn_columns)
    )


def _get_customer_state(warehouse: Warehouse, spec: TableSpec) -> StateTable:
    return StateTable(warehouse.table(spec), ["customer_id"])


def _aggregate_totals(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return (
        df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
            F.zeroifnull(F.sum("frequency")).alias("frequency"),
            total("monetary_value").alias("monetary_value"),
        )
    )
