"""Streaming jobs for raw invoice lines: cleaning, weekly demand aggregation and delivery ingestion."""

from datetime import date, datetime
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import month_start
from tillroll.functions.money import total
from tillroll.functions.text import strip
from tillroll.marts.demand import aggregate_weekly_totals
from tillroll.operators import cleaning
from tillroll.operators.grouping import aggregate_by_key
from tillroll.operators.normalize import add_line_totals
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint, materialize
from tillroll.sources.lines import LINE_COLUMNS, LINE_TYPES, validate_source_schema
from tillroll.streaming.batches import MicroBatch, start, watch
from tillroll.streaming.state import StateTable
from tillroll.warehouse.ingestion import ingest
from tillroll.warehouse.schema import TableSpec, to_ddl
from tillroll.warehouse.store import Warehouse

RAW_LINES_SCHEMA = to_ddl({"src_pos": "BIGINT", "delivery_no": "INT", **LINE_TYPES})
CLEAN_LINES = TableSpec(
    "clean_lines",
    {"src_pos": "BIGINT", **LINE_TYPES},
    comment="Streamed lines after cleaning",
)
LIVE_DEMAND = TableSpec(
    "live_demand",
    {
        "stock_code": "STRING",
        "week_start": "DATE",
        "line_count": "BIGINT",
        "units_sold": "BIGINT",
        "revenue": "DECIMAL(28,2)",
    },
    key=("week_start", "stock_code"),
    partition_by="week_start",
    comment="Weekly demand from the streamed lines so far",
)
DELIVERIES = TableSpec(
    "deliveries",
    {
        "delivery_no": "INT",
        "new_customers": "BIGINT",
        "new_products": "BIGINT",
        "new_orders": "BIGINT",
        "new_items": "BIGINT",
        "new_revenue": "DECIMAL(28,2)",
    },
    comment="What each loaded delivery added",
)


def read_lines_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream raw invoice lines from Parquet files."""
    return watch(spark, folder, RAW_LINES_SCHEMA, **options)


def _get_dedup_state(warehouse: Warehouse, job_name: str) -> StateTable:
    """Return a job's table of deduplication keys. Duplicates share a date, so batches can prune partitions by month."""
    columns = {
        "month": "DATE",
        "src_pos": "BIGINT",
        **{name: LINE_TYPES[name] for name in cleaning.DUPLICATE_KEY},
    }
    table = warehouse.table(
        TableSpec(f"{job_name}_keys", columns, partition_by="month")
    )
    return StateTable(
        table,
        cleaning.DUPLICATE_KEY,
        F.coalesce(month_start("invoice_date"), F.lit(date(1970, 1, 1))),
    )


def start_cleaning(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
) -> StreamingQuery:
    """Append valid lines to ``clean_lines`` and the rest to ``removed_lines``. Deduplication has no lateness limit."""
    dedup_state = _get_dedup_state(warehouse, CLEAN_LINES.name)

    def process_batch(batch: MicroBatch) -> None:
        raw_lines = batch.rows.select("src_pos", *LINE_COLUMNS)
        seen_keys = materialize(
            dedup_state.touched_by(batch, cleaning.drop_invalid(raw_lines, rules))
        )
        classified = cleaning.classify(raw_lines, rules, seen=seen_keys)
        valid_lines = cleaning.title_case_descriptions(
            cleaning.filter_valid_lines(classified)
        )
        writes = [
            lambda: warehouse.table(CLEAN_LINES).append(valid_lines, batch.tag),
            lambda: warehouse.removed_lines.append(
                cleaning.removed_lines(classified), batch.tag
            ),
            lambda: dedup_state.append(
                batch, classified.filter(F.col("reason").isNull())
            ),
        ]
        run_in_parallel(warehouse.spark, writes)

    return start(
        validate_source_schema(lines), warehouse, CLEAN_LINES.name, process_batch, every
    )


def _get_unseen_keys(sightings: DataFrame) -> DataFrame:
    """Return one row per deduplication key, excluding keys with any row flagged ``is_old``."""
    return (
        sightings.groupBy(*cleaning.DUPLICATE_KEY)
        .agg(F.min("src_pos").alias("src_pos"), F.count("is_old").alias("old_copies"))
        .filter(F.col("old_copies") == 0)
    )


def start_weekly_demand(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
) -> StreamingQuery:
    """Aggregate cleaned lines into ``live_demand`` by event time, rewriting only the affected week partitions."""
    mart = warehouse.table(LIVE_DEMAND)
    dedup_state = _get_dedup_state(warehouse, LIVE_DEMAND.name)
    merge_funcs = dict.fromkeys(("line_count", "units_sold", "revenue"), add)

    def process_batch(batch: MicroBatch) -> None:
        # Demand only uses the deduplication key columns, so it does not matter which duplicate is kept.
        valid_lines = cleaning.drop_invalid(batch.rows, rules)
        seen_keys = materialize(dedup_state.touched_by(batch, valid_lines)).withColumn(
            "is_old", F.lit(True)
        )
        combined = valid_lines.unionByName(seen_keys, allowMissingColumns=True)
        unseen_keys = checkpoint(
            aggregate_by_key(combined, cleaning.DUPLICATE_KEY, _get_unseen_keys)
        )
        with_totals = add_line_totals(
            unseen_keys.withColumn("stock_code", strip("stock_code"))
        )
        sales = with_totals.dropna(subset=["stock_code", "invoice_date", "line_total"])
        deltas = aggregate_weekly_totals(sales, F.count("*").alias("line_count"))
        writes = [
            lambda: mart.merge(deltas, merge_funcs, batch.tag),
            lambda: dedup_state.append(batch, unseen_keys),
        ]
        run_in_parallel(warehouse.spark, writes)

    return start(
        validate_source_schema(lines), warehouse, LIVE_DEMAND.name, process_batch, every
    )


def start_ingestion(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Ingest complete deliveries as they arrive, recording each one's insert counts and revenue in ``deliveries``.

    A batch with multiple deliveries is loaded in a single pass, with the same result as loading them sequentially.
    """
    count_columns = {
        "customers": "new_customers",
        "products": "new_products",
        "orders": "new_orders",
        "order_items": "new_items",
    }

    def process_batch(batch: MicroBatch) -> None:
        report = ingest(
            batch.rows, warehouse, load_time, by_delivery=True, tag=batch.tag
        )
        inserted = batch.rows.sparkSession.tvf.explode(F.lit(report.deliveries)).toDF(
            "delivery_no"
        )
        for load in report.loads:
            new_rows = load.new_rows.withColumn("table_name", F.lit(load.table_name))
            inserted = inserted.unionByName(new_rows, allowMissingColumns=True)
        delivery_stats = inserted.groupBy("delivery_no").agg(
            *(
                F.count_if(F.col("table_name") == table).alias(name)
                for table, name in count_columns.items()
            ),
            total("line_total").alias("new_revenue"),
        )
        warehouse.table(DELIVERIES).append(delivery_stats, batch.tag)

    return start(
        validate_source_schema(lines), warehouse, DELIVERIES.name, process_batch, every
    )
