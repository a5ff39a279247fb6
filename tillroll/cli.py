"""Load retail invoices into a warehouse, build its marts and models, and run reports."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.marts import customer_features, demand, predictions, refresh
from tillroll.models import cycle, forecasting, pooled_demand
from tillroll.operators import cleaning, profiling
from tillroll.plans import discover_jobs
from tillroll.runtime import scratch
from tillroll.runtime.session import session_builder
from tillroll.sources.dataset import Dataset
from tillroll.sources.lines import union_inputs
from tillroll.streaming import inbox, lines
from tillroll.warehouse import (
    Warehouse,
    database,
    intake,
    publishing,
    quarantine,
    upkeep,
)
from tillroll.warehouse.ingestion import ingest

LINE_STREAMS = {
    "deliveries": lines.start_ingestion,
    "lines": lines.start_cleaning,
    "demand": lines.start_weekly_demand,
}
REPAIRS = {
    "duplicate-orders": upkeep.merge_duplicate_orders,
    "doubled-items": upkeep.repair_doubled_items,
    "first-purchases": upkeep.correct_first_purchases,
}


def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Clean raw invoice lines and load them into a warehouse. The load is idempotent."""
    warehouse = _open_warehouse(spark, given)
    ingest(_read_raw_lines(warehouse, given), warehouse, given.load_time).to_frame(
        spark
    ).show()
    if given.refresh_marts is not None:
        refresh.refresh_marts(warehouse, given.refresh_marts)


def _load(spark: SparkSession, given: Namespace) -> None:
    """Load raw invoice lines into the database at TILLROLL_JDBC_URL. Rejected rows are stored in the warehouse."""
    target_db = _get_target_database()
    warehouse = Warehouse(spark, given.warehouse)
    target_db.execute(spark)
    publishing.ingest_into(target_db, _read_raw_lines(warehouse, given), warehouse)


def _reload(spark: SparkSession, given: Namespace) -> None:
    """Retry quarantined order lines, loading those whose order and product now exist."""
    warehouse = _open_warehouse(spark, given)
    if given.refused:
        quarantine.quarantine_items(warehouse, spark.read.parquet(given.refused))
    quarantine.reload_quarantined_items(warehouse).groupBy("outcome").count().show()


def _profile(spark: SparkSession, given: Namespace) -> None:
    """Profile raw invoice lines: size, missing values, value ranges and sample rows."""
    raw_df = intake.ingest_files(Warehouse.scratch(spark), given.input, given.format)
    profiling.profile(raw_df).show(truncate=False)
    print(profiling.format_samples(raw_df))


def _reset(spark: SparkSession, given: Namespace) -> None:
    """Drop and recreate the warehouse's eight tables."""
    backup_tables = {}
    if given.restore:
        dataset = Dataset(spark, given.restore)
        backup_tables = dataset.sales_tables() | {"model_runs": dataset.model_runs}
    warehouse = _open_warehouse(spark, given)
    warehouse.reset()
    warehouse.restore(**backup_tables)


def _features(spark: SparkSession, given: Namespace) -> None:
    """Build or rebuild snapshots of the customer feature mart."""
    dataset = Dataset(spark, given.warehouse)
    warehouse = _open_warehouse(spark, given)
    customer_features.build_feature_mart(
        warehouse, dataset.orders, dataset.items, dataset.cancellations, given.snapshots
    )


def _demand(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the weekly demand mart."""
    warehouse = _open_warehouse(spark, given)
    orders = warehouse.orders.read()
    items = warehouse.order_items.read()
    if given.moving_mean:
        forecasting.build_forecast_mart(
            warehouse, demand.compute_weekly_sales(orders, items)
        )
    else:
        demand.build_demand_mart(warehouse, orders, items)


def _forecast(spark: SparkSession, given: Namespace) -> None:
    """Train the pooled demand model and merge four weeks of forecasts into the demand mart."""
    warehouse = _open_warehouse(spark, given)
    weekly_sales = demand.compute_weekly_sales(
        warehouse.orders.read(), warehouse.order_items.read()
    )
    pooled_demand.forecast(warehouse, weekly_sales, given.first_week).show()


def _cycle(spark: SparkSession, given: Namespace) -> None:
    """Check drift, retrain if needed, and score churn for snapshots of the feature mart."""
    warehouse = _open_warehouse(spark, given)
    cycle.run_cycle(warehouse, given.snapshots, given.retrain_above).orderBy(
        "snapshot_date", ascending=False
    ).show()


def _apply(spark: SparkSession, given: Namespace) -> None:
    """Merge an external job's churn scores or demand forecasts into the corresponding mart."""
    warehouse = _open_warehouse(spark, given)
    prediction_log = spark.read.parquet(given.log)
    model_runs = warehouse.model_runs.read()
    if given.subject == "churn":
        predictions.apply_churn_scores(warehouse, prediction_log, model_runs)
    else:
        predictions.apply_demand_forecasts(
            warehouse, prediction_log, model_runs, warehouse.products.read()
        )


def _refresh(spark: SparkSession, given: Namespace) -> None:
    """Update the catalogue's names, prices and active flags from raw invoice lines."""
    warehouse = _open_warehouse(spark, given)
    cleaned = cleaning.clean(
        intake.ingest_files(warehouse, given.input, given.format), recase=False
    )
    upkeep.refresh_products(warehouse, cleaned, given.active_since).groupBy(
        "outcome"
    ).count().show()


def _repair(spark: SparkSession, given: Namespace) -> None:
    """Repair one type of data quality issue left in the warehouse by earlier loads."""
    REPAIRS[given.fault](_open_warehouse(spark, given)).show()


def _export(spark: SparkSession, given: Namespace) -> None:
    """Export the four sales tables to the database at TILLROLL_JDBC_URL."""
    target_db = _get_target_database()
    database.export(
        Dataset(spark, given.warehouse).sales_tables(), target_db, given.declared
    )


def _publish(spark: SparkSession, given: Namespace) -> None:
    """Publish new and changed features, demand, model runs and drift reports to the database at TILLROLL_JDBC_URL."""
    publishing.publish_marts(Warehouse(spark, given.warehouse), _get_target_database())


def _watch(spark: SparkSession, given: Namespace) -> None:
    """Process files as they arrive in a directory, resuming from the last checkpoint."""
    warehouse = _open_warehouse(spark, given)
    if given.kind == "workbooks":
        query = inbox.start_inbox_stream(given.folder, warehouse, given.every)
    else:
        query = LINE_STREAMS[given.kind](
            lines.read_lines_stream(spark, given.folder), warehouse, given.every
        )
    query.awaitTermination()


def _sql(spark: SparkSession, given: Namespace) -> None:
    """Run a SQL query over the warehouse's eight tables."""
    warehouse = Warehouse(spark, given.warehouse, given.database or "tillroll")
    warehouse.declare()
    spark.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(spark.sql(given.query), given.output)


def _run(spark: SparkSession, given: Namespace) -> None:
    """Run a built-in job on a data directory or warehouse without modifying it."""
    _write_or_show(discover_jobs()[given.job](spark, given.data), given.output)


def _open_warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    return Warehouse(spark, given.warehouse, given.database)


def _read_raw_lines(warehouse: Warehouse, given: Namespace) -> DataFrame:
    return union_inputs(
        [
            intake.ingest_files(warehouse, path, given.format, given.strict)
            for path in given.inputs
        ]
    )


def _get_target_database() -> database.Database:
    target_db = database.Database.from_environment()
    if not target_db:
        raise SystemExit(
            "Set TILLROLL_JDBC_URL, and if needed TILLROLL_JDBC_USER and TILLROLL_JDBC_PASSWORD"
        )
    return target_db


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per handler, using each handler's docstring as its help text."""
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = {
        "inputs": {"nargs": "+", "help": "files or folders of raw lines, in order"},
        "input": {"help": "a file or folder of raw lines"},
        "warehouse": {"help": "the warehouse's folder"},
        "snapshots": {
            "nargs": "+",
            "type": date.fromisoformat,
            "help": "dates, such as 2023-10-01",
        },
        "first_week": {
            "type": date.fromisoformat,
            "help": "the Monday of the first week to forecast",
        },
        "kind": {"choices": ("workbooks", *LINE_STREAMS)},
        "folder": {"help": "the folder to watch"},
        "subject": {"choices": ("churn", "demand")},
        "log": {"help": "a Parquet table of predictions"},
        "active_since": {
            "type": date.fromisoformat,
            "help": "products sold from this date on are active",
        },
        "fault": {"choices": tuple(REPAIRS)},
        "query": {},
        "job": {
            "choices": sorted(discover_jobs()),
            "metavar": "job",
            "help": "one of: %(choices)s",
        },
        "data": {"help": "a data folder or a warehouse"},
        "--format": {"choices": ("xlsx", "csv", "parquet"), "default": "xlsx"},
        "--strict": {
            "action": "store_true",
            "help": "fail on a bad file or record instead of setting it aside",
        },
        "--load-time": {
            "type": datetime.fromisoformat,
            "help": "created_at of new rows, in UTC; by default now",
        },
        "--refresh-marts": {
            "nargs": "*",
            "type": date.fromisoformat,
            "metavar": "SNAPSHOT",
            "help": "then bring both marts up to date, adding any snapshots given",
        },
        "--refused": {
            "metavar": "LINES",
            "help": "a Parquet table of refused lines to add to the quarantine first",
        },
        "--declared": {
            "action": "store_true",
            "help": "create missing tables with keys, references and defaults",
        },
        "--restore": {
            "metavar": "DATA",
            "help": "a data folder whose saved rows to put back",
        },
        "--moving-mean": {
            "action": "store_true",
            "help": "add weeks without sales, and eight-week forecasts",
        },
        "--retrain-above": {
            "type": float,
            "default": 0.5,
            "help": "the PSI that leads to retraining",
        },
        "--every": {
            "help": "keep running at this interval, such as '5 minutes'; by default stop when done"
        },
        "--output": {
            "help": "a new folder for the result as Parquet; by default its first rows are shown"
        },
        "--database": {
            "help": "keep the tables declared in Spark's catalog under this name"
        },
    }
    args_by_handler = {
        _ingest: "inputs warehouse --format --strict --load-time --refresh-marts --database",
        _load: "inputs warehouse --format --strict",
        _reload: "warehouse --refused --database",
        _profile: "input --format",
        _reset: "warehouse --restore --database",
        _features: "warehouse snapshots --database",
        _demand: "warehouse --moving-mean --database",
        _forecast: "warehouse first_week --database",
        _cycle: "warehouse snapshots --retrain-above --database",
        _apply: "subject log warehouse --database",
        _refresh: "input warehouse active_since --format --database",
        _repair: "fault warehouse --database",
        _export: "warehouse --declared",
        _publish: "warehouse",
        _watch: "kind folder warehouse --every --database",
        _sql: "warehouse query --output --database",
        _run: "job data --output",
    }
    for handler, arg_names in args_by_handler.items():
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(action=handler)
        for name in arg_names.split():
            command.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and clean up its scratch tables on exit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = spark or session_builder().getOrCreate()
    with scratch.scope(spark):
        args.action(spark, args)
