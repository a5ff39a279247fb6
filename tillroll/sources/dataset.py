"""A data directory of raw lines, saved warehouse tables and prediction logs, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime.folders import HadoopDirectory
from tillroll.sources.lines import LINE_TYPES, validate_source_schema
from tillroll.sources.parquet import read_parquet_lines
from tillroll.warehouse import Warehouse
from tillroll.warehouse.schema import MODEL_RUNS, REMOVED_LINES, SALES_TABLES, to_ddl

SCHEMAS = {
    "cancelled_lines": to_ddl({"src_pos": "BIGINT", **LINE_TYPES}),
    "workbooks": "file_name STRING, file_bytes BINARY",
    "csv_exports": "file_name STRING, file_text STRING",
    "stored_customers": "customer_id STRING, country STRING, first_purchase DATE, created_at TIMESTAMP_NTZ",
    "stored_products": (
        "stock_code STRING, description STRING, unit_price DECIMAL(10,2), is_active BOOLEAN, "
        "created_at TIMESTAMP_NTZ"
    ),
    "stored_orders": (
        "order_id BIGINT, invoice_no STRING, customer_id STRING, invoice_date TIMESTAMP_NTZ, country STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "stored_order_items": (
        "item_id BIGINT, order_id BIGINT, stock_code STRING, quantity INT, unit_price DECIMAL(10,2)"
    ),
    "model_runs": (
        "run_id STRING, model_name STRING, run_date TIMESTAMP_NTZ, tracker_run_id STRING, metrics STRING, "
        "parameters STRING, status STRING"
    ),
    "churn_predictions": (
        "run_id STRING, customer_id STRING, snapshot_date DATE, score DOUBLE, scored_at TIMESTAMP_NTZ"
    ),
    "demand_predictions": (
        "prediction_id BIGINT, run_id STRING, stock_code STRING, week_start DATE, predicted_units INT, "
        "predicted_lower INT, predicted_upper INT"
    ),
    "quarantined_items": (
        "reject_id BIGINT, load_no INT, invoice_no STRING, stock_code STRING, quantity INT, unit_price DECIMAL(10,2)"
    ),
}
_WAREHOUSE_SPECS = {f"stored_{spec.name}": spec for spec in SALES_TABLES} | {
    "model_runs": MODEL_RUNS,
    "cancelled_lines": REMOVED_LINES,
}


class Dataset:
    """Reader for the tables in ``folder``. Only the tables that a job requests need to exist.

    If ``folder`` is a warehouse, its live tables are used in place of missing Parquet snapshots.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``SCHEMAS``. Raise ``FileNotFoundError`` if it does not exist."""
        root_dir = HadoopDirectory(self.spark, self.folder)
        parquet_path = root_dir / f"{name}.parquet"
        if (
            name in _WAREHOUSE_SPECS
            and not parquet_path.exists()
            and (root_dir / "orders").exists()
        ):
            df = Warehouse(self.spark, self.folder).table(_WAREHOUSE_SPECS[name]).read()
            if name == "cancelled_lines":
                df = df.filter("reason = 'cancellation'")
            return df.drop("line_total", "reason", "kept_src_pos")
        return self.spark.read.schema(SCHEMAS[name]).parquet(parquet_path.require().uri)

    @property
    def lines(self) -> DataFrame:
        """Raw invoice lines with a validated schema."""
        return read_parquet_lines(self.spark, f"{self.folder}/invoice_lines.parquet")

    @property
    def cancellations(self) -> DataFrame:
        """Raw cancellation lines filtered out by previous loads."""
        return validate_source_schema(self.table("cancelled_lines"))

    @property
    def customers(self) -> DataFrame:
        return self.table("stored_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("stored_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("stored_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("stored_order_items")

    @property
    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

    @property
    def churn_predictions(self) -> DataFrame:
        return self.table("churn_predictions")

    @property
    def demand_predictions(self) -> DataFrame:
        return self.table("demand_predictions")

    def sales_tables(self) -> dict[str, DataFrame]:
        """Return the four sales tables keyed by warehouse table name, with parent tables first."""
        return {spec.name: self.table(f"stored_{spec.name}") for spec in SALES_TABLES}
