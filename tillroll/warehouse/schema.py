"""Warehouse table definitions: columns, keys, defaults and partitioning."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tillroll.functions.money import line_total
from tillroll.sources.lines import LINE_TYPES

_VARCHAR_PATTERN = re.compile(r"VARCHAR\((\d+)\)")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Parquet does not enforce constraints, so loads and quality checks do.

    ``serial`` names an id column generated on write. ``counter`` names a gapless id column assigned by loads.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    serial: str | None = None
    counter: str | None = None
    partition_by: str | None = None
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    generated: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    comment: str = ""
    column_comments: Mapping[str, str] = field(default_factory=dict)

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length of each ``VARCHAR`` column."""
        matches = {
            name: _VARCHAR_PATTERN.fullmatch(dtype)
            for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def file_types(self) -> dict[str, str]:
        """The column types stored in Parquet, with ``VARCHAR(n)`` mapped to ``STRING``."""
        return {
            name: _VARCHAR_PATTERN.sub("STRING", dtype)
            for name, dtype in self.columns.items()
        }


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "VARCHAR(50)",
        "country": "VARCHAR(100)",
        "first_purchase": "DATE",
        "created_at": "TIMESTAMP",
    },
    key=("customer_id",),
    required=("customer_id",),
    defaults={"created_at": "CURRENT_TIMESTAMP()"},
    comment="Customers as they were first seen",
    column_comments={"customer_id": "The id on the invoices, without padding"},
)
PRODUCTS = TableSpec(
    "products",
    {
        "stock_code": "VARCHAR(20)",
        "description": "STRING",
        "unit_price": "DECIMAL(10,2)",
        "is_active": "BOOLEAN",
        "created_at": "TIMESTAMP",
    },
    key=("stock_code",),
    required=("stock_code", "description"),
    defaults={"is_active": "TRUE", "created_at": "CURRENT_TIMESTAMP()"},
    comment="The name and list price of each stock code",
)
ORDERS = TableSpec(
    "orders",
    {
        "order_id": "BIGINT",
        "invoice_no": "VARCHAR(20)",
        "customer_id": "VARCHAR(50)",
        "invoice_date": "TIMESTAMP",
        "country": "VARCHAR(100)",
        "created_at": "TIMESTAMP",
    },
    key=("order_id",),
    counter="order_id",
    required=("order_id", "invoice_no", "invoice_date"),
    parents={"customer_id": "customers"},
    defaults={"created_at": "CURRENT_TIMESTAMP()"},
    comment="Invoices of known customers, without cancellations",
)
ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "item_id": "BIGINT",
        "order_id": "BIGINT",
        "stock_code": "VARCHAR(20)",
        "quantity": "INT",
        "unit_price": "DECIMAL(10,2)",
        "line_total": "DECIMAL(12,2)",
    },
    key=("item_id",),
    counter="item_id",
    required=("item_id", "quantity", "unit_price"),
    parents={"order_id": "orders", "stock_code": "products"},
    generated={"line_total": line_total},
    comment="The cleaned lines of each order",
)
CUSTOMER_FEATURES = TableSpec(
    "customer_features",
    {
        "feature_id": "BIGINT",
        "customer_id": "VARCHAR(50)",
        "snapshot_date": "DATE",
        "recency_days": "INT",
        "frequency": "INT",
        "monetary_value": "DECIMAL(12,2)",
        "avg_order_value": "DECIMAL(10,2)",
        "return_rate": "DECIMAL(5,4)",
        "days_active": "INT",
        "churn_score": "DECIMAL(5,4)",
        "churn_label": "BOOLEAN",
    },
    key=("snapshot_date", "customer_id"),
    serial="feature_id",
    partition_by="snapshot_date",
    required=("feature_id", "snapshot_date"),
    parents={"customer_id": "customers"},
    comment="What was known of each customer at each snapshot",
)
DEMAND_WEEKLY = TableSpec(
    "demand_weekly",
    {
        "demand_id": "BIGINT",
        "stock_code": "VARCHAR(20)",
        "week_start": "DATE",
        "units_sold": "INT",
        "revenue": "DECIMAL(12,2)",
        "forecast_units": "INT",
        "forecast_lower": "INT",
        "forecast_upper": "INT",
    },
    key=("week_start", "stock_code"),
    serial="demand_id",
    partition_by="week_start",
    required=("demand_id", "week_start"),
    parents={"stock_code": "products"},
    comment="Sales and forecasts per product and week",
)
MODEL_RUNS = TableSpec(
    "model_runs",
    {
        "run_id": "STRING",
        "model_name": "VARCHAR(100)",
        "run_date": "TIMESTAMP",
        "mlflow_run_id": "VARCHAR(200)",
        "metrics": "STRING",
        "parameters": "STRING",
        "status": "VARCHAR(50)",
    },
    key=("run_id",),
    required=("run_id",),
    comment="Training and evaluation runs, with metrics and parameters as JSON",
)
DRIFT_REPORTS = TableSpec(
    "drift_reports",
    {
        "report_id": "BIGINT",
        "model_name": "VARCHAR(100)",
        "report_date": "DATE",
        "drift_detected": "BOOLEAN",
        "psi_score": "DECIMAL(8,6)",
        "details": "STRING",
    },
    key=("model_name", "report_date"),
    serial="report_id",
    required=("report_id",),
    comment="How far features and scores have moved from their baseline",
)

# Listed in dependency order: parent tables before the tables that reference them.
SALES_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
MARTS = (CUSTOMER_FEATURES, DEMAND_WEEKLY, MODEL_RUNS, DRIFT_REPORTS)
TABLES = (*SALES_TABLES, *MARTS)

REMOVED_LINES = TableSpec(
    "removed_lines",
    {"src_pos": "BIGINT", "reason": "STRING", "kept_src_pos": "BIGINT", **LINE_TYPES},
    partition_by="reason",
    comment="Raw lines that cleaning removed",
)
REJECTED_ROWS = TableSpec(
    "rejected_rows",
    {
        "table_name": "STRING",
        "reason": "STRING",
        "record": "STRING",
        "rejected_at": "TIMESTAMP",
    },
    defaults={"rejected_at": "CURRENT_TIMESTAMP()"},
    comment="Rows that a table refused, as JSON",
)
REJECTED_FILES = TableSpec(
    "rejected_files",
    {
        "file_name": "STRING",
        "status": "STRING",
        "missing_titles": "STRING",
        "problem": "STRING",
        "path": "STRING",
    },
    key=("path",),
    comment="Workbooks that are unreadable or lack a column",
)
MALFORMED_RECORDS = TableSpec(
    "malformed_records",
    {
        "file_name": "STRING",
        "record_no": "BIGINT",
        "status": "STRING",
        "raw_text": "STRING",
    },
    key=("file_name", "record_no", "raw_text"),
    comment="Records of text exports with a bad value or the wrong number of fields",
)
