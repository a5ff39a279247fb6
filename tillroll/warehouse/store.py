"""File-based warehouse with one subdirectory per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime.folders import HadoopDirectory
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import new_scratch_path
from tillroll.warehouse import catalog, schema
from tillroll.warehouse.table import Table


class Warehouse:
    """The tables stored at ``location``. A table that was never written reads as empty.

    If ``database`` is given, the eight main tables are also kept registered in the Spark catalog.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(spark, location)
        self.database = database
        self.customers = self.table(schema.CUSTOMERS)
        self.products = self.table(schema.PRODUCTS)
        self.orders = self.table(schema.ORDERS)
        self.order_items = self.table(schema.ORDER_ITEMS)
        self.customer_features = self.table(schema.CUSTOMER_FEATURES)
        self.demand_weekly = self.table(schema.DEMAND_WEEKLY)
        self.model_runs = self.table(schema.MODEL_RUNS)
        self.drift_reports = self.table(schema.DRIFT_REPORTS)
        self.removed_lines = self.table(schema.REMOVED_LINES)
        self.rejected_rows = self.table(schema.REJECTED_ROWS)

    @classmethod
    def scratch(cls, spark: SparkSession, **saved: DataFrame) -> Warehouse:
        """Create a warehouse in the shared scratch directory, seeded with a copy of the ``saved`` tables."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        warehouse.restore(**saved)
        return warehouse

    def table(self, spec: schema.TableSpec) -> Table:
        """Return the table for ``spec``, which may be a main table or a job-specific one."""
        should_register = self.database is not None and spec in schema.TABLES
        return Table(
            self.folder / spec.name, spec, self._declare if should_register else None
        )

    def declare(self) -> None:
        """Register the eight main tables in the catalog as ``<database>.<table>``, preserving their data."""
        for spec in schema.TABLES:
            self._declare(self.table(spec))

    def reset(self) -> None:
        """Drop the eight main tables in reverse dependency order and recreate them empty."""
        tables = [self.table(spec) for spec in schema.TABLES]
        if self.database:
            catalog.create_database(self.spark, self.database, self.folder.uri)
            for table in reversed(tables):
                catalog.drop_table(table, self.database)
        for table in tables:
            table.replace(None)

    def restore(self, **saved: DataFrame) -> None:
        """Overwrite each named table with its saved DataFrame. Columns match by position; rows are not validated."""
        specs = {spec.name: spec for spec in schema.TABLES}

        def restore_table(spec: schema.TableSpec, df: DataFrame) -> None:
            self.table(spec).replace(df.toDF(*list(spec.columns)[: len(df.columns)]))

        run_in_parallel(
            self.spark,
            [partial(restore_table, specs[name], df) for name, df in saved.items()],
        )

    def quarantine(
        self, table_name: str, rejected_df: DataFrame, fingerprint: str
    ) -> None:
        """Append rows to ``rejected_rows`` as JSON with their ``reason``. Idempotent per table and ``fingerprint``."""
        payload = F.struct(*sorted(set(rejected_df.columns) - {"reason"}))
        record_json = F.to_json(payload, {"ignoreNullFields": "false"})
        records_df = rejected_df.select(
            F.lit(table_name).alias("table_name"), "reason", record_json.alias("record")
        )
        self.rejected_rows.append(records_df, f"{table_name}-{fingerprint}")

    def _declare(
        self, table: Table, changed_partitions: list[str] | None = None
    ) -> None:
        catalog.create_database(self.spark, self.database, self.folder.uri)
        catalog.register_table(table, self.database, changed_partitions)
