"""Register warehouse tables in the Spark catalog so they can be queried by name in SQL."""

from pyspark.sql import SparkSession

from tillroll.warehouse.schema import TableSpec
from tillroll.warehouse.table import Table


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _column_ddl(spec: TableSpec, name: str) -> str:
    clauses = [name, spec.columns[name]]
    if name in spec.required:
        clauses.append("NOT NULL")
    if name in spec.defaults:
        clauses.append(f"DEFAULT {spec.defaults[name]}")
    if name in spec.column_comments:
        clauses.append(f"COMMENT {_text(spec.column_comments[name])}")
    return " ".join(clauses)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(location)}"
    )


def drop_table(table: Table, database: str) -> None:
    """Drop the table from the catalog. It is an external table, so its data files are not deleted."""
    table.spark.sql(
        f"DROP TABLE IF EXISTS {_quote_identifier(database, table.spec.name)}"
    )


def register_table(
    table: Table, database: str, changed_partitions: list[str] | None = None
) -> None:
    """Create the table if it does not exist, and point it, or only ``changed_partitions``, at the current files."""
    spark, spec = table.spark, table.spec
    table_name = _quote_identifier(database, spec.name)
    location = _text(table.current_version().create().uri)
    if spark.catalog.tableExists(table_name):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
    else:
        columns = ", ".join(_column_ddl(spec, column) for column in spec.columns)
        layout = (
            f"PARTITIONED BY ({spec.partition_by})"
            if spec.partition_by
            else "OPTIONS (recursiveFileLookup true)"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet {layout} "
            f"COMMENT {_text(spec.comment)} LOCATION {location}"
        )
        changed_partitions = None
    if spec.partition_by:
        _register_partitions(table, table_name, changed_partitions)
    spark.catalog.refreshTable(table_name)


def _register_partitions(
    table: Table, table_name: str, changed_partitions: list[str] | None
) -> None:
    def format_partition_spec(path: str) -> str:
        return (
            f"PARTITION ({table.spec.partition_by} = {_text(path.rpartition('=')[2])})"
        )

    to_drop = changed_partitions
    if changed_partitions is None:
        to_drop = [
            path
            for (path,) in table.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        ]
    to_add = [
        f"{format_partition_spec(path)} LOCATION {_text(path)}"
        for path in table.live_partitions(only=changed_partitions)
    ]
    if to_drop:
        table.spark.sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(format_partition_spec, to_drop))}"
        )
    if to_add:
        table.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(to_add)}")
