"""DataFrame helpers, including creating small DataFrames from driver-side rows such as job reports."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame through Arrow, so that reading it does not start Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes, without reading data. Unknown sizes are very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
