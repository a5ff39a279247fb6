"""Helpers for applying Python functions to text on executors, in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.runtime.frames import unique_column_name

BATCH_BYTES = 2 << 20

# Takes one Arrow array per input column and returns one list or array per output column.
BatchFunction = Callable[..., Sequence]


def utf8(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def add_columns(
    df: DataFrame,
    schema_ddl: str,
    fn_factory: Callable[[], BatchFunction],
    *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` using an Arrow UDF, replacing any with the same names.

    Each task calls ``fn_factory`` once and applies the returned function to each batch of ``inputs``.
    No other columns are serialized from the JVM to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        fn = fn_factory()
        for columns in batches:
            results = fn(*columns) if isinstance(columns, tuple) else fn(columns)
            yield _to_record_batch(results, arrow_schema).to_struct_array()

    _limit_arrow_batch_size(df.sparkSession)
    result_col = unique_column_name(df, "_computed")
    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and process each text twice.
    result_df = df.withColumn(
        result_col, F.arrow_udf(process_batches, schema).asNondeterministic()(*inputs)
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_batches(df: DataFrame, schema_ddl: str, fn: BatchFunction) -> DataFrame:
    """Apply ``fn`` to each Arrow batch. Each call may return any number of rows."""
    return map_partitions(
        df, schema_ddl, lambda batches: (fn(*batch.columns) for batch in batches)
    )


def map_partitions(
    df: DataFrame,
    schema_ddl: str,
    fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Like ``map_batches``, but ``fn`` iterates over a partition's batches and can keep state between them."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in fn(batches)
        ),
        schema,
    )


def vectorize(row_fn: Callable[..., tuple]) -> BatchFunction:
    """Wrap a row-wise function that returns a tuple of results as a batch function."""
    return lambda *columns: list(
        zip(*map(row_fn, *(column.to_pylist() for column in columns)), strict=True)
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(col, dtype)
            for col, dtype in zip(columns, schema.types, strict=True)
        ],
        schema,
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Processing a text takes dozens of times its size in memory, so Spark's default of 64 MB is too large.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)
