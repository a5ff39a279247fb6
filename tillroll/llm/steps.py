"""Shared helpers for multi-pass operators: row keys and materialization of intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import utf8
from tillroll.runtime.frames import unique_column_name
from tillroll.runtime.scratch import materialize, new_scratch_path, scope
from tillroll.runtime.tally import WriteMetrics

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Return a document's join key for passes that drop its text. Unlike ``doc_id``, it is never null and is
    shared only by rows with the same id and text."""
    return F.xxhash64("doc_id", utf8())


def doc_id_sort_key() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of their names and types, to identify exact duplicate rows."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return F.xxhash64(
        *(column.cast("string") for column in columns),
        *(column.isNull() for column in columns)
    )


def first_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the first row for each key. Each task keeps only its local first rows before the shuffle."""
    row_number_col = unique_column_name(df, "_place")
    ranked_df = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def settle(
    df: DataFrame, metrics: WriteMetrics | None = None, location: str | None = None
) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark delete its upstream shuffle files immediately.

    Peak disk usage is then that of an operator's largest pass rather than the sum of all its passes.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, metrics, location)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    location = new_scratch_path(spark, "rows")
    with scope(spark):
        return settle(compute(), location=location)
