"""Row numbers, running aggregates, medians and top-k, without moving a whole group into one partition."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime.scratch import checkpoint
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.runtime.tally import WriteMetrics

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order: Order,
    name: str,
    metrics: WriteMetrics | None = None,
    first: int = 1,
) -> DataFrame:
    """Add consecutive global row numbers sorted by ``order``, which must have no ties.

    Each task sorts and numbers one range partition; only partition sizes are collected. The checkpoint pins
    the sampled range bounds, so the numbering is stable after executor loss. The result stays sorted.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id()), metrics
    )
    partition_id = F.shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=first
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    return indexed.withColumn(
        name, offset + F.col("_slot") % (1 << _ROW_OFFSET_BITS)
    ).drop("_slot")


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    *,
    bucket: Column | None = None,
    fold: Callable[[Column | str], Column] = F.sum,
    totals: bool = False,
) -> DataFrame:
    """Add a running aggregate per key for each of ``values``, using ``fold`` (sum, min or max).

    Each key is split into buckets along ``order``. Buckets are windowed independently, each seeded with
    a carry row holding the aggregate of the preceding buckets. ``bucket`` must be non-decreasing along
    ``order``, such as the date of a timestamp; by default, buckets are sampled ranges of equal size.
    With ``totals``, each row also gets ``<name>_total``, the aggregate over all rows for its key.
    """
    df = df.withColumns(dict(values))
    if bucket is None:
        df = checkpoint(
            df.repartitionByRange(*keys, *order).withColumn(
                "_bucket", F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_bucket", bucket)
    total_names = {f"{name}_total": name for name in values} if totals else {}

    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        df.groupBy(*keys, "_bucket")
        .agg(*(fold(name).alias(name) for name in values))
        .select(
            *keys,
            "_bucket",
            F.lit(True).alias("_carry"),
            *(fold(name).over(preceding_window).alias(name) for name in values),
            *(
                fold(name).over(key_window).alias(total)
                for total, name in total_names.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.desc("_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {name: fold(name).over(running_window) for name in values}
    total_cols = {total: F.first(total).over(running_window) for total in total_names}
    bucketed = df.withColumn("_carry", F.lit(False)).unionByName(
        carry_rows, allowMissingColumns=True
    )
    if bucket is None:
        # Hash partitioning would assign several ranges to some tasks and none to others.
        bucketed = bucketed.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_bucket"
        )
    return (
        bucketed.withColumns(running_cols | total_cols)
        .filter(~F.col("_carry"))
        .drop("_bucket", "_carry")
    )


def add_row_numbers_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, name: str, totals: bool = False
) -> DataFrame:
    """Number each key's rows from 1 by ``order_col``, whose values must be unique but may be sparse."""
    return add_running_aggregates(
        df, keys, [order_col], {name: F.lit(1)}, totals=totals
    )


def mark_median_bounds(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Mark the bounds of the exact median, given one row per key and distinct value with its ``count``.

    Sets ``lower_middle`` and ``upper_middle`` on the rows holding each key's two middle values,
    and leaves them null elsewhere. Nulls in ``value_col`` are ignored.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col("count")).otherwise(0)
    ranked = add_running_aggregates(
        counts, keys, [value_col], {"_rank": weight}, totals=True
    )

    def value_at_rank(rank: Column) -> Column:
        return F.when(
            (F.col("_rank") - weight < rank) & (rank <= F.col("_rank")),
            F.col(value_col),
        )

    return ranked.withColumns(
        {
            "lower_middle": value_at_rank(F.expr("(_rank_total + 1) div 2")),
            "upper_middle": value_at_rank(F.expr("_rank_total div 2 + 1")),
        }
    ).drop("_rank", "_rank_total")


def median_from_bounds() -> Column:
    """Return an aggregate that computes the median from the output of ``mark_median_bounds``."""
    return (F.max("lower_middle") + F.max("upper_middle")) / 2


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``place``. Tasks also apply the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)
