"""Aggregation on high-cardinality keys that scales the number of tasks, rather than their size, with the input.

Spark runs a partial aggregation before the shuffle. When keys rarely repeat this saves nothing, and each task holds
every key in its input split, which can be millions for a well-compressed file. Such data is better shuffled first.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target number of narrow rows for one task to hash or sort.
ROWS_PER_TASK = 500_000
_FREQUENT_ROWS = ROWS_PER_TASK // 10
_FREQUENT_KEYS = 1_000


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions to use for ``row_count`` rows, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK))


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``agg_fn(rows)`` for a function that groups by ``key``, scanning the input up to three times.

    Hot keys that would skew a partition are still partially aggregated before the shuffle. A sketch detects
    them; it only determines how each key is routed, so the result is exact.
    """
    hashed = F.xxhash64(*key)
    row_count, top_keys = rows.agg(
        F.count("*"), F.call_function("approx_top_k", hashed, F.lit(_FREQUENT_KEYS))
    ).first()
    if row_count <= ROWS_PER_TASK:
        return agg_fn(rows)
    is_frequent = hashed.isin(
        [value for value, count in top_keys if count >= _FREQUENT_ROWS]
    )
    infrequent = rows.filter(~is_frequent).repartition(
        estimate_partition_count(rows.sparkSession, row_count), *key
    )
    return agg_fn(infrequent).union(agg_fn(rows.filter(is_frequent)))
