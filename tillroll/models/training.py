"""Training data preparation for MLlib."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.runtime.scratch import checkpoint

TASK_ROWS = 100_000


def repartition_deterministically(
    rows: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Repartition and sort ``rows`` by their unique ``key``, deriving the number of partitions from the row ``count``.

    Seeded algorithms sample per partition, so results are reproducible only with identical partitioning and
    row order. The layout is therefore independent of the session configuration and cluster size.
    """
    return checkpoint(
        rows.repartition(count // TASK_ROWS + 1, *key).sortWithinPartitions(*key)
    )
