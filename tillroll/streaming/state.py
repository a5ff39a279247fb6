"""Table-backed streaming state, organized so that a batch's cost scales with its keys rather than the full history."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.grouping import (
    ROWS_PER_TASK,
    aggregate_by_key,
    estimate_partition_count,
)
from tillroll.operators.joins import can_broadcast
from tillroll.runtime.scratch import materialize
from tillroll.runtime.tally import WriteMetrics
from tillroll.streaming.batches import MicroBatch
from tillroll.warehouse.table import Table

SHARD = "shard"
# The shard count determines the partition layout, so it must not change while a job has existing state.
SHARDS = 32
# Compact a partition once this many batches have appended to it.
COMPACT_EVERY = 100
# Tables with this column are versioned: each batch appends the full set of rows for every affected key.
BATCH_NO = "batch_no"
_HASH_BYTES = 32


class StateTable:
    """A partitioned state table that micro-batches append to and query by ``key``.

    ``partition_expr`` derives a row's partition from its key and defaults to a hash-based ``shard``.
    """

    def __init__(
        self, table: Table, key: Sequence[str], partition_expr: Column | None = None
    ):
        self.table, self.key = table, key
        self._hash = F.xxhash64(*key)
        self._partition = (
            F.pmod(self._hash, F.lit(SHARDS))
            if partition_expr is None
            else partition_expr
        )
        self._keys_touched = 0

    def touched_by(self, batch: MicroBatch, rows: DataFrame) -> DataFrame:
        """Return state from earlier batches for the keys in ``rows``. Rare hash collisions may add other keys.

        Only the matching partitions are read, and unmatched state rows are not shuffled unless the batch is large.
        """
        metrics = WriteMetrics(
            keys=F.count("*"), partitions=F.collect_set("_partition")
        )
        keys = rows.select(self._hash, self._partition).toDF("_hash", "_partition")
        batch_keys = materialize(
            aggregate_by_key(keys, keys.columns, lambda df: df.distinct()), metrics
        )
        self._keys_touched = metrics["keys"]
        self._compact(batch, metrics["partitions"])
        state = self.table.read(without=batch.tag, partitions=metrics["partitions"])
        if can_broadcast(metrics["keys"] * _HASH_BYTES):
            batch_keys = F.broadcast(batch_keys)
        else:
            num_partitions = estimate_partition_count(
                self.table.spark, metrics["keys"] + state.count()
            )
            state = state.repartition(num_partitions, self._hash)
            batch_keys = batch_keys.repartition(num_partitions, "_hash")
        return self._as_current(
            state.join(batch_keys, self._hash == F.col("_hash"), "left_semi")
        )

    def current(self) -> DataFrame:
        """Return the current state for all keys."""
        return self._as_current(self.table.read())

    def append(self, batch: MicroBatch, rows: DataFrame) -> None:
        """Append ``rows``. Each task sorts its output, so write parallelism scales with the number of keys looked up."""
        partition_col = self.table.spec.partition_by
        state = rows.withColumns(
            {partition_col: self._partition, BATCH_NO: F.lit(batch.number)}
        )
        if self._keys_touched <= ROWS_PER_TASK:
            repartitioned = state.hint("rebalance", partition_col)
        else:
            row_hash = F.xxhash64(
                *(name for name in state.columns if name in self.table.spec.columns)
            )
            repartitioned = state.repartitionByRange(
                estimate_partition_count(self.table.spark, self._keys_touched),
                partition_col,
                row_hash,
            )
        self.table.append(repartitioned, batch.tag)

    def _as_current(self, state: DataFrame) -> DataFrame:
        return self._latest(state).drop(BATCH_NO, self.table.spec.partition_by)

    def _latest(self, state: DataFrame) -> DataFrame:
        if BATCH_NO not in state.columns:
            return state
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc(BATCH_NO))
        )
        return (
            state.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _compact(self, batch: MicroBatch, partitions: Collection) -> None:
        """Compact any fragmented ``partitions``, unless a replayed batch has a write that must remain separate."""
        fragment_counts = Counter(
            path.rpartition("=")[2]
            for path in self.table.live_partitions(only=partitions)
        )
        fragmented = [
            value for value, count in fragment_counts.items() if count >= COMPACT_EVERY
        ]
        if fragmented and not self.table.has(batch.tag):
            rows = self._latest(self.table.read(partitions=fragmented))
            self.table.replace_partitions(
                rows.hint("rebalance", self.table.spec.partition_by)
            )
