"""Persist intermediate results to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime.folders import HadoopDirectory
from tillroll.runtime.session import is_single_process
from tillroll.runtime.tally import WriteMetrics

# Compresses ids, codes and descriptions much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"

_open_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _local_fallback_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, or else in the checkpoint directory."""
    return (
        f"{_open_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame, metrics: WriteMetrics | None = None) -> DataFrame:
    """Checkpoint ``df``, preserving partitioning and order, and collect ``metrics`` in the same pass."""
    get_checkpoint_dir(df.sparkSession)
    return (metrics.watch(df) if metrics else df).checkpoint()


def materialize(
    df: DataFrame, metrics: WriteMetrics | None = None, location: str | None = None
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to ``location``, which defaults to a new scratch path.

    This enables column pruning and gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins.
    """
    location = location or new_scratch_path(df.sparkSession, "rows")
    (metrics.watch(df) if metrics else df).write.parquet(
        location, compression=PARQUET_CODEC
    )
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that ``materialize`` wrote in the block, invalidating those DataFrames."""
    scope_dir = _ScopedDirectory(spark)
    token = _open_scope.set(scope_dir.uri)
    try:
        yield
    finally:
        _open_scope.reset(token)
        scope_dir.remove()


class _ScopedDirectory(HadoopDirectory):
    """A randomly named directory that is owned by this run and is therefore safe to delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scope"))
        self.create()

    def remove(self) -> None:
        self._files.delete(self._as_path(self.uri), True)


@cache
def _local_fallback_dir() -> TemporaryDirectory:
    """Return a temporary directory that lasts for the lifetime of this process."""
    return TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)
