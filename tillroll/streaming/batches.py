"""Shared streaming utilities: file sources and idempotent micro-batch processing.

The jobs must never drop late data, so there is no watermark for a state store to evict by.
State is kept in warehouse tables instead, which batches join like any other data, with partial
aggregation and skew handling. Every write is tagged with its batch, and a batch excludes its own
writes when reading. A batch that Spark replays after a failure therefore computes the same
result and only performs the writes that are still missing.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.runtime import scratch
from tillroll.warehouse.store import Warehouse

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ``rows``, its batch ``number``, and the ``tag`` that makes its writes idempotent."""

    rows: DataFrame
    number: int
    tag: str


def watch(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files from ``folder`` recursively, regardless of their modification time.

    Files that belong in the same batch should arrive together, in a single directory move.
    """
    reader_options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**reader_options)
        .load(folder)
    )


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch.

    ``every`` is the trigger interval; without it, the query processes the available data and stops.
    The checkpoint is stored under ``name`` in the warehouse, so a restarted job resumes where it left off.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(warehouse.spark):
            handler(MicroBatch(batch_df, batch_id, f"{name}-{batch_id}"))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_location = (warehouse.folder / "streams" / name).uri
    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_location)
    )
