"""Stream workbooks from an inbox folder and write their lines to the landing table exactly once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.joins import lookup_join
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint, materialize
from tillroll.sources.files import (
    RAW_LOCAL_FS_OPTIONS,
    read_binary_files,
    find_empty_files,
    file_name,
    count_unlisted_files,
)
from tillroll.sources.lines import LINE_TYPES
from tillroll.sources.workbooks import parse_workbooks
from tillroll.streaming.batches import BINARY_FILE_SCHEMA, MicroBatch, start, watch
from tillroll.streaming.state import SHARD, StateTable
from tillroll.warehouse.schema import REJECTED_FILES, TableSpec
from tillroll.warehouse.store import Warehouse

log = logging.getLogger(__name__)

INBOX_LEDGER = TableSpec(
    "inbox_ledger",
    dict.fromkeys(("file_name", "status", "original_name", "digest", "path"), "STRING")
    | {SHARD: "INT"},
    partition_by=SHARD,
    comment="Every file that has arrived, with the SHA-256 of its bytes",
)
LANDED_LINES = TableSpec(
    "landed_lines",
    {
        "file_name": "STRING",
        "sheet_no": "INT",
        "row_no": "INT",
        **LINE_TYPES,
        "path": "STRING",
    },
    comment="The raw lines of accepted workbooks",
)


def start_inbox_stream(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest valid workbooks and quarantine invalid ones. Duplicates by content hash are recorded but not parsed.

    A ``_`` or ``.`` name prefix marks an upload in progress. These files are skipped until they are renamed,
    and each batch logs their count.
    """
    spark = warehouse.spark
    ledger = StateTable(warehouse.table(INBOX_LEDGER), ["digest"])

    def process_batch(batch: MicroBatch) -> None:
        listed_files = read_binary_files(spark, folder)
        if hidden_count := count_unlisted_files(listed_files, folder):
            log.warning(
                "%d file(s) in %s have hidden names, and wait to be renamed",
                hidden_count,
                folder,
            )
        files = batch.rows.select("path", "content").union(
            find_empty_files(listed_files)
        )
        digest = F.sha2("content", 256).alias("digest")
        candidates = checkpoint(
            files.select("path", file_name().alias("file_name"), digest)
        )
        processed = materialize(ledger.touched_by(batch, candidates))
        new_files = checkpoint(candidates.join(processed, "path", "left_anti"))
        prior_files = processed.select(*new_files.columns, F.lit(False).alias("is_new"))
        originals = (
            prior_files.union(new_files.withColumn("is_new", F.lit(True)))
            .groupBy("digest")
            .agg(F.min(F.struct("is_new", "file_name", "path")).alias("original"))
        )
        duplicates = materialize(
            lookup_join(new_files, originals, ["digest"], "inner")
            .filter(F.col("path") != F.col("original.path"))
            .select(
                "path",
                F.lit("resent").alias("status"),
                F.col("original.file_name").alias("original_name"),
            )
        )
        workbooks = parse_workbooks(
            files.join(duplicates, "path", "left_anti").join(
                processed, "path", "left_anti"
            )
        )
        statuses = duplicates.unionByName(
            workbooks.files.select("path", "status"), allowMissingColumns=True
        )
        writes = [
            lambda: warehouse.table(LANDED_LINES).append(
                workbooks.accepted_lines(), batch.tag
            ),
            lambda: warehouse.table(REJECTED_FILES).append(
                workbooks.failed_files(), batch.tag
            ),
            lambda: ledger.append(batch, new_files.join(statuses, "path")),
        ]
        run_in_parallel(warehouse.spark, writes)

    return start(
        watch(spark, folder, BINARY_FILE_SCHEMA, "binaryFile", **RAW_LOCAL_FS_OPTIONS),
        warehouse,
        "inbox",
        process_batch,
        every,
    )


def build_inbox_report(warehouse: Warehouse) -> DataFrame:
    """Return the inbox ledger with each file's line count in the landing table."""
    line_counts = warehouse.table(LANDED_LINES).read().groupBy("path").count()
    return (
        warehouse.table(INBOX_LEDGER)
        .read()
        .join(line_counts, "path", "left")
        .select(
            "file_name",
            "status",
            "original_name",
            F.zeroifnull("count").alias("landed_lines"),
        )
    )
