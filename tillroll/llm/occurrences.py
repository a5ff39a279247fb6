"""Detection of repeated hashes in a corpus with roughly one hash per word.

Two optimizations limit the shuffle cost. Entries are packed into arrays, one row per batch and target
partition, so each costs little more than its eight-byte hash. Each batch is also pre-aggregated to one
counted entry per distinct hash, so frequent phrases do not cause partition skew.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import (
    sizes_to_offsets,
    factorize,
    build_list_array,
    repeat_per_value,
)
from tillroll.llm.batches import map_batches, utf8
from tillroll.llm.steps import settle
from tillroll.operators.joins import lookup_join
from tillroll.runtime.session import get_shuffle_partitions


class HashedEntries(NamedTuple):
    """Entries extracted from a batch of texts, as flat arrays with per-text offsets in ``bounds``.

    ``spread`` is a second hash of the same content, used as the partition key. Entries are compared only within
    a partition, so the collision probability depends on the partition size rather than the corpus size.
    """

    bounds: np.ndarray
    hashes: np.ndarray
    spread: np.ndarray
    details: Sequence[np.ndarray]


EntryExtractor = Callable[[pa.Array], HashedEntries]


def find_repeated_entries(
    documents: DataFrame, key: Column, extractor: EntryExtractor, details_schema: str
) -> DataFrame:
    """Return the document ``key`` and ``details_schema`` columns of each entry whose hash occurs more than once."""
    return _count_hashes(documents, key, extractor, details_schema).drop(
        "hash", "stands_for", "total"
    )


def count_repeated_entries(
    documents: DataFrame, key: Column, extractor: EntryExtractor, details_schema: str
) -> DataFrame:
    """Like ``find_repeated_entries``, but also return each entry's ``hash`` and its corpus-wide count ``total``."""
    counted_entries = settle(_count_hashes(documents, key, extractor, details_schema))
    totals = (
        counted_entries.filter("stands_for > 1")
        .groupBy("hash")
        .agg(F.max("total").alias("total"))
    )
    batch_duplicates = lookup_join(
        counted_entries.filter("stands_for = 0").drop("total"),
        totals,
        ["hash"],
        "inner",
    )
    return (
        counted_entries.filter("stands_for > 0")
        .unionByName(batch_duplicates)
        .drop("stands_for")
    )


def _count_hashes(
    documents: DataFrame, key: Column, extractor: EntryExtractor, details_schema: str
) -> DataFrame:
    """Count hash occurrences and return the repeated entries.

    The first entry for a hash in each batch has the batch count in ``stands_for`` and the corpus count in ``total``.
    Later entries have ``stands_for = 0``. As known duplicates, they are spread evenly across partitions and always kept.
    """
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    entry_schema = StructType.fromDDL(
        f"hash BIGINT, stands_for INT, key BIGINT, {details_schema}"
    )

    def pack_entries(keys: pa.Array, texts: pa.Array) -> list:
        entries = extractor(texts)
        codes, first_indices = factorize(entries.hashes)
        batch_counts = np.zeros(len(codes), np.int32)
        batch_counts[first_indices] = np.bincount(codes)
        salts = np.arange(len(codes), dtype=np.uint64) * (batch_counts == 0)
        partition_ids = ((entries.spread + salts) % num_partitions).astype(
            np.min_scalar_type(num_partitions)
        )
        sort_indices = np.argsort(partition_ids, kind="stable")
        partition_sizes = np.bincount(partition_ids)
        columns = (
            entries.hashes.view(np.int64),
            batch_counts,
            repeat_per_value(keys.to_numpy(), entries.bounds),
        )
        offsets = sizes_to_offsets(partition_sizes[partition_sizes > 0])
        return [
            np.flatnonzero(partition_sizes),
            *(
                build_list_array(values[sort_indices], offsets)
                for values in (*columns, *entries.details)
            ),
        ]

    # Sort so that a retried task forms the same batches; otherwise entries could be lost between attempts.
    texts = documents.select(
        key.alias("key"), utf8().alias("text")
    ).sortWithinPartitions("key")
    array_fields_ddl = ", ".join(
        f"{field.name} ARRAY<{field.dataType.simpleString()}>" for field in entry_schema
    )
    packed = map_batches(
        texts, f"target INT, {array_fields_ddl}", pack_entries
    ).repartitionById(num_partitions, "target")
    entries = packed.select("*", F.posexplode("hash")).select(
        "target",
        F.col("col").alias("hash"),
        *(F.get(name, "pos").alias(name) for name in entry_schema.names[1:]),
    )
    total = F.sum("stands_for").over(Window.partitionBy("hash", "target"))
    return (
        entries.withColumn("total", total)
        .filter("total > 1 OR stands_for = 0")
        .drop("target")
    )
