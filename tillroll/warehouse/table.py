"""A Parquet table with atomic writes.

Spark's built-in appends and overwrites can expose partial results, and a failed overwrite loses data.
Each write therefore goes to a hidden staging directory and is committed by renaming it into place::

    orders/v000000/000000-add/            append
    demand_weekly/v000000/000001-set/     partition overwrite
    products/v000001/                     full overwrite, as a new table version

Committed data is never modified or deleted, so a DataFrame remains a snapshot of the table at read time,
even when it is the input to the next write. Like streaming checkpoints, this requires a file system with
atomic directory renames, and a single writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_to_ntz, ntz_to_timestamp
from tillroll.runtime.folders import HadoopDirectory
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.scratch import PARQUET_CODEC, checkpoint
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.runtime.tally import WriteMetrics, row_count
from tillroll.warehouse.schema import TableSpec, to_ddl

CombineFn = Callable[[Column, Column], Column]
# Called with the table and the changed partition values, or None if any partition may have changed.
WriteCallback = Callable[["Table", list[str] | None], None]

# Hidden directory in each write, containing a single marker named after the write's maximum id.
_HIGHEST, _NO_ID = "_highest", "none"


class Table:
    """A versioned Parquet table stored under one directory.

    ``TIMESTAMP`` columns are stored as instants, but accepted and returned as ``TIMESTAMP_NTZ`` values in UTC.
    A write may have an idempotency ``tag``, such as a batch number. Repeating a tagged write is a no-op.
    """

    def __init__(
        self,
        folder: HadoopDirectory,
        spec: TableSpec,
        on_write: WriteCallback | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self._on_write = on_write
        self._listings: dict[str, list[str]] = {}

    def current_version(self) -> HadoopDirectory:
        return self.folder / max(self.folder.names(), default="v000000")

    def tags(self) -> list[str]:
        """Return the tags of the writes in the current table version."""
        return list(filter(None, map(_parse_write_tag, self._writes())))

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed to the current version."""
        return tag is not None and tag in self.tags()

    def live_partitions(
        self, without: str | None = None, only: Iterable[date | str] | None = None
    ) -> list[str]:
        """Return the partition paths that have not been overwritten, optionally limited to the values in ``only``.

        Writes are scanned newest first, stopping once an overwrite is found for every requested partition.
        """
        requested = (
            None
            if only is None
            else {f"{self.spec.partition_by}={value}" for value in only}
        )
        live_paths, overwritten = [], set()
        for write in reversed(self._writes(without)):
            if overwritten == requested:
                break
            names = [
                name
                for name in self._names(write)
                if requested is None or name in requested
            ]
            live_paths += [
                (write / name).uri for name in names if name not in overwritten
            ]
            overwritten.update(names if _parse_write_kind(write) == "set" else ())
        return live_paths

    def partition_values(self, only: Iterable[date | str] | None = None) -> list[str]:
        """Return the live partition values as sorted strings."""
        return sorted(
            {path.rpartition("=")[2] for path in self.live_partitions(only=only)}
        )

    def in_partitions(self, values: Sequence[str]) -> Column:
        """Build a predicate matching rows in the given partitions, as returned by ``partition_values``."""
        return F.coalesce(
            F.col(self.spec.partition_by).cast("string").isin(list(values)),
            F.lit(False),
        )

    def read(
        self, without: str | None = None, partitions: Iterable[date | str] | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table, optionally limited to ``partitions``.

        A retried batch passes its own tag as ``without`` to see the same data as on its first attempt.
        """
        column_types = self.spec.file_types
        writes = self._writes(without)
        if partitions is not None or "set" in map(_parse_write_kind, writes[1:]):
            paths = self.live_partitions(without, partitions)
        else:
            paths = [write.uri for write in writes]
        if paths:
            options = {
                "basePath": self.current_version().uri,
                "ignoreInvalidPartitionPaths": True,
            }
            df = (
                self.spark.read.schema(to_ddl(column_types))
                .options(**options)
                .parquet(*paths)
            )
        else:
            df = create_arrow_dataframe(self.spark, [], to_ddl(column_types))
        return df.withColumns(self._clock_times).selectExpr(*column_types)

    def highest_id(self, without: str | None = None) -> int:
        """Return the maximum ``counter`` value, or 0. Scans the table only if a write has no max-id marker."""
        markers = [self._names(write / _HIGHEST) for write in self._writes(without)]
        if not all(markers):
            return self.read(without).agg(F.max(self.spec.counter)).first()[0] or 0
        return max(
            (int(marker) for (marker,) in markers if marker != _NO_ID), default=0
        )

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows, filling missing columns with their default or null."""
        self._write(df, "add", tag)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        metrics = row_count()
        missing_df = checkpoint(
            df.join(self.read(), list(self.spec.key), "left_anti"), metrics
        )
        if metrics["rows"]:
            self.append(missing_df)

    def replace_partitions(
        self, df: DataFrame, also: Iterable[date] = (), tag: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``also`` even if that leaves them empty."""
        self._write(df, "set", tag, also)

    def replace(self, df: DataFrame | None, tag: str | None = None) -> None:
        """Overwrite the whole table, or truncate it if ``df`` is ``None``."""
        if self.has(tag):
            return
        staging_dir = self._staging().create()
        if df is not None:
            self._save(df, staging_dir / _format_write_name(0, "add", tag))
        latest_version = max(self.folder.names(), default="v-1")
        self._publish(staging_dir, self.folder / f"v{int(latest_version[1:]) + 1:06d}")

    def merge(
        self,
        changes_df: DataFrame,
        combine_fns: Mapping[str, CombineFn] | None = None,
        tag: str | None = None,
    ) -> None:
        """Upsert by key, rewriting only the partitions affected by ``changes_df``.

        ``changes_df`` must have one row per key, with the key and the columns to set. Each column takes the new value,
        or ``combine_fns[column](existing, new)``, if provided, for matched rows. Other columns are unchanged.
        """
        if self.has(tag):
            return
        partition_col = self.spec.partition_by
        if not partition_col:
            self.replace(
                _merge_changes(
                    self.read(), changes_df, self.spec.key, combine_fns or {}
                ),
                tag,
            )
            return
        metrics = WriteMetrics(partitions=F.collect_set(partition_col))
        changes_df = checkpoint(changes_df, metrics)
        if metrics["partitions"]:
            output_df = changes_df
            # Rows in new partitions cannot match existing rows, so they skip the join.
            if existing_partitions := self.partition_values(only=metrics["partitions"]):
                existing_df = self.read(partitions=existing_partitions)
                in_existing_partition = self.in_partitions(existing_partitions)
                merged_df = _merge_changes(
                    existing_df,
                    changes_df.filter(in_existing_partition),
                    self.spec.key,
                    combine_fns or {},
                )
                output_df = merged_df.unionByName(
                    changes_df.filter(~in_existing_partition), allowMissingColumns=True
                )
            self.replace_partitions(output_df, tag=tag)

    @cached_property
    def _clock_times(self) -> dict[str, Column]:
        return {
            name: timestamp_to_ntz(F.col(name))
            for name, dtype in self.spec.columns.items()
            if dtype == "TIMESTAMP"
        }

    def _names(self, committed_dir: HadoopDirectory) -> list[str]:
        if committed_dir.uri not in self._listings:
            self._listings[committed_dir.uri] = committed_dir.names()
        return self._listings[committed_dir.uri]

    def _writes(self, without: str | None = None) -> list[HadoopDirectory]:
        version_dir = self.current_version()
        writes = [version_dir / name for name in version_dir.names()]
        return [
            write
            for write in writes
            if without is None or _parse_write_tag(write) != without
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        extra_partitions: Iterable[date] = (),
    ) -> None:
        if self.has(tag):
            return
        version_dir = self.current_version().create()
        sequence_numbers = [
            int(write[:6]) for write in version_dir.names() if write[:6].isdigit()
        ]
        staging_dir = self._staging()
        self._save(df, staging_dir)
        for value in extra_partitions:
            (staging_dir / f"{self.spec.partition_by}={value}").create()
        self._publish(
            staging_dir,
            version_dir
            / _format_write_name(max(sequence_numbers, default=-1) + 1, kind, tag),
        )

    def _staging(self) -> HadoopDirectory:
        return self.folder / f"_writing-{uuid.uuid4().hex}"

    def _publish(
        self, staging_dir: HadoopDirectory, target_dir: HadoopDirectory
    ) -> None:
        staging_dir.rename_to(target_dir)
        if self._on_write:
            changed_partitions = (
                [name.partition("=")[2] for name in target_dir.names()]
                if _parse_write_kind(target_dir) == "set"
                else None
            )
            self._on_write(self, changed_partitions)

    def _save(self, df: DataFrame, folder: HadoopDirectory) -> None:
        spec = self.spec
        df = _conform_to_schema(df, spec)
        if spec.partition_by and spec.key:
            # Range partitioning by key produces few, evenly sized files even when table partitions are skewed.
            df = df.repartitionByRange(
                get_shuffle_partitions(self.spark), *spec.key
            ).sortWithinPartitions(*spec.key)
        if spec.serial:
            max_id = (
                self.read().agg(F.max(spec.serial)).first()[0]
                if self._writes()
                else None
            )
            new_id = F.monotonically_increasing_id() + (max_id or 0) + 1
            df = df.withColumn(spec.serial, F.coalesce(spec.serial, new_id))
        metrics = (
            WriteMetrics(highest=F.max(spec.counter).cast("string"))
            if spec.counter
            else None
        )
        writer = (metrics.watch(df) if metrics else df).write
        writer.parquet(
            folder.uri, partitionBy=spec.partition_by, compression=PARQUET_CODEC
        )
        if metrics:
            (folder / _HIGHEST / (metrics["highest"] or _NO_ID)).create()


def _format_write_name(sequence_number: int, kind: str, tag: str | None) -> str:
    return (
        f"{sequence_number:06d}-{kind}-{tag}"
        if tag
        else f"{sequence_number:06d}-{kind}"
    )


def _parse_write_kind(write: HadoopDirectory) -> str:
    return "".join(write.name.split("-")[1:2])


def _parse_write_tag(write: HadoopDirectory) -> str:
    return "".join(write.name.split("-", 2)[2:])


def _conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``df`` with exactly the table's columns, cast to their storage types."""
    source_types = dict(df.dtypes)
    target_types = spec.file_types
    ntz_cols = [
        name
        for name, dtype in target_types.items()
        if (source_types.get(name), dtype) == ("timestamp_ntz", "TIMESTAMP")
    ]
    timestamps = {name: ntz_to_timestamp(F.col(name)) for name in ntz_cols}
    defaults = {
        name: F.expr(spec.defaults.get(name, "NULL"))
        for name in target_types
        if name not in source_types
    }
    generated = {name: build_expr() for name, build_expr in spec.generated.items()}
    filled_df = df.withColumns(timestamps | defaults | generated)
    return filled_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in target_types.items())
    )


def _merge_changes(
    existing_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    combine_fns: Mapping[str, CombineFn],
) -> DataFrame:
    value_cols = [name for name in existing_df.columns if name not in key_cols]
    update_cols = [name for name in value_cols if name in changes_df.columns]
    old, new = F.col("old"), F.col("new")

    def merge_column(name: str) -> Column:
        if name not in update_cols:
            return old[name]
        matched_value = (
            combine_fns[name](old[name], new[name])
            if name in combine_fns
            else new[name]
        )
        return (
            F.when(new.isNull(), old[name])
            .when(old.isNull(), new[name])
            .otherwise(matched_value)
        )

    return (
        existing_df.select(*key_cols, F.struct(*value_cols).alias("old"))
        .join(
            changes_df.select(*key_cols, F.struct(*update_cols).alias("new")),
            list(key_cols),
            "full",
        )
        .select(*key_cols, *(merge_column(name).alias(name) for name in value_cols))
    )
