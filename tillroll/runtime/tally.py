"""Collect row counts and other metrics during a write to avoid a second scan."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class WriteMetrics:
    """Aggregates observed during a single write, available by name once it completes.

    They are collected in the write stage, where Spark counts each partition once even if its task is retried.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the observation attached. The first action populates the metrics."""
        return rows.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, Any]:
        return self._observation.get


def row_count() -> WriteMetrics:
    """Return a ``WriteMetrics`` with a single row count metric named ``rows``."""
    return WriteMetrics(rows=F.count("*"))


def fingerprint(columns: Sequence[str], condition: Column) -> Column:
    """Aggregate the rows matching ``condition`` into a short, order-independent checksum string."""
    hashes = F.when(condition, F.xxhash64(*columns))
    return F.concat_ws(
        "x", F.count_if(condition), F.hex(F.bit_xor(hashes)), F.hex(F.max(hashes))
    )
