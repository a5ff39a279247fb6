"""Model registry: run logging and storage locations for saved models."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tillroll.operators.ordering import top_per_group
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.warehouse.store import Warehouse

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Run:
    """A single model training run."""

    model_name: str
    metrics: Mapping[str, Any]
    parameters: Mapping[str, Any]
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))


def model_location(warehouse: Warehouse, run_id: str) -> str:
    """Return the URI of the directory where a run's model is saved."""
    return (warehouse.folder / "models" / run_id).uri


def log_runs(warehouse: Warehouse, runs: Sequence[Run]) -> None:
    """Append finished training runs to ``model_runs``."""
    rows = [
        (
            run.run_id,
            run.model_name,
            json.dumps(run.metrics),
            json.dumps(run.parameters, default=str),
        )
        for run in runs
    ]
    runs_df = create_arrow_dataframe(
        warehouse.spark,
        rows,
        "run_id STRING, model_name STRING, metrics STRING, parameters STRING",
    )
    warehouse.model_runs.append(_mark_finished(runs_df))


def log_evaluations(
    warehouse: Warehouse,
    metrics: DataFrame,
    model_name: str,
    parameters: Mapping[str, Any],
) -> None:
    """Upsert ``metrics`` into ``model_runs`` by ``run_id``, merging them into the stored JSON of existing runs."""
    metrics_struct = F.struct(*(name for name in metrics.columns if name != "run_id"))
    runs_df = metrics.select(
        "run_id",
        F.lit(model_name).alias("model_name"),
        F.to_json(metrics_struct, {"ignoreNullFields": "false"}).alias("metrics"),
        F.lit(json.dumps(parameters, default=str)).alias("parameters"),
    )
    keep_stored = dict.fromkeys(("model_name", "run_date", "status"), F.coalesce)
    warehouse.model_runs.merge(
        _mark_finished(runs_df),
        keep_stored | {"metrics": _merge_json, "parameters": _merge_json},
    )


def _mark_finished(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {"run_date": F.current_timestamp(), "status": F.lit("finished")}
    )


def _merge_json(stored: Column, new: Column) -> Column:
    parsed_maps = (
        F.try_parse_json(text).try_cast("map<string,variant>") for text in (stored, new)
    )
    return F.coalesce(
        F.to_json(
            F.map_zip_with(
                *parsed_maps,
                lambda _, old_value, new_value: F.coalesce(new_value, old_value),
            )
        ),
        new,
    )


def _valid_json_or_null(text: Column) -> Column:
    """Return ``text`` if it is exactly one valid JSON value, otherwise null.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is wrapped in
    an array with its own hash as a sentinel, which parses as the second element only if nothing lies between them.
    """
    sentinel = F.sha2(text, 256)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.get(elements, 1) == sentinel, text)


def _get_json_field(column: str, *path: str) -> Column:
    """Extract the value at ``path`` in a JSON object as a variant. For duplicate keys, use the last value."""
    schema = reduce(
        lambda inner, key: f"struct<{key}: {inner}>", reversed(path), "variant"
    )
    return reduce(getitem, path, F.from_json(column, schema, _STRICT_JSON_OPTIONS))


def _variant_to_double(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def _variant_to_int(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))
