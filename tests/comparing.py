"""Helpers for inspecting Spark results and metrics, and for comparing results with DuckDB."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in non_float_columns])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        df.toArrow() if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows the action's stages read from files."""
    return sum(collect_stage_metrics(spark, action, "inputRecords"))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by the action's stages."""
    return sum(collect_stage_metrics(spark, action, "shuffleWriteRecords"))


def measure_io_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write, disk spill and output bytes of the action's stages."""
    return sum(
        collect_stage_metrics(
            spark, action, "shuffleWriteBytes", "diskBytesSpilled", "outputBytes"
        )
    )


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object], *metrics: str
) -> list[int]:
    """Return the sum of ``metrics`` for each of the action's stages, as recorded by Spark's status listener."""
    return [
        sum(getattr(stage, metric)() for metric in metrics)
        for stage in _collect_stages(spark, action)
    ]


def measure_peak_task_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the highest peak execution memory (hashing and sorting) of any of the action's tasks, in bytes."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    peak_bytes = 0
    for stage in _collect_stages(spark, action):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), max(stage.numTasks(), 1)
        ).iterator()
        while tasks.hasNext():
            if (metrics := tasks.next().taskMetrics()).isDefined():
                peak_bytes = max(peak_bytes, metrics.get().peakExecutionMemory())
    return peak_bytes


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()

    def get_stage_iterator():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).count()
    baseline_stage_id = get_stage_iterator().next().stageId()
    action()
    stages_newest_first = get_stage_iterator()
    action_stages = []
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        action_stages.append(stage)
    return action_stages
