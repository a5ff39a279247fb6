"""Jobs that profile the raw input before cleaning."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profiling
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.sources.dataset import Dataset
from tillroll.sources.workbooks import validate_workbooks

log = logging.getLogger(__name__)


def profile_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data type, null count and numeric range of each raw column, and log sample rows."""
    lines = Dataset(spark, data_dir).lines
    log.info("%s", profiling.format_samples(lines))
    return profiling.profile(lines)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 raw lines in file order."""
    return profiling.preview(Dataset(spark, data_dir).lines)


def sample_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 distinct invoice numbers and stock codes."""
    return profiling.first_distinct_values(Dataset(spark, data_dir).lines)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return profiling.estimate_distinct(Dataset(spark, data_dir).lines)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products and countries that appear in at least 0.5% of the raw lines."""
    return profiling.find_heavy_hitters(Dataset(spark, data_dir).lines)


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived workbook is readable and has the eight required columns."""
    workbooks = Dataset(spark, data_dir).table("workbooks").toDF("path", "content")
    # Repartition first: parsing costs far more than the shuffle, and one row group can hold thousands of workbooks.
    results = validate_workbooks(
        workbooks.repartition(get_shuffle_partitions(spark), "path")
    )
    return results.select(
        F.col("path").alias("file_name"), "status", "missing_titles", "sheet_count"
    )
