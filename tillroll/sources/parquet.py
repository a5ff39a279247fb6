"""Read raw invoice lines from Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime.folders import HadoopDirectory
from tillroll.sources.lines import validate_source_schema, with_source_positions


def read_parquet_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read invoice lines and validate their schema. Derive ``src_pos`` from file path and row index if missing."""
    raw_df = spark.read.parquet(HadoopDirectory(spark, location).require().uri)
    if "src_pos" in raw_df.columns:
        return validate_source_schema(raw_df)
    indexed_df = raw_df.withColumns(
        {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    )
    return with_source_positions(
        validate_source_schema(indexed_df), ["_file"], "_row"
    ).drop("_file", "_row")
