"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding sorts, when every build-side partition is at most this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this encoding has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load or micro-batch generates more classes than the default limit of 100, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tillroll") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and parallelism are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
