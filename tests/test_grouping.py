"""Tests for aggregation by high-cardinality keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_frames_equal, count_shuffled_rows
from tillroll.operators import grouping


def counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("code", "price").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )


def test_aggregate_by_key_matches_group_by_for_frequent_and_rare_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(grouping, "_FREQUENT_ROWS", 10)
    df = spark.range(3_000).selectExpr(
        "id",
        "IF(id < 1000, NULL, hex(id div 8)) AS code",
        "array(0D, double('-0'), 1.5D, NULL)[int(id % 4)] AS price",
    )
    for subset_df in (
        df,
        df.filter("id < 1000"),
        df.filter("id >= 1000"),
        df.filter("id < 0"),
    ):
        assert_frames_equal(
            grouping.aggregate_by_key(subset_df, ["code", "price"], counted),
            counted(subset_df),
        )


def test_frequent_key_is_preaggregated_and_rare_keys_are_shuffled_once(spark):
    key = F.least("id", F.lit(5_000))
    skewed_df = spark.range(0, 600_000, 1, 4).withColumns(
        {"code": F.hex(key), "price": key / 2}
    )
    assert (
        count_shuffled_rows(
            spark,
            lambda: grouping.aggregate_by_key(
                skewed_df, ["code", "price"], counted
            ).collect(),
        )
        < 5_100
    )
