"""Tests for row numbering, running aggregates, medians, lookup joins and connected components against plain Python."""

import random
import statistics
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_executed_plan, collect_sorted_rows, count_shuffled_rows
from tillroll.operators import ordering
from tillroll.operators.components import connected_components
from tillroll.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
    salt_bitmask,
)
from tillroll.runtime.frames import create_arrow_dataframe

pytestmark = pytest.mark.usefixtures("spread_out")


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(keys), position, rng.randint(-5, 9))
        for position in rng.sample(range(-500, 500), 400)
    ]


@pytest.fixture
def skewed(spark):
    return create_arrow_dataframe(
        spark, generate_skewed_rows(), "key STRING, place BIGINT, amount INT"
    )


def test_row_numbers_are_contiguous_across_partitions(skewed):
    numbered_df = ordering.add_row_numbers(
        skewed, [F.desc("place")], "number", first=2**40
    )
    positions = sorted(
        (position for _, position, _ in generate_skewed_rows()), reverse=True
    )
    assert collect_sorted_rows(numbered_df, "number", "place") == list(
        enumerate(positions, 2**40)
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4


def test_row_numbering_handles_empty_input(skewed):
    assert (
        ordering.add_row_numbers(skewed.filter("false"), ["place"], "number").count()
        == 0
    )


@pytest.mark.parametrize("bucket", [None, "floor(place / 64)"], ids=["ranges", "given"])
@pytest.mark.parametrize(
    ("fold", "plain"), [(F.sum, sum), (F.max, max)], ids=["sum", "max"]
)
def test_running_aggregates_carry_across_bucket_boundaries(skewed, bucket, fold, plain):
    expected = set()
    for key in ("hot", "a", "b", None):
        positions, amounts = zip(
            *sorted(row[1:] for row in generate_skewed_rows() if row[0] == key),
            strict=True,
        )
        running_values = accumulate(amounts, lambda acc, x: plain([acc, x]))
        expected |= {
            (key, position, value, plain(amounts))
            for position, value in zip(positions, running_values, strict=True)
        }
    values = {"so_far": F.col("amount")}
    bucket = bucket and F.expr(bucket)
    result_df = ordering.add_running_aggregates(
        skewed, ["key"], ["place"], values, bucket=bucket, fold=fold, totals=True
    )
    actual = collect_sorted_rows(result_df, "key", "place", "so_far", "so_far_total")
    assert (len(actual), set(actual)) == (len(expected), expected)


def test_per_key_numbering_distributes_hot_key_with_sparse_ids_across_partitions(spark):
    df = spark.range(30_000).select(
        F.lit("hot").alias("kind"), (F.col("id") * 100_000).alias("serial")
    )
    numbered_df = ordering.add_row_numbers_per_key(
        df, ["kind"], "serial", "copy"
    ).withColumn("task", F.spark_partition_id())
    actual = []
    # Apart from the input rows, only one offset row per range is shuffled.
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(numbered_df.collect()))
        < 30_100
    )
    assert all(row.copy == row.serial // 100_000 + 1 for row in actual)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_medians_are_exact_and_skip_nulls(spark):
    groups = {
        "odd": [3, 1, 2],
        "even": [1, 1, 2, 9],
        "gaps": [None, None, 4],
        "wide": list(range(0, 900, 3)),
    }
    rows = [
        (key, value)
        for key, values in (groups | {"none": [None]}).items()
        for value in values
    ]
    counts_df = (
        create_arrow_dataframe(spark, rows, "key STRING, value DOUBLE")
        .groupBy("key", "value")
        .count()
    )
    medians_df = (
        ordering.mark_median_bounds(counts_df, ["key"], "value")
        .groupBy("key")
        .agg(ordering.median_from_bounds())
    )
    expected = {
        key: statistics.median(v for v in values if v is not None)
        for key, values in groups.items()
    }
    assert dict(medians_df.collect()) == expected | {"none": None}


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = ordering.top_per_group(
        skewed.withColumnRenamed("place", "serial"), ["key"], ["serial"], 2
    )
    assert top_df.count() == 8
    assert "2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize(("match_nulls", "found"), [(False, None), (True, 0)])
def test_lookup_join_matches_null_keys_only_when_enabled(spark, match_nulls, found):
    df = create_arrow_dataframe(spark, [("a",), ("",), (None,)], "key STRING")
    lookup_df = create_arrow_dataframe(
        spark, [("a", 1), (None, 0)], "key STRING, value INT"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], match_nulls=match_nulls)
    ) == [(None, found), ("", None), ("a", 1)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_to_aggregate_allows_aqe_skew_handling(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key = F.when(F.col("id") % 5 > 0, -1).otherwise(F.col("id"))
    df = spark.range(0, 20_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("load")
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"], how)
    )


@pytest.mark.parametrize("hot", [-1, None])
def test_salted_lookup_join_distributes_hot_key_and_matches_each_row_once(spark, hot):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.floor(F.col("id") / 10))
    df = spark.range(200_000).select(key.alias("key"), F.col("id").alias("src_pos"))
    lookup_df = df.groupBy("key").agg(F.count("*").alias("size"), salt_bitmask())
    joined_df = salted_lookup_join(df, lookup_df, ["key"], match_nulls=True)
    counts_pdf = (
        joined_df.groupBy("size", F.spark_partition_id().alias("task"))
        .count()
        .toPandas()
    )
    assert counts_pdf.groupby("size")["count"].sum().to_dict() == {
        5: 100_000,
        100_000: 100_000,
    }
    assert counts_pdf.groupby("task")["count"].sum().max() < 50_000


@pytest.mark.parametrize(
    ("size", "is_broadcast"),
    [(BROADCAST_THRESHOLD_BYTES, True), (BROADCAST_THRESHOLD_BYTES + 1, False)],
)
def test_broadcasts_only_when_size_is_within_threshold(spark, size, is_broadcast):
    plan = get_executed_plan(
        spark.range(9).join(broadcast_if_small(spark.range(3), size), "id")
    )
    assert ("Broadcast" in plan) == is_broadcast


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain_nodes = [f"c{i:03d}" for i in range(200)]
    hub_edges = [("hub", f"s{i}") for i in range(50)]
    degenerate_edges = [
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("alone", "alone"),
        ("lost", None),
    ]
    components_df = connected_components(
        create_arrow_dataframe(
            spark,
            [*pairwise(chain_nodes), *hub_edges, *degenerate_edges],
            "a STRING, b STRING",
        )
    )
    expected = (
        dict.fromkeys(chain_nodes, "c000")
        | {spoke: "hub" for _, spoke in hub_edges}
        | {"hub": "hub", "x": "x", "y": "x"}
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())
