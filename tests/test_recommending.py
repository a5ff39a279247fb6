"""Tests for shuffle volume when generating recommendations."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, count_shuffled_rows
from tillroll.analytics.baskets import ItemsetCounter
from tillroll.models.recommending import recommend_from_saved_model

pytestmark = pytest.mark.usefixtures("spread_out")


def test_candidates_are_ranked_without_being_shuffled(spark, tmp_path):
    spark.range(4_000).selectExpr(
        "hex(id) AS stock_code", "id + 1 AS rank"
    ).write.parquet(f"{tmp_path}/popularity")
    spark.range(2_000).selectExpr(
        "hex(id div 20) AS stock_code",
        "hex(id + 100) AS neighbour",
        "CAST(id / 2000 AS DECIMAL(7,6)) AS share",
    ).write.parquet(f"{tmp_path}/neighbours")
    purchases_df = spark.range(5_000).selectExpr(
        "hex(id div 100) AS customer_id", "hex(id % 100) AS stock_code"
    )
    recommendations = []
    # The 50 customers have 100,000 candidates in total.
    assert (
        count_shuffled_rows(
            spark,
            lambda: recommendations.extend(
                collect_sorted_rows(
                    recommend_from_saved_model(str(tmp_path), purchases_df, 2)
                )
            ),
        )
        < 40_000
    )
    assert len(recommendations) == 100
    assert {row[1:] for row in recommendations} == {
        (1, "833", 0.9995 + 1e-7 / 2100),
        (2, "832", 0.999 + 1e-7 / 2099),
    }


def test_one_large_basket_does_not_inflate_shuffle_volume_for_other_pairs(spark):
    small_baskets_df = spark.range(6_000).selectExpr(
        "id div 60 AS order_id", "hex(id) AS stock_code"
    )
    basket_items_df = small_baskets_df.union(
        spark.range(70).select(F.lit(-1), F.hex(F.col("id") * 60))
    )
    expected_pair_count = 100 * 60 * 59 // 2 + 70 * 69 // 2
    results = []
    # Each pair is shuffled once for counting and twice to look up its stock codes.
    assert (
        count_shuffled_rows(
            spark,
            lambda: results.append(ItemsetCounter(basket_items_df, 1).pairs.count()),
        )
        < 4 * expected_pair_count
    )
    assert results == [expected_pair_count]
