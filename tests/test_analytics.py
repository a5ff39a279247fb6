"""Tests for basket analysis, return allocation and approximate aggregates against brute force and exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.building import NOON, items, orders, table
from tests.comparing import query, collect_sorted_rows, count_shuffled_rows
from tillroll.analytics import baskets, customers, returns
from tillroll.plans import products, profiling, sales
from tillroll.plans.cleaning_sql import RAW_LINES
from tillroll.plans.sales_sql import SALES


def generate_baskets() -> list[list[str]]:
    rng = random.Random(2)
    codes = [f"p{i:02d}" for i in range(30)]
    sizes = [1, 2, 3, 4] * 25 + [6, 7, 9, 12, 12, 12, 15, 20, 30]
    return [sorted(rng.sample(codes[: max(12, 2 * size)], size)) for size in sizes]


def baskets_to_items(spark, basket_codes):
    item_rows = [
        {"order_id": order_id, "stock_code": code}
        for order_id, codes in enumerate(basket_codes)
        for code in codes
    ]
    return items(
        spark, *item_rows, *item_rows[:20], {"order_id": None}, {"stock_code": None}
    )


def count_subsets(basket_codes, sizes, min_support: int) -> dict[tuple, int]:
    counts = Counter(
        subset
        for codes in basket_codes
        for size in sizes
        for subset in combinations(codes, size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_support}


@pytest.mark.parametrize(("block", "least"), [(128, 5), (4, 5), (2, 3), (4, 1)])
def test_pair_counts_are_exact_regardless_of_block_size(spark, block, least):
    pairs_df = baskets.find_basket_pairs(
        baskets_to_items(spark, generate_baskets()), least, block
    )
    expected = count_subsets(generate_baskets(), [2], least)
    assert collect_sorted_rows(pairs_df, "code_a", "code_b", "together") == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_full_catalogue_basket_is_counted_without_pair_expansion(spark):
    """Expanding this basket would produce 800 million pairs. Adjacent code pairs need it to reach a support of five."""
    codes_df = spark.range(40_000).select(
        "id", F.format_string("p%05d", "id").alias("stock_code")
    )
    shared_order_ids = [F.floor(F.col("id") / 2) * 4 + i for i in range(4)]
    items_df = codes_df.select(
        "stock_code", F.explode(F.array(F.lit(-1), *shared_order_ids)).alias("order_id")
    )
    assert collect_sorted_rows(
        baskets.find_basket_pairs(items_df).groupBy("together").count()
    ) == [(5, 20_000)]


def test_large_baskets_of_rare_codes_avoid_shuffling_all_pairs(spark):
    """The 60 baskets contain over 20 million pairs. A pair is frequent only if its codes share all five baskets."""
    rng = random.Random(6)
    order_ids_by_code = [tuple(sorted(rng.sample(range(60), 5))) for _ in range(10_000)]
    items_df = items(
        spark,
        *(
            {"order_id": order_id, "stock_code": str(n)}
            for n in range(10_000)
            for order_id in order_ids_by_code[n]
        ),
    )
    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(baskets.find_basket_pairs(items_df).collect())
        )
        < 1_000_000
    )
    assert (
        len(actual)
        == sum(
            count * (count - 1) // 2 for count in Counter(order_ids_by_code).values()
        )
        > 0
    )


@pytest.mark.usefixtures("spread_out")
def test_frequent_itemsets_match_brute_force(spark):
    itemsets_df = baskets.find_frequent_itemsets(
        baskets_to_items(spark, generate_baskets()), min_baskets=4, block=8
    )
    expected = count_subsets(generate_baskets(), [2, 3, 4], 4)
    assert max(map(len, expected)) == 4
    assert collect_sorted_rows(itemsets_df, "itemset", "baskets") == sorted(
        ("|".join(codes), count) for codes, count in expected.items()
    )


@pytest.mark.usefixtures("spread_out")
def test_returns_are_allocated_in_fifo_order(spark):
    rng = random.Random(4)
    purchases = [
        (rng.randrange(40), item_id, rng.randint(1, 6)) for item_id in range(1, 61)
    ]
    return_events = [(rng.randrange(30), rng.choice([1, 2, 3, 25])) for _ in range(30)]

    remaining_units = {item_id: units for _, item_id, units in purchases}
    for day, units in sorted(return_events):
        for purchase_day, item_id, _ in sorted(purchases):
            allocated_units = (
                min(units, remaining_units[item_id]) if purchase_day <= day else 0
            )
            remaining_units[item_id] -= allocated_units
            units -= allocated_units

    cancellations = [
        {
            "invoice_no": f"C{i}",
            "invoice_date": NOON + timedelta(day),
            "quantity": -units,
        }
        for i, (day, units) in enumerate(return_events)
    ]
    join_keys = {"customer_id": " 1", "stock_code": "007"}
    allocated_df = returns.allocate_returns(
        orders(
            spark, *({"invoice_date": NOON + timedelta(day)} for day, _, _ in purchases)
        ),
        items(
            spark,
            *(
                {"order_id": item_id, "quantity": units}
                for _, item_id, units in purchases
            ),
        ),
        table(
            spark, "cancelled_lines", *(line | join_keys for line in cancellations * 2)
        ),
    )
    expected = [
        (item_id, remaining_units[item_id])
        for _, item_id, units in purchases
        if remaining_units[item_id] < units
    ]
    assert collect_sorted_rows(allocated_df, "item_id", "net_quantity") == expected


def test_guest_orders_extend_date_range_but_are_excluded_from_counts(spark):
    guest_orders = (
        {"customer_id": None, "invoice_date": NOON + timedelta(days)}
        for days in (-1, 90)
    )
    daily_counts = collect_sorted_rows(
        customers.count_daily_active_customers(orders(spark, {}, *guest_orders))
    )
    counts_after_order = [(0, 1, 1, 0, 0)] * 29 + [(0, 0, 1, 0, 0)] * 60
    assert [row[1:] for row in daily_counts] == [
        (0, 0, 0, 0, 0),
        (1, 1, 1, 1, 0),
        *counts_after_order,
        (0, 0, 0, 0, 1),
    ]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = profiling.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == 8
    for column, count, estimate in estimates:
        sql = f"SELECT count({column}) AS n, count(DISTINCT {column}) AS d FROM ({RAW_LINES})"
        (exact,) = query(data_dir, sql).to_pylist()
        assert count == exact["n"]
        assert estimate == pytest.approx(exact["d"], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT coalesce(country, '') AS country, list(value ORDER BY value) AS ranked
              FROM (SELECT order_id, country, sum(worth) AS value FROM ({SALES}) GROUP BY ALL) GROUP BY 1"""
    exact = {row["country"]: row["ranked"] for row in query(data_dir, sql).to_pylist()}
    actual = sales.approx_order_quantiles(spark, data_dir).collect()
    assert {row.country: row.order_count for row in actual} == {
        country: len(exact[country]) for country in exact
    }
    for country, count, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = bisect_left(exact[country], value) + 1
            max_rank = bisect_right(exact[country], value)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.005 * count - 1
                <= quantile * count
                <= max_rank + 0.005 * count + 1
            )


def test_merged_weekly_sketches_approximate_quarterly_buyers(spark, data_dir):
    sql = f"""SELECT stock_code, date_trunc('quarter', week_start)::DATE, count(DISTINCT week_start),
                     count(DISTINCT customer_id)
              FROM ({SALES}) WHERE stock_code IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"""
    exact = sorted(tuple(row.values()) for row in query(data_dir, sql).to_pylist())
    for actual, expected in zip(
        collect_sorted_rows(products.approx_product_buyers(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=0.05, abs=2))
