"""Tests that weighted MinHash estimates weighted Jaccard similarity and clusters match an all-pairs comparison."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tillroll.llm.weighted_minhash import WeightedMinHashSampler


@pytest.mark.parametrize("size, stretch", [(5, 1.0), (5, 3.0), (900, 1.25)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, stretch):
    rng = np.random.default_rng(size)
    shingles = rng.integers(0, 2**63, size).astype(np.uint64)
    weights = rng.uniform(0.2, 9, size)
    other_weights = weights * stretch * rng.choice([1, 1, 1, 0.1], size)
    similarity = (
        np.minimum(weights, other_weights).sum()
        / np.maximum(weights, other_weights).sum()
    )
    sample = WeightedMinHashSampler(4_000).sample
    collision_rate = np.mean(
        sample(shingles, weights) == sample(shingles[::-1], other_weights[::-1])
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)


def test_clusters_match_brute_force(spark, spread_out):
    original = generate_text("original", 200)
    footer = generate_text("footer", 80)
    chain = [generate_text("chain", 200)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], f"step{step}", 2))
    texts = [replace_random_words(original, n, n % 9) for n in range(120)] + chain
    texts += [f"{generate_text(n, 4 + n)} {footer}" for n in range(60)] + [
        generate_text(n, 50) for n in range(100, 160)
    ]
    texts += [
        None,
        "",
        " ",
        "\n",
        "two words",
        "Two  WORDS",
        "two others",
        original.upper(),
    ]
    texts += [
        generate_text("long", 60_000),
        replace_random_words(generate_text("long", 60_000), "long", 50),
        generate_text("long", 20_000),
    ]
    expected = brute_force.cluster_near_duplicates(texts)
    assert expected[120:129] == [120] * 9 and 20 < expected[:120].count(0) < 100

    clusters_df = find_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(bands=30, tile_shingles=3_000)
    )
    assert [
        cluster_id for (cluster_id,) in collect_by_doc_id(clusters_df, "class_id")
    ] == expected


def test_common_template_has_lower_weight_than_rare_template(spark):
    common = generate_text("common", 100)
    rare = generate_text("rare", 100)
    texts = [f"{common} {generate_text(n, 8)}" for n in range(40)] + [
        f"{rare} {generate_text(n, 8)}" for n in (40, 41)
    ]
    assert [
        cluster_id
        for (cluster_id,) in collect_by_doc_id(
            find_duplicate_clusters(documents(spark, texts)), "class_id"
        )
    ] == [*range(41), 40]


def test_keeps_one_row_per_cluster_with_null_ids_duplicates_and_conflicting_columns(
    spark,
):
    first, second, third = (generate_text(n, 200) for n in range(3))
    texts = [
        first,
        first,
        replace_random_words(first, 0, 1),
        replace_random_words(first, 1, 1),
        second,
        third,
        None,
        "",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [5, 5, 6, None, 5, None, 9, 8]), "class_id", "component"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, third),
        *sorted([(5, first), (5, second)]),
        (8, ""),
    ]


def test_handles_empty_input(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []
