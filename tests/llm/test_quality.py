"""Tests for exact quality metrics and for classifier accuracy and calibration on held-out texts."""

import random

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.logistic import calibrate, sigmoid
from tillroll.llm.quality import (
    FEATURE_BITS,
    METRIC_COLUMNS,
    QualityModel,
    score_quality,
    train_quality_model,
)
from tillroll.runtime.frames import create_arrow_dataframe

ACCEPT_ALL_MODEL = QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 3.0)
# Synthetic corruptions used to generate low-quality texts.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
)


def labels(spark, rows):
    return create_arrow_dataframe(spark, rows, "doc_id BIGINT, quality INT")


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "é ", "\n", "\r\n", " \n", "<#>", "😀", "\xa0", "\x1c", "\v"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        None,
        "",
        "\n\n",
        "a a a",
        "a a a a",
        "x y z",
        "x y z",
        f"{generate_text(0, 200_000)}\n{generate_text(0, 9)}",
    ]
    scored_df = score_quality(documents(spark, texts), ACCEPT_ALL_MODEL)
    assert collect_by_doc_id(scored_df, *METRIC_COLUMNS) == list(
        map(brute_force.quality_measures, texts)
    )


def test_base_rules_override_classifier_at_exact_thresholds(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(30) + " x" * 30,
        make_distinct_words(30) + " x" * 31,
        None,
    ]
    actual = collect_by_doc_id(
        score_quality(documents(spark, texts), ACCEPT_ALL_MODEL), "base_failed", "kept"
    )
    assert actual == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
        (True, False),
    ]


def test_classifies_held_out_texts_regardless_of_partitioning(spark):
    is_good = [n % 4 != 0 for n in range(600)]
    texts = [
        (str if is_good[n] else TEXT_CORRUPTIONS[n % 3])(generate_text(n, 60 + n % 90))
        for n in range(600)
    ]
    docs_df = documents(spark, texts)
    model = train_quality_model(
        docs_df,
        labels(spark, [*zip(range(400), map(int, is_good), strict=False), (1, None)]),
    )
    predictions = collect_by_doc_id(
        score_quality(docs_df, model), "kept", "probability"
    )
    assert [kept for kept, _ in predictions[400:]] == is_good[400:]
    assert np.mean(
        [probability for _, probability in predictions[400:]]
    ) == pytest.approx(0.75, abs=0.03)
    assert (
        collect_by_doc_id(
            score_quality(docs_df.repartition(3), model), "kept", "probability"
        )
        == predictions
    )


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    outcomes = (rng.random(len(margins)) < sigmoid(0.3 * margins - 1)).astype(int)
    assert calibrate(margins, outcomes) == pytest.approx((0.3, -1), abs=0.05)


def test_handles_missing_or_single_class_labels_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    docs_df = add_conflicting_columns(
        documents(
            spark, [generate_text(1, 60), generate_text(1, 60), None], [1, 1, None]
        ),
        "kept",
        "n_words",
    )
    scored_df = score_quality(docs_df, train_quality_model(docs_df, labels(spark, [])))
    assert collect_sorted_rows(scored_df, "doc_id", "probability", "kept") == [
        (None, 0.5, False),
        (1, 0.5, True),
        (1, 0.5, True),
    ]
    negative_only_model = train_quality_model(docs_df, labels(spark, [(1, 0)]))
    assert (
        collect_sorted_rows(score_quality(docs_df, negative_only_model), "kept")
        == [(False,)] * 3
    )
    assert score_quality(documents(spark, []), negative_only_model).collect() == []
