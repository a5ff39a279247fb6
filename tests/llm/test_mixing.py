"""Tests for source mixing: per-source targets, proportional interleaving and determinism."""

from collections import Counter
from itertools import accumulate

import pytest

from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import add_conflicting_columns
from tillroll.llm.mixing import MixConfig, mix_sources
from tillroll.runtime.frames import create_arrow_dataframe

SOURCES = {"B": 900, "a": 12, "b": 300, "é": 3, "中": 200, None: 100}
MAX_DOC_WORDS = 20


def corpus(spark, rows):
    return create_arrow_dataframe(
        spark, rows, "doc_id BIGINT, source STRING, text STRING"
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        (doc_id, source, "w " * (doc_id * 7 % (MAX_DOC_WORDS + 1)))
        for doc_id, source in enumerate(sources)
    ]


def test_sources_approximate_redistributed_targets_regardless_of_partitioning(
    spark, rows, spread_out, configure
):
    source_sizes = Counter()
    for _, source, text in rows:
        source_sizes[source] += len(text.split())
    targets = brute_force.compute_mixing_targets(
        source_sizes,
        dict(zip(SOURCES, [5, 2, 1] * 2, strict=True)),
        source_sizes.total(),
    )
    assert targets["a"] == 3 * source_sizes["a"] and targets["B"] < source_sizes["B"]

    report_df = mix_sources(corpus(spark, rows), MixConfig((5, 2, 1))).per_document()
    actual = collect_sorted_rows(report_df)
    sampled_words = Counter()
    assert [row[0] for row in actual] == [row[0] for row in rows]
    for _, size, source_size, target, word_count, source in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert word_count in (0, size, 2 * size, 3 * size)
        sampled_words[source] += word_count
    assert (
        source_sizes.total() - MAX_DOC_WORDS
        < sampled_words.total()
        <= source_sizes.total()
    )
    assert all(
        abs(sampled_words[source] - targets[source]) <= 2 * MAX_DOC_WORDS
        for source in SOURCES
    )
    assert "Python" not in get_executed_plan(
        report_df
    ) and "Arrow" not in get_executed_plan(report_df)

    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(
            mix_sources(corpus(spark, rows[::-1]), MixConfig((5, 2, 1))).per_document()
        )
        == actual
    )


def test_every_stream_prefix_preserves_source_proportions(spark, rows):
    mix = mix_sources(
        corpus(spark, rows), MixConfig({"B": 1, None: 3}, budget_share=0.2, seed=4)
    )
    stream = collect_sorted_rows(
        mix.documents(), "position", "size", "source", "doc_id", "epoch"
    )
    assert [row[0] for row in stream] == list(
        accumulate([row[1] for row in stream[:-1]], initial=0)
    )
    assert {row[2] for row in stream} == {"B", None} and len(
        {row[3:] for row in stream}
    ) == len(stream)
    deviations = accumulate(
        size * (0.75 if source == "B" else -0.25) for _, size, source, *_ in stream
    )
    assert max(map(abs, deviations)) <= MAX_DOC_WORDS
    source_b_ids = [row[3] for row in stream if row[2] == "B"]
    assert source_b_ids != sorted(source_b_ids)


def test_handles_null_and_long_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "w " * 300_000),
        (2, "a", None),
        (3, "empty", " "),
    ]
    mix = mix_sources(
        add_conflicting_columns(corpus(spark, rows), "taken", "position"),
        MixConfig((5, 2, 1)),
    )
    assert collect_sorted_rows(mix.per_document(), "doc_id", "taken") == [
        (None, 300_000),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    sampled_rows = collect_sorted_rows(
        mix.documents(), "doc_id", "size", "epoch", "taken"
    )
    assert sampled_rows == [
        (None, 300_000, 0, "extra"),
        (1, 2, 0, "extra"),
        (1, 2, 0, "extra"),
    ]


def test_handles_empty_input(spark):
    mix = mix_sources(corpus(spark, []), MixConfig((1,)))
    assert mix.per_document().collect() == mix.documents().collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
