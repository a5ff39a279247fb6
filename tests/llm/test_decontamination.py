"""Test that benchmark n-gram matches agree with brute force and map back to offsets in the original text."""

import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.decontamination import find_contamination
from tillroll.runtime.frames import create_arrow_dataframe


def benchmark(spark, items):
    return create_arrow_dataframe(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_matches_brute_force_with_single_or_multiple_scans(spark, automaton_bytes):
    long_item_words = generate_text("long", 30).split()
    short_item = "Quick, brown ÉLAN"
    items = [
        (9, " ".join(long_item_words)),
        (10, " ".join(long_item_words[5:18])),
        (9, short_item),
        (None, "nameless item"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        " ".join(long_item_words[:12]),
        "-".join(long_item_words[2:20]).upper(),
        " ".join(long_item_words * 2),
        "quick_brown Élan",
    ]
    texts += [
        "quick brown élan",
        "a nameless item",
        "nameless items",
        None,
        "",
        f"{generate_text('very', 200_000)} {short_item}",
    ]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        automaton_bytes=automaton_bytes,
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.compute_contamination(texts, items)


def test_overlapping_windows_with_small_vocabulary(spark):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randrange(2, 9))))
        for item_id in range(14)
    ]
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(40))) for _ in range(80)]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), window=4
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.compute_contamination(texts, items, 4)


def test_question_and_answer_matches_map_to_original_text_offsets(spark):
    benchmark_df = create_arrow_dataframe(
        spark,
        [("q1", "Who wrote it?", "Nobody at all")],
        "item_id STRING, q STRING, a STRING",
    )
    text = "Ünïcödé 😀 first...  WHO -- wrote\nit?? Well: nobody at ALL."
    ((passages,),) = collect_by_doc_id(
        find_contamination(documents(spark, [text]), benchmark_df, fields=("q", "a")),
        "passages",
    )
    assert [text[passage.start : passage.end] for passage in passages] == [
        "WHO -- wrote\nit",
        "nobody at ALL",
    ]


def test_flags_five_percent_overlap_with_duplicate_rows_and_conflicting_columns(spark):
    texts = ["secret" + " w" * 19, "secret" + " w" * 19, "secret" + " w" * 20, ""]
    docs = add_conflicting_columns(
        documents(spark, texts, [1, 1, None, 2]), "passages", "item_ids", "contaminated"
    )
    result_df = find_contamination(
        docs, add_conflicting_columns(benchmark(spark, [(1, "secret")] * 2), "doc_id")
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_empty_tables(spark):
    assert collect_by_doc_id(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
