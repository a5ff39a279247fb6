"""Tests that word-level substring deduplication matches a brute-force count of every window."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm import arrays
from tillroll.llm.substring_dedup import remove_repeated_windows


def assert_matches_brute_force(spark, texts: list, window_size: int) -> None:
    deduped_df = remove_repeated_windows(documents(spark, texts), window_size)
    expected = [
        (
            spans,
            kept_text,
            len(brute_force.split_words(text)),
            sum(end - start for start, end in spans),
        )
        for text, (spans, kept_text) in zip(
            texts, brute_force.repeated_windows(texts, window_size), strict=True
        )
    ]
    assert (
        collect_by_doc_id(deduped_df, "removed", "kept_text", "n_words", "n_removed")
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"a" * 7, b"a" * 41, b" ", b"\n"])).map(
            b"".join
        )
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = arrays.split_words(
        *arrays.flatten_binary_array(pa.array(texts, pa.binary()))
    ).hashes()
    words = [word for text in texts for word in text.split()]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), min_size=4, max_size=40))
def test_window_hashes_match_iff_windows_are_equal(symbols):
    starts = np.arange(len(symbols) - 3)
    hashes = arrays.rabin_karp(
        arrays.splitmix64(np.array(symbols, np.uint64)), starts, starts + 4
    )
    windows = [tuple(symbols[start : start + 4]) for start in starts]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_matches_brute_force_on_shared_passages_and_edge_cases(spark, spread_out):
    passage = generate_text("passage", 35)
    short_passage = generate_text("almost", 34)
    texts = [
        f"{generate_text(n, 20)} {passage} {generate_text(-n - 1, 20)}"
        for n in range(150)
    ]
    texts += [
        f"a {short_passage} b",
        f"c {short_passage} d",
        passage.upper(),
        passage.replace(" ", "\t\n "),
    ]
    texts += [
        None,
        "",
        " \r\n",
        "x " * 36,
        "y " * 35,
        "naïve\N{NO-BREAK SPACE}中 " * 40,
    ]
    texts += [f"{generate_text('long', 300_000)} {passage} end"]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [1, 5])
def test_matches_brute_force_on_dense_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    assert_matches_brute_force(
        spark,
        [" ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(40)],
        window,
    )


def test_handles_null_and_duplicate_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = documents(
        spark, ["a b c", "a b c", "d e f", "g h i x", "y g h i"], [1, 1, 1, None, None]
    )
    deduped_df = remove_repeated_windows(
        add_conflicting_columns(docs_df, "n_words", "kept_text", "_key", "_starts"), 3
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_words", "kept_text", "hash"
    ) == [
        (None, 4, "x", "extra"),
        (None, 4, "y", "extra"),
        (1, 3, "", "extra"),
        (1, 3, "", "extra"),
        (1, 3, "d e f", "extra"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
