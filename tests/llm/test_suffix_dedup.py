"""Tests for the Burrows-Wheeler transform, longest common prefix (LCP) arrays and byte-level deduplication."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.bwt import burrows_wheeler, compute_lcp_array
from tillroll.llm.suffix_dedup import remove_repeated_bytes


def assert_matches_brute_force(spark, texts: list, min_length: int, **options) -> None:
    reversed_df = documents(spark, texts[::-1], list(range(len(texts)))[::-1])
    expected = [
        (
            spans,
            kept_bytes,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force.repeated_bytes(texts, min_length), strict=True
        )
    ]
    deduped_df = remove_repeated_bytes(reversed_df, min_length, **options)
    assert (
        collect_by_doc_id(deduped_df, "removed", "kept_bytes", "n_bytes", "n_removed")
        == expected
    )


def test_bwt_and_lcp_array_match_textbook_example():
    suffix_array, bwt = burrows_wheeler(np.frombuffer(b"banana", np.uint8), 6)
    assert suffix_array.tolist() == [6, 5, 3, 1, 0, 4, 2]
    assert "".join(chr(symbol - 1) if symbol else "$" for symbol in bwt) == "annb$aa"
    assert compute_lcp_array(bwt, 6).tolist() == [0, 0, 1, 3, 0, 0, 2]
    assert compute_lcp_array(bwt, 2).tolist() == [0, 0, 1, 2, 0, 0, 2]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 7]), max_size=30),
    st.integers(1, 40),
)
def test_lcp_array_is_exact_up_to_sort_depth_limit(parts, limit):
    data = b"".join(parts)
    suffix_array, bwt = burrows_wheeler(np.frombuffer(data, np.uint8), limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert compute_lcp_array(bwt, limit)[1:].tolist() == expected


def test_matches_brute_force_on_shared_passages_duplicates_and_edge_cases(
    spark, spread_out
):
    passage = generate_text("passage", 40)
    original = generate_text("original", 200)
    texts = [
        f"{generate_text(n, 20)} {passage} {generate_text(-n - 1, 20)}"
        for n in range(60)
    ]
    texts += [replace_random_words(original, n, n % 4) for n in range(30)]
    texts += [
        f"<{passage[:99]}>",
        f"<{passage[:100]}>",
        None,
        "",
        "z" * 100,
        "y" * 101,
        "abc" * 5_000,
        "é中" * 60,
    ]
    texts += [
        generate_text("halves", 30)[:60],
        generate_text("halves", 30)[60:],
        generate_text("halves", 30),
    ]
    texts += [f"{generate_text('long', 500_000)} {generate_text('long', 100)} end"]
    assert_matches_brute_force(spark, texts, 100, route_pieces=8)


@pytest.mark.parametrize("length, route_pieces", [(1, 1024), (9, 1024), (12, 1)])
def test_matches_brute_force_on_dense_repeats_with_small_alphabet(
    spark, length, route_pieces
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, length, route_pieces=route_pieces)


def test_removes_whole_characters_with_null_ids_duplicates_and_conflicting_columns(
    spark,
):
    # Both accented letters start with the same UTF-8 byte, so the duplicate span ends in the middle of a character.
    docs_df = documents(
        spark, ["abcdé", "abcdé", "-abcdè!", "wxyz", "wxyz?"], [1, 1, 2, 2, None]
    )
    docs_df = add_conflicting_columns(docs_df, "n_bytes", "removed", "_key", "_firsts")
    assert collect_sorted_rows(
        remove_repeated_bytes(docs_df, 4, whole_characters=True),
        "doc_id",
        "kept_bytes",
        "piece",
    ) == [
        (None, b"?", "extra"),
        (1, "abcdé".encode(), "extra"),
        (1, "abcdé".encode(), "extra"),
        (2, b"-!", "extra"),
        (2, b"wxyz", "extra"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
