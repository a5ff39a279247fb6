"""Tests that token counts match the encoding lengths from the `tokenizers` library."""

import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.token_counts import TokenCounter, count_bpe_tokens, count_tokens

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "I'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
]
EDGE_CASE_FRAGMENTS += [
    "ΟΔΟΣ",
    "İ",
    "e\N{COMBINING ACUTE ACCENT}",
    "aaaaaaa",
    "12345",
    "!!!",
    "😀",
    "中文",
    "the",
    "\0",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def counters(name: str) -> tuple[TokenCounter, Tokenizer]:
    return TokenCounter(
        json.loads(get_tokenizer_path(name).read_bytes())
    ), Tokenizer.from_file(str(get_tokenizer_path(name)))


def count_reference_tokens(name: str, text: str | None) -> int:
    return len(counters(name)[1].encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "word, count", [("", 0), ("a", 1), ("abc", 2), ("abcd", 2), ("aaa", 1), ("aaaa", 2)]
)
def test_bpe_merges_lowest_rank_first_then_leftmost(word, count):
    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("bc", "d"), ("a", "a"), ("aa", "a")]
    assert (
        count_bpe_tokens(list(word), {pair: rank for rank, pair in enumerate(merges)})
        == count
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=400)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=12
    )
)
def test_token_count_matches_reference_tokenizer(name, parts):
    text = "".join(parts)
    assert counters(name)[0].count(text.encode()) == count_reference_tokens(name, text)


def test_handles_null_empty_and_long_texts(spark):
    texts = [
        None,
        "",
        " \t",
        generate_text("long", 100_000),
        "ab" * 30_000,
        " ".join(EDGE_CASE_FRAGMENTS),
    ]
    expected = [
        (len((text or "").encode()), count_reference_tokens(WORDS, text))
        for text in texts
    ]
    assert (
        collect_by_doc_id(
            count_tokens(documents(spark, texts), get_tokenizer_path(WORDS)),
            "n_bytes",
            "n_tokens",
        )
        == expected
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["the cat", "the cat", "a"], [1, 1, None]),
        "n_tokens",
        "n_bytes",
    )
    assert collect_sorted_rows(
        count_tokens(docs_df, get_tokenizer_path(WORDS)), "doc_id", "n_tokens"
    ) == [(None, 1), (1, 2), (1, 2)]
    assert count_tokens(documents(spark, []), get_tokenizer_path(WORDS)).collect() == []


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    tokenizer_config = json.loads(get_tokenizer_path(WORDS).read_bytes())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), tmp_path / "random.json")
