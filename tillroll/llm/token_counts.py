"""Token counting for byte-pair encoding (BPE) vocabularies, without emitting the tokens.

Each word starts as a linked list of symbols, with its mergeable pairs in a heap ordered by rank. Each popped
pair that is still valid is merged, so the token count is the initial symbol count minus the number of merges.
The ``tokenizers`` library only normalises and pre-tokenizes the text, as configured in the tokenizer file.
"""

import json
import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.batches import BatchFunction, add_columns, vectorize, utf8

_MAX_CACHE_ENTRIES = 500_000
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Even when whitespace is significant, a single space between two visible characters starts a new word.
_BEFORE_LONE_SPACE = re.compile(rb"(?<=[!-~])(?= [!-~])")


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, overwriting existing columns with these names.

    ``tokenizer_file`` is a byte-level BPE in the ``tokenizers`` JSON format and is read only on the driver.
    No special tokens are added, and one that appears in a text counts as one token. A null or empty text gets
    0 for both. Only ``text`` is read, so duplicate rows get the same counts. Empty input returns no rows.
    """
    description = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _validate_tokenizer_config(description)
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"description": description}
    )

    def make_batch_fn() -> BatchFunction:
        # Workers reuse broadcast values across tasks, so storing the counter here preserves its caches.
        if "counter" not in broadcast_state.value:
            broadcast_state.value["counter"] = TokenCounter(
                broadcast_state.value["description"]
            )
        counter = broadcast_state.value["counter"]
        return vectorize(lambda text: (counter.count(text),))

    with_size_df = documents.withColumn("n_bytes", F.length(utf8()).cast("long"))
    return add_columns(with_size_df, "n_tokens BIGINT", make_batch_fn, utf8())


def count_bpe_tokens(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols left after applying all BPE merges, lowest rank first and leftmost on ties."""
    count = len(symbols)
    heap = [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # The trailing empty sentinel also serves as the first symbol's predecessor, at index -1.
    symbols = [*symbols, ""]
    next_indices = list(range(1, count + 2))
    prev_indices = list(range(-1, count))
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        count -= 1
        if (rank := ranks.get((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := ranks.get((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return count


class TokenCounter:
    """Counts tokens chunk by chunk. Counts are cached per chunk and per word, since most of both recur."""

    def __init__(self, description: dict):
        model = description["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        minimal_config = description | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        preserves_whitespace = bool(self._split(self._normalize(" \t\n\v\f\r")))
        self._chunks = _BEFORE_LONE_SPACE.split if preserves_whitespace else bytes.split
        special_tokens = sorted(
            (token["content"].encode() for token in description["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._per_chunk, self._per_word = _BoundedCache(
            self._count_chunk
        ), _BoundedCache(self._count_word)

    def count(self, text: bytes) -> int:
        segments = self._special.split(text)
        n_regular_tokens = sum(
            sum(map(self._per_chunk.__getitem__, self._chunks(segment)))
            for segment in segments
        )
        return n_regular_tokens + len(segments) - 1

    def _count_chunk(self, chunk: bytes) -> int:
        return sum(
            [
                self._per_word[word]
                for word, _ in self._split(
                    self._normalize(chunk.decode(errors="replace"))
                )
            ]
        )

    def _count_word(self, word: str) -> int:
        return count_bpe_tokens([*word[:-1], word[-1] + self._word_end], self._ranks)


class _BoundedCache(dict):
    """Memoizes a function's results for short keys. The cache is cleared when it is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self._function(key)
        if len(key) <= 64:
            self[key] = result
        return result


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model.get("type", "BPE") != "BPE" or all(
        step.get("type") != "ByteLevel" for step in steps
    ):
        raise ValueError("Only byte-level BPE vocabularies can be counted")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in description["added_tokens"]
        for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if token[name]
    ]
    unsupported += [
        "add_prefix_space" for step in steps if step.get("add_prefix_space")
    ]
    if unsupported:
        raise ValueError(
            f"The vocabulary uses {unsupported[0]}, which counting does not support"
        )
