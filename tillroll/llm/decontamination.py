"""Detect benchmark contamination: corpus passages that match benchmark questions or answers.

Benchmark word n-grams are encoded and indexed in an Aho-Corasick automaton.
Each text is scanned once, without a shuffle, and matches are mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product, repeat

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, vectorize, utf8
from tillroll.llm.steps import settle

BenchmarkItem = tuple[str | None, bytes]

_PASSAGES_TYPE = "ARRAY<STRUCT<first_word: INT, end_word: INT, start: INT, end: INT>>"
_RESULT_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, passages {_PASSAGES_TYPE}"
)

# Words consist of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_WORD_CODE_DIGITS = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: float = 5,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Flag the words in each document that are part of a ``window``-word n-gram from a ``benchmark`` item.

    An item has an ``item_id`` and the text columns in ``fields``, such as a question and an answer. A non-empty
    field shorter than ``window`` counts as one n-gram. Every input row is returned with ``n_words``, ``n_hit``,
    ``item_ids`` (sorted strings), ``passages`` (maximal matches, as half-open ranges of words and of characters
    in the original text) and ``contaminated`` (true if matches exist and cover at least ``min_percent`` of the
    words). Existing columns with these names are replaced.

    ``automaton_bytes`` limits how much benchmark text is broadcast at once; a task needs about 300 times
    as much memory. Larger benchmarks are split into chunks, with one scan per chunk and the same result.

    Null texts and fields are treated as empty, and texts are not truncated. Document IDs are not used. Item IDs
    are deduplicated; items with a null ID still match but are not listed. An empty benchmark produces no
    matches, and an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    empty_matches = {
        "item_ids": F.array().cast("ARRAY<STRING>"),
        "passages": F.array().cast(_PASSAGES_TYPE),
    }
    scanned_df = documents.withColumns(empty_matches)
    for chunk_idx, items in enumerate(_parts(benchmark, fields, automaton_bytes)):
        scanned_df = _scan_documents(
            settle(scanned_df) if chunk_idx else scanned_df, items, window
        )
    n_hit = F.col("n_hit")
    return scanned_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def _parts(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield benchmark texts in one or more chunks, fetching one partition at a time to the driver."""
    texts_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*map(utf8, fields)))
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in texts_df.toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        if text:
            chunk.append((item_id, bytes(text)))
            chunk_bytes += len(text)
    yield chunk


def _scan_documents(
    documents: DataFrame, items: list[BenchmarkItem], window: int
) -> DataFrame:
    items_bc = documents.sparkSession.sparkContext.broadcast(items)
    inputs = utf8(), F.col("item_ids"), F.col("passages")
    return add_columns(
        documents,
        _RESULT_SCHEMA,
        lambda: vectorize(_ContaminationScanner(items_bc.value, window).scan),
        *inputs,
    )


class _ContaminationScanner:
    """Aho-Corasick matcher over fixed-width word codes. Out-of-vocabulary words share a single blank code.

    Nodes search their edges linearly, so codes use several digits from a small alphabet. Only the first digit
    comes from the upper half of the alphabet, which ensures that every match starts at a word boundary.
    """

    def __init__(self, items: Sequence[BenchmarkItem], window: int):
        vocabulary = dict.fromkeys(word for _, text in items for word in _words(text))
        base = int(len(vocabulary) ** (1 / _WORD_CODE_DIGITS)) + 1
        alphabet = [chr(ord("A") + digit) for digit in range(2 * base)]
        codes = map(
            "".join,
            product(alphabet[base:], *[alphabet[:base]] * (_WORD_CODE_DIGITS - 1)),
        )
        self._codes = dict(zip(vocabulary, codes, strict=False))
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            encoded = self._encode(text)
            for start in range(
                0,
                max(len(encoded) - _WORD_CODE_DIGITS * window + 1, bool(encoded)),
                _WORD_CODE_DIGITS,
            ):
                item_ids_by_ngram[
                    encoded[start : start + _WORD_CODE_DIGITS * window]
                ].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for encoded, item_ids in item_ids_by_ngram.items():
            self._automaton.add_word(
                encoded,
                (len(encoded) // _WORD_CODE_DIGITS, frozenset(item_ids - {None})),
            )
        self._automaton.make_automaton()

    def _encode(self, text: bytes) -> str:
        return "".join(
            map(self._codes.get, _words(text), repeat(" " * _WORD_CODE_DIGITS))
        )

    def scan(
        self, text: bytes, prev_item_ids: list[str], prev_passages: list[dict]
    ) -> tuple:
        """Scan one text and merge its matches with those from previous benchmark chunks."""
        encoded = self._encode(text)
        matches = [
            (passage["first_word"], passage["end_word"]) for passage in prev_passages
        ]
        item_id_sets = set()
        for last_idx, (length, item_ids) in (
            self._automaton.iter(encoded) if self._codes else ()
        ):
            end = last_idx // _WORD_CODE_DIGITS + 1
            matches.append((end - length, end))
            item_id_sets.add(item_ids)
        merged = _merge_intervals(matches)
        word_spans = (
            [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
            if merged
            else []
        )
        passages = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in merged
        ]
        n_hit = sum(end - start for start, end in merged)
        return (
            len(encoded) // _WORD_CODE_DIGITS,
            n_hit,
            sorted(set(prev_item_ids).union(*item_id_sets)),
            passages,
        )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
