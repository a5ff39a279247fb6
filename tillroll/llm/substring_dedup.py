"""Substring deduplication: remove every word sequence of a given length that occurs more than once in a corpus.

Each sliding window of words gets a Rabin-Karp hash, Spark counts the hashes, and each document's
duplicate windows are merged into maximal intervals. Windows are compared by hash only: with 100 million
windows in a shuffle partition, the false positive rate is about one window in 10**11.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.batches import add_columns, utf8
from tillroll.llm.occurrences import HashedEntries, find_repeated_entries
from tillroll.llm.steps import row_key, settle
from tillroll.runtime.frames import unique_column_name

_RESULT_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept_text BINARY"


def remove_repeated_windows(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every occurrence, including the first, of any duplicated sequence of ``window`` words.

    Words are split on ASCII whitespace and compared without normalisation. Every row is returned with
    ``n_words``, ``n_removed``, ``removed`` (half-open intervals of word indices) and ``kept_text`` (the
    remaining words joined by spaces). Existing columns with these names are overwritten.

    A null or empty text has no words, and nothing is removed from one shorter than the window. Texts are not
    truncated. Each row is a separate document even if its id is null or duplicated, so duplicate rows match
    each other. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    duplicates_df = find_repeated_entries(
        documents, row_key(), partial(_hash_windows, window), "start INT"
    )
    key_col = unique_column_name(documents, "_key")
    starts_col = unique_column_name(documents, "_starts")
    starts_df = settle(
        duplicates_df.groupBy("key")
        .agg(F.collect_set("start"))
        .toDF(key_col, starts_col)
    )
    joined_df = documents.withColumn(key_col, row_key()).join(
        starts_df, key_col, "left"
    )
    deduped_df = add_columns(
        joined_df,
        _RESULT_SCHEMA,
        lambda: partial(_remove_windows, window),
        utf8(),
        F.col(starts_col),
    )
    return deduped_df.withColumn("kept_text", F.col("kept_text").cast("string")).drop(
        key_col, starts_col
    )


def _hash_windows(window: int, texts: pa.Array) -> HashedEntries:
    words = arrays.split_words(*arrays.flatten_binary_array(texts))
    word_hashes = words.hashes()
    starts, offsets = arrays.sliding_windows(words.bounds, window)
    hashes, partition_hashes = (
        arrays.rabin_karp(word_hashes, starts, starts + window, base)
        for base in arrays.HASH_BASES
    )
    return HashedEntries(
        offsets,
        hashes,
        partition_hashes,
        [
            (starts - arrays.repeat_per_value(words.bounds[:-1], offsets)).astype(
                np.int32
            )
        ],
    )


def _remove_windows(window: int, texts: pa.Array, repeats: pa.Array) -> tuple:
    words = arrays.split_words(*arrays.flatten_binary_array(texts))
    relative_starts, offsets = arrays.flatten_list_array(repeats)
    starts = relative_starts.to_numpy() + arrays.repeat_per_value(
        words.bounds[:-1], offsets
    )
    is_removed = arrays.intervals_to_mask(starts, starts + window, len(words.starts))
    n_words = np.diff(words.bounds)
    n_removed = arrays.sum_per_text(is_removed, words.bounds)
    kept_words = arrays.build_list_array(
        words.spelled().filter(~is_removed),
        arrays.sizes_to_offsets(n_words - n_removed),
    )
    return (
        n_words,
        n_removed,
        arrays.mask_to_span_lists(is_removed, words.bounds),
        pc.binary_join(kept_words, b" "),
    )
