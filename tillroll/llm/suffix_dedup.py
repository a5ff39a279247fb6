"""Deduplication of long byte strings with content-partitioned suffix arrays, keeping the first occurrence.

A corpus-wide suffix array does not fit on one machine, and arrays over arbitrary shards would miss
cross-shard duplicates. Each window of the minimum length is therefore partitioned by its content:

1. A window's *anchor* (minimizer) is its short substring with the lowest hash. Equal windows have equal
   anchors, and adjacent windows usually share one, so a text splits into overlapping *segments*, one per anchor.
2. A segment whose anchor is unique in the corpus contains no duplicates and is filtered out.
3. The remaining segments are extracted. Each distinct one is shuffled once, with its earliest position, to
   its anchor's partition. Segments with a skewed partition key are split further and keyed on more bytes.
4. Tasks build a Burrows-Wheeler transform per block of partition keys and compute common prefixes up to the
   minimum length. This identifies first occurrences; all other windows in those segments are removed.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.

In the intermediate DataFrames, ``piece`` is the segment, ``route`` its partition key and ``lead`` its anchor offset.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.batches import add_columns, map_partitions, utf8
from tillroll.llm.bwt import find_first_occurrences
from tillroll.llm.occurrences import HashedEntries, find_repeated_entries
from tillroll.llm.steps import (
    doc_id_sort_key,
    row_key,
    settle,
    materialize_and_clean_up,
)
from tillroll.runtime.frames import unique_column_name
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.runtime.tally import row_count

_BLOCK_BYTES = 56_000
_RESULT_SCHEMA = "n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept_bytes BINARY"

# A run of windows is packed into one bigint: start offset, window count, and anchor offset in bytes from that start.
_FIELD_BITS = 16
_FIELD_MASK = (1 << _FIELD_BITS) - 1


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 100,
    whole_characters: bool = False,
    route_pieces: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Substrings never span texts and
    are matched against the original input. Every row is returned with ``n_bytes``, ``n_removed``, ``removed``
    (half-open byte intervals) and ``kept_bytes``; existing columns with these names are overwritten. With
    ``whole_characters``, a character is removed if any of its bytes is, so the output stays valid UTF-8.
    Partition keys with more than ``route_pieces`` distinct segments are split, which does not affect the result.

    A null text is treated as empty, and texts are not truncated. Null ids sort last. Different texts with the
    same id are ordered by hash, and rows with the same id and text are treated as one document and all get
    its result. Empty input returns no rows.
    """
    if not 1 <= min_length <= _FIELD_MASK:
        raise ValueError(f"min_length must be between 1 and {_FIELD_MASK}")
    runs_df = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _classify_windows(documents, min_length, route_pieces),
    )
    key_col, candidates_col, first_runs_col = (
        unique_column_name(documents, name) for name in runs_df.columns
    )
    joined_df = documents.withColumn(key_col, row_key()).join(
        runs_df.toDF(key_col, candidates_col, first_runs_col), key_col, "left"
    )
    remove_spans = partial(_remove_duplicate_spans, min_length, whole_characters)
    deduped_df = add_columns(
        joined_df,
        _RESULT_SCHEMA,
        lambda: remove_spans,
        utf8(),
        F.col(candidates_col),
        F.col(first_runs_col),
    )
    return deduped_df.drop(key_col, candidates_col, first_runs_col)


def _classify_windows(
    documents: DataFrame, length: int, route_pieces: int
) -> DataFrame:
    """Return candidate window runs (``_suspects``) and the first occurrences among them (``_firsts``) per document ``_key``."""
    repeated_anchors_df = find_repeated_entries(
        documents, row_key(), partial(_hash_segments, length), "run BIGINT"
    )
    candidates_df = settle(
        repeated_anchors_df.groupBy("key").agg(F.collect_set("run").alias("_suspects"))
    )
    segments_df = _assign_partition_keys(
        _extract_segments(documents, candidates_df, length), length, route_pieces
    )
    partitioned_df = segments_df.repartition(
        get_shuffle_partitions(documents.sparkSession), "route"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "route", "rank", "key", "start"
    ).select("route", "key", "start", "piece")
    first_runs_df = map_partitions(
        sorted_df,
        "key BIGINT, run BIGINT",
        partial(_find_first_occurrence_runs, length),
    )
    per_document_df = first_runs_df.groupBy("key").agg(
        F.collect_list("run").alias("_firsts")
    )
    return candidates_df.join(per_document_df, "key", "left").withColumnRenamed(
        "key", "_key"
    )


def _anchor_length(length: int) -> int:
    """Return the largest power of two up to half a window. Longer anchors give fewer chance matches but more segments."""
    return 1 << max(length.bit_length() - 2, 0)


def _hash_segments(length: int, texts: pa.Array) -> HashedEntries:
    data, offsets = arrays.flatten_binary_array(texts)
    anchor_length = _anchor_length(length)
    hashes = data.astype(np.uint64) * arrays.HASH_BASES[1]
    width = 1
    while width < anchor_length:
        hashes = (
            hashes[:-width] * pow(arrays.HASH_BASES[0], width, 1 << 64) + hashes[width:]
        )
        width *= 2

    # Store the position in the low bits to break ties in favour of the leftmost anchor.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = anchor_length
    while width < length:
        step = min(width - anchor_length + 1, length - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    last_starts = offsets[1:] - length
    anchor_changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    boundaries = np.unique(
        np.concatenate(
            [anchor_changes, offsets, np.maximum(last_starts + 1, offsets[:-1])]
        )
    )
    in_bounds = boundaries[:-1] <= arrays.repeat_per_value(
        last_starts, np.searchsorted(boundaries, offsets)
    )
    starts = boundaries[:-1][in_bounds]
    counts = np.diff(boundaries)[in_bounds]
    anchor_positions = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    segment_offsets = np.searchsorted(starts, offsets)
    packed_runs = _pack_runs(
        starts - arrays.repeat_per_value(offsets[:-1], segment_offsets),
        counts,
        anchor_positions - starts,
    )
    anchor_hashes = arrays.splitmix64(hashes[anchor_positions])
    return HashedEntries(segment_offsets, anchor_hashes, anchor_hashes, [packed_runs])


def _pack_runs(
    starts: np.ndarray, counts: np.ndarray, anchor_offsets: np.ndarray | int = 0
) -> np.ndarray:
    return (starts << _FIELD_BITS | counts) << _FIELD_BITS | anchor_offsets


def _extract_segments(
    documents: DataFrame, suspects: DataFrame, length: int
) -> DataFrame:
    texts_df = documents.select(
        row_key().alias("key"), doc_id_sort_key().alias("rank"), utf8().alias("text")
    )
    runs_df = texts_df.join(suspects, "key").withColumn("run", F.explode("_suspects"))
    start = F.shiftright("run", 2 * _FIELD_BITS).cast("int")
    count = F.shiftright("run", _FIELD_BITS).bitwiseAND(_FIELD_MASK).cast("int")
    return runs_df.select(
        F.substring("text", start + 1, count + length - 1).alias("piece"),
        F.col("run").bitwiseAND(_FIELD_MASK).cast("int").alias("lead"),
        "rank",
        "key",
        start.alias("start"),
    )


def _assign_partition_keys(
    segments_df: DataFrame, length: int, route_pieces: int
) -> DataFrame:
    """Return distinct segments with a partition key (``route``) shared by equal windows, splitting skewed keys.

    Windows whose anchor offsets fall in one band of a given width share a substring, which is hashed into the
    key. That substring is the anchor for the widest band and the full window for the narrowest, so splitting
    always terminates.
    """
    max_width = length - _anchor_length(length) + 1
    segments_df = _deduplicate_segments(segments_df, length, max_width)
    unskewed_dfs = []
    for width in (isqrt(max_width), 1):
        metrics = row_count()
        skewed_keys_df = settle(
            segments_df.groupBy("route").count().filter(F.col("count") > route_pieces),
            metrics,
        )
        if not metrics["rows"]:
            break
        unskewed_dfs.append(segments_df.join(skewed_keys_df, "route", "left_anti"))
        segments_df = _deduplicate_segments(
            _split(
                segments_df.join(skewed_keys_df, "route", "left_semi"), length, width
            ),
            length,
            width,
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, segments_df)


def _band(anchor_offset: Column, width: int) -> Column:
    return F.floor(anchor_offset / width).cast("int")


def _deduplicate_segments(segments_df: DataFrame, length: int, width: int) -> DataFrame:
    shared_substring = F.substring(
        "piece", F.col("lead") % width + 1, length - width + 1
    )
    partition_key = F.xxhash64(_band(F.col("lead"), width), shared_substring)
    distinct_df = segments_df.groupBy("piece", "lead").agg(
        F.min(F.struct("rank", "key", "start")).alias("place")
    )
    return settle(
        distinct_df.select(partition_key.alias("route"), "piece", "lead", "place.*")
    )


def _split(segments_df: DataFrame, length: int, width: int) -> DataFrame:
    """Split each segment into one segment per band of anchor offsets that its windows cover."""
    first_offset = F.col("lead")
    last_offset = first_offset - (F.length("piece") - length)
    banded_df = segments_df.withColumn(
        "band",
        F.explode(F.sequence(_band(last_offset, width), _band(first_offset, width))),
    )
    max_offset = F.least(first_offset, F.col("band") * width + width - 1)
    min_offset = F.greatest(last_offset, F.col("band") * width)
    return banded_df.withColumns(
        {
            "piece": F.substring(
                "piece", first_offset - max_offset + 1, max_offset - min_offset + length
            ),
            "start": F.col("start") + first_offset - max_offset,
            "lead": max_offset,
        }
    )


def _find_first_occurrence_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield runs of first occurrences. Relies on each partition key's segments arriving in corpus order."""
    for block in _split_into_blocks(batches):
        data, offsets = arrays.flatten_binary_array(block["piece"])
        is_first = np.zeros(len(data), bool)
        is_first[
            find_first_occurrences(
                data, arrays.sliding_windows(offsets, length)[0], length
            )
        ] = True
        starts, ends = arrays.find_runs(is_first, offsets)
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        starts_in_text = (
            starts
            - offsets[segment_indices]
            + block["start"].to_numpy()[segment_indices]
        )
        yield block["key"].take(segment_indices), _pack_runs(
            starts_in_text, ends - starts
        )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments into blocks small enough to index within the CPU cache, never splitting a partition key."""
    remainder = []
    for batch in batches:
        segments = pa.concat_batches([*remainder, batch])
        partition_keys = segments["route"].to_numpy()
        key_starts = np.flatnonzero(partition_keys[1:] != partition_keys[:-1]) + 1
        block_ids = (
            arrays.flatten_binary_array(segments["piece"])[1][key_starts]
            // _BLOCK_BYTES
        )
        block_start = 0
        for block_end in key_starts[np.diff(block_ids, prepend=0) > 0]:
            yield segments[block_start:block_end]
            block_start = block_end
        remainder = [segments[block_start:]]
    yield from remainder


def _remove_duplicate_spans(
    length: int,
    whole_characters: bool,
    texts: pa.Array,
    suspects: pa.Array,
    firsts: pa.Array,
) -> tuple:
    data, offsets = arrays.flatten_binary_array(texts)
    starts, ends = arrays.find_runs(
        _window_start_mask(suspects, offsets) & ~_window_start_mask(firsts, offsets),
        offsets,
    )
    ends += length - 1
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts -= is_continuation_byte[starts]
            ends += is_continuation_byte[ends]
    is_removed = arrays.intervals_to_mask(starts, ends, len(data))
    n_bytes = np.diff(offsets)
    n_removed = arrays.sum_per_text(is_removed, offsets)
    kept_bytes = arrays.build_binary_array(
        data[~is_removed], arrays.sizes_to_offsets(n_bytes - n_removed)
    )
    return (
        n_bytes,
        n_removed,
        arrays.mask_to_span_lists(is_removed, offsets),
        kept_bytes,
    )


def _window_start_mask(run_lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions in the batch where a window of the given runs starts."""
    packed_runs, run_offsets = arrays.flatten_list_array(run_lists)
    fields = packed_runs.to_numpy() >> _FIELD_BITS
    starts = (fields >> _FIELD_BITS) + arrays.repeat_per_value(
        offsets[:-1], run_offsets
    )
    return arrays.intervals_to_mask(
        starts, starts + (fields & _FIELD_MASK), offsets[-1]
    )
