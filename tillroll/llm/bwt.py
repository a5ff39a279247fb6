"""Suffix array, Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for a block of bytes.

The LCP array is computed with the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from tillroll.llm.arrays import ranges


def find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Filter the ascending ``starts``, keeping the first for each distinct substring of ``length`` bytes."""
    suffix_array, bwt = burrows_wheeler(data, length)
    group_ids = np.empty(len(suffix_array), np.int64)
    group_ids[suffix_array] = np.cumsum(compute_lcp_array(bwt, length) < length)
    first_starts = np.full(len(suffix_array) + 1, len(data))
    np.minimum.at(first_starts, group_ids[starts], starts)
    return starts[first_starts[group_ids[starts]] == starts]


def burrows_wheeler(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and BWT of ``data`` plus a sentinel, with suffixes sorted by at least ``depth`` symbols.

    This partial sort is sufficient for backward extension of strings of up to ``depth`` symbols. Each pass packs
    as many adjacent ranks as will fit into a 64-bit sort key, so three or four passes reach a depth of 100.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    ranks, sorted_depth = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(len(ranks), np.uint64)
        for step in range(64 // rank_bits):
            shifted_ranks = ranks[step * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        suffix_array = np.argsort(keys)
        sorted_depth *= 64 // rank_bits
        if sorted_depth >= depth:
            return suffix_array, symbols[suffix_array - 1]
        ranks[suffix_array] = np.cumsum(
            np.diff(keys[suffix_array], prepend=np.uint64(0)) > 0
        )


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level n holds intervals of suffixes with a common prefix of n symbols. Backward extension of an interval by
    each symbol in its BWT range yields the intervals of level n + 1. If one ends at an unvisited boundary, the
    suffixes on either side have an LCP of exactly n. Only those intervals are expanded further.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sort_order] = np.arange(size)
    same_symbol = bwt[sort_order[1:]] == bwt[sort_order[:-1]]
    prev_occurrence = np.full(size, -1)
    next_occurrence = np.full(size, size)
    prev_occurrence[sort_order[1:][same_symbol]] = sort_order[:-1][same_symbol]
    next_occurrence[sort_order[:-1][same_symbol]] = sort_order[1:][same_symbol]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([0]), np.array([size])
    for level in range(max_lcp):
        widths = highs - lows
        rows = ranges(lows, widths)
        # Intervals within a level are disjoint, so sorting lower and upper bounds separately keeps them paired.
        new_lows = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(lows, widths)]]
        )
        new_highs = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(highs, widths)]])
            + 1
        )
        unvisited = lcp[new_highs] == max_lcp
        lows = new_lows[unvisited]
        highs = new_highs[unvisited]
        if not len(lows):
            break
        lcp[highs] = level
    return lcp[:-1]
