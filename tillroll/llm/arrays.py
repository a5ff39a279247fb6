"""NumPy helpers that represent the bytes, words and window hashes of a batch of texts as flat arrays.

``offsets`` (``bounds`` in ``WordSpans``) holds each text's start index in a flat array, followed by the array's length.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

# Both bases are odd, and therefore invertible modulo 2**64. They give independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_MAX_TYPICAL_WORD_BYTES = 48


class WordSpans(NamedTuple):
    """Words delimited by ASCII whitespace, stored as byte offsets into the batch's flat ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return build_binary_array(
            self.data[~is_space(self.data)], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Words of typical length are hashed in vectorized 8-byte chunks."""
        sizes = self.ends - self.starts
        chunks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        hashes = sizes.astype(np.uint64) * HASH_BASES[0]
        active = np.arange(len(sizes))
        for offset in range(0, _MAX_TYPICAL_WORD_BYTES, 8):
            active = active[sizes[active] > offset]
            excess_bits = (8 * np.maximum(offset + 8 - sizes[active], 0)).astype(
                np.uint64
            )
            hashes[active] = splitmix64(
                hashes[active] ^ (chunks[self.starts[active] + offset] << excess_bits)
            )
        for word_idx in np.flatnonzero(sizes > _MAX_TYPICAL_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets. Inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets. Inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    starts, ends = find_runs(~is_space(data), offsets)
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of maximal runs of true values. Runs never cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mask_to_span_lists(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each text's runs of true values as a list of (``start``, ``end``) spans relative to that text."""
    starts, ends = find_runs(mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = repeat_per_value(offsets[:-1], span_offsets)
    fields = [
        pa.array(positions - text_starts, pa.int32()) for positions in (starts, ends)
    ]
    return build_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), span_offsets
    )


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def repeat_per_value(per_text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Repeat each text's entry once per value in that text."""
    return np.repeat(per_text, np.diff(offsets))


def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's values, returning 0 for texts with none."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of all ``width``-value windows within each text, and per-text offsets into them."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], counts), sizes_to_offsets(counts)


def rabin_karp(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each span of ``symbols``. Prefix sums make this O(1) per span."""
    powers = np.full(len(symbols), base, np.uint64).cumprod()
    inverse_powers = np.full(
        len(symbols) + 1, pow(base, -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as integers in order of appearance. Return each value's code and each code's first index."""
    codes, _ = pd.factorize(values)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def factorize_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize``, but equal hashes in different texts get different codes."""
    return factorize(
        hashes + repeat_per_value(np.arange(len(offsets) - 1, dtype=np.uint64), offsets)
    )
