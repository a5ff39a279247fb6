"""Weighted MinHash signatures and exact weighted Jaccard similarity of shingle vectors. Runs on executors.

Each vector has ``shingles``, their ``weights``, and ``own_weight``, the total weight of shingles unique to it.
``oddness`` is the ratio of its unique weight to its shared weight.
"""

import numpy as np
import pyarrow as pa

from tillroll.llm import arrays

_SHINGLE_BATCH_SIZE = 128
# Each hash is split into 16-bit fields, and each field selects one of this many equally likely values.
_LEVELS = 1 << 16


class WeightedMinHashSampler:
    """Draws ``count`` samples from a vector using Improved Consistent Weighted Sampling (ICWS).

    Random values are derived by hashing the shingle and sample index, so they are consistent across vectors.
    Gamma(2, 1) variates come from a quantile lookup table, which saves three logarithms each.
    """

    def __init__(self, count: int):
        self._seeds = np.arange(1, count + 1, dtype=np.uint64) * arrays.HASH_BASES[0]
        grid = np.geomspace(1e-3, 20, 2_000)
        gamma = np.interp(
            (np.arange(_LEVELS) + 0.5) / _LEVELS, 1 - (1 + grid) * np.exp(-grid), grid
        )
        self._gamma = gamma.astype(np.float32)
        self._log_gamma = np.log(gamma, dtype=np.float32)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected shingle and its quantized log weight."""
        samples = np.zeros_like(self._seeds)
        min_log_costs = np.full(len(self._seeds), np.inf)
        log_weights = np.log(weights, dtype=np.float32)
        sample_indices = np.arange(len(self._seeds))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            hashes = arrays.splitmix64(self._seeds[:, None] + shingles[batch])
            fields = hashes.view(np.uint16)
            r = self._gamma.take(fields[:, 0::4])
            log_c = self._log_gamma.take(fields[:, 1::4])
            beta = fields[:, 2::4] * np.float32(1 / _LEVELS)
            quantized = np.floor(log_weights[batch] / r + beta)
            log_costs = log_c - r * (quantized - beta + 1)
            min_index = sample_indices, log_costs.argmin(axis=1)
            batch_samples = hashes[min_index] + quantized[min_index].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(
                log_costs[min_index] < min_log_costs, batch_samples, samples
            )
            min_log_costs = np.minimum(log_costs[min_index], min_log_costs)
        return samples


def band_keys(
    bands: int,
    band_samples: int,
    nodes: pa.Array,
    shingle_lists: pa.Array,
    weight_lists: pa.Array,
    own: pa.Array,
) -> list[pa.Array]:
    """Compute an LSH bucket key for each band of each vector's signature.

    Shingles unique to a vector can never match, so they are replaced by one placeholder with their total weight.
    """
    sampler = WeightedMinHashSampler(bands * band_samples)
    signatures = []
    for node, shingles, weights, unique_weight in zip(
        nodes, shingle_lists, weight_lists, own, strict=True
    ):
        shingles = np.append(shingles.values.to_numpy(), node.as_py()).view(np.uint64)
        weights = np.append(weights.values.to_numpy(), unique_weight.as_py())
        signatures.append(sampler.sample(shingles[weights > 0], weights[weights > 0]))
    band_starts = np.arange(len(nodes) * bands) * band_samples
    keys = arrays.rabin_karp(
        np.concatenate(signatures), band_starts, band_starts + band_samples
    )
    return [
        arrays.build_list_array(keys.view(np.int64), np.arange(len(nodes) + 1) * bands)
    ]


def merge_similar_groups(members: pa.Table, threshold: float) -> pa.Table:
    """Merge groups linked by a pair of vectors with weighted Jaccard similarity of at least ``threshold``.

    Maps each non-root ``node`` to the ``root`` of its merged group, the member with the lowest ``oddness``.
    Skips pairs that are already in the same group or whose similarity upper bound is below the threshold.
    """
    members = (
        members.sort_by([("oddness", "ascending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    hashes, offsets = arrays.flatten_list_array(members["shingles"])
    shingle_ids, distinct = arrays.factorize(hashes.to_numpy())
    weights = members["weights"].flatten().to_numpy()
    sizes = np.diff(offsets)
    shared_weights = arrays.sum_per_text(weights, offsets)
    total_weights = shared_weights + members["own_weight"].to_numpy()
    group_ids, first_indices = arrays.factorize(members["group"].to_numpy())
    roots = first_indices[group_ids]
    pivot_weights = np.zeros(len(distinct))

    def filter_similar(
        pivot: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps
            >= threshold * (total_weights[pivot] + total_weights[candidates] - overlaps)
        ]

    for pivot in range(len(members)):
        candidates = pivot + np.flatnonzero(roots[pivot:] != roots[pivot])
        candidates = filter_similar(
            pivot,
            candidates,
            np.minimum(shared_weights[pivot], shared_weights[candidates]),
        )
        if not len(candidates):
            continue
        pivot_slice = slice(offsets[pivot], offsets[pivot + 1])
        candidate_idx = arrays.ranges(offsets[candidates], sizes[candidates])
        pivot_weights[shingle_ids[pivot_slice]] = weights[pivot_slice]
        min_weights = np.minimum(
            pivot_weights[shingle_ids[candidate_idx]], weights[candidate_idx]
        )
        pivot_weights[shingle_ids[pivot_slice]] = 0
        matches = filter_similar(
            pivot,
            candidates,
            arrays.sum_per_text(
                min_weights, arrays.sizes_to_offsets(sizes[candidates])
            ),
        )
        merged_roots = roots[np.append(matches, pivot)]
        roots[np.isin(roots, merged_roots)] = merged_roots.min()

    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    root_rows = members.select(["node", "oddness"]).take(roots[non_roots])
    return pa.table(
        {
            "node": members["node"].take(non_roots),
            "root": root_rows["node"],
            "root_oddness": root_rows["oddness"],
        }
    )
