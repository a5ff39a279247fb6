"""Brute-force reference implementations that compute each operator's expected output."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mask_to_intervals(mask: list[bool]) -> list[tuple[int, int]]:
    """Return a half-open interval for each run of True values."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def repeated_bytes(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed intervals and remaining bytes of each text. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        results.append(
            (
                mask_to_intervals(mask),
                bytes(
                    byte
                    for byte, is_removed in zip(data, mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def repeated_windows(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], str]]:
    """Return the removed word intervals and remaining text of each document."""
    tokenized = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        words[start : start + width]
        for words in tokenized
        for start in range(len(words) - width + 1)
    )
    results = []
    for words in tokenized:
        mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            if counts[words[start : start + width]] > 1:
                mask[start : start + width] = [True] * width
        results.append(
            (
                mask_to_intervals(mask),
                " ".join(
                    word
                    for word, is_removed in zip(words, mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def compute_tf_idf_vectors(
    texts: list[str | None], width: int = 5, smoothing: float = 0.05
) -> list[dict]:
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    shingle_counts = [
        Counter(
            words[start : start + width]
            for start in range(max(len(words) - width + 1, bool(words)))
        )
        for words in tokenized
    ]
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    prior = 1 + smoothing * len(texts)
    idf = {
        shingle: 1 + math.log((len(texts) + prior) / (count + prior))
        for shingle, count in doc_freqs.items()
    }
    return [
        {
            shingle: (1 + math.log(count)) * idf[shingle]
            for shingle, count in counts.items()
        }
        for counts in shingle_counts
    ]


def weighted_jaccard(left: dict, right: dict) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (sum(left.values()) + sum(right.values()) - overlap)


def cluster_near_duplicates(
    texts: list[str | None], threshold: float = 0.8, smoothing: float = 0.05
) -> list[int]:
    """Cluster texts by comparing all pairs, and label each text with the lowest index in its cluster."""
    vectors, cluster_ids = compute_tf_idf_vectors(texts, smoothing=smoothing), list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] == cluster_ids[b]:
            continue
        if (texts[a] or "") == (texts[b] or "") or weighted_jaccard(
            vectors[a], vectors[b]
        ) >= threshold:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def compute_contamination(
    texts: list[str | None], items: list[tuple], width: int = 13
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, matched word count and matching benchmark item ids."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - width + 1, bool(item_words))):
            item_ids_by_ngram[item_words[start : start + width]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for text in map(tokenize, texts):
        matched_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(text) - size + 1):
                if text[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[text[start : start + size]]
        results.append(
            (
                len(text),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


def quality_measures(text: str | None) -> tuple[int, ...]:
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(split_words(text)),
        sum(map(len, split_words(text))),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        sum(end - start for start, end in repeated_windows([text], 3)[0][0]),
    )


def compute_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    """Allocate the budget by weight, then cap and redistribute until no target exceeds its cap."""
    targets = {}
    while uncapped_sources := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_sources
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= newly_capped or {
            source: scale * weights[source] for source in uncapped_sources
        }
    return dict.fromkeys(sizes, 0) | targets
