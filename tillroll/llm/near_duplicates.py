"""Near-duplicate clustering by weighted Jaccard similarity of TF-IDF word shingles.

1. Compute each shingle's document frequency. Each text is represented by a vector of its shared shingles,
   plus the total weight of its unique shingles. Exact duplicates share one vector.
2. Compute a signature per vector with improved consistent weighted sampling (Ioffe, ICDM 2010). Two
   signatures agree at a rate equal to the vectors' similarity. Each signature band maps to an LSH bucket.
3. Compare each bucket's members with its most central one, which resolves most groups of any size with
   one comparison per member. Members still outside the bucket's largest group are then compared with all
   the others in tiles of bounded size, so buckets are never capped and no edge within one is missed.
4. Take the connected components of the resulting edges as the clusters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.batches import add_columns, utf8
from tillroll.llm.occurrences import HashedEntries, count_repeated_entries
from tillroll.llm.steps import (
    first_per_key,
    doc_id_sort_key,
    row_key,
    settle,
    materialize_and_clean_up,
    row_hash,
)
from tillroll.llm.weighted_minhash import band_keys, merge_similar_groups
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.runtime.frames import unique_column_name
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.runtime.tally import row_count

# Fixed cost added to each vector's shingle count, which also bounds the member count of a tile of short texts.
_MEMBER_OVERHEAD = 100
# Keeps floating-point error from rejecting a similarity that equals the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle with term frequency ``tf`` and document frequency ``df`` over ``N`` rows has weight
    ``(1 + ln tf) * (1 + ln((N + k) / (df + k)))``, where ``k = 1 + smoothing * N``. Without smoothing, a
    heavily duplicated text would be down-weighted until small edits dominated and its duplicates were missed.

    A pair with similarity s shares a bucket with probability ``1 - (1 - s**band_samples)**bands``, by default
    0.9996 at the threshold. ``tile_shingles`` bounds per-task memory. It affects results only through
    pairs that happen to fall in the same tile without sharing a bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    smoothing: float = 0.05
    bands: int = 20
    band_samples: int = 5
    tile_shingles: int = 25_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and bands cannot be empty"
            )

    def idf(self, document_frequency: Column, documents: int) -> Column:
        prior = 1 + self.smoothing * documents
        return 1 + F.ln((documents + prior) / (document_frequency + prior))


def find_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``class_id``, the minimum id in its transitive near-duplicate cluster.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts are not truncated, and one shorter
    than a shingle is a single shingle. Identical texts always share a cluster, with null treated as empty; texts
    without words match no others. Rows with null or duplicate ids are clustered by text like any other, and a
    cluster with only null ids has a null ``class_id``. Other columns are ignored. Empty input returns no rows.
    """
    members = _assign_components(documents, similarity)
    cluster_ids = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return lookup_join(members, cluster_ids, ["component"]).select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster from ``find_duplicate_clusters``: the lowest id, nulls last.

    Ties between different texts with that id are broken by hash.
    """
    key_col = unique_column_name(documents, "_key")
    canonical_key_expr = F.min(F.struct(doc_id_sort_key(), "key"))["key"].alias(key_col)
    canonical_keys = settle(
        _assign_components(documents, similarity)
        .groupBy("component")
        .agg(canonical_key_expr)
        .select(key_col)
    )
    deduplicated = first_per_key(
        documents.withColumn(key_col, row_key()), key_col, row_hash(documents)
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(key_col)


def _text_hash() -> Column:
    return F.xxhash64(utf8())


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and connected ``component``."""
    row_counter = row_count()
    document_nodes = settle(
        documents.select("doc_id", row_key().alias("key"), _text_hash().alias("node")),
        row_counter,
    )

    def label_components() -> DataFrame:
        components = connected_components(
            _links(
                _build_tf_idf_vectors(documents, row_counter["rows"], similarity),
                similarity,
            )
        )
        return lookup_join(document_nodes, components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )

    return materialize_and_clean_up(documents.sparkSession, label_components)


def _build_tf_idf_vectors(
    documents: DataFrame, num_documents: int, similarity: SimilarityConfig
) -> DataFrame:
    """Build one vector per distinct text, pruning texts with too much unique shingle weight to reach the threshold."""
    extractor = partial(_extract_shingles, similarity.shingle_words)
    shared_shingles = count_repeated_entries(
        documents, _text_hash(), extractor, "frequency INT, mass DOUBLE"
    )
    tf = 1 + F.ln("frequency")
    weight = tf * similarity.idf(F.col("total"), num_documents)
    terms = F.collect_set(F.struct("hash", tf.alias("tf"), weight.alias("weight")))
    terms_by_node = shared_shingles.groupBy(F.col("key").alias("node")).agg(
        terms.alias("terms"), F.max("mass").alias("mass")
    )

    def sum_array(array_col: str) -> Column:
        return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)

    vectors = terms_by_node.select(
        "node",
        F.col("terms.hash").alias("shingles"),
        F.col("terms.weight").alias("weights"),
        (F.size("terms") + _MEMBER_OVERHEAD).alias("size"),
        (
            F.round(F.col("mass") - sum_array("terms.tf"), 6)
            * similarity.idf(F.lit(1), num_documents)
        ).alias("own_weight"),
    ).withColumn("oddness", F.round(F.col("own_weight") / sum_array("weights"), 10))
    candidates = vectors.filter(
        1 / (1 + F.col("oddness")) >= similarity.threshold - _ROUNDING_TOLERANCE
    )
    compute_band_keys = partial(band_keys, similarity.bands, similarity.band_samples)
    input_cols = map(F.col, ("node", "shingles", "weights", "own_weight"))
    return settle(
        add_columns(
            candidates, "buckets ARRAY<BIGINT>", lambda: compute_band_keys, *input_cols
        )
    )


def _extract_shingles(width: int, texts: pa.Array) -> HashedEntries:
    """Return each text's distinct shingles with their term frequencies and the text's mass (the sum of 1 + ln tf)."""
    data, offsets = arrays.flatten_binary_array(texts)
    words = arrays.split_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = arrays.ranges(words.bounds[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    hashes = arrays.rabin_karp(word_hashes, starts, ends)

    codes, first_indices = arrays.factorize_per_text(
        hashes, arrays.sizes_to_offsets(shingle_counts)
    )
    frequencies = np.bincount(codes)
    offsets = np.searchsorted(first_indices, arrays.sizes_to_offsets(shingle_counts))
    tf_sums = arrays.repeat_per_value(
        arrays.sum_per_text(1 + np.log(frequencies), offsets), offsets
    )
    return HashedEntries(
        offsets,
        hashes[first_indices],
        hashes[first_indices],
        [frequencies.astype(np.int32), tf_sums],
    )


def _links(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) to connect every similar pair that shares a bucket."""
    bucket_members = vectors.select(
        "node", "size", "oddness", F.explode("buckets").alias("bucket")
    )
    centre = F.min(F.struct("oddness", "node"))["node"].alias("centre")
    centres = bucket_members.groupBy("bucket").agg(centre, F.count("*").alias("n"))
    bucket_members = settle(
        lookup_join(bucket_members, centres.filter("n > 1"), ["bucket"], "inner").drop(
            "n", "oddness"
        )
    )

    centre_candidates = bucket_members.select(
        F.col("centre").alias("bucket"), "node", "size"
    ).distinct()
    centre_candidates = centre_candidates.withColumns(
        {"group": F.col("node"), "probes": F.col("node") == F.col("bucket")}
    )
    first_pass_edges = _compare_candidates(centre_candidates, vectors, similarity)

    groups = first_pass_edges.groupBy("node").agg(
        F.min(F.struct("root_oddness", "root"))["root"].alias("group")
    )
    bucket_members = settle(
        bucket_members.join(groups, "node", "left").withColumn(
            "group", F.coalesce("group", "node")
        )
    )
    group_sizes = bucket_members.groupBy("bucket", "group").agg(
        F.sum("size").alias("size")
    )
    largest_group = F.max(F.struct("size", "group"))["group"].alias("main")
    bucket_stats = group_sizes.groupBy("bucket").agg(
        largest_group, F.count("*").alias("n")
    )
    unresolved_members = lookup_join(
        bucket_members, bucket_stats.filter("n > 1"), ["bucket"], "inner"
    )
    second_pass_edges = _compare_candidates(
        unresolved_members.withColumn("probes", F.col("group") != F.col("main")),
        vectors,
        similarity,
    )
    return first_pass_edges.union(second_pass_edges).select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )


def _compare_candidates(
    bucket_members: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each member flagged by ``probes`` with all members of its ``bucket`` outside its own ``group``.

    Probe members are hashed into the first blocks of their bucket and non-probe members into later ones.
    A tile pairs a probe block with any later block.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("size"))) / similarity.tile_shingles),
            F.count_if(condition),
        )

    bucket_members = settle(
        bucket_members.select("bucket", "node", "size", "group", "probes")
    )
    is_probe = F.col("probes")
    num_probe_blocks = F.col("probing")
    num_other_blocks = F.col("resting")
    block_counts = bucket_members.groupBy("bucket").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("resting"),
    )
    block_id = F.when(is_probe, F.pmod("node", num_probe_blocks)).otherwise(
        num_probe_blocks + F.pmod("node", num_other_blocks)
    )
    paired_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            num_probe_blocks + F.when(is_probe, num_other_blocks).otherwise(0) - 1,
        ),
        block_id,
    )
    replicated_members = lookup_join(
        bucket_members, block_counts, ["bucket"], "inner"
    ).withColumn("partner", F.explode(paired_blocks))
    tile_id = F.xxhash64(
        "bucket", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    )
    tiles = replicated_members.select(tile_id.alias("tile"), "node", "group").join(
        vectors.drop("buckets", "size"), "node"
    )
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(bucket_members.sparkSession), "tile"
    )
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    output_schema = "node BIGINT, root BIGINT, root_oddness DOUBLE"
    return settle(
        partitioned_tiles.groupBy("tile").applyInArrow(
            lambda members: merge_similar_groups(members, threshold), output_schema
        )
    )
