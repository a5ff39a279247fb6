"""Split off rows with unique keys, so only candidate duplicates need to be shuffled and compared.

Only a key hash and a position are shuffled per row. A unique hash implies a unique key. The positions of unique rows
are stored in a sparse bitmap: each word covers 64 positions, and each block stores the non-empty words out of 64.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.runtime.frames import estimate_size_bytes
from tillroll.runtime.scratch import materialize
from tillroll.runtime.tally import WriteMetrics

# Below this size, comparing all rows is cheaper than an extra scan.
SMALL_INPUT_BYTES = 8 << 20
# Broadcast threshold for the bitmap. Covers about 450 million positions if they are densely packed.
BITMAP_BYTES = 64 << 20
_BLOCK_BYTES = 64


def split_unique_rows(
    rows: DataFrame,
    key: Sequence[str],
    seen: DataFrame | None = None,
    store_rest: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``key`` is guaranteed unique across ``rows`` and ``seen``, and candidate duplicates.

    Both outputs can be re-read without a shuffle. With ``store_rest``, the candidates of a large input are
    materialised. That pass also detects unique rows with a duplicated position, which otherwise needs its own scan.
    """
    if estimate_size_bytes(rows) < SMALL_INPUT_BYTES:
        return rows.limit(0), rows
    position = F.col("src_pos").cast("long")
    hashed = rows.select(F.xxhash64(*key).alias("hash"), position.alias("position"))
    occurrences = (
        hashed
        if seen is None
        else hashed.union(seen.select(F.xxhash64(*key), F.lit(None)))
    )
    unique_positions = occurrences.groupBy("hash").agg(
        F.when(F.count("*") == 1, F.min("position")).alias("position")
    )
    positions_to_check = hashed.limit(0) if store_rest else hashed
    block_bytes = F.array_size("_words") * 8 + _BLOCK_BYTES
    bitmap_stats = WriteMetrics(
        size=F.zeroifnull(F.sum(block_bytes)),
        positions=F.zeroifnull(F.sum("_positions")),
    )
    bitmap = materialize(
        _build_bitmap(unique_positions.drop("hash"), positions_to_check.drop("hash")),
        bitmap_stats,
    )

    word_no = F.shiftright(position, 6)
    word_mask = F.col("_in_use")
    lower_bits = F.bitwise_not(_shift_left(-1, word_no))
    word = F.when(
        _is_bit_set(word_mask, word_no),
        F.get("_words", F.bit_count(word_mask.bitwiseAND(lower_bits))),
    )
    is_unique = F.coalesce(_is_bit_set(word, position), F.lit(False)).alias("_single")
    is_small = bitmap_stats["size"] <= BITMAP_BYTES
    in_block = F.shiftright(word_no, 6) == F.col("_block")
    flagged = rows.join(
        F.broadcast(bitmap) if is_small else bitmap, in_block, "left"
    ).select(*rows.columns, is_unique)
    flagged = flagged if is_small else materialize(flagged)
    unique = flagged.filter("_single").drop("_single")
    if not store_rest:
        return unique, flagged.filter("NOT _single").drop("_single")
    metrics = WriteMetrics(rows=F.count_if("_single"))
    candidates = materialize(
        metrics.watch(flagged).filter("NOT _single").drop("_single")
    )
    return (
        (unique, candidates)
        if metrics["rows"] == bitmap_stats["positions"]
        else split_unique_rows(rows, key, seen)
    )


def _build_bitmap(positions: DataFrame, positions_to_check: DataFrame) -> DataFrame:
    """Encode ``positions`` as bitmap blocks, omitting words with a duplicated position in ``positions_to_check``."""
    position = F.col("position")
    is_chosen = F.col("is_chosen")
    bit = _shift_left(1, position)
    words = (
        positions.withColumn("is_chosen", F.lit(True))
        .union(positions_to_check.withColumn("is_chosen", F.lit(False)))
        .groupBy(F.shiftright(position, 6).alias("word_no"))
        .agg(
            F.bit_or(F.when(is_chosen, bit)).alias("word"),
            (F.bit_count(F.bit_or(bit)) >= F.count_if(~is_chosen)).alias("is_clear"),
        )
        .filter("is_clear AND word IS NOT NULL")
    )
    return words.groupBy(F.shiftright("word_no", 6).alias("_block")).agg(
        F.bit_or(_shift_left(1, F.col("word_no"))).alias("_in_use"),
        F.sort_array(F.collect_list(F.struct("word_no", "word")))["word"].alias(
            "_words"
        ),
        F.sum(F.bit_count("word")).alias("_positions"),
    )


def _shift_left(bits: int, number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(bits).cast("long"), number.bitwiseAND(63).cast("int")
    )


def _is_bit_set(bits: Column, number: Column) -> Column:
    return bits.bitwiseAND(_shift_left(1, number)) != 0
