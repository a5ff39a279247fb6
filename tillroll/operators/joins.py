"""Many-to-one joins that handle heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 32 << 20
SALTS_COLUMN = "salts"
# Per-row overhead of a lookup table, excluding the key string.
ROW_BYTES = 64

# Each salt is one of the 64 bits of a bigint, so all salts for a key fit in a single bitmask.
_SALT_ARRAY_SQL = f"""
    CASE bit_count({SALTS_COLUMN}) WHEN 1 THEN array({SALTS_COLUMN})
    ELSE filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), salt -> ({SALTS_COLUMN} & salt) != 0) END"""


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key.

    Adaptive query execution (AQE) can split a hot key across tasks only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its key and would skip that shuffle,
    so a null-safe join is used to reshuffle both sides. A side that turns out to be small is still broadcast.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salt_bitmask(serial: str = "src_pos") -> Column:
    """Aggregate a key's salts into a bitmask for ``salted_lookup_join``. ``serial`` is a unique integer column."""
    return F.bit_or(_salt(serial)).alias(SALTS_COLUMN)


def min_serial_per_salt(
    df: DataFrame, keys: Sequence[str], serial: str = "src_pos"
) -> DataFrame:
    """Return the minimum ``serial`` per key and salt: a small subset with the same ``salt_bitmask`` as ``df``."""
    return (
        df.groupBy(*keys, _salt(serial))
        .agg(F.min(serial).alias(serial))
        .select(serial, *keys)
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    serial: str = "src_pos",
) -> DataFrame:
    """Run a salted ``lookup_join`` against an aggregate of the same rows that includes their ``salt_bitmask``.

    Each lookup row is replicated only for the salts its key uses. Adjacent rows share a salt, so a
    typical invoice needs a single lookup row, while a hot key is spread over 64 tasks, each of which
    AQE can split further.
    """
    replicated = lookup_df.withColumn("_salt", F.explode(F.expr(_SALT_ARRAY_SQL))).drop(
        SALTS_COLUMN
    )
    salted = df.withColumn("_salt", _salt(serial))
    return lookup_join(salted, replicated, [*keys, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def key_bytes(key: str, condition: Column) -> Column:
    """Return an aggregate estimating the bytes in a lookup table of string ``key`` for rows matching ``condition``."""
    return F.zeroifnull(
        F.sum(F.when(condition, F.zeroifnull(F.octet_length(key)) + ROW_BYTES))
    )


def can_broadcast(measured_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return measured_bytes <= BROADCAST_THRESHOLD_BYTES


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size allows; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if can_broadcast(measured_bytes) else df


def _salt(serial: str) -> Column:
    return F.expr(f"shiftleft(1L, hash(shiftright(`{serial}`, 10)) & 63)")
