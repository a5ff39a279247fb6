"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime.frames import create_arrow_dataframe

SYLLABLES = "ba be bi bo da de di do ka ke ki ko ma me mi mo na ne ni no ra re ri ro ta te ti to".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random pseudo-words. Texts with different seeds share at most a few consecutive words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame from ``texts``. Ids default to a sequence starting at 0."""
    return create_arrow_dataframe(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id BIGINT, text STRING",
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names and with names that operators use internally."""
    internal_names = "key hash target pos col total node start count rank piece route run size epoch draw label row".split()
    extra_columns = {name: F.lit("extra") for name in (*internal_names, *names)}
    return df.withColumns(
        extra_columns | {"odd.name`": F.create_map(F.lit("a"), F.lit(1))}
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, ordered by ``doc_id``."""
    return [
        tuple(row[1:])
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
