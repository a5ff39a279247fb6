"""The seven cleaning steps, and an audit of the lines they remove.

Step order affects the result. The five filters run first, and a rejected line is attributed to the
first filter it fails. Deduplication runs next, so a guest line never replaces a duplicate with a
customer ID. Text is normalised last, so the earlier steps compare raw values.

All functions expect the output of ``sources.lines.validate_source_schema``, with a unique ``src_pos``.
They scan their input several times, so materialise it first if it is expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip, title_case
from tillroll.operators.joins import salted_lookup_join, salt_bitmask
from tillroll.operators.singles import split_unique_rows
from tillroll.runtime.scratch import materialize
from tillroll.sources.lines import LINE_COLUMNS

# Stock codes for postage, discounts, manual entries, bank charges, donations and carriage.
FEE_CODES = ("POST", "D", "M", "BANK CHARGES", "CRUK", "C2", "DOT")
# Lines that match on these columns are duplicates.
DUPLICATE_KEY = ("invoice_no", "stock_code", "quantity", "unit_price", "invoice_date")
REASONS = (
    "cancellation",
    "no_customer",
    "quantity",
    "price",
    "non_product",
    "duplicate",
)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for rejecting lines that are not product sales to a known customer."""

    cancellation_prefix: str = "C"
    fee_codes: tuple[str, ...] = FEE_CODES
    keep_guests: bool = False

    def filters(self) -> dict[str, Column]:
        """Map each rejection reason to the predicate a line must satisfy, in filter order.

        Only a null customer ID rejects a line; other nulls pass. The predicates never evaluate to null
        and are simple enough to be pushed down to the Parquet reader.
        """
        invoice, code, quantity, price = map(
            F.col, ("invoice_no", "stock_code", "quantity", "unit_price")
        )
        return {
            "cancellation": invoice.isNull()
            | ~invoice.startswith(self.cancellation_prefix),
            "no_customer": (
                F.lit(True) if self.keep_guests else F.col("customer_id").isNotNull()
            ),
            "quantity": quantity.isNull() | (quantity > 0),
            "price": price.isNull() | (price > 0),
            "non_product": code.isNull() | ~code.isin(list(self.fee_codes)),
        }

    def reason(self) -> Column:
        """Return the rejection reason of the first filter a line fails, or null if it passes them all."""
        return F.coalesce(
            *(
                F.when(~predicate, reason)
                for reason, predicate in self.filters().items()
            )
        )


DEFAULT_RULES = CleaningRules()


def drop_invalid(
    lines: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Apply all five filters, or just those whose reasons are listed in ``only``."""
    filters = rules.filters()
    for reason in filters if only is None else only:
        lines = lines.filter(filters[reason])
    return lines


def drop_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate on ``DUPLICATE_KEY``, keeping the first line in file order.

    Only candidate duplicates are sorted. Partial aggregation deduplicates within each task before the shuffle.
    """
    unique, candidates = split_unique_rows(lines, DUPLICATE_KEY)
    value_cols = [
        name for name in lines.columns if name not in (*DUPLICATE_KEY, "src_pos")
    ]
    first_aggs = (F.min_by(name, "src_pos").alias(name) for name in value_cols)
    return unique.unionByName(
        candidates.groupBy(*DUPLICATE_KEY).agg(
            F.min("src_pos").alias("src_pos"), *first_aggs
        )
    )


def strip_text(lines: DataFrame) -> DataFrame:
    """Trim whitespace from every string column except the invoice number."""
    text_cols = ("stock_code", "description", "customer_id", "country")
    return lines.withColumns({name: strip(name) for name in text_cols})


def title_case_descriptions(df: DataFrame) -> DataFrame:
    """Convert ``description`` to title case."""
    return df.withColumn("description", title_case("description"))


def clean(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES, recase: bool = True
) -> DataFrame:
    """Apply all seven cleaning steps.

    Title-casing is the most expensive step per line. A job that keeps one description per product can
    disable ``recase`` and apply ``title_case_descriptions`` to its products instead.
    """
    cleaned = strip_text(
        drop_duplicates(drop_invalid(lines.select("src_pos", *LINE_COLUMNS), rules))
    )
    return title_case_descriptions(cleaned) if recase else cleaned


def get_distinct_returns(cancellations: DataFrame) -> DataFrame:
    """Select cancellation lines with a date and a negative quantity, then deduplicate and trim them."""
    returns = cancellations.filter(
        (F.col("quantity") < 0) & F.col("invoice_date").isNotNull()
    )
    return strip_text(drop_duplicates(returns))


def classify(
    lines: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    group_cols: Sequence[str] = (),
    seen: DataFrame | None = None,
) -> DataFrame:
    """Tag every line with its rejection ``reason`` (null if valid), leaving its values unchanged.

    Duplicates also get ``kept_src_pos``, the position of the original. They are detected within each group
    of ``group_cols`` and against ``seen``, the keys and positions of lines kept by earlier batches.
    Only candidate duplicates are shuffled and materialised; the result re-reads the rest from ``lines``.
    """
    key = [*DUPLICATE_KEY, *group_cols]
    unique, candidates = split_unique_rows(
        drop_invalid(lines, rules), key, seen, store_rest=True
    )
    occurrences = candidates.select(
        *key, "src_pos", F.lit(None).cast("long").alias("seen_at")
    )
    if seen is not None:
        seen_keys = seen.select(*key, F.col("src_pos").alias("seen_at"))
        occurrences = occurrences.unionByName(seen_keys, allowMissingColumns=True)
    duplicate_keys = materialize(
        occurrences.groupBy(*key)
        .agg(
            F.min("seen_at").alias("seen_at"),
            F.min("src_pos").alias("first_at"),
            F.count("*").alias("copies"),
            salt_bitmask(),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    kept_pos = F.coalesce("seen_at", F.nullif("first_at", "src_pos"))
    classified = salted_lookup_join(
        candidates, duplicate_keys, key, match_nulls=True
    ).select(
        *lines.columns,
        F.when(kept_pos.isNotNull(), "duplicate").alias("reason"),
        kept_pos.alias("kept_src_pos"),
    )
    invalid = lines.withColumn("reason", rules.reason()).filter(
        F.col("reason").isNotNull()
    )
    # fillna makes reason non-nullable, so Spark can prune this scan when a query selects only valid lines.
    non_candidates = unique.unionByName(
        invalid.fillna({"reason": ""}), allowMissingColumns=True
    )
    return materialize(classified).unionByName(non_candidates, allowMissingColumns=True)


def filter_valid_lines(classified: DataFrame) -> DataFrame:
    """Return the valid lines from ``classify``, trimmed but not yet title-cased."""
    return strip_text(
        classified.filter(F.col("reason").isNull()).drop("reason", "kept_src_pos")
    )


def removed_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines from ``classify``, with their raw values."""
    removed = classified.filter(F.col("reason").isNotNull())
    return removed.select("src_pos", "reason", "kept_src_pos", *LINE_COLUMNS)


def audit(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count input, removed and output rows for each step and in total, in a single scan."""
    reason = F.col("reason")
    key_if_valid = (
        F.when(reason.isNull(), F.col(name)).alias(name) for name in DUPLICATE_KEY
    )
    groups = (
        lines.withColumn("reason", rules.reason())
        .groupBy(reason, *key_if_valid)
        .count()
    )
    removed_counts = {
        name: F.when(reason == name, F.col("count")) for name in rules.filters()
    }
    removed_counts["duplicate"] = F.when(reason.isNull(), F.col("count") - 1)
    counts = groups.agg(
        F.zeroifnull(F.sum("count")).alias("raw"),
        *(
            F.zeroifnull(F.sum(count)).alias(name)
            for name, count in removed_counts.items()
        ),
    )

    raw_count = remaining = F.col("raw")
    steps = []
    for name in REASONS:
        steps.append((name, remaining, F.col(name)))
        remaining = remaining - F.col(name)
    steps.append(("total", raw_count, raw_count - remaining))
    step_structs = (
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("step_name"),
            rows_in.alias("rows_in"),
            rows_removed.alias("rows_removed"),
            (rows_in - rows_removed).alias("rows_out"),
            F.try_divide(rows_removed * 100.0, raw_count).alias("percent_removed"),
        )
        for step_no, (name, rows_in, rows_removed) in enumerate(steps, 1)
    )
    return counts.select(F.inline(F.array(*step_structs)))
