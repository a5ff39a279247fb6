"""Data quality checks. Each returns its violations as rows, so valid data produces none."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import cleaning, normalize
from tillroll.operators.joins import lookup_join, salted_lookup_join, salt_bitmask
from tillroll.operators.ordering import mark_median_bounds, median_from_bounds
from tillroll.runtime.scratch import materialize


def find_missing_required_values(lines: DataFrame) -> DataFrame:
    """Find the NOT NULL violations that loading these cleaned lines would cause, in a single scan.

    A product or order value is missing only if it is null on all of its lines.
    """

    def build_null_check(table_name: str, row_key: Column, name: str) -> Column:
        return F.struct(
            F.lit(table_name).alias("table_name"),
            row_key.cast("string").alias("row_key"),
            F.lit(name).alias("column_name"),
            F.col(name).isNotNull().alias("known"),
        )

    null_checks = F.array(
        build_null_check("products", F.col("stock_code"), "description"),
        build_null_check("orders", F.col("invoice_no"), "invoice_date"),
        build_null_check(
            "order_items",
            F.when(F.col("quantity").isNull(), F.col("src_pos")),
            "quantity",
        ),
        build_null_check(
            "order_items",
            F.when(F.col("unit_price").isNull(), F.col("src_pos")),
            "unit_price",
        ),
    )
    return (
        lines.select(F.inline(null_checks))
        .filter(F.col("row_key").isNotNull())
        .groupBy("table_name", "row_key", "column_name")
        .agg(F.bool_or("known").alias("known"))
        .filter(~F.col("known"))
        .drop("known")
    )


def find_out_of_bounds_values(
    lines: DataFrame, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Find values in cleaned lines that exceed the length or numeric range of their warehouse column."""

    def violation(name: str, problem: str, length: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(problem).alias("problem"),
            length.alias("text_length"),
        )

    has_price = F.col("unit_price").isNotNull()
    has_quantity = F.col("quantity").isNotNull()
    overflows = {
        "unit_price": F.col("had_price") & ~has_price,
        "line_total": has_price & has_quantity & F.col("line_total").isNull(),
    }
    checks = [
        F.when(F.length(name) > limit, violation(name, "too_long", F.length(name)))
        for name, limit in max_lengths.items()
    ]
    checks += [
        F.when(cond, violation(name, "overflow", F.lit(None).cast("int")))
        for name, cond in overflows.items()
    ]
    with_totals = normalize.add_line_totals(lines.withColumn("had_price", has_price))
    return with_totals.select("src_pos", F.inline(F.array_compact(F.array(*checks))))


def find_orphan_keys(
    child: DataFrame, child_name: str, column: str, parent: DataFrame
) -> DataFrame:
    """Find foreign key values in ``column`` with no parent row. Aggregating first avoids skew in the join."""
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).count()
    return counts.join(parent, column, "left_anti").select(
        F.lit(child_name).alias("child_table"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("missing_value"),
        F.col("count").alias("row_count"),
    )


def find_duplicate_keys(
    df: DataFrame, table_name: str, key: Sequence[str]
) -> DataFrame:
    """Find ``key`` values that occur in more than one row, ignoring keys that contain a null."""
    duplicate_keys = (
        df.dropna(subset=list(key)).groupBy(*key).count().filter(F.col("count") > 1)
    )
    return duplicate_keys.select(
        F.lit(table_name).alias("table_name"),
        F.lit("|".join(key)).alias("key_name"),
        F.concat_ws("|", *(F.col(name).cast("string") for name in key)).alias(
            "key_value"
        ),
        F.col("count").alias("row_count"),
    )


def find_invoice_conflicts(lines: DataFrame) -> DataFrame:
    """Find invoices whose cleaned lines have conflicting customers, timestamps or countries."""
    count_cols = {
        "customer_count": "customer_id",
        "time_count": "invoice_date",
        "country_count": "country",
    }
    versions = (
        lines.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", *count_cols.values())
        .count()
    )
    return (
        versions.groupBy("invoice_no")
        .agg(
            F.sum("count").alias("line_count"),
            *(
                F.count_distinct(column).alias(name)
                for name, column in count_cols.items()
            ),
            F.min("invoice_date").alias("earliest"),
            F.max("invoice_date").alias("latest"),
        )
        .filter(F.greatest(*count_cols) > 1)
    )


def reconcile_invoices(
    raw_lines: DataFrame,
    orders: DataFrame,
    stored_items: DataFrame,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
) -> DataFrame:
    """Match incoming and stored lines one-to-one for invoices present in both, and count the unmatched lines.

    Cleaning is independent per invoice, so only the lines of the overlapping invoices are cleaned.
    """
    match_key = ["invoice_no", "stock_code", "quantity", "unit_price"]
    invoice_salts = (
        cleaning.drop_invalid(raw_lines, rules)
        .groupBy("invoice_no")
        .agg(salt_bitmask())
    )
    matched = materialize(
        lookup_join(
            orders.select("order_id", "invoice_no"),
            invoice_salts,
            ["invoice_no"],
            "inner",
        )
    )
    redelivered = salted_lookup_join(
        raw_lines, matched.drop("order_id").distinct(), ["invoice_no"], "left_semi"
    )
    incoming = normalize.build_order_items(
        cleaning.clean(materialize(redelivered), rules)
    )
    stored = stored_items.join(matched, "order_id")
    combined = incoming.select(*match_key, F.lit(True).alias("is_new")).union(
        stored.select(*match_key, F.lit(False))
    )
    incoming_count = F.col("new")
    stored_count = F.col("old")
    missing = F.col("missing_lines") > 0
    surplus = F.col("surplus_lines") > 0
    status = (
        F.when(missing & surplus, "different")
        .when(missing, "incomplete")
        .when(surplus, "surplus")
    )
    return (
        combined.groupBy(*match_key)
        .agg(
            F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")
        )
        .groupBy("invoice_no")
        .agg(
            F.sum(incoming_count).alias("delivered_lines"),
            F.sum(stored_count).alias("stored_lines"),
            F.sum(incoming_count - F.least(incoming_count, stored_count)).alias(
                "missing_lines"
            ),
            F.sum(stored_count - F.least(incoming_count, stored_count)).alias(
                "surplus_lines"
            ),
        )
        .withColumn("status", status.otherwise("equal"))
    )


def compute_delivery_alerts(
    lines: DataFrame,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
    lookback: int = 3,
    tolerance: Fraction = Fraction("0.03"),
) -> DataFrame:
    """Compute each delivery's rejection rate and flag it if more than ``tolerance`` above the trailing rate."""
    line_counts = lines.groupBy("delivery_no").agg(
        F.count("*").alias("raw_lines"),
        F.count_if(rules.reason().isNull()).alias("valid"),
    )
    valid = cleaning.drop_invalid(lines, rules).select(
        "src_pos", "delivery_no", *cleaning.DUPLICATE_KEY
    )
    deduped_counts = (
        cleaning.drop_duplicates(valid)
        .groupBy("delivery_no")
        .agg(F.count("*").alias("kept"))
    )

    # An unpartitioned window is safe here, as there is only one row per delivery.
    lookback_window = Window.orderBy("delivery_no").rowsBetween(-lookback, -1)
    raw_count = F.col("raw_lines")
    removed_count = F.col("raw_lines") - F.zeroifnull("kept")
    baseline_raw = F.sum(raw_count).over(lookback_window)
    baseline_removed = F.sum(removed_count).over(lookback_window)
    raw_decimal = raw_count.cast("decimal(15,0)")
    removed_decimal = removed_count.cast("decimal(15,0)")
    excess = (
        removed_decimal * baseline_raw - raw_decimal * baseline_removed
    ) * tolerance.denominator
    return line_counts.join(deduped_counts, "delivery_no", "left").select(
        "delivery_no",
        raw_count,
        removed_count.alias("removed_lines"),
        (F.col("valid") - F.zeroifnull("kept")).alias("duplicate_lines"),
        (removed_count / raw_count).alias("removed_share"),
        (baseline_removed / baseline_raw).alias("expected_share"),
        F.coalesce(
            excess > raw_decimal * baseline_raw * tolerance.numerator, F.lit(False)
        ).alias("alert"),
    )


def find_price_outliers(
    items: DataFrame, factor: int = 5, min_items: int = 5
) -> DataFrame:
    """Find items priced above ``median * factor`` or below ``median / factor`` for their product."""
    prices = (
        items.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "unit_price")
        .count()
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    is_high = price > median * factor
    is_low = price * factor < median
    outlier_products = (
        mark_median_bounds(prices, ["stock_code"], "unit_price")
        .groupBy("stock_code")
        .agg(
            median_from_bounds().cast("decimal(11,3)").alias("median_price"),
            F.sum("count").alias("count"),
            F.min(price).alias("least"),
            F.max(price).alias("most"),
        )
        .filter((F.col("count") >= min_items) & (median > 0))
        .filter((F.col("most") > median * factor) | (F.col("least") * factor < median))
    )
    return (
        lookup_join(
            items,
            materialize(outlier_products.select("stock_code", median)),
            ["stock_code"],
            "inner",
        )
        .filter(is_high | is_low)
        .select(
            "item_id",
            "stock_code",
            price,
            median,
            F.when(is_high, "high").otherwise("low").alias("direction"),
        )
    )
