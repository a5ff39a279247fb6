"""Validate and classify candidate rows for loading into the warehouse.

Every candidate gets an ``outcome``: *skipped* if it already exists, otherwise *rejected* with a
``reason`` if it violates a table constraint, otherwise *inserted*. Existing rows are never updated.

Cleaned lines that still have a ``delivery_no`` column are treated as a backlog. Its deliveries are
classified in a single pass, with the same result as loading them sequentially: each key is inserted
by the first delivery that has a valid row for it.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import catalogue_price
from tillroll.operators import normalize
from tillroll.operators.cleaning import title_case_descriptions
from tillroll.operators.joins import (
    SALTS_COLUMN,
    broadcast_if_small,
    can_broadcast,
    key_bytes,
    lookup_join,
    salted_lookup_join,
    salt_bitmask,
)
from tillroll.operators.ordering import add_row_numbers
from tillroll.runtime.scratch import checkpoint, materialize
from tillroll.runtime.tally import WriteMetrics, fingerprint, row_count
from tillroll.sources.lines import DELIVERY_COLUMN, delivery_columns
from tillroll.warehouse.replays import drop_replays
from tillroll.warehouse.schema import CUSTOMERS, ORDERS, PRODUCTS, TableSpec

log = logging.getLogger(__name__)

OUTCOMES = INSERTED, SKIPPED, REJECTED = "inserted", "skipped", "rejected"
NO_ORDER = "no_order"


@dataclass(frozen=True)
class ClassifiedRows:
    """Candidate rows for one table, each with its ``outcome``. The rows are checkpointed, so reads are cheap."""

    rows: DataFrame
    tally: WriteMetrics

    def having(self, *outcomes: str) -> DataFrame:
        return self.rows.filter(F.col("outcome").isin(*outcomes))

    def count(self, outcome: str) -> int:
        return self.tally[outcome]

    def key_bytes(self, *outcomes: str) -> int:
        """Estimate the size in bytes of a lookup table of the join keys with these outcomes."""
        return sum(self.tally[f"{outcome}_bytes"] or 0 for outcome in outcomes)


def classify_customers(lines: DataFrame, existing: DataFrame) -> ClassifiedRows:
    """Classify the customers in cleaned ``lines``."""
    candidates = normalize.build_customers(lines, delivery_columns(lines))
    return _classify_candidates(
        candidates, existing.select("customer_id"), "customer_id", _too_long(CUSTOMERS)
    )


def build_product_candidates(lines: DataFrame) -> DataFrame:
    """Build products from trimmed ``lines``, with both ``median_price`` and a cent-precision ``unit_price``."""
    products = title_case_descriptions(
        normalize.build_products(lines, delivery_columns(lines))
    )
    median = F.col("unit_price")
    return products.withColumns(
        {"median_price": median, "unit_price": catalogue_price(median)}
    )


def product_overflow_checks() -> dict[str, Column]:
    """Return the products table's length and price overflow checks for ``build_product_candidates`` rows."""
    overflow = F.col("median_price").isNotNull() & F.col("unit_price").isNull()
    return _too_long(PRODUCTS) | {"unit_price_overflow": overflow}


def classify_products(
    lines: DataFrame, existing: DataFrame, projected: DataFrame | None = None
) -> ClassifiedRows:
    """Classify the products in trimmed ``lines``. Skipped products may have a null description and price.

    Candidate stock codes are read from ``projected``, a column subset of the same lines, if provided.
    """
    rules = product_overflow_checks() | {
        "description_missing": F.col("description").isNull()
    }
    existing_codes = existing.select("stock_code")
    candidates = _build_new_product_candidates(
        lines, lines if projected is None else projected, existing_codes
    )
    return _classify_candidates(candidates, existing_codes, "stock_code", rules)


def _build_new_product_candidates(
    lines: DataFrame, projected: DataFrame, existing_codes: DataFrame
) -> DataFrame:
    """Like ``build_product_candidates``, but if the new codes can be broadcast, sort and rank only their lines."""
    candidate_codes = (
        projected.select("stock_code", *delivery_columns(lines))
        .dropna(subset="stock_code")
        .distinct()
    )
    known_codes = existing_codes.distinct().withColumn("known", F.lit(True))
    is_new = F.col("known").isNull()
    metrics = WriteMetrics(
        unseen=key_bytes("stock_code", is_new), known=F.count("known")
    )
    codes = materialize(
        candidate_codes.join(known_codes, "stock_code", "left"), metrics
    )
    if not metrics["known"] or not can_broadcast(metrics["unseen"]):
        return build_product_candidates(lines)
    new_lines = lines.join(
        F.broadcast(codes.filter(is_new).select("stock_code")),
        "stock_code",
        "left_semi",
    )
    return build_product_candidates(new_lines).unionByName(
        codes.filter(~is_new).drop("known"), allowMissingColumns=True
    )


def get_order_keys(orders: DataFrame) -> DataFrame:
    """Return the ``order_id`` for each ``invoice_no``, taking the minimum if an invoice is duplicated."""
    return orders.groupBy("invoice_no").agg(F.min("order_id").alias("order_id"))


def classify_orders(
    lines: DataFrame, existing: DataFrame, customers: ClassifiedRows
) -> ClassifiedRows:
    """Classify the invoices in cleaned ``lines``. Only existing invoices have an ``order_id`` at this stage."""
    candidates = normalize.build_orders(
        lines, delivery_columns(lines), also=[salt_bitmask()]
    )
    rules = _too_long(ORDERS) | {
        "invoice_date_missing": F.col("invoice_date").isNull(),
        "unknown_customer": F.col("parent_rejected"),
    }
    # Semi-join first: if the batch's invoices can be broadcast, unrelated existing orders are never shuffled.
    order_keys = get_order_keys(
        lookup_join(
            existing, lines.select("invoice_no").distinct(), ["invoice_no"], "left_semi"
        )
    )
    return _classify_candidates(
        _flag_rejected_parents(candidates, customers, "customer_id"),
        order_keys,
        "invoice_no",
        rules,
    )


def assign_order_ids(orders: ClassifiedRows, max_id: int) -> ClassifiedRows:
    """Assign sequential IDs after ``max_id`` to inserted ``orders``, sorted by delivery (if any) and invoice number."""
    if not orders.count(INSERTED):
        return orders
    sort_keys = [*delivery_columns(orders.rows), "invoice_no"]
    numbered = add_row_numbers(
        orders.having(INSERTED), sort_keys, "order_id", first=max_id + 1
    )
    return ClassifiedRows(
        numbered.unionByName(orders.having(SKIPPED, REJECTED)), orders.tally
    )


def resolve_order_ids(
    items: DataFrame, orders: ClassifiedRows, accepted: DataFrame | None = None
) -> DataFrame:
    """Look up each item's ``order_id`` by invoice, or null if unmatched. ``orders`` must already have IDs.

    Pass the ``accepted`` orders, if available, to avoid recomputing them.
    """
    accepted = _get_accepted_orders(orders) if accepted is None else accepted
    order_ids = broadcast_if_small(
        accepted.drop("is_revisited"), orders.key_bytes(INSERTED, SKIPPED)
    )
    return salted_lookup_join(
        items, order_ids, ["invoice_no", *delivery_columns(items)]
    )


def classify_items(
    lines: DataFrame,
    existing: DataFrame,
    max_id: int,
    orders: ClassifiedRows,
    products: ClassifiedRows,
) -> ClassifiedRows:
    """Classify cleaned ``lines`` as order items and assign IDs to inserted ones. ``orders`` must already have IDs.

    Replayed lines are dropped rather than marked as skipped, so rerunning a load does not sort any of its lines.
    """
    rules = {
        NO_ORDER: F.col("order_id").isNull(),
        "quantity_missing": F.col("quantity").isNull(),
        "unit_price_missing_or_overflow": F.col("unit_price").isNull(),
        "line_total_overflow": F.col("line_total").isNull(),
        "unknown_product": F.col("parent_rejected"),
    }

    def validate(resolved: DataFrame) -> DataFrame:
        return _with_rejection_reason(
            _flag_rejected_parents(resolved, products, "stock_code"), rules
        )

    delivery_cols = delivery_columns(lines)
    accepted = _get_accepted_orders(orders)
    items = drop_replays(
        normalize.build_order_items(lines, delivery_cols), accepted, existing, validate
    )
    classified = _with_outcome(
        validate(resolve_order_ids(items, orders, accepted)), is_stored=F.lit(False)
    )
    metrics = _build_outcome_metrics(
        classified, without_order=F.count_if(F.col("reason") == NO_ORDER)
    )
    inserted_first = [
        F.when(F.col("outcome") == INSERTED, F.col(name)).asc_nulls_last()
        for name in (*delivery_cols, "src_pos")
    ]
    sort_keys = [*inserted_first, "src_pos"]
    numbered = add_row_numbers(
        classified, sort_keys, "item_id", metrics, first=max_id + 1
    )
    if metrics["without_order"]:
        log.warning("Dropped %d lines that have no order", metrics["without_order"])
    return ClassifiedRows(
        numbered.withColumn(
            "item_id", F.when(F.col("outcome") == INSERTED, F.col("item_id"))
        ),
        metrics,
    )


def find_orphan_items(lines: DataFrame, orders: ClassifiedRows) -> DataFrame:
    """Return the items in cleaned ``lines`` that have a null invoice or a rejected order, with the reason."""
    no_invoice = F.col("invoice_no").isNull()
    reason = (
        F.when(no_invoice, "null_invoice").otherwise("order_rejected").alias("reason")
    )
    metrics = row_count()
    orphans = checkpoint(
        _flag_rejected_parents(normalize.build_order_items(lines), orders, "invoice_no")
        .filter(no_invoice | F.col("parent_rejected"))
        .select(
            "src_pos", "invoice_no", "stock_code", "quantity", "line_total", reason
        ),
        metrics,
    )
    if metrics["rows"]:
        log.warning("A load drops %d lines that have no order", metrics["rows"])
    return orphans


def _flag_rejected_parents(
    children: DataFrame, parents: ClassifiedRows, key: str
) -> DataFrame:
    """Set ``parent_rejected`` on child rows whose parent will not be in the warehouse.

    Parents are derived from the same lines, so only rejected ones can be missing. These are
    usually few enough to broadcast, which avoids shuffling the child rows.
    """
    join_keys = [key, *delivery_columns(children)]
    rejected = parents.having(REJECTED).select(
        *join_keys, F.lit(True).alias("parent_rejected")
    )
    return children.join(
        broadcast_if_small(rejected, parents.key_bytes(REJECTED)), join_keys, "left"
    )


def _get_accepted_orders(orders: ClassifiedRows) -> DataFrame:
    """Return inserted and skipped orders with their IDs. ``is_revisited`` marks invoices seen again after insertion."""
    delivery_cols = delivery_columns(orders.rows)
    is_revisited = (F.col("outcome") == SKIPPED).alias("is_revisited")
    accepted = orders.having(INSERTED, SKIPPED).select(
        "invoice_no", *delivery_cols, "order_id", is_revisited, SALTS_COLUMN
    )
    if not delivery_cols:
        return accepted
    window = Window.partitionBy("invoice_no")
    return checkpoint(
        accepted.withColumns(
            {name: F.max(name).over(window) for name in ("order_id", "is_revisited")}
        )
    )


def _too_long(spec: TableSpec) -> dict[str, Column]:
    """Return maximum length checks. Foreign keys are excluded, as they are valid exactly when the parent exists."""
    limits = {
        name: limit
        for name, limit in spec.text_limits.items()
        if name not in spec.parents
    }
    return {
        f"{name}_too_long": F.length(name) > limit for name, limit in limits.items()
    }


def _with_rejection_reason(
    candidates: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    first_violation = F.coalesce(
        *(F.when(is_violated, reason) for reason, is_violated in rules.items())
    )
    return candidates.withColumn("reason", first_violation).drop("parent_rejected")


def _with_outcome(candidates: DataFrame, is_stored: Column) -> DataFrame:
    outcome = (
        F.when(is_stored, SKIPPED)
        .when(F.col("reason").isNotNull(), REJECTED)
        .otherwise(INSERTED)
    )
    return candidates.withColumn("outcome", outcome)


def _classify_candidates(
    candidates: DataFrame,
    existing_keys: DataFrame,
    key: str,
    rules: Mapping[str, Column],
) -> ClassifiedRows:
    joined = _with_rejection_reason(candidates, rules).join(
        existing_keys.withColumn("was_stored", F.lit(True)), key, "left"
    )
    is_stored = F.col("was_stored")
    if delivery_columns(candidates):
        first_valid_delivery = F.min(
            F.when(F.col("reason").isNull(), F.col(DELIVERY_COLUMN))
        ).over(Window.partitionBy(key))
        is_stored |= first_valid_delivery < F.col(DELIVERY_COLUMN)
    classified = _with_outcome(joined, is_stored).drop("was_stored")
    key_sizes = {
        f"{outcome}_bytes": key_bytes(key, F.col("outcome") == outcome)
        for outcome in OUTCOMES
    }
    metrics = _build_outcome_metrics(classified, **key_sizes)
    return ClassifiedRows(checkpoint(classified, metrics), metrics)


def _build_outcome_metrics(
    classified: DataFrame, **extra_metrics: Column
) -> WriteMetrics:
    conditions = {outcome: F.col("outcome") == outcome for outcome in OUTCOMES}
    counts = {
        outcome: F.count_if(condition) for outcome, condition in conditions.items()
    }
    return WriteMetrics(
        **counts,
        **extra_metrics,
        rejections=fingerprint(classified.columns, conditions[REJECTED]),
    )
