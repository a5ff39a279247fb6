"""Expected results of the warehouse jobs, expressed in DuckDB SQL."""

from tillroll.plans.cleaning_sql import CLEAN_LINES, decimal_cast_sql
from tillroll.plans.normalize_sql import (
    BUILD_CUSTOMERS,
    BUILD_ORDER_ITEMS,
    BUILD_ORDERS,
    BUILD_PRODUCTS,
    LINE_TOTAL,
)

_LOAD_TIME = "TIMESTAMP '2026-01-05 02:00:00'"

CREATE_TABLES = """
SELECT * FROM (VALUES
    ('customers', 4, 'customer_id', (SELECT count(*) FROM stored_customers)),
    ('products', 5, 'stock_code', (SELECT count(*) FROM stored_products)),
    ('orders', 6, 'order_id', (SELECT count(*) FROM stored_orders)),
    ('order_items', 6, 'item_id', (SELECT count(*) FROM stored_order_items)),
    ('customer_features', 11, 'feature_id', 0),
    ('demand_weekly', 8, 'demand_id', 0),
    ('model_runs', 7, 'run_id', (SELECT count(*) FROM model_runs)),
    ('drift_reports', 6, 'report_id', 0)) AS created(table_name, column_count, first_column, row_count)
"""

LOAD_CUSTOMERS = f"""
SELECT *, false AS is_new FROM stored_customers
UNION ALL
SELECT *, {_LOAD_TIME}, true FROM ({BUILD_CUSTOMERS}) ANTI JOIN stored_customers USING (customer_id)
WHERE length(customer_id) <= 50 AND coalesce(length(country), 0) <= 100
"""

_VALID_PRODUCTS = f"""
SELECT stock_code, description, cents AS unit_price
FROM (SELECT *, TRY_CAST(round({decimal_cast_sql("unit_price", "DECIMAL(30, 6)")}, 2) AS DECIMAL(10, 2)) AS cents
      FROM ({BUILD_PRODUCTS})) AS offered
WHERE length(stock_code) <= 20 AND (cents IS NOT NULL OR offered.unit_price IS NULL)
"""

LOAD_PRODUCTS = f"""
SELECT *, false AS is_new FROM stored_products
UNION ALL
SELECT *, true, {_LOAD_TIME}, true FROM ({_VALID_PRODUCTS}) ANTI JOIN stored_products USING (stock_code)
WHERE description IS NOT NULL
"""

LOAD_ORDERS = f"""
SELECT *, false AS is_new FROM stored_orders
UNION ALL
SELECT (SELECT coalesce(max(order_id), 0) FROM stored_orders) + row_number() OVER (ORDER BY invoice_no),
       *, {_LOAD_TIME}, true
FROM ({BUILD_ORDERS}) ANTI JOIN stored_orders USING (invoice_no)
WHERE length(invoice_no) <= 20 AND coalesce(length(country), 0) <= 100 AND invoice_date IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM ({LOAD_CUSTOMERS}))
"""

SCAN_ORDER_KEYS = (
    "SELECT invoice_no, min(order_id) AS order_id FROM stored_orders GROUP BY ALL"
)

RESOLVE_ORDER_IDS = f"""
SELECT * FROM ({BUILD_ORDER_ITEMS})
LEFT JOIN (SELECT invoice_no, min(order_id) AS order_id FROM ({LOAD_ORDERS}) GROUP BY ALL) USING (invoice_no)
"""

_CLASSIFIED_ITEMS = f"""
WITH offered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, stock_code, quantity, unit_price ORDER BY src_pos) AS nth
    FROM ({RESOLVE_ORDER_IDS}))
SELECT *, CASE WHEN nth <= (SELECT count(*) FROM stored_order_items AS held
                            WHERE held.order_id = offered.order_id AND held.quantity = offered.quantity
                              AND held.unit_price = offered.unit_price
                              AND held.stock_code IS NOT DISTINCT FROM offered.stock_code) THEN 'skipped'
               WHEN order_id IS NULL OR line_total IS NULL THEN 'rejected'
               WHEN stock_code IS NULL OR stock_code IN (SELECT stock_code FROM ({LOAD_PRODUCTS})) THEN 'inserted'
               ELSE 'rejected' END AS outcome
FROM offered
"""

LOAD_ORDER_ITEMS = f"""
SELECT *, {LINE_TOTAL} AS line_total, false AS is_new FROM stored_order_items
UNION ALL
SELECT (SELECT coalesce(max(item_id), 0) FROM stored_order_items) + row_number() OVER (ORDER BY src_pos),
       order_id, stock_code, quantity, unit_price, line_total, true
FROM ({_CLASSIFIED_ITEMS}) WHERE outcome = 'inserted'
"""

ORPHAN_ITEMS = f"""
SELECT src_pos, invoice_no, stock_code, quantity, line_total,
       CASE WHEN invoice_no IS NULL THEN 'null_invoice' ELSE 'order_rejected' END AS reason
FROM ({BUILD_ORDER_ITEMS}) ANTI JOIN ({LOAD_ORDERS}) USING (invoice_no)
"""


def _load_outcomes_sql(source_sql: str, loaded_sql: str, join_key: str) -> str:
    return f"""
    SELECT CASE is_new WHEN true THEN 'inserted' WHEN false THEN 'skipped' ELSE 'rejected' END AS outcome
    FROM ({source_sql}) LEFT JOIN (SELECT DISTINCT {join_key}, is_new FROM ({loaded_sql})) USING ({join_key})"""


RUN_INGESTION = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM stored_{name}) AS rows_before, count(*) AS offered,
               count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'rejected') AS rejected,
               count(*) FILTER (outcome = 'inserted') AS inserted,
               (SELECT count(*) FROM stored_{name}) + inserted AS rows_after
        FROM ({outcomes_sql})"""
    for name, outcomes_sql in {
        "customers": _load_outcomes_sql(BUILD_CUSTOMERS, LOAD_CUSTOMERS, "customer_id"),
        "products": _load_outcomes_sql(BUILD_PRODUCTS, LOAD_PRODUCTS, "stock_code"),
        "orders": _load_outcomes_sql(BUILD_ORDERS, LOAD_ORDERS, "invoice_no"),
        "order_items": _CLASSIFIED_ITEMS,
    }.items()
)

RESUME_INGESTION = f"""
SELECT order_id, invoice_no, customer_id, count(item_id) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS order_total, max(item_id) AS last_item_id
FROM ({LOAD_ORDERS}) LEFT JOIN ({LOAD_ORDER_ITEMS}) USING (order_id) GROUP BY ALL
"""

REFRESH_PRODUCTS = f"""
WITH merged AS (
    SELECT stock_code, coalesce(offered.description, held.description) AS description,
           coalesce(offered.unit_price, held.unit_price) AS unit_price,
           stock_code IN (SELECT stock_code FROM ({CLEAN_LINES})
                          WHERE stock_code IS NOT NULL AND invoice_date >= DATE '2025-07-01') AS is_active
    FROM stored_products AS held FULL JOIN ({_VALID_PRODUCTS}) AS offered USING (stock_code))
SELECT merged.*, CASE WHEN held.description IS NULL THEN 'inserted'
                      WHEN merged.description = held.description AND merged.is_active = held.is_active
                           AND merged.unit_price IS NOT DISTINCT FROM held.unit_price THEN 'unchanged'
                      ELSE 'updated' END AS outcome
FROM merged LEFT JOIN stored_products AS held USING (stock_code) WHERE merged.description IS NOT NULL
"""

REPAIR_DOUBLED_ITEMS = """
WITH kinds AS (
    SELECT order_id, stock_code, quantity, unit_price, list(item_id ORDER BY item_id) AS ids, count(*) AS copies
    FROM stored_order_items WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT unnest(ids[copies // 2 + 1:]) AS item_id, unnest(ids[1:copies // 2]) AS kept_item_id,
       order_id, stock_code, quantity, unit_price
FROM kinds WHERE order_id NOT IN (SELECT order_id FROM kinds WHERE copies % 2 = 1)
"""

MERGE_DUPLICATE_ORDERS = """
WITH sized AS (
    SELECT *, (SELECT count(*) FROM stored_order_items AS i WHERE i.order_id = o.order_id) AS own_items
    FROM stored_orders AS o)
SELECT order_id, min(order_id) OVER invoice AS kept_order_id, invoice_no, customer_id,
       (sum(own_items) OVER invoice)::BIGINT AS items
FROM sized WINDOW invoice AS (PARTITION BY invoice_no, customer_id) QUALIFY order_id > kept_order_id
"""

CORRECT_FIRST_PURCHASES = """
SELECT customer_id, c.first_purchase AS stored_date, min(invoice_date)::DATE AS first_purchase
FROM stored_customers AS c JOIN stored_orders USING (customer_id)
GROUP BY ALL HAVING stored_date IS NULL OR stored_date > min(invoice_date)::DATE
"""

SORT_BY_TIME = f"""
SELECT src_pos, row_number() OVER (ORDER BY invoice_date NULLS LAST, src_pos) AS time_rank,
       invoice_date, invoice_no, stock_code
FROM ({CLEAN_LINES})
"""

EXPORT_TO_DATABASE = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               (SELECT list_sum([*COLUMNS(*)])::BIGINT
                FROM (SELECT count(*) - count(COLUMNS(*)) FROM stored_{name})) AS null_values,
               coalesce(sum(length(concat({text_columns}))), 0)::BIGINT AS text_characters,
               coalesce(sum({price_expr}), 0)::DECIMAL(28, 2) AS price_sum
        FROM stored_{name}"""
    for name, text_columns, price_expr in [
        ("customers", "customer_id, country", "0"),
        ("products", "stock_code, description", "unit_price"),
        ("orders", "invoice_no, customer_id, country", "0"),
        ("order_items", "stock_code", "unit_price"),
    ]
)

RELOAD_REJECTED_ROWS = f"""
WITH offered AS (
    SELECT *, {LINE_TOTAL} AS line_total,
           row_number() OVER (PARTITION BY load_no, order_id, stock_code, quantity, unit_price
                              ORDER BY reject_id) AS nth
    FROM quarantined_items LEFT JOIN ({SCAN_ORDER_KEYS}) USING (invoice_no)),
checked AS (
    SELECT *, CASE WHEN line_total IS NULL THEN 'bad_value'
                   WHEN stock_code IS NULL OR stock_code IN (SELECT stock_code FROM stored_products) THEN 'inserted'
                   ELSE 'no_product' END AS verdict,
           min(load_no) OVER (PARTITION BY order_id, stock_code, quantity, unit_price, nth) AS first_load
    FROM offered),
decided AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'no_order'
                   WHEN verdict = 'inserted' AND first_load < load_no THEN 'replay'
                   WHEN nth <= (SELECT count(*) FROM stored_order_items AS held
                                WHERE held.order_id = checked.order_id AND held.quantity = checked.quantity
                                  AND held.unit_price = checked.unit_price
                                  AND held.stock_code IS NOT DISTINCT FROM checked.stock_code) THEN 'replay'
                   ELSE verdict END AS outcome
    FROM checked)
SELECT reject_id, outcome, order_id,
       CASE outcome WHEN 'inserted' THEN (SELECT coalesce(max(item_id), 0) FROM stored_order_items)
            + row_number() OVER (PARTITION BY outcome ORDER BY load_no, reject_id) END AS item_id,
       line_total
FROM decided
"""
