"""DuckDB SQL equivalents of the data quality checks."""

from tillroll.plans.cleaning_sql import CLASSIFIED_LINES, CLEAN_LINES
from tillroll.plans.normalize_sql import (
    BUILD_ORDER_ITEMS,
    BUILD_ORDERS,
    BUILD_PRODUCTS,
    LINE_AMOUNT,
)

CHECK_NOT_NULL = f"""
SELECT 'products' AS table_name, stock_code AS row_key, 'description' AS column_name
FROM ({BUILD_PRODUCTS}) WHERE description IS NULL
UNION ALL SELECT 'orders', invoice_no, 'invoice_date' FROM ({BUILD_ORDERS}) WHERE invoice_date IS NULL
UNION ALL SELECT 'order_items', src_pos::VARCHAR, 'quantity' FROM ({CLEAN_LINES}) WHERE quantity IS NULL
UNION ALL SELECT 'order_items', src_pos::VARCHAR, 'unit_price' FROM ({CLEAN_LINES}) WHERE unit_price IS NULL
"""

_TOO_LONG = " UNION ALL ".join(
    f"""SELECT src_pos, '{name}' AS column_name, 'too_long' AS problem, length({name})::INT AS text_length
        FROM lines WHERE length({name}) > {max_length}"""
    for name, max_length in {
        "invoice_no": 20,
        "stock_code": 20,
        "customer_id": 50,
        "country": 100,
    }.items()
)

CHECK_VALUE_BOUNDS = f"""
WITH lines AS ({CLEAN_LINES})
{_TOO_LONG}
UNION ALL SELECT src_pos, 'unit_price', 'overflow', NULL FROM lines WHERE unit_price >= 99999999.995::DOUBLE
UNION ALL SELECT src_pos, 'line_total', 'overflow', NULL FROM ({BUILD_ORDER_ITEMS}) WHERE {LINE_AMOUNT} >= 10000000000
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS column_name, {key}::VARCHAR AS missing_value, count(*) AS row_count
        FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, key, parent in [
        ("stored_orders", "customer_id", "stored_customers"),
        ("churn_predictions", "customer_id", "stored_customers"),
        ("stored_order_items", "stock_code", "stored_products"),
        ("demand_predictions", "stock_code", "stored_products"),
        ("stored_order_items", "order_id", "stored_orders"),
    ]
)

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{"|".join(key)}' AS key_name, concat_ws('|', {", ".join(key)}) AS key_value,
               count(*) AS row_count
        FROM {table} WHERE COLUMNS({key}) IS NOT NULL GROUP BY {", ".join(key)} HAVING count(*) > 1"""
    for table, key in [
        ("stored_customers", ["customer_id"]),
        ("stored_products", ["stock_code"]),
        ("stored_orders", ["order_id"]),
        ("stored_order_items", ["item_id"]),
        ("stored_orders", ["invoice_no"]),
        ("churn_predictions", ["customer_id", "snapshot_date"]),
        ("demand_predictions", ["stock_code", "week_start"]),
    ]
)

INVOICE_CONFLICTS = f"""
SELECT invoice_no, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT invoice_date) AS time_count, count(DISTINCT country) AS country_count,
       min(invoice_date) AS earliest, max(invoice_date) AS latest
FROM ({CLEAN_LINES}) WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING customer_count > 1 OR time_count > 1 OR country_count > 1
"""

RECONCILE_INVOICES = f"""
WITH delivered AS (SELECT invoice_no, stock_code, quantity, unit_price FROM ({BUILD_ORDER_ITEMS})),
held AS (
    SELECT invoice_no, stock_code, quantity, unit_price FROM stored_order_items JOIN stored_orders USING (order_id)),
marks AS (
    SELECT invoice_no, 'delivered' AS mark FROM delivered
    UNION ALL SELECT invoice_no, 'stored' FROM held
    UNION ALL SELECT invoice_no, 'missing' FROM (FROM delivered EXCEPT ALL FROM held)
    UNION ALL SELECT invoice_no, 'surplus' FROM (FROM held EXCEPT ALL FROM delivered))
SELECT invoice_no, count(*) FILTER (mark = 'delivered') AS delivered_lines,
       count(*) FILTER (mark = 'stored') AS stored_lines, count(*) FILTER (mark = 'missing') AS missing_lines,
       count(*) FILTER (mark = 'surplus') AS surplus_lines,
       CASE WHEN missing_lines = 0 AND surplus_lines = 0 THEN 'equal' WHEN surplus_lines = 0 THEN 'incomplete'
            WHEN missing_lines = 0 THEN 'surplus' ELSE 'different' END AS status
FROM marks SEMI JOIN stored_orders USING (invoice_no) GROUP BY invoice_no HAVING delivered_lines > 0
"""

DELIVERY_ALERTS = f"""
WITH deliveries AS (
    SELECT delivery_no, count(*) AS raw_lines, count(reason) AS removed_lines,
           count(*) FILTER (reason = 'duplicate') AS duplicate_lines
    FROM ({CLASSIFIED_LINES}) GROUP BY delivery_no),
shares AS (
    SELECT *, removed_lines / raw_lines AS removed_share,
           sum(removed_lines) OVER recent / sum(raw_lines) OVER recent AS expected_share
    FROM deliveries WINDOW recent AS (ORDER BY delivery_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(round(removed_share - expected_share, 14) > 0.03, false) AS alert FROM shares
"""

PRICE_OUTLIERS = """
WITH medians AS (
    SELECT stock_code, median(unit_price::DECIMAL(18, 3))::DECIMAL(11, 3) AS median_price
    FROM stored_order_items GROUP BY stock_code HAVING count(*) >= 5 AND median_price > 0)
SELECT item_id, stock_code, unit_price, median_price,
       CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM stored_order_items JOIN medians USING (stock_code)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
"""
