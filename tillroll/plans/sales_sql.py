"""DuckDB SQL equivalents of the sales and returns reports."""

from tillroll.plans.cleaning_sql import (
    DUPLICATE_KEY_SQL,
    FEE_CODES_SQL,
    RAW_LINES,
    decimal_cast_sql,
    strip_sql,
)
from tillroll.plans.normalize_sql import LINE_TOTAL, LINE_AMOUNT


def divide_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for ``numerator / denominator``, rounded half away from zero using integer arithmetic."""
    unscaled_value = f"(2 * (abs({numerator}) * {10**scale})::HUGEINT + ({denominator})) // (2 * ({denominator}))"
    return f"(sign({numerator}) * ({unscaled_value})::DECIMAL(30, 0) * {10**-scale:.{scale}f})"


def distinct_returns_sql(condition: str) -> str:
    """Build SQL that selects deduplicated returns from the cancellation lines matching ``condition``."""
    return f"""
    SELECT src_pos, {strip_sql("customer_id")} AS customer_id, {strip_sql("stock_code")} AS stock_code,
           invoice_date, -quantity::BIGINT AS units
    FROM (SELECT * FROM cancelled_lines WHERE quantity < 0 AND invoice_date IS NOT NULL AND {condition}
          QUALIFY src_pos = min(src_pos) OVER (
              PARTITION BY invoice_no, stock_code, quantity, coalesce(unit_price, 'NaN'::DOUBLE), invoice_date))
    """


SALES = f"""
SELECT *, {LINE_AMOUNT} AS worth, date_trunc('week', invoice_date)::DATE AS week_start
FROM stored_order_items JOIN stored_orders USING (order_id)
"""

PUBLISH_ORDER_FACTS = f"""
SELECT item_id, date_trunc('month', invoice_date)::DATE AS month_start, invoice_no, invoice_date, customer_id,
       country, first_purchase, stock_code, description, quantity, unit_price, {LINE_TOTAL} AS line_total
FROM ({SALES})
LEFT JOIN (SELECT customer_id, first_purchase FROM stored_customers) USING (customer_id)
LEFT JOIN (SELECT stock_code, description FROM stored_products) USING (stock_code)
"""

REVENUE_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, place AS country, period AS sale_month, count(DISTINCT order_id) AS order_count,
               count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS units,
               sum(worth)::DECIMAL(28, 2) AS revenue,
               {divide_half_up_sql("revenue", "order_count", 2)}::DECIMAL(28, 2) AS avg_order_value
        FROM (SELECT *, {country_expr} AS place, {month_expr} AS period FROM ({SALES})) GROUP BY place, period"""
    for grain, country_expr, month_expr in [
        ("country_month", "coalesce(country, '')", "strftime(invoice_date, '%Y-%m')"),
        ("country", "coalesce(country, '')", "''"),
        ("month", "''", "strftime(invoice_date, '%Y-%m')"),
        ("total", "''", "''"),
    ]
)

TOP_PRODUCTS = f"""
WITH totals AS (
    SELECT coalesce(country, '') AS country, date_trunc('quarter', invoice_date)::DATE AS quarter_start, stock_code,
           sum(quantity)::BIGINT AS units, sum(worth)::DECIMAL(28, 2) AS revenue
    FROM ({SALES}) WHERE stock_code IS NOT NULL GROUP BY ALL)
SELECT country, quarter_start,
       (row_number() OVER (PARTITION BY country, quarter_start ORDER BY revenue DESC, stock_code))::INT AS place,
       stock_code, description, units, revenue
FROM totals LEFT JOIN stored_products USING (stock_code) QUALIFY place <= 10
"""

GUEST_SHARE = f"""
WITH kept AS (
    SELECT * FROM ({RAW_LINES})
    WHERE (starts_with(invoice_no, 'C') OR quantity <= 0 OR unit_price <= 0 OR stock_code IN {FEE_CODES_SQL}) IS NOT TRUE
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY {DUPLICATE_KEY_SQL})),
priced AS (
    SELECT *, {LINE_TOTAL} AS line_total
    FROM (SELECT * REPLACE ({decimal_cast_sql("unit_price", "DECIMAL(10, 2)")} AS unit_price) FROM kept))
SELECT date_trunc('month', invoice_date)::DATE AS month_start, coalesce({strip_sql("country")}, '') AS country,
       count(*) AS line_count, count(*) FILTER (customer_id IS NULL) AS guest_lines,
       sum(line_total)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(line_total) FILTER (customer_id IS NULL), 0)::DECIMAL(28, 2) AS guest_revenue,
       guest_revenue::DOUBLE / nullif(revenue, 0) AS revenue_share
FROM priced WHERE line_total IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
"""

MATCH_RETURNS = f"""
SELECT src_pos, item_id, order_id, sale.unit_price AS paid_price,
       (line.invoice_date::DATE - sale.invoice_date::DATE)::INT AS days_later
FROM cancelled_lines AS line LEFT JOIN ({SALES}) AS sale
  ON sale.customer_id = {strip_sql("line.customer_id")} AND sale.stock_code = {strip_sql("line.stock_code")}
 AND sale.invoice_date <= line.invoice_date
QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY sale.invoice_date DESC, item_id DESC) = 1
"""

ALLOCATE_RETURNS = f"""
WITH RECURSIVE purchases AS (
    SELECT *, sum(quantity) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date, item_id) AS so_far
    FROM ({SALES}) WHERE quantity > 0),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date, src_pos) AS nth,
           (SELECT coalesce(sum(quantity), 0) FROM purchases AS p WHERE p.customer_id = r.customer_id
              AND p.stock_code = r.stock_code AND p.invoice_date <= r.invoice_date) AS bought
    FROM ({distinct_returns_sql("customer_id IS NOT NULL AND stock_code IS NOT NULL")}) AS r),
walk AS (
    SELECT DISTINCT customer_id, stock_code, 0::BIGINT AS step, 0::HUGEINT AS taken FROM queue
    UNION ALL
    SELECT customer_id, stock_code, nth, least(taken + units, bought)
    FROM walk JOIN queue USING (customer_id, stock_code) WHERE nth = step + 1)
SELECT item_id, customer_id, stock_code, quantity, least(quantity, taken - so_far + quantity)::INT AS returned_units,
       quantity - returned_units AS net_quantity
FROM purchases JOIN (SELECT customer_id, stock_code, max(taken) AS taken FROM walk GROUP BY ALL)
     USING (customer_id, stock_code)
WHERE taken > so_far - quantity
"""
