"""DuckDB SQL equivalents of the product and market basket reports."""

from tillroll.plans.cleaning_sql import CLEAN_LINES
from tillroll.plans.normalize_sql import LINE_AMOUNT
from tillroll.plans.sales_sql import SALES, divide_half_up_sql

PRODUCT_ABC = f"""
WITH ranked AS (
    SELECT *, row_number() OVER by_revenue AS place, sum(revenue) OVER by_revenue AS so_far,
           sum(revenue) OVER () AS whole
    FROM (SELECT stock_code, sum({LINE_AMOUNT})::DECIMAL(28, 2) AS revenue FROM stored_order_items
          WHERE stock_code IS NOT NULL GROUP BY ALL HAVING revenue > 0)
    WINDOW by_revenue AS (ORDER BY revenue DESC, stock_code))
SELECT stock_code, revenue, place, so_far::DOUBLE / whole AS running_share,
       CASE WHEN so_far - revenue < 0.80 * whole THEN 'A' WHEN so_far - revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_HISTORY = f"""
WITH daily AS (
    SELECT stock_code, invoice_date::DATE AS day, unit_price FROM ({SALES}) WHERE stock_code IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, unit_price DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day)
              - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY day) AS run
    FROM daily)
SELECT stock_code, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs GROUP BY stock_code, unit_price, run
"""

PRICE_ELASTICITY = f"""
SELECT stock_code, count(*) AS weeks, regr_slope(ln(units), ln(price))::DECIMAL(18, 4) AS elasticity
FROM (SELECT stock_code, sum(quantity) AS units, {divide_half_up_sql("sum(worth)", "sum(quantity)", 2)} AS price
      FROM ({SALES}) WHERE stock_code IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY stock_code, week_start)
GROUP BY stock_code HAVING weeks >= 8 AND count(DISTINCT price) > 1
"""

_BASKETS = """
members AS (
    SELECT DISTINCT order_id, stock_code AS code FROM stored_order_items
    WHERE order_id IS NOT NULL AND stock_code IS NOT NULL),
basket_count AS (SELECT count(DISTINCT order_id) FROM members),
supports AS (SELECT code, count(*) AS support FROM members GROUP BY ALL),
pairs AS (
    SELECT code_a, code_b, together, a.support AS support_a, b.support AS support_b
    FROM (SELECT a.code AS code_a, b.code AS code_b, count(*) AS together
          FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.code < b.code GROUP BY ALL)
    JOIN supports AS a ON a.code = code_a JOIN supports AS b ON b.code = code_b WHERE together >= 5)
"""

BASKET_PAIRS = f"""
WITH {_BASKETS}
SELECT code_a, code_b, together, together / support_a AS confidence_ab, together / support_b AS confidence_ba,
       together * (FROM basket_count) / (support_a * support_b) AS lift
FROM pairs
"""


def _frequent_itemset_cte(size: int) -> str:
    return f"""
    holders_{size} AS (
        SELECT order_id, list_append(codes, code) AS codes
        FROM holders_{size - 1} AS smaller JOIN members USING (order_id)
        WHERE code > smaller.codes[-1]
        QUALIFY count(*) OVER (PARTITION BY smaller.codes, code) >= greatest(10, (FROM basket_count) / 1000))"""


FREQUENT_ITEMSETS = f"""
WITH {_BASKETS}, holders_1 AS (SELECT order_id, [code] AS codes FROM members),
{_frequent_itemset_cte(2)}, {_frequent_itemset_cte(3)}, {_frequent_itemset_cte(4)}
SELECT array_to_string(codes, '|') AS itemset, len(codes)::INT AS set_size, baskets,
       baskets / (FROM basket_count) AS support
FROM (SELECT codes, count(*) AS baskets
      FROM (FROM holders_2 UNION ALL FROM holders_3 UNION ALL FROM holders_4) GROUP BY codes)
"""

# Requires the CTEs codes(code) and links(a, b); links must contain each edge in both directions.
_COMPONENTS = """
reach AS (SELECT code, code AS root FROM codes UNION SELECT b, root FROM reach JOIN links ON a = code AND root < b),
components AS (SELECT code, min(root) AS root FROM reach GROUP BY ALL)
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {_BASKETS}, codes AS (SELECT code FROM supports),
links AS (
    SELECT unnest([code_a, code_b]) AS a, unnest([code_b, code_a]) AS b FROM pairs
    WHERE together * 10 >= support_a + support_b - together),
{_COMPONENTS}
SELECT code AS stock_code, root AS family_code, count(*) OVER (PARTITION BY root) AS family_size,
       (SELECT count(*) FROM links WHERE a = code) AS link_count
FROM components
"""

PRODUCT_CODE_GROUPS = f"""
WITH RECURSIVE namings AS (
    SELECT stock_code AS code, description, count(*) AS line_count,
           translate(stock_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM ({CLEAN_LINES}) WHERE stock_code IS NOT NULL GROUP BY ALL),
codes AS (SELECT code, sum(line_count) AS line_count FROM namings GROUP BY ALL),
links AS (
    SELECT x.code AS a, y.code AS b FROM namings AS x JOIN namings AS y USING (folded)
    UNION SELECT x.code, y.code FROM namings AS x JOIN namings AS y USING (description) WHERE description <> ''),
{_COMPONENTS}
SELECT code AS stock_code, root AS group_code, count(*) OVER (PARTITION BY root) AS group_size,
       (sum(line_count) OVER (PARTITION BY root))::BIGINT AS group_lines
FROM components JOIN codes USING (code)
"""
