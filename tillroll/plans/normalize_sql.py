"""DuckDB SQL equivalents of the jobs that normalize cleaned lines into four tables."""

from tillroll.plans.cleaning_sql import CLEAN_LINES, decimal_cast_sql


def _first(column: str) -> str:
    return f"first({column} ORDER BY src_pos) FILTER ({column} IS NOT NULL) AS {column}"


BUILD_CUSTOMERS = f"""
SELECT customer_id, {_first("country")}, min(invoice_date)::DATE AS first_purchase
FROM ({CLEAN_LINES}) GROUP BY customer_id
"""

BUILD_PRODUCTS = f"""
SELECT stock_code,
       first(description ORDER BY invoice_date DESC NULLS FIRST, src_pos DESC)
           FILTER (description IS NOT NULL) AS description,
       median(unit_price) AS unit_price
FROM ({CLEAN_LINES}) WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

BUILD_ORDERS = f"""
SELECT invoice_no, {_first("customer_id")}, {_first("invoice_date")}, {_first("country")}
FROM ({CLEAN_LINES}) WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

LINE_AMOUNT = "quantity * unit_price::DECIMAL(20, 2)"
LINE_TOTAL = f"TRY_CAST({LINE_AMOUNT} AS DECIMAL(12, 2))"

PRICED_LINES = f"""
SELECT *, {LINE_TOTAL} AS line_total
FROM (SELECT * REPLACE ({decimal_cast_sql("unit_price", "DECIMAL(10, 2)")} AS unit_price) FROM ({CLEAN_LINES}))
"""

BUILD_ORDER_ITEMS = f"SELECT src_pos, invoice_no, stock_code, quantity, unit_price, line_total FROM ({PRICED_LINES})"

NORMALIZE_LINES = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT count(*) FROM ({query}) WHERE COLUMNS(*) IS NOT NULL) AS complete_rows"""
    for table_name, query in {
        "customers": BUILD_CUSTOMERS,
        "products": BUILD_PRODUCTS,
        "orders": BUILD_ORDERS,
        "order_items": BUILD_ORDER_ITEMS,
    }.items()
)
