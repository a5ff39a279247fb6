"""DuckDB SQL equivalents of the cleaning jobs."""

LINE_COLUMNS_SQL = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
DUPLICATE_KEY_SQL = "invoice_no, stock_code, quantity, unit_price, invoice_date"
FEE_CODES_SQL = "('POST', 'D', 'M', 'BANK CHARGES', 'CRUK', 'C2', 'DOT')"


def strip_sql(expr: str) -> str:
    whitespace = r"[\p{Z}\t\n\v\f\r\x{1c}-\x{1f}\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def title_case_sql(expr: str) -> str:
    tokens = rf"regexp_extract_all({expr}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def decimal_cast_sql(expr: str, decimal_type: str) -> str:
    """Cast a double via VARCHAR to round its shortest decimal form; DuckDB's direct cast rounds its binary value."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS {decimal_type})"


RAW_LINES = "SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price) FROM invoice_lines"

CLASSIFIED_LINES = f"""
SELECT * EXCLUDE (failed), coalesce(failed, CASE WHEN first_pos < src_pos THEN 'duplicate' END) AS reason
FROM (
    SELECT *, min(src_pos) OVER (PARTITION BY failed, {DUPLICATE_KEY_SQL}) AS first_pos
    FROM (
        SELECT *, CASE WHEN starts_with(invoice_no, 'C') THEN 'cancellation'
                       WHEN customer_id IS NULL THEN 'no_customer'
                       WHEN quantity <= 0 THEN 'quantity'
                       WHEN unit_price <= 0 THEN 'price'
                       WHEN stock_code IN {FEE_CODES_SQL} THEN 'non_product' END AS failed
        FROM ({RAW_LINES})))
"""

CLEAN_LINES = f"""
SELECT src_pos, invoice_no, {strip_sql("stock_code")} AS stock_code, {title_case_sql(strip_sql("description"))} AS description,
       quantity, invoice_date, unit_price, {strip_sql("customer_id")} AS customer_id, {strip_sql("country")} AS country
FROM ({CLASSIFIED_LINES}) WHERE reason IS NULL
"""

REJECTED_LINES = f"""
SELECT src_pos, reason, CASE WHEN reason = 'duplicate' THEN first_pos END AS kept_src_pos, {LINE_COLUMNS_SQL}
FROM ({CLASSIFIED_LINES}) WHERE reason IS NOT NULL
"""

CLEANING_AUDIT = f"""
WITH steps(step_no, step_name) AS (
    VALUES (1, 'cancellation'), (2, 'no_customer'), (3, 'quantity'), (4, 'price'), (5, 'non_product'),
           (6, 'duplicate'), (7, 'total')),
lines AS (SELECT step_no AS removed_at FROM ({CLASSIFIED_LINES}) LEFT JOIN steps ON reason = step_name),
counted AS (
    SELECT *, (SELECT count(*) FROM lines WHERE step_no = 7 OR coalesce(removed_at, 7) >= step_no) AS rows_in,
           (SELECT count(removed_at) FROM lines WHERE step_no IN (7, removed_at)) AS rows_removed
    FROM steps)
SELECT *, rows_in - rows_removed AS rows_out,
       100 * rows_removed / (SELECT nullif(count(*), 0) FROM lines) AS percent_removed
FROM counted
"""

_RAW = f"SELECT src_pos, {LINE_COLUMNS_SQL} FROM ({RAW_LINES})"
DROP_CANCELLATIONS = f"{_RAW} WHERE invoice_no IS NULL OR invoice_no NOT LIKE 'C%'"
DROP_ANONYMOUS = f"{_RAW} WHERE customer_id IS NOT NULL"
DROP_NONPOSITIVE_QUANTITY = f"{_RAW} WHERE quantity IS NULL OR quantity > 0"
DROP_NONPOSITIVE_PRICE = f"{_RAW} WHERE unit_price IS NULL OR unit_price > 0"
DROP_NON_PRODUCTS = (
    f"{_RAW} WHERE stock_code IS NULL OR stock_code NOT IN {FEE_CODES_SQL}"
)
DEDUP_LINES = f"{_RAW} QUALIFY row_number() OVER (PARTITION BY {DUPLICATE_KEY_SQL} ORDER BY src_pos) = 1"
TITLE_CASE = (
    f"SELECT * REPLACE ({title_case_sql('description')} AS description) FROM ({_RAW})"
)
STRIP_TEXT = f"""
SELECT * REPLACE ({strip_sql("stock_code")} AS stock_code, {strip_sql("description")} AS description,
                  {strip_sql("customer_id")} AS customer_id, {strip_sql("country")} AS country)
FROM ({_RAW})
"""
