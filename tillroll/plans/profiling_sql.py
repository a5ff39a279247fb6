"""DuckDB SQL equivalents of the profiling jobs."""

from tillroll.plans.cleaning_sql import LINE_COLUMNS_SQL, RAW_LINES

_TYPES = {"quantity": "int", "invoice_date": "timestamp_ntz", "unit_price": "double"}

PROFILE_RAW_LINES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{_TYPES.get(name, "string")}' AS data_type,
               count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count, count({name}) AS non_null_count,
               min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value
        FROM (SELECT *, {name if name in ("quantity", "unit_price") else "NULL"} AS number FROM ({RAW_LINES}))"""
    for position, name in enumerate(LINE_COLUMNS_SQL.split(", "), 1)
)

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY src_pos))::INT AS row_no, src_pos, {LINE_COLUMNS_SQL} FROM ({RAW_LINES}) QUALIFY row_no <= 10
"""

SAMPLE_DISTINCT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, (row_number() OVER (ORDER BY min(src_pos)))::INT AS place,
               {name} AS sample_value, min(src_pos) AS first_src_pos
        FROM invoice_lines GROUP BY {name} QUALIFY place <= 20"""
    for name in ("invoice_no", "stock_code")
)

APPROX_HEAVY_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS key_value, count(*) AS estimated_lines
        FROM invoice_lines WHERE {name} IS NOT NULL GROUP BY {name}
        HAVING count(*) * 200 >= (SELECT count(*) FROM invoice_lines)"""
    for name in ("customer_id", "stock_code", "country")
)
