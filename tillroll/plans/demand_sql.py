"""DuckDB SQL equivalents of the weekly demand and forecasting jobs."""

from tillroll.plans.normalize_sql import BUILD_ORDER_ITEMS, BUILD_ORDERS
from tillroll.plans.sales_sql import SALES, distinct_returns_sql

RAW_TO_WEEKLY_DEMAND = f"""
SELECT stock_code, date_trunc('week', invoice_date)::DATE AS week_start, sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DECIMAL(28, 2) AS revenue
FROM ({BUILD_ORDER_ITEMS}) JOIN ({BUILD_ORDERS}) USING (invoice_no)
WHERE stock_code IS NOT NULL AND line_total IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
"""

WEEKLY_SALES = f"""
SELECT stock_code, week_start, TRY_CAST(sum(quantity) AS INT) AS units_sold,
       TRY_CAST(sum(worth) AS DECIMAL(12, 2)) AS revenue
FROM ({SALES}) WHERE stock_code IS NOT NULL GROUP BY ALL
"""

MERGE_DEMAND_WEEKLY = f"""
SELECT stock_code, week_start, sum(quantity)::BIGINT AS units_sold, sum(worth)::DECIMAL(28, 2) AS revenue,
       CASE count(*) FILTER (created_at >= DATE '2023-10-01')
            WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
FROM ({SALES}) WHERE stock_code IS NOT NULL GROUP BY ALL
"""

NET_DEMAND_WEEKLY = f"""
SELECT stock_code, week_start, coalesce(sold, 0)::BIGINT AS units_sold, coalesce(back, 0)::BIGINT AS units_returned,
       units_sold - units_returned AS net_units
FROM (SELECT stock_code, week_start, sum(quantity) AS sold FROM ({SALES}) GROUP BY ALL)
FULL JOIN (SELECT stock_code, date_trunc('week', invoice_date)::DATE AS week_start, sum(units) AS back
           FROM ({distinct_returns_sql("true")}) GROUP BY ALL) USING (stock_code, week_start)
WHERE stock_code IN (SELECT stock_code FROM stored_products)
"""

APPLY_DEMAND_FORECASTS = f"""
SELECT stock_code, week_start, units_sold, revenue,
       predicted_units AS forecast_units, predicted_lower AS forecast_lower, predicted_upper AS forecast_upper
FROM ({WEEKLY_SALES}) FULL JOIN (
    SELECT * FROM demand_predictions JOIN model_runs USING (run_id) JOIN stored_products USING (stock_code)
    WHERE lower(status) = 'finished' AND isodow(week_start) = 1
      AND 0 <= predicted_lower AND predicted_lower <= predicted_units AND predicted_units <= predicted_upper
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY stock_code, week_start)
) USING (stock_code, week_start)
"""

DEMAND_PATTERNS = f"""
WITH selling AS (
    SELECT stock_code, week_start, sum(quantity) AS units FROM ({SALES})
    WHERE stock_code IS NOT NULL GROUP BY ALL HAVING units > 0),
measured AS (
    SELECT stock_code, count(*) AS selling_weeks,
           (((SELECT max(week_start) FROM selling) - min(week_start)) / 7 + 1) / count(*) AS "interval",
           round(var_pop(units) / avg(units) ^ 2, 9) AS variation
    FROM selling GROUP BY stock_code)
SELECT *, CASE WHEN "interval" > 1.32 THEN if(variation > 0.49, 'lumpy', 'intermittent')
               ELSE if(variation > 0.49, 'erratic', 'smooth') END AS pattern
FROM measured
"""

# Zero-filled weekly series from each product's first sale to the last sale overall, plus one week with null units.
_SERIES = f"""
WITH weekly AS (
    SELECT stock_code, week_start, sum(quantity) AS sold FROM ({SALES}) WHERE stock_code IS NOT NULL GROUP BY ALL),
spans AS (
    SELECT stock_code, min(week_start) AS first_week, (SELECT max(week_start) FROM weekly) AS last_week
    FROM weekly GROUP BY stock_code),
weeks AS (SELECT *, unnest(generate_series(first_week, last_week + 7, INTERVAL 7 DAY))::DATE AS week_start FROM spans)
SELECT stock_code, week_start, (week_start - first_week) // 7 + 1 AS week_no,
       CASE WHEN week_start <= last_week THEN coalesce(sold, 0) END AS units
FROM weeks LEFT JOIN weekly USING (stock_code, week_start)
"""

_FORECASTS = f"""
WITH moments AS (
    SELECT *, CASE WHEN week_no > 8 THEN avg(units) OVER recent END AS m, stddev_samp(units) OVER recent AS s,
           last(units) OVER recent AS previous_units
    FROM ({_SERIES})
    WINDOW recent AS (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT stock_code, week_start, TRY_CAST(units AS INT) AS units_sold,
       TRY_CAST(round(if(m < 0, 0, m)) AS INT) AS forecast_units,
       TRY_CAST(round(if(m - 1.96 * s < 0, 0, m - 1.96 * s)) AS INT) AS forecast_lower,
       TRY_CAST(round(if(m + 1.96 * s < 0, 0, m + 1.96 * s)) AS INT) AS forecast_upper, previous_units
FROM moments
"""

DEMAND_FORECAST = f"SELECT * EXCLUDE (previous_units) FROM ({_FORECASTS})"

FORECAST_BACKTEST = f"""
SELECT stock_code, count(*) AS weeks, avg(abs(forecast_units::DOUBLE - units_sold)) AS mae,
       sqrt(avg((forecast_units::DOUBLE - units_sold) ** 2)) AS rmse,
       avg(abs(units_sold - previous_units)) AS naive_mae,
       count(*) FILTER (units_sold BETWEEN forecast_lower AND forecast_upper) / count(*) AS coverage
FROM ({_FORECASTS}) WHERE units_sold IS NOT NULL AND forecast_units IS NOT NULL GROUP BY ALL
"""

DEMAND_SMOOTHING = f"""
WITH RECURSIVE series AS (SELECT * FROM ({_SERIES}) WHERE units IS NOT NULL),
walk AS (
    SELECT stock_code, unnest(range(1, 10)) / 10 AS alpha, week_no AS weeks, units::DOUBLE AS level,
           0::DOUBLE AS squares
    FROM series WHERE week_no = 1
    UNION ALL
    SELECT walk.stock_code, alpha, week_no, alpha * units + (1 - alpha) * level, squares + (units - level) ** 2
    FROM walk JOIN series ON series.stock_code = walk.stock_code AND week_no = weeks + 1),
ended AS (SELECT * FROM walk QUALIFY weeks = max(weeks) OVER (PARTITION BY stock_code)),
best AS (SELECT * FROM ended QUALIFY squares <= min(squares) OVER (PARTITION BY stock_code) * (1 + 1e-9))
SELECT stock_code, weeks::INT AS weeks, alpha, sqrt(squares / (weeks - 1)) AS rmse, level AS next_units
FROM best WHERE weeks >= 8 QUALIFY alpha = min(alpha) OVER (PARTITION BY stock_code)
"""
