"""DuckDB SQL equivalents of the customer feature and reporting jobs."""

from tillroll.plans.cleaning_sql import decimal_cast_sql, strip_sql
from tillroll.plans.normalize_sql import LINE_AMOUNT
from tillroll.plans.sales_sql import SALES, divide_half_up_sql

_ORDERS = f"""
SELECT *, invoice_date::DATE AS day,
       (SELECT coalesce(sum({LINE_AMOUNT}), 0) FROM stored_order_items AS i WHERE i.order_id = o.order_id) AS worth
FROM stored_orders AS o WHERE customer_id IS NOT NULL
"""
LAST_ORDER_DATE = "(SELECT max(invoice_date)::DATE FROM stored_orders)"


def snapshot_features_sql(num_months: int) -> str:
    """Build the feature query for ``num_months`` month-start snapshots beginning in January 2023."""
    return f"""
WITH snapshots AS (SELECT make_date(2023 + range // 12, range % 12 + 1, 1) AS snapshot_date FROM range({num_months})),
history AS (
    SELECT customer_id, snapshot_date, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT invoice_no) AS purchases, sum(worth) AS spend
    FROM ({_ORDERS}) JOIN snapshots ON day < snapshot_date
    GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(DISTINCT invoice_no) FROM cancelled_lines AS c
               WHERE {strip_sql("c.customer_id")} = h.customer_id AND invoice_date < snapshot_date) AS cancellations,
           NOT EXISTS (FROM stored_orders AS o WHERE o.customer_id = h.customer_id
                       AND invoice_date >= snapshot_date AND invoice_date < snapshot_date + 90) AS silent
    FROM history AS h)
SELECT customer_id, snapshot_date, purchases, cancellations, (snapshot_date - last_day)::INT AS recency_days,
       purchases::INT AS frequency, TRY_CAST(spend AS DECIMAL(12, 2)) AS monetary_value,
       TRY_CAST({divide_half_up_sql("spend", "purchases", 2)} AS DECIMAL(10, 2)) AS avg_order_value,
       {divide_half_up_sql("cancellations", "cancellations + purchases", 4)}::DECIMAL(5, 4) AS return_rate,
       (last_day - first_day)::INT AS days_active, NULL::DECIMAL(5, 4) AS churn_score,
       CASE WHEN {LAST_ORDER_DATE} >= snapshot_date + 89 THEN silent END AS churn_label
FROM counted
"""


SNAPSHOT_FEATURES = snapshot_features_sql(12)

CUSTOMER_RFM = f"""
SELECT customer_id, recency_days, frequency, monetary_value, avg_order_value, days_active
FROM ({SNAPSHOT_FEATURES}) WHERE snapshot_date = DATE '2023-10-01'
"""

CUSTOMER_RETURN_RATE = f"""
SELECT customer_id, purchases, cancellations, return_rate
FROM ({SNAPSHOT_FEATURES}) WHERE snapshot_date = DATE '2023-10-01'
"""

CHURN_LABEL = (
    f"SELECT customer_id, snapshot_date, churn_label FROM ({SNAPSHOT_FEATURES})"
)

APPLY_CHURN_SCORES = f"""
SELECT customer_id, snapshot_date, {decimal_cast_sql("score", "DECIMAL(5, 4)")} AS churn_score, run_id
FROM ({CHURN_LABEL}) LEFT JOIN (
    SELECT * FROM churn_predictions JOIN model_runs USING (run_id)
    WHERE score BETWEEN 0 AND 1 AND lower(status) = 'finished'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY scored_at DESC NULLS LAST, score DESC, run_id DESC) = 1
) USING (customer_id, snapshot_date)
"""

CUSTOMER_OVERVIEW = f"""
WITH history AS (
    SELECT customer_id, count(*) AS orders, min(day) AS first_order, max(day) AS last_order, sum(worth) AS spend
    FROM ({_ORDERS}) GROUP BY ALL),
bought AS (
    SELECT customer_id, count(*) AS codes, first(stock_code ORDER BY units DESC, stock_code) AS favourite_code
    FROM (SELECT customer_id, stock_code, sum(quantity) AS units FROM ({SALES})
          WHERE stock_code IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT customer_id, country, coalesce(orders, 0) AS order_count, first_order, last_order,
       coalesce(spend, 0)::DECIMAL(28, 2) AS revenue, coalesce(codes, 0) AS product_count, favourite_code,
       first_order IS NOT NULL AND (first_purchase IS NULL OR first_purchase > first_order) AS first_purchase_stale
FROM stored_customers LEFT JOIN history USING (customer_id) LEFT JOIN bought USING (customer_id)
"""

_SNAPSHOT_SEGMENTS = f"""
WITH graded AS (
    SELECT *, (1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers)::INT AS r_grade,
           (1 + 5 * (rank() OVER (peers ORDER BY frequency) - 1) // count(*) OVER peers)::INT AS f_grade,
           (1 + 5 * (rank() OVER (peers ORDER BY monetary_value) - 1) // count(*) OVER peers)::INT AS m_grade
    FROM ({SNAPSHOT_FEATURES}) WINDOW peers AS (PARTITION BY snapshot_date))
SELECT *, CASE WHEN r_grade >= 4 AND f_grade >= 4 THEN 'best' WHEN r_grade <= 2 AND f_grade >= 4 THEN 'at_risk'
               WHEN r_grade <= 2 THEN 'lapsed' ELSE 'regular' END AS segment
FROM graded
"""

RFM_SEGMENTS = f"""
SELECT customer_id, r_grade, f_grade, m_grade, segment
FROM ({_SNAPSHOT_SEGMENTS}) WHERE snapshot_date = DATE '2023-10-01'
"""

SEGMENT_MIGRATION = f"""
WITH segments AS ({_SNAPSHOT_SEGMENTS}),
moves AS (
    SELECT coalesce(earlier.segment, 'new') AS from_segment, later.segment AS to_segment, count(*) AS customers,
           coalesce(sum(later.monetary_value), 0)::DECIMAL(28, 2) AS monetary_value
    FROM (FROM segments WHERE snapshot_date = DATE '2023-10-01') AS later
    LEFT JOIN (FROM segments WHERE snapshot_date = DATE '2023-07-01') AS earlier USING (customer_id) GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM moves
"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month FROM ({_ORDERS}))
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(worth)::DECIMAL(28, 2) AS revenue
FROM placed JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
     USING (cohort_month)
GROUP BY 1, 2, 3
"""

REPURCHASE_SURVIVAL = f"""
WITH waits AS (
    SELECT lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day,
           (coalesce(next_day, {LAST_ORDER_DATE}) - day)::INT AS wait_days
    FROM (SELECT DISTINCT customer_id, day FROM ({_ORDERS}))),
lengths AS (
    SELECT wait_days, (SELECT count(*) FROM waits AS other WHERE other.wait_days >= done.wait_days) AS waiting,
           repurchased
    FROM (SELECT wait_days, count(*) AS repurchased FROM waits WHERE next_day IS NOT NULL GROUP BY ALL) AS done)
SELECT *, product(1 - repurchased / waiting) OVER (ORDER BY wait_days) AS still_away FROM lengths
"""

ACTIVE_CUSTOMERS_DAILY = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM stored_orders),
known AS (
    SELECT calendar_date, customer_id, calendar_date - max(day) AS away, calendar_date - min(day) AS age
    FROM calendar LEFT JOIN ({_ORDERS}) ON day <= calendar_date GROUP BY calendar_date, customer_id)
SELECT calendar_date, count(*) FILTER (away = 0) AS buyers, count(*) FILTER (away < 30) AS active_30,
       count(*) FILTER (away < 90) AS active_90, count(*) FILTER (age = 0) AS new_customers,
       count(*) FILTER (away = 90) AS lapsed
FROM known GROUP BY ALL
"""

REVENUE_AT_RISK = f"""
WITH scores AS (
    SELECT customer_id, {decimal_cast_sql("score", "DECIMAL(5, 4)")} AS churn_score FROM churn_predictions
    WHERE snapshot_date = DATE '2023-09-01' AND score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC NULLS LAST, score DESC) = 1),
spend AS (
    SELECT customer_id, sum(worth)::DECIMAL(28, 2) AS yearly_spend FROM ({SALES})
    WHERE DATE '2023-09-01' - invoice_date::DATE BETWEEN 1 AND 365 GROUP BY ALL),
risks AS (
    SELECT coalesce(country, '') AS country, customer_id, churn_score, yearly_spend,
           (churn_score * yearly_spend)::DECIMAL(34, 6) AS at_risk
    FROM stored_customers JOIN scores USING (customer_id) JOIN spend USING (customer_id))
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY at_risk DESC, customer_id))::INT AS place,
       customer_id, churn_score, yearly_spend, at_risk
FROM risks WHERE at_risk > 0 QUALIFY place <= 100
"""
