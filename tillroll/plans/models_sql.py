"""DuckDB SQL equivalents of the model evaluation and drift jobs."""

from tillroll.plans.cleaning_sql import decimal_cast_sql
from tillroll.plans.customers_sql import LAST_ORDER_DATE, SNAPSHOT_FEATURES
from tillroll.plans.sales_sql import SALES

_OUTCOMES = f"""
SELECT *, NOT EXISTS (FROM stored_orders AS o WHERE o.customer_id = p.customer_id
                      AND invoice_date >= snapshot_date AND invoice_date < snapshot_date + 90) AS churned
FROM (SELECT * FROM churn_predictions
      WHERE run_id IS NOT NULL AND customer_id IS NOT NULL AND score BETWEEN 0 AND 1
        AND snapshot_date + 89 <= {LAST_ORDER_DATE}
      QUALIFY row_number() OVER (
          PARTITION BY run_id, customer_id, snapshot_date ORDER BY scored_at DESC NULLS LAST, score DESC) = 1) AS p
"""

CHURN_RUN_METRICS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mid_rank
    FROM ({_OUTCOMES})),
counted AS (
    SELECT run_id, count(*) AS predictions, count(*) FILTER (churned AND score >= 0.5) AS true_positives,
           count(*) FILTER (NOT churned AND score >= 0.5) AS false_positives,
           count(*) FILTER (churned AND score < 0.5) AS false_negatives,
           count(*) FILTER (churned) AS lost, sum(mid_rank) FILTER (churned) AS rank_sum
    FROM ranked GROUP BY ALL)
SELECT * EXCLUDE (lost, rank_sum), true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
       true_positives / nullif(lost, 0) AS recall_score,
       (rank_sum - lost * (lost + 1) / 2) / nullif(lost * (predictions - lost), 0) AS auc
FROM counted
"""

CHURN_LIFT_DECILES = f"""
WITH placed AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY run_id ORDER BY score DESC, customer_id, snapshot_date) - 1)
              // count(*) OVER (PARTITION BY run_id) + 1 AS tenth
    FROM ({_OUTCOMES})),
deciles AS (
    SELECT run_id, tenth::INT AS decile, count(*) AS predictions, count(*) FILTER (churned) AS churned,
           avg(score) AS mean_score
    FROM placed GROUP BY 1, 2)
SELECT *, churned / predictions AS churn_rate,
       churn_rate * sum(predictions) OVER run / nullif(sum(churned) OVER run, 0) AS lift,
       sum(churned) OVER (run ORDER BY decile) / nullif(sum(churned) OVER run, 0) AS captured_share
FROM deciles WINDOW run AS (PARTITION BY run_id)
"""

DEMAND_RUN_METRICS = f"""
WITH forecasts AS (
    SELECT * FROM demand_predictions
    WHERE run_id IS NOT NULL AND stock_code IS NOT NULL AND predicted_units IS NOT NULL
      AND isodow(week_start) = 1 AND week_start + 6 <= {LAST_ORDER_DATE}
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY run_id, stock_code, week_start)),
compared AS (
    SELECT *, coalesce(sold, 0) AS actual, predicted_units - actual AS miss
    FROM forecasts LEFT JOIN (SELECT stock_code, week_start, sum(quantity) AS sold FROM ({SALES}) GROUP BY ALL)
         USING (stock_code, week_start))
SELECT run_id, count(*) AS predictions, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse, avg(miss) AS bias,
       avg((actual BETWEEN predicted_lower AND predicted_upper)::INT)
           FILTER (predicted_lower IS NOT NULL AND predicted_upper IS NOT NULL) AS coverage
FROM compared GROUP BY ALL
"""


def _psi_sql(source_query: str, subject_alias: str, baseline_expr: str) -> str:
    """Build a PSI query over ``source_query`` (subject, report_date, x), omitting the report details."""
    return f"""
    WITH observed AS (SELECT *, report_date = {baseline_expr} AS is_baseline FROM ({source_query})),
    ranges AS (SELECT subject, min(x) AS lo, max(x) AS hi FROM observed WHERE is_baseline GROUP BY ALL),
    binned AS (
        SELECT *, CASE WHEN x < lo THEN 0 WHEN x > hi THEN 11 WHEN x = hi THEN 10
                       ELSE ((x - lo) * 100000)::HUGEINT // ((hi - lo) * 10000)::HUGEINT + 1 END AS own_bin,
               unnest(range(12)) AS bin
        FROM observed JOIN ranges USING (subject)),
    shares AS (
        SELECT subject, report_date, is_baseline, bin, greatest(avg((own_bin = bin)::INT), 0.0001) AS part
        FROM binned GROUP BY ALL)
    SELECT subject AS {subject_alias}, a.report_date,
           sum((a.part - e.part) * ln(a.part / e.part))::DECIMAL(8, 6) AS psi_score, psi_score > 0.2 AS drift_detected
    FROM shares AS a JOIN shares AS e USING (subject, bin) WHERE e.is_baseline GROUP BY 1, 2
    """


def feature_stability_sql(baseline_date: str) -> str:
    features = (
        "recency_days",
        "frequency",
        "monetary_value",
        "avg_order_value",
        "return_rate",
        "days_active",
    )
    values = ", ".join(f"{name}::DECIMAL(24, 4)" for name in features)
    unpivot_query = f"""
    SELECT * FROM (SELECT snapshot_date AS report_date, unnest({list(features)}) AS subject, unnest([{values}]) AS x
                   FROM ({SNAPSHOT_FEATURES}))
    WHERE x IS NOT NULL"""
    return _psi_sql(unpivot_query, "feature", f"DATE '{baseline_date}'")


FEATURE_STABILITY = feature_stability_sql("2023-01-01")

SCORE_STABILITY = _psi_sql(
    f"""
    SELECT model_name AS subject, snapshot_date AS report_date, {decimal_cast_sql("score", "DECIMAL(24, 4)")} AS x
    FROM churn_predictions JOIN model_runs USING (run_id)
    WHERE COLUMNS(['customer_id', 'snapshot_date', 'model_name']) IS NOT NULL
      AND score BETWEEN 0 AND 1 AND lower(status) = 'finished'
    QUALIFY row_number() OVER (
        PARTITION BY model_name, customer_id, snapshot_date ORDER BY scored_at DESC NULLS LAST, score DESC) = 1
    """,
    "model_name",
    "min(report_date) OVER (PARTITION BY subject)",
)

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"

BEST_MODEL_RUNS = f"""
WITH parsed AS (
    SELECT *, json_extract(TRY_CAST(metrics AS JSON), '$.val_loss') AS loss,
           json_extract(TRY_CAST(metrics AS JSON), '$.fold_losses[*]') AS folds,
           json_extract(TRY_CAST(parameters AS JSON), '$.max_depth') AS depth,
           json_extract(TRY_CAST(parameters AS JSON), '$.history.weeks') AS weeks
    FROM model_runs WHERE model_name IS NOT NULL AND lower(status) = 'finished')
SELECT model_name,
       (row_number() OVER (
           PARTITION BY model_name ORDER BY loss::DOUBLE, run_date DESC NULLS LAST, run_id))::INT AS place,
       run_id, loss::DOUBLE AS val_loss,
       list_avg([TRY_CAST(fold AS DOUBLE) FOR fold IN folds IF json_type(fold) IN {_JSON_NUMERIC_TYPES}]) AS mean_fold_loss,
       CASE WHEN json_type(depth) IN {_JSON_INTEGER_TYPES} THEN TRY_CAST(depth AS INT) END AS max_depth,
       CASE WHEN json_type(weeks) IN {_JSON_INTEGER_TYPES} THEN TRY_CAST(weeks AS INT) END AS history_weeks
FROM parsed WHERE json_type(loss) IN {_JSON_NUMERIC_TYPES} QUALIFY place <= 3
"""
