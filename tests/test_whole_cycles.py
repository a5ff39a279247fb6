"""End-to-end tests comparing jobs that chain several loads or merges with the same steps in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from tests.comparing import assert_frames_equal
from tillroll.plans import (
    customers_sql,
    demand_sql,
    models_sql,
    warehouse,
    warehouse_sql,
)
from tillroll.sources.dataset import SCHEMAS

LOAD_SQL = {
    "stored_customers": warehouse_sql.LOAD_CUSTOMERS,
    "stored_products": warehouse_sql.LOAD_PRODUCTS,
    "stored_orders": warehouse_sql.LOAD_ORDERS,
    "stored_order_items": warehouse_sql.LOAD_ORDER_ITEMS,
}
JOBS = {
    warehouse.ingest_and_refresh_marts: {},
    warehouse.ingest_to_database: {"first_deliveries": 3},
    warehouse.publish_marts_to_database: {},
}


@pytest.fixture(scope="module")
def running(spark, awkward_dir):
    """Run the jobs concurrently, because each one leaves most cores idle on small tables."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            job: pool.submit(job, spark, awkward_dir, **options)
            for job, options in JOBS.items()
        }


@pytest.fixture
def db(awkward_dir):
    with duckdb.connect() as connection:
        for table_name in ("invoice_lines", *SCHEMAS):
            connection.execute(
                f"CREATE TABLE {table_name} AS FROM '{awkward_dir}/{table_name}.parquet'"
            )
        yield connection


def load(db) -> None:
    for table_name, load_result in {
        table_name: pa.table(db.sql(sql)) for table_name, sql in LOAD_SQL.items()
    }.items():
        db.register(
            "added",
            load_result.filter(load_result["is_new"]).select(
                db.table(table_name).columns
            ),
        )
        db.execute(f"INSERT INTO {table_name} FROM added")


def test_feature_refresh_matches_full_rebuild_and_reports_changes(running, db):
    def build_features_sql(months: int) -> str:
        snapshot_sql = customers_sql.snapshot_features_sql(months)
        return f"SELECT * EXCLUDE (purchases, cancellations, churn_score) FROM ({snapshot_sql})"

    db.execute(f"CREATE TABLE earlier AS {build_features_sql(12)}")
    load(db)
    db.execute(
        "INSERT INTO cancelled_lines SELECT * EXCLUDE delivery_no FROM invoice_lines WHERE invoice_no LIKE 'C%'"
    )
    expected = db.sql(
        f"""
        SELECT later.*, CASE WHEN earlier.customer_id IS NULL THEN 'inserted'
                             WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS outcome
        FROM ({build_features_sql(36)}) AS later LEFT JOIN earlier USING (customer_id, snapshot_date)"""
    )
    assert len(expected.unique("outcome")) == 3
    assert_frames_equal(
        running[warehouse.ingest_and_refresh_marts].result(), pa.table(expected)
    )


def test_incremental_database_loads_match_reference_sql(running, db):
    db.execute(
        "ALTER TABLE invoice_lines RENAME TO all_lines;"
        + "".join(f"TRUNCATE {table_name};" for table_name in LOAD_SQL)
    )
    for delivery_filter in ("<= 3", "> 3"):
        db.execute(
            f"CREATE OR REPLACE TABLE invoice_lines AS FROM all_lines WHERE delivery_no {delivery_filter}"
        )
        load(db)
    expected = db.sql(
        """
        SELECT item_id, order_id, invoice_no, invoice_date, customer_id, o.country, first_purchase, stock_code,
               description, p.unit_price AS list_price, is_active, quantity, i.unit_price,
               (quantity * i.unit_price)::DECIMAL(12, 2) AS line_total
        FROM stored_order_items AS i JOIN stored_orders AS o USING (order_id)
        JOIN stored_customers USING (customer_id) LEFT JOIN stored_products AS p USING (stock_code)"""
    )
    assert_frames_equal(
        running[warehouse.ingest_to_database].result(), pa.table(expected)
    )


def test_published_mart_control_totals_match_reference_sql(running, db):
    mart_queries = {
        "customer_features": f"""
            SELECT f.* EXCLUDE (purchases, cancellations, churn_score), s.churn_score
            FROM ({customers_sql.SNAPSHOT_FEATURES}) AS f SEMI JOIN stored_customers USING (customer_id)
            JOIN ({customers_sql.APPLY_CHURN_SCORES}) AS s USING (customer_id, snapshot_date)""",
        "demand_weekly": f"FROM ({demand_sql.APPLY_DEMAND_FORECASTS}) SEMI JOIN stored_products USING (stock_code)",
        "model_runs": "SELECT * RENAME (tracker_run_id AS mlflow_run_id) FROM model_runs",
        "drift_reports": models_sql.SCORE_STABILITY,
    }
    numeric_expr_by_type = {
        "VARCHAR": "length({})",
        "DATE": "{} - DATE '1970-01-01'",
        "TIMESTAMP": "{}::DATE - DATE '1970-01-01'",
    }
    control_total_queries = []
    for table_name, sql in mart_queries.items():
        db.execute(f"CREATE TABLE sent_{table_name} AS {sql}")
        control_total_queries += [
            f"""SELECT '{table_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                       count(*) - count({column}) AS null_count,
                       coalesce(sum(({numeric_expr_by_type.get(data_type, "{}").format(column)})::DECIMAL(38, 6)), 0) AS value_sum
                FROM sent_{table_name}"""
            for column, data_type, *_ in db.sql(
                f"DESCRIBE sent_{table_name}"
            ).fetchall()
        ]
    assert_frames_equal(
        running[warehouse.publish_marts_to_database].result(),
        pa.table(db.sql(" UNION ALL ".join(control_total_queries))),
    )
