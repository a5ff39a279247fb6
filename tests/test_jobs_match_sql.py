"""Compare every job expressible in SQL with its DuckDB reference query on typical, edge-case and empty datasets."""

import json
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow.compute as pc
import pytest

from tests.comparing import assert_frames_equal, query
from tillroll.plans import customers_sql, demand_sql, discover_jobs, models_sql

JOBS = discover_jobs()
REFERENCE_SQL = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}
DRIFT_SQL = {
    "feature_drift_psi": models_sql.FEATURE_STABILITY,
    "score_drift_psi": models_sql.SCORE_STABILITY,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected tests' jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    selected_jobs = (
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name):
    return running[name].result()


def drop_surrogate_key(table, key_column: str):
    """Assert that the surrogate key is positive and unique, then drop it because its exact values are arbitrary."""
    assert all(value > 0 for value in table[key_column].to_pylist())
    assert len(pc.unique(table[key_column])) == table.num_rows
    return table.drop_columns(key_column)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(data_dir, name, result):
    assert_frames_equal(result, query(data_dir, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", ["customer_features"])
def test_feature_mart_matches_reference_sql(data_dir, result):
    expected = query(data_dir, customers_sql.SNAPSHOT_FEATURES).drop_columns(
        ["purchases", "cancellations"]
    )
    assert_frames_equal(drop_surrogate_key(result, "feature_id"), expected)


@pytest.mark.parametrize("name", ["demand_weekly"])
def test_demand_mart_matches_reference_sql(data_dir, result):
    assert_frames_equal(
        drop_surrogate_key(result, "demand_id"),
        query(data_dir, demand_sql.WEEKLY_SALES),
    )


@pytest.mark.parametrize("name", DRIFT_SQL)
def test_drift_matches_reference_sql(data_dir, name, result):
    assert_frames_equal(
        result.drop_columns("details"), query(data_dir, DRIFT_SQL[name])
    )
    assert all(
        len(json.loads(details)["counts"]) == 12
        for details in result["details"].to_pylist()
    )
