"""The monthly model cycle: measure feature drift, retrain if it exceeds a threshold, and score customers."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.marts.customer_features import CHURN_DAYS
from tillroll.models import churn, drift
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.parallel import run_in_parallel
from tillroll.warehouse.schema import TableSpec, to_ddl
from tillroll.warehouse.store import Warehouse

_PLAN_COLUMNS = {
    "snapshot_date": "DATE",
    "baseline_date": "DATE",
    "max_psi": "DECIMAL(8,6)",
    "retrained": "BOOLEAN",
    "trained_on": "DATE",
}
MODEL_CYCLE = TableSpec(
    "model_cycle",
    {
        **_PLAN_COLUMNS,
        "scored_customers": "BIGINT",
        "mean_score": "DOUBLE",
        "run_id": "STRING",
    },
    key=("snapshot_date",),
    comment="The snapshots that the model cycle has finished",
)


class _CycleStep(NamedTuple):
    snapshot_date: date
    baseline_date: date
    max_psi: Decimal
    retrained: bool
    trained_on: date
    details: str


def run_cycle(
    warehouse: Warehouse, snapshots: Sequence[date], psi_threshold: float = 0.5
) -> DataFrame:
    """Run the cycle on the feature mart's ``snapshots`` in date order and return the cycle log.

    A model is trained at the first snapshot and retrained when any feature's PSI, relative to the snapshot
    of the last training, exceeds ``psi_threshold``. Training uses the latest month with complete labels at
    that point. Logging a snapshot is the final step, so a restart resumes after the last logged snapshot.

    Drift does not depend on the models, so a backlog is planned up front, its models are trained in
    parallel, and snapshots that share a model are scored in one batch.
    """
    features = warehouse.customer_features.read()
    cycle_log = warehouse.table(MODEL_CYCLE)
    last_step = cycle_log.read().orderBy(F.desc("snapshot_date")).first()
    available = {
        day for (day,) in features.select("snapshot_date").distinct().collect()
    }
    pending = sorted(
        day
        for day in available.intersection(snapshots)
        if not last_step or day > last_step.snapshot_date
    )
    steps = list(_plan_steps(features, pending, last_step, psi_threshold))

    run_ids = {last_step.trained_on: last_step.run_id} if last_step else {}
    run_ids |= churn.train_per_snapshot(
        warehouse, {step.trained_on for step in steps if step.retrained}
    )
    for trained_on, model_steps in groupby(steps, lambda step: step.trained_on):
        _score_and_record(warehouse, list(model_steps), run_ids[trained_on])
    return cycle_log.read()


def _plan_steps(
    features: DataFrame,
    pending: list[date],
    last_step: Row | None,
    psi_threshold: float,
) -> Iterator[_CycleStep]:
    @cache
    def compute_drift(baseline_date: date) -> dict[date, Row]:
        later_dates = [snapshot for snapshot in pending if snapshot > baseline_date]
        return _compute_max_drift(
            features.filter(F.col("snapshot_date").isin(baseline_date, *later_dates)),
            baseline_date,
        )

    baseline = last_step and (
        last_step.snapshot_date if last_step.retrained else last_step.baseline_date
    )
    trained_on = last_step and last_step.trained_on
    for snapshot in pending:
        report = compute_drift(baseline or snapshot)[snapshot]
        should_retrain = baseline is None or float(report.max_psi) > psi_threshold
        if should_retrain:
            trained_on = (snapshot - timedelta(CHURN_DAYS)).replace(day=1)
        yield _CycleStep(
            snapshot,
            baseline or snapshot,
            report.max_psi,
            should_retrain,
            trained_on,
            report.details,
        )
        if should_retrain:
            baseline = snapshot


def _compute_max_drift(features: DataFrame, baseline: date) -> dict[date, Row]:
    """Return each snapshot's maximum PSI across features, with per-feature PSI as JSON in ``details``."""
    detail = F.struct("psi_score", F.parse_json("details").alias("bins"))
    by_feature = F.map_from_entries(F.collect_list(F.struct("feature", detail)))
    reports = drift.feature_drift(features, baseline).groupBy("report_date")
    max_drift = reports.agg(
        F.max("psi_score").alias("max_psi"), F.to_json(by_feature).alias("details")
    )
    return {row.report_date: row for row in max_drift.collect()}


def _score_and_record(
    warehouse: Warehouse, steps: list[_CycleStep], run_id: str
) -> None:
    """Score the snapshots that share a model and write their drift reports, then append them to the cycle log."""
    plan_df = create_arrow_dataframe(
        warehouse.spark, steps, to_ddl(_PLAN_COLUMNS | {"details": "STRING"})
    )
    reports = plan_df.select(
        F.lit("churn_cycle").alias("model_name"),
        F.col("snapshot_date").alias("report_date"),
        F.col("max_psi").alias("psi_score"),
        (F.col("max_psi") > drift.DRIFT_LIMIT).alias("drift_detected"),
        "details",
    )

    def score() -> DataFrame:
        snapshots = [step.snapshot_date for step in steps]
        return churn.score_snapshots(
            warehouse, churn.load_model(warehouse, run_id), snapshots
        )

    scored_df, _ = run_in_parallel(
        warehouse.spark,
        [score, lambda: warehouse.drift_reports.insert_missing(reports)],
    )
    score_stats = scored_df.groupBy("snapshot_date").agg(
        F.count("*").alias("scored_customers"),
        F.avg("churn_score").alias("mean_score"),
        F.lit(run_id).alias("run_id"),
    )
    warehouse.table(MODEL_CYCLE).append(plan_df.join(score_stats, "snapshot_date"))
