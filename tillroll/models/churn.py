"""Train, tune and apply churn probability models using the six features in the feature mart."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.ml import Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import SHARE_TYPE
from tillroll.marts.customer_features import FEATURES
from tillroll.models.evaluation import compute_classifier_metrics
from tillroll.models.registry import Run, log_runs, model_location
from tillroll.models.training import repartition_deterministically
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.parallel import run_in_parallel
from tillroll.warehouse.store import Warehouse

MODEL_FAMILIES = {
    "linear": (
        classification.LogisticRegression,
        classification.LogisticRegressionModel,
    ),
    "tree": (
        classification.DecisionTreeClassifier,
        classification.DecisionTreeClassificationModel,
    ),
    "forest": (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
    ),
    "boosted": (classification.GBTClassifier, classification.GBTClassificationModel),
}
# A feature is null only when it overflowed its column type.
_OVERFLOW_FILL_VALUE = 1e10
_METADATA_SCHEMA = "family STRING, examples BIGINT, churn_share DOUBLE"


@dataclass(frozen=True)
class ModelConfig:
    """A model family and its hyperparameters."""

    name: str
    family: str
    settings: Mapping[str, Any]


LINEAR_CONFIG = ModelConfig("logistic", "linear", {"regParam": 0.001})
FOREST_CONFIG = ModelConfig(
    "random_forest",
    "forest",
    {"numTrees": 30, "maxDepth": 5, "minInstancesPerNode": 10, "seed": 7},
)
CANDIDATE_CONFIGS = (
    LINEAR_CONFIG,
    ModelConfig("logistic_ridge", "linear", {"regParam": 0.1}),
    ModelConfig(
        "logistic_elastic_net",
        "linear",
        {"regParam": 0.02, "elasticNetParam": 0.5, "maxIter": 30},
    ),
    ModelConfig(
        "decision_tree", "tree", {"maxDepth": 4, "minInstancesPerNode": 20, "seed": 7}
    ),
    FOREST_CONFIG,
    ModelConfig(
        "boosted_trees",
        "boosted",
        {"maxIter": 10, "stepSize": 0.2, "maxDepth": 2, "seed": 7},
    ),
)


def log_scaled_features() -> Column:
    """Return the features as an array, log-scaled so that a few very large customers do not dominate."""
    values = (
        F.coalesce(F.col(name).cast("double"), F.lit(_OVERFLOW_FILL_VALUE))
        for name in FEATURES
    )
    return F.array(*(F.log1p(F.greatest(value, F.lit(0.0))) for value in values))


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn model. Predicts the constant ``churn_share`` unless the training data had both classes."""

    family: str
    examples: int
    churn_share: float
    classifier: Model | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1], rounded to remove floating-point noise from summation order."""
        if self.classifier is None:
            return df.withColumn("score", F.lit(self.churn_share))
        predictions = self.classifier.transform(
            df.withColumn("features", array_to_vector(log_scaled_features()))
        )
        return predictions.select(
            *df.columns, F.round(vector_to_array("probability")[1], 8).alias("score")
        )

    def save(self, spark: SparkSession, location: str) -> None:
        if self.classifier is not None:
            self.classifier.save(f"{location}/classifier")
        create_arrow_dataframe(
            spark, [(self.family, self.examples, self.churn_share)], _METADATA_SCHEMA
        ).write.json(f"{location}/card")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ChurnModel:
        family, num_examples, churn_share = (
            spark.read.schema(_METADATA_SCHEMA).json(f"{location}/card").first()
        )
        has_classifier = num_examples and 0 < churn_share < 1
        classifier = (
            MODEL_FAMILIES[family][1].load(f"{location}/classifier")
            if has_classifier
            else None
        )
        return cls(family, num_examples, churn_share, classifier)


def train(
    warehouse: Warehouse, snapshot: date, config: ModelConfig = LINEAR_CONFIG
) -> str:
    """Fit a model on one snapshot of the feature mart, save it, log the run, and return the run ID."""
    return train_per_snapshot(warehouse, [snapshot], config)[snapshot]


def train_per_snapshot(
    warehouse: Warehouse,
    snapshots: Collection[date],
    config: ModelConfig = LINEAR_CONFIG,
) -> dict[date, str]:
    """Train, save and log one model per snapshot in parallel, and return the run IDs by snapshot."""
    tasks = [
        partial(_fit_and_save, warehouse, snapshot, [config]) for snapshot in snapshots
    ]
    runs = [run for (run,) in run_in_parallel(warehouse.spark, tasks)]
    if runs:
        log_runs(warehouse, runs)
    return {snapshot: run.run_id for snapshot, run in zip(snapshots, runs, strict=True)}


def load_model(warehouse: Warehouse, run_id: str) -> ChurnModel:
    """Load the model saved by a logged run."""
    return ChurnModel.load(warehouse.spark, model_location(warehouse, run_id))


def score_snapshots(
    warehouse: Warehouse, model: ChurnModel, snapshots: Sequence[date]
) -> DataFrame:
    """Write churn scores to the given snapshot partitions of the feature mart and return those partitions."""
    mart = warehouse.customer_features
    scored_df = model.score(mart.read(partitions=snapshots))
    mart.replace_partitions(
        scored_df.withColumn("churn_score", F.col("score").cast(SHARE_TYPE))
    )
    return mart.read(partitions=snapshots)


def tune(
    warehouse: Warehouse,
    train_date: date,
    validation_date: date,
    candidates: Sequence[ModelConfig] = CANDIDATE_CONFIGS,
) -> tuple[Run, ChurnModel]:
    """Train, save and log each candidate, and return the run and model with the best AUC on a later snapshot.

    On a tie, or when AUC is undefined, the first candidate is selected.
    """
    runs = _fit_and_save(warehouse, train_date, candidates)
    loaded_models = run_in_parallel(
        warehouse.spark, [partial(load_model, warehouse, run.run_id) for run in runs]
    )
    models = {run.run_id: model for run, model in zip(runs, loaded_models, strict=True)}

    validation_df = _read_labelled_rows(warehouse, validation_date).withColumnRenamed(
        "churn_label", "churned"
    )
    scores = [
        model.score(validation_df).withColumn("run_id", F.lit(run_id))
        for run_id, model in models.items()
    ]
    auc_by_run = dict(
        compute_classifier_metrics(reduce(DataFrame.union, scores), ["run_id"])
        .select("run_id", "auc")
        .collect()
    )
    validated_runs = [
        replace(
            run,
            metrics={**run.metrics, "validation_auc": auc_by_run.get(run.run_id)},
            parameters={**run.parameters, "validated_on": validation_date},
        )
        for run in runs
    ]
    log_runs(warehouse, validated_runs)
    best_run = max(validated_runs, key=lambda run: run.metrics["validation_auc"] or 0)
    return best_run, models[best_run.run_id]


def _read_labelled_rows(warehouse: Warehouse, snapshot: date) -> DataFrame:
    return warehouse.customer_features.read(partitions=[snapshot]).filter(
        F.col("churn_label").isNotNull()
    )


def _fit_and_save(
    warehouse: Warehouse, snapshot: date, candidates: Sequence[ModelConfig]
) -> list[Run]:
    """Fit the candidates in parallel on the labelled rows of one snapshot, and save them.

    Models are always reloaded before use. A newly fitted model references its session through its
    training summary, which Spark 4.1 cannot serialize to executors once that session has observed metrics.
    """
    labelled_df = _read_labelled_rows(warehouse, snapshot)
    num_rows, num_churned = labelled_df.agg(
        F.count("*"), F.count_if("churn_label")
    ).first()
    churn_share, train_df = num_churned / num_rows if num_rows else 0.5, None
    if 0 < num_churned < num_rows:
        inputs = labelled_df.select(
            "customer_id",
            log_scaled_features().alias("inputs"),
            F.col("churn_label").cast("double"),
        )
        train_df = repartition_deterministically(
            inputs, ["customer_id"], num_rows
        ).select(
            array_to_vector("inputs").alias("features"),
            F.col("churn_label").alias("label"),
        )

    def fit(config: ModelConfig) -> Run:
        classifier = (
            MODEL_FAMILIES[config.family][0](**config.settings).fit(train_df)
            if train_df
            else None
        )
        run = Run(
            f"churn_{config.family}",
            {"train_rows": num_rows, "churn_share": churn_share},
            {
                "candidate": config.name,
                "features": FEATURES,
                "trained_on": snapshot,
                **config.settings,
            },
        )
        model = ChurnModel(config.family, num_rows, churn_share, classifier)
        model.save(warehouse.spark, model_location(warehouse, run.run_id))
        return run

    return run_in_parallel(
        warehouse.spark, [partial(fit, config) for config in candidates]
    )
