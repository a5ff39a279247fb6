"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.training import repartition_deterministically
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint
from tillroll.warehouse.schema import TableSpec, to_ddl
from tillroll.warehouse.store import Warehouse

MEASURES = ("recency_days", "frequency", "monetary_value")
CLUSTER_CENTRES = TableSpec(
    "cluster_centres",
    {
        "cluster_no": "INT",
        "customers": "BIGINT",
        "centre": "ARRAY<DOUBLE>",
        "log_means": "ARRAY<DOUBLE>",
        "log_deviations": "ARRAY<DOUBLE>",
    },
    comment="Each segment's centre, and the scaling of log recency, frequency and spend that it lies in",
)

Point = Sequence[float]


def cluster_customers(
    warehouse: Warehouse, rfm: DataFrame, num_clusters: int = 5, starts: int = 4
) -> DataFrame:
    """Return each customer's ``cluster_no``, numbered by ascending spend, and ``distance`` from the cluster centre.

    Features are log-transformed and standardised. The best of ``starts`` seeded k-means runs is kept,
    and its centres and the scaling parameters are saved to ``cluster_centres``.
    """
    log_features = (
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))).alias(name)
        for name in MEASURES
    )
    customers = checkpoint(rfm.select("customer_id", *log_features))
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(1.0)
        for name in MEASURES
    )
    means, stddevs = customers.agg(
        F.array(*map(F.avg, MEASURES)), F.array(*stddev_exprs)
    ).first()
    scaled_features = (
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(MEASURES, means, stddevs, strict=True)
    )
    points = customers.withColumn("point", F.array(*scaled_features))

    centres = _fit_best_centres(points, num_clusters, starts) or [[0.0] * len(MEASURES)]
    distances = F.array(*(_distance(F.lit(list(centre))) for centre in centres))
    assignments = points.withColumn(
        "nearest", F.array_position(distances, F.array_min(distances))
    )
    centroid = F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(MEASURES))))
    clusters = (
        assignments.groupBy("nearest")
        .agg(F.count("*").alias("customers"), centroid.alias("centre"))
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.centre[::-1])

    rows = [
        (cluster_no, c.customers, c.centre, means, stddevs, c.nearest)
        for cluster_no, c in enumerate(clusters, 1)
    ]
    centres_df = create_arrow_dataframe(
        warehouse.spark, rows, to_ddl({**CLUSTER_CENTRES.columns, "nearest": "BIGINT"})
    )
    warehouse.table(CLUSTER_CENTRES).replace(centres_df)
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centres_df), "nearest").select(
        "customer_id", "cluster_no", _distance(F.col("centre")).alias("distance")
    )


def _distance(centre: Column) -> Column:
    return F.sqrt(
        sum((F.col("point")[axis] - centre[axis]) ** 2 for axis in range(len(MEASURES)))
    )


def _fit_best_centres(points: DataFrame, num_clusters: int, starts: int) -> list[Point]:
    """Fit k-means on the distinct points, weighted by customer count, and return the best run's centres.

    If there are at most ``num_clusters`` distinct points, each becomes a centre.
    """
    distinct_points = checkpoint(
        points.groupBy(*MEASURES).agg(
            F.first("point").alias("point"), F.count("*").alias("weight")
        )
    )
    num_points = distinct_points.count()
    if num_points <= num_clusters:
        return sorted(row.point for row in distinct_points.collect())
    examples = repartition_deterministically(
        distinct_points, MEASURES, num_points
    ).select(array_to_vector("point").alias("features"), "weight")

    def fit(seed: int) -> tuple[int, float, int, list[Point]]:
        # The default k-means|| initialisation can yield too few centres on small datasets; random never does.
        init_mode = "k-means||" if seed else "random"
        model = KMeans(
            k=num_clusters,
            weightCol="weight",
            seed=seed,
            initMode=init_mode,
            maxIter=100,
            tol=0.005,
        ).fit(examples)
        num_empty = num_clusters - sum(map(bool, model.summary.clusterSizes))
        return (
            num_empty,
            round(model.summary.trainingCost, 4),
            seed,
            [centre.tolist() for centre in model.clusterCenters()],
        )

    return min(
        run_in_parallel(
            points.sparkSession, [partial(fit, seed) for seed in range(starts)]
        )
    )[-1]
