"""Item-to-item collaborative filtering on products ordered together (Linden, Smith and York, 2003).

The model consists of two tables: each product's nearest neighbours and a popularity ranking. Candidates
come only from these tables, which avoids scoring every customer against the whole catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.baskets import ItemsetCounter
from tillroll.functions.dates import timestamp_ntz_lit
from tillroll.marts.sales import sales
from tillroll.models.registry import Run, log_runs, model_location
from tillroll.operators.ordering import add_row_numbers, top_per_group
from tillroll.runtime.scratch import materialize
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.runtime.tally import WriteMetrics, row_count
from tillroll.warehouse.store import Warehouse

# A vote is bit-packed into a bigint. From high to low bits: popularity rank, owned flag, confidence in millionths.
_RANK_SHIFT = 21
_OWNED_FLAG = 1 << (_RANK_SHIFT - 1)
_SCORE_SCALE = 1_000_000
_VOTES_PER_TASK = 3_000_000


def recommend(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    cutoff_date: date,
    count: int = 10,
    num_neighbours: int = 20,
    min_baskets: int = 3,
) -> DataFrame:
    """Recommend the top ``count`` unpurchased products to each customer with purchases before ``cutoff_date``.

    A product's neighbours are the ``num_neighbours`` products most often ordered with it, at least ``min_baskets``
    times. A candidate's score sums its confidence over the customer's products: the fraction of each product's
    orders that contain the candidate. A popularity term, too small to outweigh this, breaks ties and pads
    short lists. The model is saved and logged.
    """
    training_orders = orders.filter(
        F.col("customer_id").isNotNull()
        & (F.col("invoice_date") < timestamp_ntz_lit(cutoff_date))
    )
    purchases = materialize(
        sales(training_orders, items).select("customer_id", "order_id", "stock_code")
    )
    write_metrics = row_count()
    customer_products = materialize(
        purchases.select("customer_id", "stock_code").distinct(), write_metrics
    )

    parameters = {
        "before": cutoff_date,
        "neighbours": num_neighbours,
        "min_baskets": min_baskets,
    }
    run = Run("product_neighbours", {"train_rows": write_metrics["rows"]}, parameters)
    location = model_location(warehouse, run.run_id)
    _find_neighbours(purchases, num_neighbours, min_baskets).write.parquet(
        f"{location}/neighbours"
    )
    popularity = add_row_numbers(
        customer_products.groupBy("stock_code").count(),
        [F.desc("count"), "stock_code"],
        "rank",
    )
    popularity.write.parquet(f"{location}/popularity")
    log_runs(warehouse, [run])
    return recommend_from_saved_model(location, customer_products, count)


def recommend_from_saved_model(
    location: str, customer_products: DataFrame, count: int = 10
) -> DataFrame:
    """Apply a saved model to distinct rows of ``customer_id`` and ``stock_code``.

    Each purchase is shuffled by customer as a single row holding its product's votes. Votes are exploded,
    summed and ranked within the partition, so only the top candidates are shuffled again. The data per
    customer is bounded by the model size.
    """
    spark = customer_products.sparkSession
    ranks = spark.read.parquet(f"{location}/popularity").select("stock_code", "rank")
    write_metrics = WriteMetrics(
        products=F.count("*"), most_votes=F.zeroifnull(F.max(F.array_size("votes")))
    )
    product_votes = materialize(
        _build_product_votes(spark.read.parquet(f"{location}/neighbours"), ranks),
        write_metrics,
    )
    # A sort-merge join keeps a product's rows adjacent, so their identical vote arrays compress well in the shuffle.
    customer_votes = customer_products.join(
        product_votes.hint("merge"), "stock_code"
    ).drop("stock_code")
    # For a customer with n products, the n + ``count`` most popular include at least ``count`` unpurchased ones.
    popularity_votes = F.transform(
        F.sequence(
            F.lit(1),
            F.least(F.col("count") + count, F.lit(write_metrics["products"] or 1)),
        ),
        _encode_rank,
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        customer_products.count()
        * (write_metrics["most_votes"] + 1)
        // _VOTES_PER_TASK,
    )
    vote = F.col("vote")
    candidates = (
        customer_votes.unionByName(
            customer_products.groupBy("customer_id").count(), allowMissingColumns=True
        )
        .repartition(num_partitions, "customer_id")
        .select(
            "customer_id",
            F.explode(F.coalesce("votes", popularity_votes)).alias("vote"),
        )
        .groupBy("customer_id", F.shiftright(vote, _RANK_SHIFT).alias("rank"))
        .agg(
            F.sum(vote.bitwiseAND(_OWNED_FLAG - 1)).alias("shares"),
            F.max(vote.bitwiseAND(_OWNED_FLAG)).alias("owned"),
        )
        .filter("owned = 0")
        .select(
            "customer_id",
            "rank",
            (F.col("shares") / _SCORE_SCALE + 1e-7 / F.col("rank")).alias("score"),
        )
    )
    # Ties are broken by stock_code, so keep all candidates tied at the cutoff until the join adds that column.
    score_rank = F.rank().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"))
    )
    top_candidates = (
        candidates.withColumn("standing", score_rank)
        .filter(F.col("standing") <= count)
        .join(ranks, "rank")
    )
    recommendations = top_per_group(
        top_candidates, ["customer_id"], [F.desc("score"), "stock_code"], count
    )
    return recommendations.select("customer_id", "place", "stock_code", "score")


def _encode_rank(rank: Column) -> Column:
    return F.shiftleft(rank.cast("long"), _RANK_SHIFT)


def _build_product_votes(neighbours: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build each product's ``votes`` array: one vote per neighbour, plus one that excludes the product as owned."""
    ranked_neighbours = neighbours.join(ranks.toDF("neighbour", "rank"), "neighbour")
    neighbour_votes = ranked_neighbours.select(
        "stock_code",
        _encode_rank(F.col("rank")) + (F.col("share") * _SCORE_SCALE).cast("long"),
    )
    exclusion_votes = ranks.select(
        "stock_code", (_encode_rank(F.col("rank")) + _OWNED_FLAG).alias("vote")
    )
    return (
        exclusion_votes.union(neighbour_votes)
        .groupBy("stock_code")
        .agg(F.collect_list("vote").alias("votes"))
    )


def _find_neighbours(purchases: DataFrame, count: int, min_baskets: int) -> DataFrame:
    """Return each product's top ``count`` neighbours by confidence (``share``).

    Confidence is stored as a decimal so that sums do not depend on summation order.
    """
    pairs = ItemsetCounter(purchases, min_baskets).pairs
    pair_structs = [
        F.struct(
            F.col(f"code_{source}").alias("stock_code"),
            F.col(f"code_{target}").alias("neighbour"),
            (F.col("together") / F.col(f"support_{source}"))
            .cast("decimal(7,6)")
            .alias("share"),
        )
        for source, target in ("ab", "ba")
    ]
    directed_pairs = pairs.select(F.inline(F.array(*pair_structs)))
    return top_per_group(
        directed_pairs, ["stock_code"], [F.desc("share"), "neighbour"], count
    ).drop("place")
