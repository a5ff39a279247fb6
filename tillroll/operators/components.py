"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.runtime.scratch import materialize
from tillroll.runtime.tally import row_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a neighbour in ``edges`` (``a``, ``b``) with the smallest ID in its ``component``.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of topology, so long chains and large
    hubs both converge in a logarithmic number of iterations, each over fewer edges than the last.
    """
    edges, edge_count = _normalize_edges(edges)
    mappings = []
    while edge_count:
        mappings.append(materialize(_choose_targets(edges, seed=len(mappings))))
        edges, edge_count = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    if not mappings:
        return edges.toDF("node", "component")

    roots = mappings.pop()
    while mappings:
        roots = _relabel_nodes(mappings.pop(), "target", roots)
    roots = materialize(roots)
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, ["target"], "inner").select(
        "node", "component"
    )


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate undirected edges, and return the materialised edges and their count."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    metrics = row_count()
    return (
        materialize(
            edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(),
            metrics,
        ),
        metrics["rows"],
    )


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("node"))
        for name in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_moved_to"), [column])
    return joined.withColumn(column, F.coalesce("_moved_to", column)).drop("_moved_to")
