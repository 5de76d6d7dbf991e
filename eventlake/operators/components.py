"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the smallest hash. On average this removes
a constant fraction of the nodes regardless of graph shape, so even a long chain converges in a
logarithmic number of progressively smaller iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from eventlake.operators.joins import find_hot_keys, lookup_with_hot_keys
from eventlake.sources.workspace import materialize, materialize_counted

# A high-degree node adopts the smallest hash among its neighbours. Reusing the seed lets them all
# merge into it in the next iteration, while periodic reseeding keeps chains shrinking.
_PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another node by an edge (`a`, `b`).

    Each component is labelled with one of its nodes. The graph is contracted until no edges remain.
    Every iteration is materialized to shared scratch storage, so losing an executor costs at most
    one iteration.
    """
    edges, edge_count = materialize_counted(_normalize_edges(edges))
    iterations = []
    while edge_count:
        merges = materialize(
            _choose_merge_targets(edges, seed=len(iterations) // _PASSES_PER_SEED)
        )
        hot_nodes = find_hot_keys(merges, "node", "degree", total=2 * edge_count)
        iterations.append((merges.drop("degree"), hot_nodes))
        edges, edge_count = materialize_counted(_contract_edges(edges, *iterations[-1]))

    labels = edges.toDF("node", "component").limit(0)
    for merges, hot_nodes in reversed(iterations):
        # Nodes only merge into neighbours, so high-degree nodes are also the hot keys of `target`.
        target_labels = labels.withColumnRenamed("node", "target")
        joined = lookup_with_hot_keys(
            merges, target_labels, "target", hot_nodes, spread_by=["node"]
        )
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    min_endpoint = least(rank_by_hash("a"), rank_by_hash("b")).alias("winner")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    target = F.min("winner").node.alias("target")
    return endpoints.groupBy("node").agg(target, count("*").alias("degree"))


def _contract_edges(
    edges: DataFrame, merges: DataFrame, hot_nodes: DataFrame | None
) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        node_mapping = merges.toDF(endpoint, f"new_{endpoint}")
        edges = lookup_with_hot_keys(
            edges, node_mapping, endpoint, hot_nodes, spread_by=[other_endpoint]
        )
    return _normalize_edges(
        edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
    )
