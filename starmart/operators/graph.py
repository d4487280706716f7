"""Iterative algorithms on undirected graphs, given as a DataFrame of edges ``(a, b)``.

Every step is an aggregation or a join that Spark can split, so even a node with a third of all edges is not a
bottleneck. Intermediate results are checkpointed to shared storage to truncate lineage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from starmart.operators.joins import skew_join
from starmart.runtime import IterationState, materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has a neighbour. A component's ID is one of its node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the smallest
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration regardless of topology,
    so a chain of n nodes takes about log n iterations, each on less data. The first iteration uses the smallest node
    ID instead of the smallest hash, so star graphs centred on their smallest node converge immediately.
    """
    state = IterationState()
    graph = state.store(_normalize_edges(edges))
    mappings = []
    for seed in count():
        mapping = materialize(_select_representatives(graph, seed))
        mappings.append(mapping)
        graph = state.store(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(graph, "a", mapping), "b", mapping)
            )
        )
        if graph.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def weighted_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, degree, score)`` after a fixed number of iterations. Edges ``(a, b, weight)`` must be unique."""
    directed_edges = _symmetrize_edges(materialize(edges), "weight")
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    transition_prob = (col("weight") / col("strength")).alias("flow")
    transitions = materialize(
        skew_join(directed_edges, nodes, "node").select(
            "node", "neighbour", transition_prob
        )
    )

    incoming_score = F.sum(col("score") * col("flow"))
    agg_exprs = [
        F.count("*").alias("degree"),
        (incoming_score * damping + (1 - damping) * uniform_score).alias("score"),
    ]
    scores = nodes.select("node", "degree", lit(uniform_score).alias("score"))
    state = IterationState()
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = state.store(scores)
        scores = (
            skew_join(transitions, scores, "node")
            .groupBy(col("neighbour").alias("node"))
            .agg(*agg_exprs)
        )
    return scores


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directed_edges)), *extra_cols)


def _select_representatives(graph: DataFrame, seed: int) -> DataFrame:
    if not seed:
        return (
            _symmetrize_edges(graph)
            .groupBy("node")
            .agg(F.min(least("node", "neighbour")).alias("component"))
        )
    hashed_nodes = [
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("id"))
        for name in ("node", "neighbour")
    ]
    return (
        _symmetrize_edges(graph)
        .groupBy("node")
        .agg(F.min(least(*hashed_nodes))["id"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = skew_join(df, labels.toDF(node_col, "_label"), node_col, "left")
    return labelled.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
