"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.operators.joins import heavy_share, salted_join
from clubledger.session import run_in_parallel
from clubledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph, given as two bigint columns, with its ``component``.

    The label is one of the component's nodes. Nodes that only have self-loops are excluded.

    In each iteration, every node merges into the lowest-hash node among itself and its neighbours. This shrinks
    the graph by a constant factor, so even a long chain needs only O(log n) iterations. The loop runs until no
    edges remain. Each iteration is materialized, and joins on high-degree nodes are salted.
    """
    spark = edges.sparkSession
    active_edges = materialize(_symmetrize_edges(edges.toDF("node", "neighbour")))
    iterations: list[tuple[DataFrame, Column]] = []
    while not active_edges.isEmpty():
        candidates = active_edges.select(
            "node", F.explode(F.array("node", "neighbour")).alias("candidate")
        )
        representatives = candidates.groupBy("node").agg(
            F.min_by("candidate", _node_priority(len(iterations))).alias("component")
        )
        node_mapping, hot_key_share = run_in_parallel(
            spark,
            partial(materialize, representatives),
            partial(heavy_share, active_edges, "node"),
        )
        iterations.append((node_mapping, hot_key_share))

        reversed_edges = (
            _relabel(active_edges, node_mapping, hot_key_share)
            .select("neighbour", "node")
            .toDF("node", "neighbour")
        )
        contracted = _relabel(reversed_edges, node_mapping, hot_key_share)
        active_edges = materialize(
            contracted.filter(F.col("node") != F.col("neighbour")).distinct()
        )

    # Propagate labels back through the iterations. Only a high-degree node can have had many nodes merge into it.
    labels = (
        iterations.pop()[0] if iterations else active_edges.toDF("node", "component")
    )
    for node_mapping, hot_key_share in reversed(iterations):
        labels = _relabel(
            node_mapping.toDF("member", "node"), labels, hot_key_share
        ).toDF("node", "component")
    return labels


def _node_priority(iteration: int) -> Column:
    """Return a candidate's sort key: its id in the first iteration, and a seeded hash afterwards.

    Ordering by id contracts star graphs centred on their lowest id. Each seed is used twice, which contracts any star.
    """
    return (
        F.xxhash64(F.lit((iteration + 1) // 2), "candidate")
        if iteration
        else F.col("candidate")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edge = F.struct("node", "neighbour")
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.filter(F.col("node") != F.col("neighbour")).select(
        F.inline(F.array(forward_edge, reverse_edge))
    )


def _relabel(df: DataFrame, labels: DataFrame, hot_key_share: Column) -> DataFrame:
    """Replace each ``node`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    labelled = salted_join(df, labels, ["node"], "left", hot_key_share)
    return labelled.withColumn("node", F.coalesce("component", "node")).drop(
        "component"
    )
