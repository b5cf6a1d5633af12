"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.llm.lookups import lookup_join
from clubledger.sources.scratch import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an undirected edge list (two bigint columns) to the minimum node id of its ``component``.

    The minimum nodes themselves are omitted. Edges are normalised to (``node``, ``lower``), larger id first. Both
    steps preserve connectivity and alternate until every component is a star. Adjacency lists are never collected:
    each step finds the minimum neighbour by partial aggregation and joins it back. Every step is materialized.
    """
    endpoint_cols = pairs_df.columns
    edges = pairs_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("lower")))
    step, next_step = _large_star, _small_star
    while True:
        bounds_df = materialize(_get_neighbour_bounds(edges))
        lowest = bounds_df.filter(F.col("lowest").isNotNull()).select("node", "lowest")
        # Convergence check: in a star forest, a node with a smaller neighbour has no other neighbours.
        if bounds_df.filter(F.col("lowest") != F.col("highest")).isEmpty():
            return lowest.toDF("node", "component")
        edges = materialize(step(edges, lowest).distinct())
        step, next_step = next_step, step


def _get_neighbour_bounds(edges: DataFrame) -> DataFrame:
    """Return each node's ``highest`` and ``lowest`` neighbour. ``lowest`` is null unless smaller than the node."""
    forward_edge = F.struct("node", F.col("lower").alias("neighbour"))
    reverse_edge = F.struct(
        F.col("lower").alias("node"), F.col("node").alias("neighbour")
    )
    smaller_id = F.when(F.col("neighbour") < F.col("node"), F.col("neighbour"))
    neighbours_df = edges.select(F.inline(F.array(forward_edge, reverse_edge)))
    return neighbours_df.groupBy("node").agg(
        F.min(smaller_id).alias("lowest"), F.max("neighbour").alias("highest")
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges, lowest.toDF("lower", "lowest"), "lower", "left")
    return joined_df.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return lookup_join(edges, lowest, "node").select(
        source_node.alias("node"), F.col("lowest").alias("lower")
    )
