"""Connected components of graphs with numeric node IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.joins import lookup, with_group_aggregates
from lading.workspace import checkpoint, scratch_folder, materialise_to_parquet


def group_by_shared_tokens(
    nodes: DataFrame, tokens: DataFrame, node_col: str
) -> DataFrame:
    """Add ``group_id`` to ``nodes``: the minimum node ID reachable through shared tokens.

    ``tokens`` holds distinct pairs of ``node_col`` and ``token``. Nodes that share a token are
    linked to its minimum node rather than pairwise, so a frequent token adds one edge per node.
    """
    with_min_node = with_group_aggregates(
        tokens.dropna(), "token", node_col, lowest=(F.min, node_col)
    )
    edges = with_min_node.select(node_col, "lowest")
    grouped = lookup(nodes, connected_components(edges), {node_col: "node"})
    return grouped.withColumn("group_id", F.coalesce("group_id", node_col))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``group_id`` (the component's minimum ID) for each non-root node.

    ``edge_list`` has two node ID columns. Implements the alternating star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
    each iteration halves the length of a path, so long paths converge in few iterations.
    """
    oriented_edges = edge_list.dropna().select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    with scratch_folder(edge_list.sparkSession) as temp_dir:
        edges = materialise_to_parquet(
            oriented_edges.filter(F.col("high") > F.col("low")).distinct(), temp_dir
        )
        while not _has_converged(edges):
            edges = materialise_to_parquet(_large_star(edges).distinct(), temp_dir)
            edges = materialise_to_parquet(_small_star(edges).distinct(), temp_dir)
        return checkpoint(edges.toDF("node", "group_id"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    with_min = with_group_aggregates(
        adjacency, "node", "neighbour", lowest=(F.min, "neighbour")
    )
    larger = with_min.filter(F.col("neighbour") > F.col("node"))
    return larger.select(
        F.col("neighbour").alias("high"), F.least("lowest", "node").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_aggregates(edges, "high", "low", lowest=(F.min, "low"))
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(source.alias("high"), F.col("lowest").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("down")
    )
    return degrees.filter((F.col("down") == 1) & (F.col("links") > 1)).isEmpty()
