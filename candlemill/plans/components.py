"""Connected components of a graph given as an edge list.

Large graphs are contracted by alternating large-star and small-star operations. The number of
iterations is polylogarithmic in the size of a component, regardless of its diameter (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of the same type.
    """
    graph = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))))
    return graph


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`; drop self-loops and duplicates."""
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    return oriented.where(F.col("node") != F.col("root")).distinct()


def _min_neighbours(graph: DataFrame, join_key: str) -> Lookup:
    minimums = graph.groupBy(F.col("node").alias(join_key)).agg(
        F.min(graph["root"]).alias("least")
    )
    return Lookup(minimums, [join_key])


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _min_neighbours(graph, "root").attach(graph, "left")
    return _canonicalize_edges(
        joined.select("node", F.coalesce("least", "root").alias("root"))
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _min_neighbours(graph, "node").attach(graph)
    return _canonicalize_edges(
        joined.select(F.explode(F.array("node", "root")).alias("node"), "least")
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = graph.select(
        F.posexplode(F.array("root", "node")).alias("points", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.where((F.col("points") == 1) & (F.col("n") > 1)).isEmpty()
