"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and no component is ever collected on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import with_group_aggregates
from tickloom.runtime.scratch import checkpoint


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``raw_edges`` has two columns, the endpoints of an undirected edge.
    """
    edges = checkpoint(_canonicalise_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _canonicalise_edges(raw_edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping duplicates and self-loops."""
    endpoint_columns = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    return edges.where(F.col("node") != F.col("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    new_root = F.coalesce("onward", "root").alias("root")
    return edges.join(min_neighbours, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(edges, ["node"], smallest=F.min("root"))
    return _canonicalise_edges(
        with_min_neighbour.select(F.explode(F.array("node", "root")), "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees.where((F.col("side") == 0) & (F.col("n") > 1)).isEmpty()
