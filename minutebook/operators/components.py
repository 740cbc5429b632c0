"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps grows with the logarithm of a component's size, not with its diameter, and the number of
edges never grows. Each step is an aggregation and a join, so high-degree nodes are not a
bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.operators.joins import lookup_join
from minutebook.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to ``root``, the smallest node of their component.

    ``edges`` has two non-null columns of the same orderable type. The result has one row for each
    ``node`` that is not itself a root.
    """
    endpoints = [F.col(name) for name in edges.columns]
    directed_edges = checkpoint(
        _orient_edges(
            edges.select(F.greatest(*endpoints), F.least(*endpoints))
        ).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Rename (larger, smaller) pairs to (``node``, ``root``) and drop self-loops."""
    return pairs.toDF("node", "root").filter(F.col("node") != F.col("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge one hop further, to the smallest neighbour of its current target."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(
        lookup_join(edges, min_neighbours, ["node"]).select(source_node, "smallest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
