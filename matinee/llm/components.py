"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, so the neighbours of a high-degree node are never collected in one task.

Each iteration's state is staged as a table. A checkpoint would propagate the optimizer's size estimate, which
multiplies with every join until planning time is dominated by arithmetic on numbers with millions of digits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.skew import lookup_join
from matinee.session import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, omitting that smallest node's own row.

    ``edges`` must have columns ``node, root`` with ``root < node``.
    """
    while not _is_star_forest(edges := stage_as_parquet(edges)):
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        next_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
        edges = lookup_join(edges, next_roots, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_roots = _min_root_per_node(edges)
        sibling_edges = (
            lookup_join(edges, min_roots, "node")
            .filter(F.col("root") != F.col("lowest"))
            .select("root", "lowest")
        )
        edges = min_roots.union(sibling_edges).toDF("node", "root").distinct()
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.filter("has_root AND links > 1").count() == 0
