"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each step is a per-node min aggregation and a join, so no task ever holds a node's adjacency list,
and even a long chain converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.tasks import checkpoint_to_storage


def _min_parents(edges: DataFrame) -> DataFrame:
    return checkpoint_to_storage(
        edges.groupBy("child").agg(F.min("parent").alias("lowest")), "parents"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each child to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_min_parents(edges), "child")
    return joined.select(child.alias("child"), F.col("lowest").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("child", "parent")).alias("end", "node")
    )
    unresolved = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(unresolved.alias("tangled"))
        .where("tangled")
        .count()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    Root nodes are omitted. ``links`` has two id columns. Edge direction, duplicates, self-loops
    and nulls are ignored.
    """
    id_cols = links.columns
    edges = links.select(
        F.greatest(*id_cols).alias("child"), F.least(*id_cols).alias("parent")
    )
    edges = checkpoint_to_storage(
        edges.where(F.col("child") != F.col("parent")).distinct(), "edges"
    )
    while not _has_converged(edges):
        edges = checkpoint_to_storage(
            _small_star(_large_star(edges)).distinct(), "edges"
        )
    return edges.toDF("doc_id", "component_id")
