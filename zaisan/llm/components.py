"""Connected components of a graph given by its edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaisan.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a``, ``b``).

    Returns one row ``(node, component)`` per node that has an edge to another
    node.  Every round hangs each node below its smallest neighbour, if that is
    smaller, and replaces the ends of all edges by what they hang below.  The
    smallest node of a component never moves, so it is what remains.  Only joins
    and minima are used: no node's neighbours ever meet in one task.
    Loops, repeated edges and edges with a null end are allowed and change nothing.
    """
    edges = written(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("high", "low")).alias("node")).distinct() \
        .select("node", F.col("node").alias("component"))
    while not edges.isEmpty():
        hang = edges.groupBy("high").agg(F.min("low").alias("up"))
        above = hang.select(F.col("high").alias("up"), F.col("up").alias("top"))
        hang = written(hang.join(above, "up", "left").select("high", F.coalesce("top", "up").alias("up")), "hang")
        labels = written(
            labels.join(hang, labels["component"] == hang["high"], "left")
            .select("node", F.coalesce("up", "component").alias("component")), "labels")
        low = hang.select(F.col("high").alias("low"), F.col("up").alias("low_up"))
        edges = written(
            edges.join(hang, "high").join(low, "low", "left")
            .select(F.col("up").alias("a"), F.coalesce("low_up", "low").alias("b")).where("a <> b")
            .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    return labels
