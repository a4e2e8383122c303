"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``); a component has one root.

    In each round every node joins its smallest neighbour and the links move to
    the joined nodes; links inside one node vanish. With ids that are hashes, as
    here, the graph shrinks by a constant factor a round. Every round is written
    to the shared folder; minimums are combined before they are shuffled, so a
    node with very many links is no burden to one task.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = nodes.withColumn("root", F.col("node"))
    while not links.isEmpty():
        joined = stored(
            links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
            .groupBy(F.col("l.a").alias("from")).agg(F.min("l.b").alias("to"))
            .filter("to < from")
        )
        roots = stored(
            roots.join(joined, roots["root"] == joined["from"], "left")
            .select("node", F.coalesce("to", "root").alias("root"))
        )
        for end in ("a", "b"):
            links = links.join(joined, links[end] == joined["from"], "left").select(
                F.coalesce("to", end).alias(end), "b" if end == "a" else "a"
            )
        links = stored(links.filter("a <> b").distinct())
    return roots
