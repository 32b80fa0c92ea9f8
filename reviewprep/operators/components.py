"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (columns a and b) the smallest node of its component: node, root.

    In each pass every node points to its smallest neighbour, or itself, and links between nodes that
    point to the same one vanish. The nodes left at least halve, so passes grow with the logarithm of
    the largest component. A node with very many links costs one partial minimum in each task.
    """
    passes = []
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        passes.append(stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "component-pass"))
        of = lambda end: passes[-1].select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        links = links.join(of("a"), "a").join(of("b"), "b").where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        links = stored(links.distinct(), "component-links")
        if links.isEmpty():
            break
    found = passes[0]
    for later in passes[1:]:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("onward"))
        found = found.join(onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))
    return found
