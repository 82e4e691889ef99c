"""Connected components of large graphs of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; equal components are connected.

    In each pass every node joins the neighbour (or itself) that comes first in a random order,
    and the links are redrawn between the nodes joined to. That leaves a fraction of the nodes,
    so the passes grow as the logarithm of the largest component. A node's neighbours are only ever
    reduced to their minimum, never gathered. Nodes may be of any type that can be hashed and compared.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    steps = []
    while not links.isEmpty():

        def first(node: Column, step: int = len(steps)) -> Column:
            return F.struct(F.xxhash64(F.lit(step), node).alias("h"), node.alias("n"))

        both = links.select(F.col("a").alias("node"), first(F.col("b")).alias("near")).unionByName(
            links.select(F.col("b").alias("node"), first(F.col("a")).alias("near")))
        nearest = both.groupBy("node").agg(F.min("near").alias("near"))
        joined = F.least("near", first(F.col("node")))["n"].alias("to")
        step = stored(nearest.select("node", joined), "components-step")
        steps.append(step)
        redrawn = links.join(step.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a").join(
            step.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
        links = stored(redrawn.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].select("node", F.col("to").alias("component"))
    for step in steps[1:]:
        onward = step.select(F.col("node").alias("component"), "to")
        found = found.join(onward, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stored(found, "components")
