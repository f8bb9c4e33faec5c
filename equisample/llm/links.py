"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisample.llm.tables import cut


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns a and b. Every round first hangs a node's larger
    neighbours on its smallest one, then does the same for the smaller ones, so
    that long chains fold up in a number of rounds that grows with the logarithm
    of their length. A node with very many links is combined before it is sent,
    and the joins back are ones that adaptive execution can split.

    Returns node, root; nodes that are linked with nothing but themselves are absent.
    """
    up = cut(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("node <> root").distinct())
    before = None
    while True:
        both = up.unionByName(up.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                             F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
                           .alias("x")).select("x.*").where("node <> root").distinct())
        up = cut(smaller)
        now = up.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return up
        before = now
