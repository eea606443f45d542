"""Connected components of links between any number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each end of the links ``a``-``b``.

    Each round ties every neighbour of a node to the smallest node it knows,
    first from the node upwards and then downwards, so trees become stars in
    a number of rounds that grows with the logarithm of the longest chain.
    Only two numbers per round come to the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        upward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        # Nodes without a larger neighbour keep the link to their root.
        upward = upward.unionByName(least.where("root < a").select("a", F.col("root").alias("b"))).distinct()
        root = upward.groupBy("a").agg(F.min("b").alias("root"))
        downward = upward.join(root, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(downward.unionByName(root.withColumnRenamed("root", "b")).distinct(), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.toDF("node", "component").unionByName(roots)
        before = now
