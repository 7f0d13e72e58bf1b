"""Connected components of an undirected graph held as a table of links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.staging import stage


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``links(a, b)`` -> ``(node, component)`` with the smallest node of each
    component, for every node that has a link.

    Alternates two rewirings until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too.  Links
    shrink to stars around the smallest nodes within about log(n) rounds; only
    partial minima are shuffled per node, and nothing is collected.
    """
    links = stage(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_nearest(large), "a")
        links = stage(
            spark,
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b"))).where("a != b").distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
