"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """`node, component`: for each node of `links` (`a, b`), the smallest node it can reach.

    Each round links the larger neighbours of a node to the smallest, then the smaller ones,
    until nothing changes; every component is then a star around its smallest node. Rounds
    are written to the shared folder, and their number grows with the logarithm of the
    largest component. Only the smallest neighbour of each node is gathered, never all.
    """
    links = write_and_read(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(smallest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select("b", "low").toDF("a", "b")
        after = write_and_read(small.union(lowest).distinct(), "links")
        centres = after.select("b").distinct()
        stars = after.join(centres.withColumnRenamed("b", "a"), "a", "left_semi").isEmpty()
        if stars and after.groupBy("a").count().where("count > 1").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("b", "b"))
        links = after
