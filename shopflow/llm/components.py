"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import kept


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return counts.where("links + linked > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to.

    ``links`` has two columns of long integers.  Each pass points the
    neighbours of a node to the smallest of them, first the larger ones, then
    the smaller ones, until every node points to the smallest of its component.
    A node of a component that is the smallest itself has no row.
    """
    links = links.toDF("a", "b").where("a != b")
    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = down.repartition("a").distinct()  # one shuffle for this and the next two steps
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        rest = down.join(least, "a").where("b != least").select("b", "least")
        links = kept(rest.union(least).toDF("a", "b").distinct())
    return links.toDF("node", "component")
