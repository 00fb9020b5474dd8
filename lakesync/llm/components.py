"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a``, ``b``, long): ``node, component``, its smallest node.

    Alternates two steps until every node points straight to its smallest one:
    every node hands its larger neighbours, then its smaller ones, over to the
    smallest neighbour it knows of.  The number of rounds grows with the
    logarithm of the longest chain.  Both steps are an aggregation that combines
    before the shuffle and a join, so a node with very many neighbours never
    meets them in one task.  Each round is written to the shared checkpoint folder,
    in no more files than ``links`` has partitions, as the edges never grow.
    """
    files = max(1, links.rdd.getNumPartitions())
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        edges = edges.where("u > v")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hooked = saved(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")),
                       "components")
        joined = hooked.join(hooked.groupBy("u").agg(F.min("v").alias("m")), "u")
        # Every smallest node comes out as a row that points to itself, so one row for each node means an end.
        edges = saved(joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                      .distinct().coalesce(files), "components")
        if edges.groupBy("u").count().where("count > 1").coalesce(files).isEmpty():
            return edges.toDF("node", "component")
