"""Walk a catalog listing from its root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.operators.hierarchy import unreached


def scan_listing(namespaces: DataFrame, tables: DataFrame) -> DataFrame:
    """Every reachable namespace and listed table once, plus the scopes that failed to list.

    ``namespaces`` holds ``catalog, namespace, tables_listed``; ``tables``
    holds ``catalog, namespace, name``.  A namespace is reached when all its
    ancestors are listed.  Tables count when their namespace is reached and
    listed, or is the catalog root.  A namespace whose tables could not be
    listed comes out as ``failed_scope``, so that a later diff never takes
    its missing tables for removed ones.
    """
    ns = namespaces.groupBy("catalog", "namespace").agg(
        F.min(F.coalesce(F.col("tables_listed"), F.lit(False))).alias("listed"))
    reached = ns.join(unreached(namespaces), ["catalog", "namespace"], "left_anti")
    null_s = F.lit(None).cast("string")
    listed = reached.where(F.col("listed")).select("catalog", "namespace")
    tb = tables.select("catalog", "namespace", "name").distinct()
    in_listed = tb.join(listed, ["catalog", "namespace"], "left_semi")
    at_root = tb.where(F.size("namespace") == 0)
    return (reached.select(F.lit("namespace").alias("kind"), "catalog", "namespace", null_s.alias("name"))
            .unionByName(in_listed.unionByName(at_root).select(F.lit("table").alias("kind"), "catalog",
                                                                "namespace", "name"))
            .unionByName(reached.where(~F.col("listed")).select(
                F.lit("failed_scope").alias("kind"), "catalog", "namespace", null_s.alias("name"))))
