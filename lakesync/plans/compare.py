"""What each sync strategy would do to a target, from one comparison of every listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.operators import diff as D
from lakesync.operators.filters import RESERVED, marked
from lakesync.operators.hierarchy import inside_roots, with_parent

def _presence(rows: DataFrame, *key: str, **more: Column) -> DataFrame:
    """One row per key with ``s`` and ``t``, whether the source and the target have it."""
    return rows.groupBy(*key).agg(F.bool_or(F.col("side") == "source").alias("s"),
                                  F.bool_or(F.col("side") == "target").alias("t"),
                                  *[c.alias(name) for name, c in more.items()])


def _action(strategy: Column, s: Column, t: Column) -> Column:
    both = F.when(strategy == D.CREATE_ONLY, D.SKIP).otherwise(D.OVERWRITE)
    target_only = F.when(strategy == D.REPLICATE, D.REMOVE).otherwise(D.SKIP_AND_SKIP_CHILDREN)
    return F.when(s & t, both).when(s, D.CREATE).otherwise(target_only)


def compare_strategies(catalogs: DataFrame, entities: DataFrame, namespaces: DataFrame, tables: DataFrame) -> DataFrame:
    """Keys per strategy, kind, catalog and action, contents not compared.

    ``catalogs`` (``side, name``), ``entities`` (``side, kind, catalog, name,
    properties``) and ``namespaces`` (``side, catalog, namespace``) are
    listings; ``tables`` has one row per comparable table with ``s`` and ``t``.

    Every listing is compared and counted once, by where a key exists, what
    protects it and whether it hangs below a target-only namespace.  The
    strategies differ only in what they make of these few counts.
    """
    guard = F.lit(None).cast("string")
    for kind, (name, action) in RESERVED.items():
        guard = F.when((F.col("kind") == kind) & ((F.col("name") == name) | F.col("mark")), action).otherwise(guard)
    named = _presence(entities, "kind", "catalog", "name", mark=F.bool_or(F.coalesce(marked(F.col("properties")), F.lit(False))))
    named = named.select("kind", "catalog", "s", "t", guard.alias("guard"), F.lit(False).alias("below"))
    spaces = with_parent(_presence(namespaces, "catalog", "namespace"))
    only = spaces.where("NOT s").select("catalog", "namespace", "parent")
    above = only.select("catalog", F.col("namespace").alias("parent"))
    tops = only.join(above, ["catalog", "parent"], "left_anti").select("catalog", "namespace")
    inside = inside_roots(namespaces.select("catalog", "namespace").unionByName(tables.select("catalog", "namespace")),
                          tops).distinct()
    hidden = inside.withColumn("below", F.lit(True))
    top = tops.withColumn("is_top", F.lit(True))
    none = F.lit(None).cast("string").alias("guard")
    below = F.coalesce("below", F.lit(False))
    spaces = (spaces.join(hidden, ["catalog", "namespace"], "left").join(top, ["catalog", "namespace"], "left")
              .select(F.lit("namespace").alias("kind"), "catalog", "s", "t", none,
                      (below & F.col("is_top").isNull()).alias("below")))
    tables = tables.join(hidden, ["catalog", "namespace"], "left").select(
        F.lit("table").alias("kind"), "catalog", "s", "t", none, below.alias("below"))
    cats = _presence(catalogs, "name")
    counted = (named.unionByName(spaces).unionByName(tables)
               .unionByName(cats.select(F.lit("catalog").alias("kind"), F.lit(None).cast("string").alias("catalog"), "s", "t",
                                        none, F.lit(False).alias("below")))
               .groupBy("kind", "catalog", "s", "t", "guard", "below").agg(F.count(F.lit(1)).alias("n")))

    strategy = F.explode(F.array(*[F.lit(x) for x in D.STRATEGIES])).alias("strategy")
    counted = counted.select("*", strategy)
    parents = cats.select(F.col("name").alias("catalog"), strategy, F.col("s").alias("cs"), F.col("t").alias("ct"))
    parents = parents.select("catalog", "strategy", _action(F.col("strategy"), F.col("cs"), F.col("ct")).alias("parent"))
    free = counted.where("catalog IS NULL").withColumn("parent", F.lit(D.SKIP))
    held = counted.join(parents, ["catalog", "strategy"]).where(F.col("parent").isin(D.SKIP, D.CREATE, D.OVERWRITE))
    rows = free.unionByName(held.select(free.columns)).withColumn("new", F.col("parent") != D.SKIP)
    rows = rows.where(F.when(F.col("new"), F.col("s")).otherwise(~F.col("below")))
    action = F.coalesce("guard", _action(F.col("strategy"), F.col("s"), F.col("t") & ~F.col("new")))
    return rows.groupBy("strategy", "kind", "catalog", action.alias("action")).agg(F.sum("n").alias("n"))
