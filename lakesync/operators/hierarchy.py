"""Namespace trees as path arrays.

A namespace is an ``array<string>`` path.  Parents, ancestors and subtrees
are found with equi-joins on paths or path prefixes rather than recursion,
so a 1,000-level chain costs one join, not a thousand.  Prefixes are only
exploded at the depths actually asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions import parent_path, path_prefixes
from lakesync.session import cut_lineage


def with_parent(df: DataFrame, col: str = "namespace", out: str = "parent") -> DataFrame:
    """Add the parent path (null for top-level namespaces)."""
    return df.withColumn(out, parent_path(F.col(col)))


def tree_relations(namespaces: DataFrame) -> DataFrame:
    """Parent, depth, children, siblings and leaf flag of every namespace.

    ``namespaces`` holds ``catalog`` and ``namespace``.  Depth is 0 at the
    top.  Children and siblings are counted from one aggregate by parent,
    looked up twice; top-level namespaces share the null parent.
    """
    ns = with_parent(namespaces.select("catalog", "namespace").distinct())
    by_parent = ns.groupBy("catalog", "parent").agg(F.count(F.lit(1)).alias("_n"))
    kids = by_parent.select(F.col("catalog").alias("_c"), F.col("parent").alias("_p"),
                            F.col("_n").alias("children"))
    sibs = by_parent.select(F.col("catalog").alias("_c2"), F.col("parent").alias("_p2"),
                            (F.col("_n") - 1).alias("siblings"))
    out = (ns.join(kids, (ns.catalog == kids._c) & (ns.namespace == kids._p), "left")
             .join(sibs, (ns.catalog == sibs._c2) & ns.parent.eqNullSafe(sibs._p2), "left"))
    children = F.coalesce(F.col("children"), F.lit(0)).cast("bigint")
    return out.select("catalog", "namespace", "parent",
                      (F.size("namespace") - 1).cast("int").alias("depth"),
                      children.alias("children"), F.col("siblings").cast("bigint").alias("siblings"),
                      (children == 0).alias("leaf"))


def root_depths(roots: DataFrame, col: str = "namespace") -> list[int]:
    """The distinct depths of a set of roots (at most the tree's depth, a few values)."""
    return sorted(r[0] for r in roots.select(F.size(col)).distinct().collect())


def inside_roots(df: DataFrame, roots: DataFrame, col: str = "namespace",
                 depths: Sequence[int] | None = None) -> DataFrame:
    """Rows of ``df`` whose path lies in or under one of ``roots`` in the same catalog.

    A path is inside a root when the root is an element-wise prefix of it.
    Only prefixes at the roots' own depths are formed, then matched with a
    semi join, which adaptive execution broadcasts when the roots are few.
    A row under two nested roots comes back once per root, so callers
    project the keys they need and take them distinct.
    """
    if depths is None:
        depths = root_depths(roots)
    if not depths:
        return df.limit(0)
    lengths = F.array(*[F.lit(int(d)) for d in depths])
    cand = df.withColumn("_prefix", F.explode(F.transform(
        F.filter(lengths, lambda d: d <= F.size(F.col(col))),
        lambda d: F.slice(F.col(col), 1, d))))
    r = roots.select(F.col("catalog").alias("_rc"), F.col(col).alias("_rp")).distinct()
    hit = cand.join(r, (cand.catalog == r._rc) & (cand._prefix == r._rp), "left_semi")
    return hit.drop("_prefix")


def missing_prefixes(namespaces: DataFrame, existing: DataFrame) -> DataFrame:
    """Every non-empty prefix of ``namespaces`` that ``existing`` lacks, each once.

    Both frames hold a ``namespace`` column and possibly a ``catalog``.
    """
    keys = [c for c in ("catalog",) if c in namespaces.columns and c in existing.columns]
    needed = (namespaces.select(*keys, "namespace").distinct()
              .select(*keys, F.explode(path_prefixes(F.col("namespace"))).alias("namespace"))
              .distinct())
    return needed.join(existing.select(*keys, "namespace").distinct(), keys + ["namespace"], "left_anti")


def below_gaps(rows: DataFrame, namespaces: DataFrame) -> DataFrame:
    """The distinct namespaces of ``rows`` with an ancestor that ``namespaces`` lacks.

    Each of them lies in or under a listed namespace without its direct
    parent.  Those are looked for first, so no path is compared with all its
    ancestors, however deep the tree.  ``namespaces`` must hold those of ``rows``.
    """
    ns = namespaces.select("catalog", "namespace").distinct()
    tops = with_parent(ns).where("parent IS NOT NULL").join(
        ns.withColumnRenamed("namespace", "parent"), ["catalog", "parent"], "left_anti")
    return inside_roots(rows.select("catalog", "namespace"), cut_lineage(tops.select("catalog", "namespace"))).distinct()


def unreached(namespaces: DataFrame) -> DataFrame:
    """Namespaces with an ancestor missing from the listing, so a walk from the root never reaches them."""
    return below_gaps(namespaces, namespaces)


def inventory_rollup(namespaces: DataFrame, tables: DataFrame, views: DataFrame) -> DataFrame:
    """Namespaces, leaves, tables and views per catalog and depth, with totals.

    Depth is the path length; root tables and views have depth 0.  A leaf is
    a namespace that is no other namespace's parent.
    """
    ns = namespaces.select("catalog", "namespace").distinct()
    parents = ns.select("catalog", parent_path(F.col("namespace")).alias("namespace")) \
        .where(F.col("namespace").isNotNull()).distinct()
    leaf = ns.join(parents.withColumn("_p", F.lit(True)), ["catalog", "namespace"], "left")
    rows = [
        leaf.select("catalog", F.size("namespace").alias("depth"), F.lit(1).alias("ns"),
                    F.when(F.col("_p").isNull(), 1).otherwise(0).alias("leaf"),
                    F.lit(0).alias("tb"), F.lit(0).alias("vw")),
        tables.select("catalog", "namespace", "name").distinct().select(
            "catalog", F.size("namespace").alias("depth"), F.lit(0).alias("ns"), F.lit(0).alias("leaf"),
            F.lit(1).alias("tb"), F.lit(0).alias("vw")),
        views.select("catalog", "namespace", "name").distinct().select(
            "catalog", F.size("namespace").alias("depth"), F.lit(0).alias("ns"), F.lit(0).alias("leaf"),
            F.lit(0).alias("tb"), F.lit(1).alias("vw")),
    ]
    allrows = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return (allrows.rollup("catalog", "depth")
            .agg(F.sum("ns").cast("bigint").alias("namespaces"),
                 F.sum("leaf").cast("bigint").alias("leaves"),
                 F.sum("tb").cast("bigint").alias("tables"),
                 F.sum("vw").cast("bigint").alias("views"))
            .select("catalog", F.col("depth").cast("int").alias("depth"),
                    "namespaces", "leaves", "tables", "views"))
