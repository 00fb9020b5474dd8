"""The access graph: principals, roles, assignments and grants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions import path_prefixes

GRANT_COLS = ["catalog", "type", "namespace", "object_name", "privilege"]


def resolve_access(links: DataFrame, grants: DataFrame) -> DataFrame:
    """Privileges each principal holds through principal roles and catalog roles.

    ``links`` holds ``kind, principal, principal_role, catalog, catalog_role``;
    ``grants`` the grant rows.  Grants are first resolved per principal role,
    then joined to principals, so the large side of each join is reduced
    before it moves.  Privileges do not imply one another.
    """
    holds = links.where((F.col("kind") == "principal_role") & F.col("principal").isNotNull()) \
        .select("principal", "principal_role").distinct()
    role_cats = links.where(F.col("kind") == "catalog_role") \
        .select("principal_role", "catalog", "catalog_role").distinct()
    g = grants.select("catalog_role", *GRANT_COLS).distinct()
    role_grants = role_cats.join(g, ["catalog", "catalog_role"]).select("principal_role", *GRANT_COLS).distinct()
    return holds.join(role_grants, ["principal_role"]).select("principal", *GRANT_COLS).distinct()


def access_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Privileges that only one side's principals hold, from both sides' ``resolve_access``.

    ``change`` is ``lost`` for what only the source has and ``gained`` for what
    only the target has.
    """
    key = ["principal", *GRANT_COLS]
    both = source.withColumn("here", F.lit(1)).unionByName(target.withColumn("here", F.lit(2)))
    sides = both.groupBy(*key).agg(F.sum("here").alias("here"))
    return sides.where("here < 3").select(*key, F.when(F.col("here") == 1, "lost").otherwise("gained").alias("change"))


def table_readers(tables: DataFrame, access: DataFrame) -> DataFrame:
    """How many principals reach each table, and through grants of which width.

    ``tables`` holds ``catalog, namespace, name``; ``access`` the rows of
    ``resolve_access`` for the privilege in question.  Adds ``readers``
    (distinct principals), ``by_catalog``, ``by_namespace`` and ``by_table``.

    Tables never meet principals.  A principal counts once, at its widest
    grant above a table; a table then adds up the few counts on its own path.
    """
    scope = ["catalog", "namespace"]
    kind, path = F.col("type"), F.col("namespace")
    whole = access.where(kind == "catalog").select("principal", "catalog").distinct()
    spaces = access.where((kind == "namespace") & (F.size(path) > 0)).select("principal", *scope).distinct()
    single = access.where((kind == "table") & path.isNotNull() & F.col("object_name").isNotNull()) \
        .select("principal", *scope, F.col("object_name").alias("name")).distinct()

    def inside(rows: DataFrame, with_self: bool) -> DataFrame:
        """The rows whose principal also has a grant on a namespace above."""
        above = rows.select(*rows.columns, F.explode(path_prefixes(path, with_self)).alias("_above"))
        wider = spaces.select("principal", "catalog", F.col("namespace").alias("_above"))
        return above.join(wider, ["principal", "catalog", "_above"], "left_semi").select(*rows.columns).distinct()

    outermost = spaces.join(inside(spaces, False), spaces.columns, "left_anti")
    covered = whole.withColumn("_covered", F.lit(True))
    new = F.count_if(F.col("_covered").isNull())
    in_catalog = whole.groupBy("catalog").agg(F.count(F.lit(1)).alias("by_catalog"))
    in_space = (outermost.join(covered, ["principal", "catalog"], "left").groupBy(*scope)
                .agg(F.count(F.lit(1)).alias("held"), new.alias("new")))
    wider = inside(single, True).withColumn("_inside", F.lit(True))
    on_table = (single.join(wider, single.columns, "left").join(covered, ["principal", "catalog"], "left")
                .groupBy(*scope, "name").agg(
                    F.count(F.lit(1)).alias("by_table"),
                    F.count_if(F.col("_covered").isNull() & F.col("_inside").isNull()).alias("only_table")))
    above = tables.select(*scope).distinct().select(*scope, F.explode(path_prefixes(path)).alias("_above"))
    in_space = above.join(in_space.withColumnRenamed("namespace", "_above"), ["catalog", "_above"]) \
        .groupBy(*scope).agg(F.sum("held").alias("by_namespace"), F.sum("new").alias("only_namespace"))
    number = lambda c: F.coalesce(c, F.lit(0))
    return (tables.join(on_table, [*scope, "name"], "left").join(in_space, scope, "left").join(in_catalog, "catalog", "left")
            .select(*tables.columns,
                    (number("by_catalog") + number("only_namespace") + number("only_table")).alias("readers"),
                    *[number(c).alias(c) for c in ("by_catalog", "by_namespace", "by_table")]))


def dangling_links(links: DataFrame, entities: DataFrame) -> DataFrame:
    """Assignments that point at a principal or role missing from the same side.

    Adds ``missing``: ``principal``, ``principal_role`` or ``catalog_role``.
    """
    links = links.select("side", "kind", "principal", "principal_role", "catalog", "catalog_role").distinct()
    ent = entities.select("side", "kind", "catalog", "name").distinct()

    out = links
    for kind, col, with_cat, flag in [("principal", "principal", False, "_hp"),
                                      ("principal_role", "principal_role", False, "_hr"),
                                      ("catalog_role", "catalog_role", True, "_hc")]:
        e = ent.where(F.col("kind") == kind).select(
            F.col("side").alias("_s"), F.col("catalog").alias("_c"), F.col("name").alias("_n")).distinct()
        cond = (out.side == e._s) & (out[col] == e._n)
        if with_cat:
            cond = cond & (out.catalog == e._c)
        out = out.join(e.withColumn(flag, F.lit(True)), cond, "left").drop("_s", "_c", "_n")
    k = F.col("kind")
    miss = F.array_compact(F.array(
        F.when((k == "principal_role") & F.col("_hp").isNull(), F.lit("principal")),
        F.when(k.isin("principal_role", "catalog_role") & F.col("_hr").isNull(), F.lit("principal_role")),
        F.when((k == "catalog_role") & F.col("_hc").isNull(), F.lit("catalog_role"))))
    return out.select("side", "kind", "principal", "principal_role", "catalog", "catalog_role",
                      F.explode(miss).alias("missing")).distinct()


def orphan_grants(grants: DataFrame, namespaces: DataFrame, tables: DataFrame, views: DataFrame) -> DataFrame:
    """Grants on namespaces, tables or views that do not exist on the same side.

    Only grants with a complete path are judged.  Each securable type is
    matched by an anti join against its own listing.
    """
    g = grants.select("side", "catalog", "catalog_role", "type", "namespace", "object_name", "privilege").distinct()
    t = F.col("type")
    ns_g = g.where((t == "namespace") & F.col("namespace").isNotNull() & (F.size("namespace") > 0))
    tb_g = g.where((t == "table") & F.col("namespace").isNotNull() & F.col("object_name").isNotNull())
    vw_g = g.where((t == "view") & F.col("namespace").isNotNull() & F.col("object_name").isNotNull())
    nk = namespaces.select("side", "catalog", "namespace").distinct()
    tk = tables.select("side", "catalog", "namespace", F.col("name").alias("object_name")).distinct()
    vk = views.select("side", "catalog", "namespace", F.col("name").alias("object_name")).distinct()
    out = (ns_g.join(nk, ["side", "catalog", "namespace"], "left_anti")
           .unionByName(tb_g.join(tk, ["side", "catalog", "namespace", "object_name"], "left_anti"))
           .unionByName(vw_g.join(vk, ["side", "catalog", "namespace", "object_name"], "left_anti")))
    return out.select("side", "catalog", "catalog_role", "type", "namespace", "object_name", "privilege")
