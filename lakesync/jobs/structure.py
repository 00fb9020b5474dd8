"""Jobs over the namespace trees: relations, subtrees, cascades, listings, rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.jobs.common import SOURCE, TARGET, listings, table_rows
from lakesync.operators import diff as D
from lakesync.operators import hierarchy as H
from lakesync.schemas import NAMESPACE_KEY, TABLE_KEY

NS_OUT = ["kind", "catalog", "namespace", "name"]


def tree_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent, depth, children, siblings and leaf flag of every source namespace."""
    return H.tree_relations(listings(spark, base_dir).namespaces(SOURCE))


def prune_subtrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Namespace changes that do not hang below a removed or skipped parent.

    Catalogs and namespaces are classified under REPLICATE.  Rows of catalogs
    being removed or absent are dropped, and so are namespaces whose parent is
    being removed: a target-only subtree shows only its top namespace.
    """
    L = listings(spark, base_dir)
    cats = D.diff(L.raw("deploy_catalogs", SOURCE).select("name"),
                  L.raw("deploy_catalogs", TARGET).select("name"), ["name"], D.REPLICATE)
    ns = D.diff(L.namespaces(SOURCE).select(*NAMESPACE_KEY),
                L.namespaces(TARGET).select(*NAMESPACE_KEY), NAMESPACE_KEY, D.REPLICATE) \
        .select(*NAMESPACE_KEY, "action")
    kept_cats = cats.where(F.col("action").isin(D.CREATE, D.OVERWRITE)).select(F.col("name").alias("catalog"))
    ns = ns.join(kept_cats, ["catalog"], "left_semi")
    removed = ns.where(F.col("action") == D.REMOVE).select(
        F.col("catalog").alias("_c"), F.col("namespace").alias("_p"))
    ns = H.with_parent(ns)
    out = ns.join(removed, (ns.catalog == removed._c) & (ns.parent == removed._p), "left_anti")
    return out.select(*NAMESPACE_KEY, "action")


def cascade_namespaces(spark: SparkSession, base_dir: str, catalog: str = "lake_staging",
                       prefix: str = "ops_") -> DataFrame:
    """Everything a cascading drop of the target's ``prefix*`` top-level namespaces removes."""
    L = listings(spark, base_dir)
    ns = L.namespaces(TARGET).select(*NAMESPACE_KEY)
    roots = ns.where((F.col("catalog") == catalog) & (F.size("namespace") == 1)
                     & F.col("namespace")[0].startswith(prefix)).distinct()
    return cascade_under(L, roots, [1])


def cascade_under(L, roots: DataFrame, depths) -> DataFrame:
    """Target namespaces, tables and views in or under ``roots``, one row per key."""
    ns = L.namespaces(TARGET).select(*NAMESPACE_KEY)
    tables = L.raw("deploy_tables", TARGET).select("catalog", "namespace", "name")
    views = L.raw("deploy_views", TARGET).select("catalog", "namespace", "name")
    parse = F.from_json(F.col("namespace"), "array<string>")
    parts = [
        H.inside_roots(ns, roots, depths=depths).select(F.lit("namespace").alias("kind"), "catalog",
                                                        "namespace", F.lit(None).cast("string").alias("name")),
        H.inside_roots(tables.withColumn("namespace", parse), roots, depths=depths)
        .select(F.lit("table").alias("kind"), "catalog", "namespace", "name"),
        H.inside_roots(views.withColumn("namespace", parse), roots, depths=depths)
        .select(F.lit("view").alias("kind"), "catalog", "namespace", "name"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def cascade_catalogs(spark: SparkSession, base_dir: str,
                     names: tuple[str, ...] = ("Sandbox", "archive_2019")) -> DataFrame:
    """Everything dropping the named target catalogs removes, catalog_admin roles excepted."""
    L = listings(spark, base_dir)
    parse = F.from_json(F.col("namespace"), "array<string>")
    in_cats = F.col("catalog").isin(*names)
    null_s, null_ns = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    parts = [
        L.raw("deploy_catalogs", TARGET).where(F.col("name").isin(*names))
        .select(F.lit("catalog").alias("kind"), F.col("name").alias("catalog"), null_ns.alias("namespace"),
                F.col("name").alias("name")),
        L.raw("deploy_namespaces", TARGET).where(in_cats)
        .select(F.lit("namespace").alias("kind"), "catalog", parse.alias("namespace"), null_s.alias("name")),
        L.raw("deploy_tables", TARGET).where(in_cats)
        .select(F.lit("table").alias("kind"), "catalog", parse.alias("namespace"), "name"),
        L.raw("deploy_views", TARGET).where(in_cats)
        .select(F.lit("view").alias("kind"), "catalog", parse.alias("namespace"), "name"),
        L.raw("access_entities", TARGET)
        .where(in_cats & (F.col("kind") == "catalog_role") & (F.col("name") != "catalog_admin"))
        .select(F.lit("catalog_role").alias("kind"), "catalog", null_ns.alias("namespace"), "name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def list_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the request log's listing requests with the direct children of each parent."""
    L = listings(spark, base_dir)
    req = (L.requests().where(F.col("operation").isin("list_namespaces", "list_tables", "list_views"))
           .select("operation", "catalog", "namespace").distinct())
    ns = L.namespaces(SOURCE).select("catalog", "namespace").distinct()
    ns_children = ns.select("catalog", F.slice("namespace", 1, F.size("namespace") - 1).alias("namespace"),
                            F.element_at("namespace", -1).alias("child"),
                            F.lit("list_namespaces").alias("operation")) \
        .where(F.size("namespace") >= 0)
    parse = F.from_json(F.col("namespace"), "array<string>")
    tb = L.raw("deploy_tables", SOURCE).select("catalog", parse.alias("namespace"), F.col("name").alias("child"),
                                               F.lit("list_tables").alias("operation"))
    vw = L.raw("deploy_views", SOURCE).select("catalog", parse.alias("namespace"), F.col("name").alias("child"),
                                              F.lit("list_views").alias("operation"))
    children = ns_children.unionByName(tb).unionByName(vw).distinct()
    return req.join(children, ["operation", "catalog", "namespace"], "inner") \
        .select("operation", "catalog", "namespace", "child")


def missing_namespaces(spark: SparkSession, base_dir: str, catalog: str = "lake_staging") -> DataFrame:
    """Namespaces that registering all of ``catalog``'s source tables needs but the target lacks."""
    L = listings(spark, base_dir)
    parse = F.from_json(F.col("namespace"), "array<string>")
    need = L.raw("deploy_tables", SOURCE).where(F.col("catalog") == catalog).select(parse.alias("namespace"))
    have = L.raw("deploy_namespaces", TARGET).where(F.col("catalog") == catalog).select(parse.alias("namespace"))
    return H.missing_prefixes(need, have)


def namespace_and_table_plan(L) -> DataFrame:
    """REPLICATE plan of namespaces and tables together (``kind`` tells them apart)."""
    ns = D.diff(L.namespaces(SOURCE).select(*NAMESPACE_KEY), L.namespaces(TARGET).select(*NAMESPACE_KEY),
                NAMESPACE_KEY, D.REPLICATE)
    tb = D.diff(table_rows(L, SOURCE), table_rows(L, TARGET), TABLE_KEY, D.REPLICATE)
    return (ns.select(F.lit("namespace").alias("kind"), *NAMESPACE_KEY,
                      F.lit(None).cast("string").alias("name"), "action")
            .unionByName(tb.select(F.lit("table").alias("kind"), *TABLE_KEY, "action")))


def _all_paths(L) -> DataFrame:
    """The namespace of every namespace and table listed on either side."""
    text = L.raw("deploy_namespaces").select("namespace").unionByName(L.raw("deploy_tables").select("namespace"))
    return text.select(F.from_json("namespace", "array<string>").alias("namespace"))


def order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number a namespace and table plan in waves that are safe to load in parallel.

    Creates and overwrites go top-down: a namespace at depth d in wave d, a
    table in a namespace of depth d in wave d + 1.  Removals go bottom-up
    after all creates: deeper first, tables before their namespace.
    """
    from lakesync.operators.ordering import assign_waves
    L = listings(spark, base_dir)
    return assign_waves(namespace_and_table_plan(L), _all_paths(L))


def inventory_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Namespaces, leaves, tables and views of the source per catalog and depth, with totals."""
    L = listings(spark, base_dir)
    parse = F.from_json(F.col("namespace"), "array<string>")
    tables = L.raw("deploy_tables", SOURCE).select("catalog", parse.alias("namespace"), "name")
    views = L.raw("deploy_views", SOURCE).select("catalog", parse.alias("namespace"), "name")
    return H.inventory_rollup(L.namespaces(SOURCE), tables, views)


def scan_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk the source from each catalog root: reached namespaces, listed tables, failed scopes."""
    from lakesync.sources.scan import scan_listing
    L = listings(spark, base_dir)
    parse = F.from_json(F.col("namespace"), "array<string>")
    tables = L.raw("deploy_tables", SOURCE).select("catalog", parse.alias("namespace"), "name")
    return scan_listing(L.namespaces(SOURCE), tables)


def push_changes(spark: SparkSession, base_dir: str, client_factory, out_dir: str | None = None,
                 halt_on_failure: bool = False) -> DataFrame:
    """Send the namespace and table plan to a catalog service through a client; one outcome per row."""
    from lakesync.operators.ordering import assign_waves
    from lakesync.session import new_run_dir
    from lakesync.sources.push import push_changes as push
    L = listings(spark, base_dir)
    tb = D.diff(table_rows(L, SOURCE), table_rows(L, TARGET), TABLE_KEY, D.REPLICATE)
    ns = D.diff(L.namespaces(SOURCE).select(*NAMESPACE_KEY), L.namespaces(TARGET).select(*NAMESPACE_KEY),
                NAMESPACE_KEY, D.REPLICATE)
    plan = (ns.select(F.lit("namespace").alias("kind"), *NAMESPACE_KEY, F.lit(None).cast("string").alias("name"),
                      "action", F.lit(None).cast("string").alias("payload"))
            .unionByName(tb.select(F.lit("table").alias("kind"), *TABLE_KEY, "action",
                                   D.payload_of_action()["metadata_location"].alias("payload"))))
    return push(assign_waves(plan, _all_paths(L)), client_factory, f"{out_dir or new_run_dir(spark, 'push_changes')}/outcomes",
                halt_on_failure)
