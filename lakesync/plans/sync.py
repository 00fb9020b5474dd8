"""Plan the reconciliation of a target deployment with a source, kind by kind.

Kinds are planned in dependency order and each child sees the target as its
parent's change leaves it: the children of a catalog or principal that is
created or overwritten (dropped and recreated) count as absent on the
target, and only visited parents (created, overwritten or unchanged) have
their children planned.  Every plan is one aggregation over both sides (see
``lakesync.operators.diff``), so the whole sync is a fixed graph of joins
with no per-parent loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions import dotted
from lakesync.operators import diff as D
from lakesync.operators.filters import in_scope, marked, protection

CATALOG_IGNORE = [
    "create_timestamp", "last_update_timestamp", "entity_version",
    "storage.user_arn", "storage.external_id", "storage.consent_url",
    "storage.multi_tenant_app_name", "storage.gcs_service_account",
    "connection.auth.secret",
]
#: Actions of parents whose children are planned; a parent that only keeps its own state is one of them.
VISITED = (D.CREATE, D.OVERWRITE, D.SKIP, D.SKIP_NOT_MODIFIED)
RECREATED = (D.CREATE, D.OVERWRITE)


@dataclass
class SyncOptions:
    """Options of a sync: strategy, change detection, catalog scope, principals."""
    strategy: str = D.REPLICATE
    diff_only: bool = True
    catalog_regex: str | None = None
    sync_principals: bool = True


def _keys_with(plan: DataFrame, actions, cols) -> DataFrame:
    return plan.where(F.col("action").isin(*actions)).select(*cols).distinct()


def plan_catalogs(src: DataFrame, tgt: DataFrame, opts: SyncOptions) -> DataFrame:
    """Catalogs by name; audit and service-filled storage fields are ignored."""
    scope = in_scope(F.col("name"), opts.catalog_regex) if opts.catalog_regex else None
    return D.diff(src, tgt, ["name"], opts.strategy, diff_only=opts.diff_only, ignore=CATALOG_IGNORE,
                  scope=scope, conflicts="keep")


def plan_principal_like(src: DataFrame, tgt: DataFrame, kind: str, opts: SyncOptions) -> DataFrame:
    """Principals or principal roles by name, compared by properties alone."""
    s = src.where(F.col("kind") == kind).select("name", "properties")
    t = tgt.where(F.col("kind") == kind).select("name", "properties")
    prot = protection(kind, F.col("name"), F.col("source.properties"), F.col("target.properties"))
    return D.diff(s, t, ["name"], opts.strategy, diff_only=opts.diff_only, protect=prot, conflicts="keep")


def _only_under(df: DataFrame, parents: DataFrame, cond_cols: dict[str, str], how: str) -> DataFrame:
    p = parents.select(*[F.col(v).alias("_" + k) for k, v in cond_cols.items()])
    cond = [df[k].eqNullSafe(p["_" + k]) for k in cond_cols]
    return df.join(p, cond, how)


def scoped(src: DataFrame, tgt: DataFrame, parents: DataFrame, mapping: dict[str, str]):
    """Children of visited parents only; children of recreated parents are absent on the target."""
    visited = _keys_with(parents, VISITED, list(mapping.values()))
    recreated = _keys_with(parents, RECREATED, list(mapping.values()))
    s = _only_under(src, visited, mapping, "left_semi")
    t = _only_under(_only_under(tgt, visited, mapping, "left_semi"), recreated, mapping, "left_anti")
    return s, t


def plan_catalog_roles(src: DataFrame, tgt: DataFrame, catalogs: DataFrame, opts: SyncOptions) -> DataFrame:
    """Catalog roles of visited catalogs by (catalog, name), compared by properties."""
    s = src.where(F.col("kind") == "catalog_role").select("catalog", "name", "properties")
    t = tgt.where(F.col("kind") == "catalog_role").select("catalog", "name", "properties")
    s, t = scoped(s, t, catalogs, {"catalog": "name"})
    prot = protection("catalog_role", F.col("name"), F.col("source.properties"), F.col("target.properties"))
    return D.diff(s, t, ["catalog", "name"], opts.strategy, diff_only=opts.diff_only, protect=prot,
                  conflicts="keep")


def marked_roles(src_entities: DataFrame, tgt_entities: DataFrame) -> DataFrame:
    """Principal roles that are reserved or carry the administrative marker on either side."""
    both = src_entities.unionByName(tgt_entities).where(F.col("kind") == "principal_role")
    return (both.where(marked(F.col("properties")) | (F.col("name") == "service_admin"))
            .select(F.col("name").alias("principal_role")).distinct())


def _protect_edges(plan: DataFrame, roles: DataFrame) -> DataFrame:
    """Edges to a reserved or marked principal role become ``SKIP``."""
    flagged = plan.join(roles.withColumn("_prot", F.lit(True)), ["principal_role"], "left")
    protected = F.coalesce(F.col("_prot"), F.lit(False)) | F.coalesce(
        F.col("principal_role") == "service_admin", F.lit(False))
    return flagged.withColumn("action", F.when(protected, F.lit(D.SKIP)).otherwise(F.col("action"))) \
        .drop("_prot")


def plan_role_assignments(src_links: DataFrame, tgt_links: DataFrame, principals: DataFrame,
                          roles: DataFrame, opts: SyncOptions) -> DataFrame:
    """Principal-role assignments of visited principals, as edges."""
    key = ["principal", "principal_role"]
    s = src_links.where(F.col("kind") == "principal_role").select(*key)
    t = tgt_links.where(F.col("kind") == "principal_role").select(*key)
    s, t = scoped(s, t, principals, {"principal": "name"})
    plan = D.diff(s, t, key, opts.strategy, edge=True).select(*key, "action", "source", "target")
    return _protect_edges(plan, roles).select(*key, "action", "source", "target")


def plan_catalog_role_assignments(src_links: DataFrame, tgt_links: DataFrame, catalog_roles: DataFrame,
                                  roles: DataFrame, opts: SyncOptions) -> DataFrame:
    """Principal roles held by each visited catalog role, as edges."""
    key = ["catalog", "catalog_role", "principal_role"]
    s = src_links.where(F.col("kind") == "catalog_role").select(*key)
    t = tgt_links.where(F.col("kind") == "catalog_role").select(*key)
    s, t = scoped(s, t, catalog_roles, {"catalog": "catalog", "catalog_role": "name"})
    plan = D.diff(s, t, key, opts.strategy, edge=True).select(*key, "action", "source", "target")
    return _protect_edges(plan, roles).select(*key, "action", "source", "target")


GRANT_KEY = ["catalog", "catalog_role", "type", "namespace", "object_name", "privilege"]


def plan_grants(src: DataFrame, tgt: DataFrame, catalog_roles: DataFrame, opts: SyncOptions) -> DataFrame:
    """Grants of each visited catalog role, as edges; revocation does not cascade."""
    s, t = scoped(src.select(*GRANT_KEY), tgt.select(*GRANT_KEY), catalog_roles,
                  {"catalog": "catalog", "catalog_role": "name"})
    return D.diff(s, t, GRANT_KEY, opts.strategy, edge=True).select(*GRANT_KEY, "action", "source", "target")


def plan_namespaces(src: DataFrame, tgt: DataFrame, catalogs: DataFrame, opts: SyncOptions,
                    replace_properties: bool = False) -> DataFrame:
    """Namespaces of visited catalogs, compared by properties (null as empty).

    A target-only namespace is listed only at the top of its target-only
    subtree: removing it removes what hangs below.
    """
    empty = F.create_map().cast("map<string,string>")
    key = ["catalog", "namespace"]
    cols = [*key, "properties", F.coalesce(F.col("properties"), empty).alias("_props")]
    s, t = scoped(src.select(*cols), tgt.select(*cols), catalogs, {"catalog": "name"})
    plan = D.diff(s, t, key, opts.strategy, diff_only=opts.diff_only, ignore=["properties"], conflicts="keep")
    removed = plan.where(F.col("action") == D.REMOVE).select(
        F.col("catalog").alias("_c"), F.col("namespace").alias("_p"))
    n = F.size("namespace")
    plan = plan.withColumn("_parent", F.when(n > 1, F.slice("namespace", 1, n - 1)))
    plan = plan.join(removed, (plan.catalog == removed._c) & (plan._parent == removed._p), "left_anti")
    props = F.when(F.col("action").isin(D.CREATE, D.OVERWRITE), F.col("source.properties"))
    return plan.select(*key, "action", props.alias("properties"), "source", "target")


def stored_tags_once(tags: DataFrame) -> DataFrame:
    """Stored tags by (catalog, table_identifier); a pair stored twice counts as not stored."""
    return (tags.groupBy("catalog", "table_identifier")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("etag").alias("stored_etag"))
            .where(F.col("_n") == 1).drop("_n"))


def plan_tables(src: DataFrame, tgt: DataFrame, tags: DataFrame | None, failed_scopes: DataFrame | None,
                opts: SyncOptions, catalogs: DataFrame | None = None) -> DataFrame:
    """Tables by (catalog, namespace, name), unchanged when the source tag equals the stored one.

    Keys with conflicting rows on a side, and tables of scopes that failed
    to list on either side, come out as ``CONFLICT``: nothing is done to
    them, and a partial listing is never taken for removed tables.  Both are
    looked for in the whole listings, also where ``catalogs`` recreates the
    catalog and every other target table counts as absent.
    """
    key = ["catalog", "namespace", "name"]
    if opts.catalog_regex:
        src, tgt = (df.where(in_scope(F.col("catalog"), opts.catalog_regex)) for df in (src, tgt))
    unchanged = None
    if tags is not None and opts.diff_only:
        st = stored_tags_once(tags)
        src = src.withColumn("_ti", dotted(F.col("namespace"), F.col("name"))) \
            .join(st.withColumnRenamed("catalog", "_tc").withColumnRenamed("table_identifier", "_ti2"),
                  (F.col("catalog") == F.col("_tc")) & (F.col("_ti") == F.col("_ti2")), "left") \
            .drop("_ti", "_tc", "_ti2")
        unchanged = F.col("source.stored_etag") == F.col("source.etag")
    else:
        src = src.withColumn("stored_etag", F.lit(None).cast("string"))
    tgt = tgt.withColumn("stored_etag", F.lit(None).cast("string"))
    plan = D.diff(src, tgt, key, opts.strategy, diff_only=unchanged is not None, unchanged=unchanged,
                  conflicts="keep")
    if failed_scopes is not None:
        f = failed_scopes.select(F.col("catalog").alias("_fc"), F.col("namespace").alias("_fn")) \
            .distinct().withColumn("_failed", F.lit(True))
        plan = plan.join(f, (plan.catalog == f._fc) & (plan.namespace == f._fn), "left") \
            .withColumn("action", F.when(F.col("_failed"), F.lit(D.CONFLICT)).otherwise(F.col("action"))) \
            .drop("_fc", "_fn", "_failed")
    return plan if catalogs is None else under_catalogs(plan, catalogs)


def under_catalogs(plan: DataFrame, catalogs: DataFrame) -> DataFrame:
    """A plan of whole listings as the catalogs' changes leave it.

    Only visited catalogs keep rows.  In a recreated one the target has
    nothing left, so what the source has is created and the rest needs no
    action; protected and conflicting keys stay as they are.
    """
    c = catalogs.where(F.col("action").isin(*VISITED)).select(
        F.col("name").alias("_cat"), F.col("action").isin(*RECREATED).alias("_new"))
    plan = plan.join(c, plan["catalog"] == c["_cat"]).drop("_cat")
    absent = F.col("_new") & F.col("source").isNull() & (F.col("action") != D.CONFLICT)
    action = F.when(F.col("_new") & F.col("action").isin(D.OVERWRITE, D.SKIP, D.SKIP_NOT_MODIFIED), F.lit(D.CREATE)) \
        .otherwise(F.col("action"))
    return plan.where(~absent).withColumn("action", action).drop("_new")
