"""Sync jobs: plan each kind, then apply the table plan and carry the tag state."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import dotted
from lakesync.jobs.common import SOURCE, TARGET, listings, parse_table_text, table_rows
from lakesync.operators import diff as D
from lakesync.plans import compare as C
from lakesync.plans import state as T
from lakesync.plans import sync as S
from lakesync.session import current_version, cut_lineage, new_run_dir, publish, started, write_pointer, write_version
from lakesync.schemas import TABLE_KEY
from lakesync.sources.version_state import read_version_state, write_new_version

OPTS = S.SyncOptions()


def _entities(L, side):
    return L.entities(side).select("kind", "catalog", "name", "properties")


def _catalogs(L, side):
    return L.catalogs(side).drop("side")


def catalog_plan(L, opts=OPTS):
    return S.plan_catalogs(_catalogs(L, SOURCE), _catalogs(L, TARGET), opts)


def catalog_role_plan(L, opts=OPTS):
    return S.plan_catalog_roles(_entities(L, SOURCE), _entities(L, TARGET), catalog_plan(L, opts), opts)


def sync_catalogs(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan the catalogs, ignoring audit fields and the storage identity fields the service fills in."""
    return catalog_plan(listings(spark, base_dir), opts).select("name", "action")


def sync_principal_roles(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan the principal roles; reserved and marked roles are skipped."""
    L = listings(spark, base_dir)
    return S.plan_principal_like(_entities(L, SOURCE), _entities(L, TARGET), "principal_role", opts) \
        .select("name", "action")


def sync_principals(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan the principals; client ids are neither compared nor carried over."""
    L = listings(spark, base_dir)
    return S.plan_principal_like(_entities(L, SOURCE), _entities(L, TARGET), "principal", opts) \
        .select("name", "action")


def sync_role_assignments(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan which principal roles to assign to or revoke from every visited principal."""
    L = listings(spark, base_dir)
    s_e, t_e = _entities(L, SOURCE), _entities(L, TARGET)
    principals = S.plan_principal_like(s_e, t_e, "principal", opts)
    return S.plan_role_assignments(L.raw("access_links", SOURCE), L.raw("access_links", TARGET), principals,
                                   S.marked_roles(s_e, t_e), opts).select("principal", "principal_role", "action")


def sync_namespaces(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan namespaces in every visited catalog, seeing the target as the catalog changes leave it."""
    L = listings(spark, base_dir)
    return S.plan_namespaces(L.namespaces(SOURCE), L.namespaces(TARGET), catalog_plan(L, opts), opts) \
        .select("catalog", "namespace", "action", "properties")


def sync_catalog_roles(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan catalog roles in every visited catalog."""
    return catalog_role_plan(listings(spark, base_dir), opts).select("catalog", "name", "action")


def sync_catalog_role_assignments(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan which principal roles to add to or remove from each visited catalog role."""
    L = listings(spark, base_dir)
    s_e, t_e = _entities(L, SOURCE), _entities(L, TARGET)
    return S.plan_catalog_role_assignments(L.raw("access_links", SOURCE), L.raw("access_links", TARGET),
                                           catalog_role_plan(L, opts), S.marked_roles(s_e, t_e), opts) \
        .select("catalog", "catalog_role", "principal_role", "action")


def sync_grants(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Plan which grants to add to or revoke from each visited catalog role."""
    L = listings(spark, base_dir)
    return S.plan_grants(L.grants(SOURCE), L.grants(TARGET), catalog_role_plan(L, opts), opts) \
        .select(*S.GRANT_KEY, "action")


def failed_scopes(L) -> DataFrame:
    """Namespaces whose tables could not be listed on either side."""
    return L.raw("deploy_namespaces").where(~F.coalesce(F.col("tables_listed"), F.lit(False))) \
        .select("catalog", F.from_json("namespace", "array<string>").alias("namespace")).distinct()


def _published(spark: SparkSession, root: str) -> str | None:
    try:
        return current_version(spark, root)
    except (AnalysisException, IndexError):
        return None


def run_table_sync(spark: SparkSession, L, tags: DataFrame, out_dir: str, catalogs: DataFrame | None = None,
                   opts=OPTS, apply: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Plan the tables, publish the new target listing, then store the new tags.

    ``apply`` makes the new listing from the target's rows and the plan, by
    default for tables alone.

    The tag state goes to a new folder after the target listing is published,
    and a pointer to it is written last.  A rerun with the same ``out_dir``
    reuses what has a pointer and writes the rest again, so a run that was
    stopped at any point can be resumed and no change is applied twice.
    """
    tgt_rows = table_rows(L, TARGET)
    plan = S.plan_tables(table_rows(L, SOURCE), tgt_rows, tags, failed_scopes(L), opts, catalogs)
    plan_path = f"{out_dir}/plan"
    if _published(spark, plan_path) is None:
        publish(plan.select("catalog", "namespace", "name", "action",
                            F.col("source").dropFields("stored_etag").alias("source"),
                            F.col("target").dropFields("stored_etag").alias("target")), plan_path)
    plan = spark.read.parquet(current_version(spark, plan_path))
    if _published(spark, f"{out_dir}/target") is None:
        key = ["catalog", "namespace", "name"]
        applied = apply(tgt_rows, plan) if apply else D.apply_diff(tgt_rows, plan, key)
        publish(parse_table_text(applied), f"{out_dir}/target")
    if _published(spark, f"{out_dir}/tags") is None:
        upd = plan.where(F.col("action").isin(D.CREATE, D.OVERWRITE)).select(
            "catalog", dotted(F.col("namespace"), F.col("name")).alias("table_identifier"),
            F.col("source.etag").alias("etag"))
        per_pair = upd.groupBy("catalog", "table_identifier").agg(
            F.min(F.struct("etag")).alias("_lo"), F.max(F.struct("etag")).alias("_hi"))
        single = per_pair.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
            "catalog", "table_identifier", F.col("_lo.etag").alias("etag"))
        kept = tags.join(single.select("catalog", "table_identifier"), ["catalog", "table_identifier"], "left_anti")
        written = write_new_version(kept.select("catalog", "table_identifier", "etag").unionByName(single),
                                    f"{out_dir}/tags")
        write_pointer(spark, f"{out_dir}/tags/_current", written)
    return plan


def stored_tags(spark: SparkSession, L, last_run: str | None) -> DataFrame:
    """The tags that the table sync in ``last_run`` stored, or the listed ones when there was none."""
    return read_version_state(spark, current_version(spark, f"{last_run}/tags")) if last_run else L.sync_tags()


def sync_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                last_run: str | None = None, opts: S.SyncOptions = OPTS) -> DataFrame:
    """Decide per table what a sync with stored tags does; write the target and the tags.

    ``last_run`` is the ``out_dir`` of the sync before, whose tags this one starts from.
    """
    L = listings(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "sync_tables")
    plan = run_table_sync(spark, L, stored_tags(spark, L, last_run), out_dir, opts=opts)
    pay = D.payload_of_action()
    return plan.where(F.col("action") != D.CONFLICT).select(
        "catalog", "namespace", "name", "action", pay["metadata_location"].alias("metadata_location"),
        pay["etag"].alias("etag"))


REPORT = ["kind", "catalog", "namespace", "name", "detail", "action"]


def _report(df: DataFrame, kind: str, catalog=None, namespace=None, name=None, detail=None) -> DataFrame:
    null_s, null_ns = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    return df.select(F.lit(kind).alias("kind"),
                     (F.col(catalog) if catalog else null_s).alias("catalog"),
                     (F.col(namespace) if namespace else null_ns).alias("namespace"),
                     (F.col(name) if name else null_s).alias("name"),
                     (detail if detail is not None else null_s).alias("detail"), "action")


def all_plans(L, opts: S.SyncOptions = OPTS) -> dict[str, DataFrame]:
    """The plan of every kind but the tables, parents before their children.

    Each is kept in the shared checkpoint folder, as it feeds its children's
    plans, the new state and the report.
    """
    s_e, t_e = _entities(L, SOURCE), _entities(L, TARGET)
    links_s, links_t = L.raw("access_links", SOURCE), L.raw("access_links", TARGET)
    roles = S.marked_roles(s_e, t_e)
    plans: dict[str, DataFrame] = {}

    def keep(**wanted: Callable[[], DataFrame]) -> None:
        """Work out plans that don't depend on one another."""
        running = started(L.spark, {kind: lambda plan=plan: cut_lineage(plan()) for kind, plan in wanted.items()})
        plans.update({kind: plan.result() for kind, plan in running.items()})

    first = {"principal_role": lambda: S.plan_principal_like(s_e, t_e, "principal_role", opts),
             "catalog": lambda: catalog_plan(L, opts)}
    second = {"catalog_role": lambda: S.plan_catalog_roles(s_e, t_e, plans["catalog"], opts),
              "namespace": lambda: S.plan_namespaces(L.namespaces(SOURCE), L.namespaces(TARGET), plans["catalog"], opts)}
    if opts.sync_principals:
        first["principal"] = lambda: S.plan_principal_like(s_e, t_e, "principal", opts)
        second["role_assignment"] = lambda: S.plan_role_assignments(links_s, links_t, plans["principal"], roles, opts)
    keep(**first)
    keep(**second)
    keep(catalog_role_assignment=lambda: S.plan_catalog_role_assignments(links_s, links_t, plans["catalog_role"], roles, opts),
         grant=lambda: S.plan_grants(L.grants(SOURCE), L.grants(TARGET), plans["catalog_role"], opts))
    return plans


def states_after(L, plans: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The target's rows of every planned kind after the sync."""
    t_e, links = _entities(L, TARGET), L.raw("access_links", TARGET)
    entity = lambda kind, *cols: t_e.where(F.col("kind") == kind).select(*cols, "properties")
    edges = lambda kind, *cols: links.where(F.col("kind") == kind).select(*cols)
    in_catalog = (plans["catalog"], {"catalog": "name"})
    of_role = (plans["catalog_role"], {"catalog": "catalog", "catalog_role": "name"})
    to_role = (plans["principal_role"], {"principal_role": "name"})
    held = ["catalog", "catalog_role", "principal_role"]
    states = {
        "principal_role": T.entities_after(entity("principal_role", "name"), plans["principal_role"], ["name"]),
        "catalog": T.entities_after(_catalogs(L, TARGET), plans["catalog"], ["name"]),
        "catalog_role": T.entities_after(entity("catalog_role", "catalog", "name"), plans["catalog_role"],
                                         ["catalog", "name"], [in_catalog]),
        "catalog_role_assignment": T.entities_after(edges("catalog_role", *held), plans["catalog_role_assignment"], held,
                                                    [in_catalog, of_role, to_role]),
        "grant": T.entities_after(L.grants(TARGET).select(*S.GRANT_KEY), plans["grant"], S.GRANT_KEY,
                                  [in_catalog, of_role]),
        "namespace": T.namespaces_after(L.namespaces(TARGET), plans["namespace"], plans["catalog"]),
    }
    if "principal" in plans:
        assigned = ["principal", "principal_role"]
        states["principal"] = T.entities_after(entity("principal", "name"), plans["principal"], ["name"])
        states["role_assignment"] = T.entities_after(
            edges("principal_role", *assigned), plans["role_assignment"], assigned,
            [(plans["principal"], {"principal": "name"}), to_role])
    return states


def sync_all(spark: SparkSession, base_dir: str, out_dir: str | None = None,
             opts: S.SyncOptions = OPTS, last_run: str | None = None) -> DataFrame:
    """Reconcile the whole target with the source, all kinds in dependency order.

    Principal roles, principals and their assignments; catalogs; then, per
    visited catalog, catalog roles with their assignments and grants,
    namespaces and tables.  Every kind's new target state is written under
    ``out_dir/state``, the tag state is carried forward after the tables, and
    one manifest naming every state folder (``state/_current``) is published
    last.  ``last_run`` is the ``out_dir`` of the full sync before, whose tags
    this one starts from.  Returns one report row per planned change.
    """
    L = listings(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "sync_all")
    state = f"{out_dir}/state"
    plans = all_plans(L, opts)
    writing = started(spark, {kind: lambda kind=kind, df=df: write_version(df, f"{state}/{kind}")
                              for kind, df in states_after(L, plans).items()})
    namespaces = spark.read.parquet(writing["namespace"].result())
    tables = run_table_sync(
        spark, L, stored_tags(spark, L, last_run and f"{last_run}/state/tables"), f"{state}/tables", plans["catalog"],
        opts, lambda target, plan: T.tables_after(target, plan, plans["catalog"], plans["namespace"], namespaces))
    written = {kind: path.result() for kind, path in writing.items()}
    written["tables"] = current_version(spark, f"{state}/tables/target")
    written["tags"] = current_version(spark, f"{state}/tables/tags")
    columns = {
        "principal_role": {"name": "name"}, "principal": {"name": "name"}, "catalog": {"name": "name"},
        "role_assignment": {"name": "principal", "detail": F.col("principal_role")},
        "catalog_role": {"catalog": "catalog", "name": "name"},
        "catalog_role_assignment": {"catalog": "catalog", "name": "catalog_role", "detail": F.col("principal_role")},
        "grant": {"catalog": "catalog", "namespace": "namespace", "name": "object_name",
                  "detail": F.concat_ws(":", "catalog_role", "type", "privilege")},
        "namespace": {"catalog": "catalog", "namespace": "namespace"},
    }
    out = _report(tables.where(F.col("action") != D.CONFLICT), "table", catalog="catalog", namespace="namespace", name="name")
    for kind, plan in plans.items():
        out = out.unionByName(_report(plan, kind, **columns[kind]))
    written["report"] = write_version(out, f"{out_dir}/report")
    write_pointer(spark, f"{state}/_current", json.dumps(written, sort_keys=True))
    return spark.read.parquet(written["report"])


STATE = {"catalog": "string", "namespace": "array<string>", "name": "string", "role": "string", "type": "string",
         "privilege": "string", "metadata_location": "string", "properties": "map<string,string>"}


def sync_all_state(spark: SparkSession, base_dir: str, opts: S.SyncOptions = OPTS) -> DataFrame:
    """The target deployment as a full sync leaves it, every kind in one listing; nothing is written.

    Assignments show who holds a role in ``name`` and the principal role in
    ``role``; grants show the catalog role in ``role`` and the object in
    ``name``.  The reserved ``catalog_admin`` roles, which the service itself
    keeps, are left out with their assignments and grants.
    """
    L = listings(spark, base_dir)
    plans = all_plans(L, opts)
    states = states_after(L, plans)
    target = table_rows(L, TARGET)
    tables = S.plan_tables(table_rows(L, SOURCE), target, L.sync_tags(), failed_scopes(L), opts, plans["catalog"])
    states["table"] = parse_table_text(T.tables_after(target, tables, plans["catalog"], plans["namespace"],
                                                      states["namespace"]))
    states["catalog_role"] = states["catalog_role"].where("name <> 'catalog_admin'")
    for kind in ("catalog_role_assignment", "grant"):
        states[kind] = states[kind].where("NOT catalog_role <=> 'catalog_admin'")
    renamed = {"role_assignment": {"name": "principal", "role": "principal_role"},
               "catalog_role_assignment": {"name": "catalog_role", "role": "principal_role"},
               "grant": {"name": "object_name", "role": "catalog_role"}}
    out = None
    for kind, df in states.items():
        names = {c: renamed.get(kind, {}).get(c, c) for c in STATE}
        cols = [(F.col(names[c]) if names[c] in df.columns and not (kind == "catalog" and c == "type")
                 else F.lit(None)).cast(t).alias(c) for c, t in STATE.items() if c != "properties"]
        properties = (F.coalesce("properties", F.create_map().cast(STATE["properties"])) if "properties" in df.columns
                      else F.lit(None).cast(STATE["properties"]))
        part = df.select(F.lit(kind).alias("kind"), *cols, properties.alias("properties"))
        out = part if out is None else out.unionByName(D.distinct_rows(part) if kind == "table" else part)
    return out


def compare_strategies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many keys each of the three strategies would create, overwrite, remove and skip, per kind and catalog."""
    L = listings(spark, base_dir)
    tables = S.plan_tables(table_rows(L, SOURCE), table_rows(L, TARGET), None, failed_scopes(L), OPTS)
    comparable = tables.where(F.col("action") != D.CONFLICT).select(
        *TABLE_KEY, F.col("source").isNotNull().alias("s"), F.col("target").isNotNull().alias("t"))
    return C.compare_strategies(
        L.raw("deploy_catalogs"), L.entities().select("side", "kind", "catalog", "name", "properties"),
        L.namespaces().select("side", "catalog", "namespace"), comparable)
