"""Audit jobs: selection, validation, protection, properties, locations, access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import dotted
from lakesync.jobs.common import SOURCE, TARGET, listings
from lakesync.operators import access as A
from lakesync.operators import diff as D
from lakesync.operators import filters as FL
from lakesync.operators import properties as P
from lakesync.schemas import NAMESPACE_KEY, TABLE_KEY
from lakesync.session import new_run_dir
from lakesync.sources import identifiers as IDS
from lakesync.sources.version_state import read_version_state, write_version_state

def path_col():
    """The ``namespace`` JSON text parsed into a path array."""
    return F.from_json(F.col("namespace"), "array<string>")

INITIAL_ATTRIBUTE = "InitialAttribute_"


def _keys(L, table: str, side: str, kind: str | None = None):
    df = L.raw(table, side).select("catalog", path_col().alias("namespace"), "name")
    return df if kind is None else df.select(F.lit(kind).alias("kind"), "*")


def select_tables(spark: SparkSession, base_dir: str,
                  regex: str = r"core\..*|.*\.orders_[a-z]+") -> DataFrame:
    """Source tables whose dotted identifier fully matches ``regex``, one row per key."""
    L = listings(spark, base_dir)
    return FL.select_tables(_keys(L, "deploy_tables", SOURCE).distinct(), regex) \
        .select(*TABLE_KEY, "identifier")


def dry_run(spark: SparkSession, base_dir: str, catalog: str = "lake_prod",
            regex: str = r"core\..*|sales_p00\..*", out_dir: str | None = None) -> DataFrame:
    """The identifiers a regex-selected migration of ``catalog`` would attempt; nothing changes.

    The list is also written as a text file, one identifier per line.
    """
    L = listings(spark, base_dir)
    tables = _keys(L, "deploy_tables", SOURCE).where(F.col("catalog") == catalog)
    ids = FL.select_tables(tables, regex).select("identifier").distinct()
    out_dir = out_dir or new_run_dir(spark, "dry_run")
    ids.write.mode("errorifexists").text(f"{out_dir}/dry_run")
    return spark.read.text(f"{out_dir}/dry_run").select(F.col("value").alias("identifier"))


def scope_catalogs(spark: SparkSession, base_dir: str, regex: str = "lake_.*") -> DataFrame:
    """Catalog actions under REPLICATE, with names outside ``regex`` skipped with their children."""
    L = listings(spark, base_dir)
    src = L.raw("deploy_catalogs", SOURCE).select("name")
    tgt = L.raw("deploy_catalogs", TARGET).select("name")
    scope = FL.in_scope(F.col("name"), regex)
    return D.diff(src, tgt, ["name"], D.REPLICATE, scope=scope).select("name", "action")


def protect_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Administrative principals and roles a sync must never change, with the action used instead."""
    L = listings(spark, base_dir)
    return FL.protect_entities(L.entities().select("side", "kind", "catalog", "name", "properties"))


def validate_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows breaking the declared rules, one row per broken rule."""
    return FL.validate_catalogs(listings(spark, base_dir).catalogs())


def validate_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grants not allowed on their type or missing a path part, one row per problem."""
    g = listings(spark, base_dir).grants().select(
        "side", "catalog", "catalog_role", "type", "namespace", "object_name", "privilege")
    return FL.validate_grants(g)


def read_identifier_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trimmed identifiers per identifier file, split on dots."""
    return IDS.clean_identifiers(listings(spark, base_dir).identifier_lines())


def normalize_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw dotted namespace lines as path arrays, with rejects flagged."""
    return IDS.normalize_namespaces(listings(spark, base_dir).identifier_lines())


def project_properties(spark: SparkSession, base_dir: str, prefix: str = INITIAL_ATTRIBUTE) -> DataFrame:
    """Every source namespace, table and view property whose key starts with ``prefix``."""
    L = listings(spark, base_dir)
    keys = ["kind", "catalog", "namespace", "name"]
    ns = L.namespaces(SOURCE).select(F.lit("namespace").alias("kind"), "catalog", "namespace",
                                     F.lit(None).cast("string").alias("name"), "properties")
    tb = L.tables(SOURCE).select(F.lit("table").alias("kind"), "catalog", "namespace", "name", "properties")
    vw = L.views(SOURCE).select(F.lit("view").alias("kind"), "catalog", "namespace", "name", "properties")
    return P.project_properties(ns.unionByName(tb).unionByName(vw), prefix, keys)


def audit_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source tables and views not stored where their catalog's base location and path put them."""
    L = listings(spark, base_dir)
    base = (L.catalogs(SOURCE).select(F.col("name").alias("catalog"),
                                      F.col("properties")["default-base-location"].alias("_base"))
            .groupBy("catalog").agg(F.max("_base").alias("_base")))
    rows = [L.raw(t, SOURCE).select(F.lit(k).alias("kind"), "catalog", path_col().alias("namespace"), "name", "location")
            for t, k in (("deploy_tables", "table"), ("deploy_views", "view"))]
    ent = rows[0].unionByName(rows[1]).distinct()
    expected = F.concat(F.col("_base"), F.lit("/"), F.array_join(F.concat("namespace", F.array("name")), "/"))
    out = ent.join(base, ["catalog"], "left").withColumn("expected", expected)
    return out.where(F.col("expected").isNull() | ~F.col("location").eqNullSafe(F.col("expected"))) \
        .select("kind", "catalog", "namespace", "name", "location", "expected")


def redact_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log's headers with credential values replaced by ``[REDACTED]``."""
    req = listings(spark, base_dir).requests().select("request_id", "headers")
    return P.redact_headers(req)


def verify_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source namespaces and tables missing on the target or differing in location or seeded properties."""
    L = listings(spark, base_dir)
    def ns(side):
        return L.raw("deploy_namespaces", side).select("catalog", "namespace", "properties").distinct() \
            .select("catalog", path_col().alias("namespace"), F.from_json("properties", "map<string,string>")
                    .alias("properties"))
    def tb(side):
        return L.raw("deploy_tables", side).select("catalog", "namespace", "name", "location", "properties") \
            .distinct().select("catalog", path_col().alias("namespace"), "name", "location",
                               F.from_json("properties", "map<string,string>").alias("properties"))
    n = P.verify_entities(ns(SOURCE), ns(TARGET), NAMESPACE_KEY, INITIAL_ATTRIBUTE) \
        .select(F.lit("namespace").alias("kind"), "catalog", "namespace",
                F.lit(None).cast("string").alias("name"), "check")
    t = P.verify_entities(tb(SOURCE), tb(TARGET), TABLE_KEY, INITIAL_ATTRIBUTE, compare=["location"]) \
        .select(F.lit("table").alias("kind"), *TABLE_KEY, "check")
    return n.unionByName(t)


def property_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Namespace properties that differ between deployments, key by key."""
    L = listings(spark, base_dir)
    s = L.namespaces(SOURCE).select(*NAMESPACE_KEY, "properties")
    t = L.namespaces(TARGET).select(*NAMESPACE_KEY, "properties")
    return P.property_drift(s, t, NAMESPACE_KEY)


def _source_identifiers(L) -> DataFrame:
    return L.raw("deploy_tables", SOURCE).select(
        "catalog", dotted(path_col(), F.col("name")).alias("table_identifier")).distinct()


def stale_version_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tags whose table no longer exists in the source."""
    L = listings(spark, base_dir)
    return L.sync_tags().join(_source_identifiers(L), ["catalog", "table_identifier"], "left_anti")


def merge_tags(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge newer tags into a tag state: a pair with one update tag takes it; others keep their rows."""
    per_pair = (updates.groupBy("catalog", "table_identifier")
                .agg(F.min("etag").alias("_lo"), F.max("etag").alias("_hi")))
    single = per_pair.where(F.col("_lo") == F.col("_hi")).select(
        "catalog", "table_identifier", F.col("_lo").alias("etag"))
    kept = state.join(single.select("catalog", "table_identifier"), ["catalog", "table_identifier"], "left_anti")
    return kept.select("catalog", "table_identifier", "etag").unionByName(single)


def latest_version_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the source's current table tags into the stored state and save it as CSV."""
    L = listings(spark, base_dir)
    updates = L.raw("deploy_tables", SOURCE).where(F.col("etag").isNotNull()).select(
        "catalog", dotted(path_col(), F.col("name")).alias("table_identifier"), "etag").distinct()
    merged = merge_tags(L.sync_tags(), updates)
    path = f"{out_dir or new_run_dir(spark, 'version_state')}/tags.csv"
    write_version_state(merged, path)
    return read_version_state(spark, path)


def version_state_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored tags as CSV and read them back unchanged."""
    path = f"{out_dir or new_run_dir(spark, 'version_state')}/tags.csv"
    write_version_state(listings(spark, base_dir).sync_tags(), path)
    return read_version_state(spark, path)


def lookup_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the request log's existence and fetch requests against the source in one pass."""
    L = listings(spark, base_dir)
    op = F.col("operation")
    req = L.requests().select(
        F.when(op.isin("table_exists", "fetch_table"), "table")
        .when(op.isin("namespace_exists", "fetch_namespace", "fetch_namespace_properties"), "namespace")
        .alias("kind"), "catalog", "namespace",
        F.when(op.isin("table_exists", "fetch_table"), F.col("name")).alias("name")) \
        .where(F.col("kind").isNotNull()).distinct()
    tb = (L.raw("deploy_tables", SOURCE).select("catalog", path_col().alias("namespace"), "name", "metadata_location")
          .groupBy(*TABLE_KEY).agg(F.min("metadata_location").alias("_lo"), F.max("metadata_location").alias("_hi"),
                                   F.count_if(F.col("metadata_location").isNull()).alias("_nulls"))
          .select(F.lit("table").alias("kind"), *TABLE_KEY, F.lit(True).alias("found"),
                  F.when((F.col("_lo") == F.col("_hi")) & (F.col("_nulls") == 0), F.col("_lo"))
                  .alias("metadata_location")))
    ns = L.raw("deploy_namespaces", SOURCE).select(path_col().alias("namespace"), "catalog").distinct().select(
        F.lit("namespace").alias("kind"), "catalog", "namespace", F.lit(None).cast("string").alias("name"),
        F.lit(True).alias("found"), F.lit(None).cast("string").alias("metadata_location"))
    known = tb.unionByName(ns)
    j = req.join(known.withColumnsRenamed({k: "_" + k for k in ("kind", "catalog", "namespace", "name")}),
                 [req[k].eqNullSafe(F.col("_" + k)) for k in ("kind", "catalog", "namespace", "name")], "left")
    return j.select("kind", "catalog", "namespace", "name",
                    F.coalesce(F.col("found"), F.lit(False)).alias("found"), "metadata_location")


def dangling_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role assignments pointing at principals or roles missing from the same deployment."""
    L = listings(spark, base_dir)
    return A.dangling_links(L.raw("access_links"), L.raw("access_entities"))


def orphan_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grants on namespaces, tables or views that do not exist in the same deployment."""
    L = listings(spark, base_dir)
    ns = L.raw("deploy_namespaces").select("side", "catalog", path_col().alias("namespace"))
    tb = L.raw("deploy_tables").select("side", "catalog", path_col().alias("namespace"), "name")
    vw = L.raw("deploy_views").select("side", "catalog", path_col().alias("namespace"), "name")
    return A.orphan_grants(L.grants(), ns, tb, vw)


def resolve_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Privileges each source principal holds through its principal roles and catalog roles."""
    L = listings(spark, base_dir)
    return A.resolve_access(L.raw("access_links", SOURCE), L.grants(SOURCE))


def applicable_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every source table, the nearest-attached policy of each type."""
    L = listings(spark, base_dir)
    att = L.policies().select(
        "catalog", F.col("namespace").alias("policy_namespace"), F.col("name").alias("policy_name"),
        F.col("type").alias("policy_type"), F.explode("attachments").alias("a")) \
        .select("catalog", "policy_namespace", "policy_name", "policy_type",
                F.col("a.target_type").alias("target_type"), F.col("a.target_path").alias("target_path"))
    return P.nearest_policies(_keys(L, "deploy_tables", SOURCE), att)


def read_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogs, principals, roles, assignments and grants of both deployments as typed rows, repeats removed.

    ``member`` is who holds what ``name`` names: the principal or principal
    role of an assignment.  A grant is named after the catalog role that has
    it, with the object and the privilege.
    """
    L = listings(spark, base_dir)
    shape = {"side": "string", "kind": "string", "catalog": "string", "name": "string", "member": "string",
             "object_type": "string", "namespace": "array<string>", "object_name": "string", "privilege": "string",
             "properties": "map<string,string>"}

    def rows(df: DataFrame, **columns) -> DataFrame:
        typed = df.select(*[columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in shape.items()])
        return typed.dropDuplicates([c for c in shape if c != "properties"])

    col = F.col
    links, grants = L.raw("access_links"), L.raw("access_grants")
    return (rows(L.raw("deploy_catalogs"), side=col("side"), kind=F.lit("catalog"), catalog=col("name"), name=col("name"),
                 properties=F.from_json("properties", "map<string,string>"))
            .unionByName(rows(L.entities(), side=col("side"), kind=col("kind"), catalog=col("catalog"), name=col("name"),
                              properties=col("properties")))
            .unionByName(rows(links.where("kind = 'principal_role'"), side=col("side"), kind=F.lit("role_assignment"),
                              name=col("principal_role"), member=col("principal")))
            .unionByName(rows(links.where("kind = 'catalog_role'"), side=col("side"),
                              kind=F.lit("catalog_role_assignment"), catalog=col("catalog"), name=col("catalog_role"),
                              member=col("principal_role")))
            .unionByName(rows(grants, side=col("side"), kind=F.lit("grant"), catalog=col("catalog"),
                              name=col("catalog_role"), object_type=col("type"),
                              namespace=F.from_json("namespace", "array<string>"), object_name=col("object_name"),
                              privilege=col("privilege"))))
