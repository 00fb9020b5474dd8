"""Comparison jobs: classify keys of the two deployments under a strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.jobs.common import SOURCE, TARGET, clean_tables, listings, parse_table_text, table_rows
from lakesync.operators import diff as D
from lakesync.operators.records import canonicalize_records
from lakesync.schemas import ENTITY_KEY, LINK_KEY, NAMESPACE_KEY, TABLE_KEY
from lakesync.functions import dotted

# Fields the service fills in or bumps, ignored when comparing catalogs.
CATALOG_IGNORE = [
    "create_timestamp", "last_update_timestamp", "entity_version",
    "storage.user_arn", "storage.external_id", "storage.consent_url",
    "storage.multi_tenant_app_name", "storage.gcs_service_account",
    "connection.auth.secret",
]


def table_plan(spark: SparkSession, base_dir: str, conflicts: str = "drop",
               etag_check: bool = False) -> DataFrame:
    """REPLICATE plan of the table listings, payloads kept as listed."""
    L = listings(spark, base_dir)
    unchanged = None
    if etag_check:
        unchanged = F.col("source.etag") == F.col("target.etag")
    return D.diff(table_rows(L, SOURCE), table_rows(L, TARGET), TABLE_KEY, D.REPLICATE,
                  diff_only=etag_check, unchanged=unchanged, conflicts=conflicts)


def diff_replicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create, overwrite or remove each table so that the target mirrors the source."""
    plan = table_plan(spark, base_dir)
    pay = D.payload_of_action()
    return plan.select(*TABLE_KEY, "action", pay["metadata_location"].alias("metadata_location"),
                       pay["etag"].alias("etag"))


def diff_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog and action, the tables a REPLICATE diff-only sync touches."""
    return D.summarize(table_plan(spark, base_dir, etag_check=True), ["catalog"])


def diff_create_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Namespaces under CREATE_ONLY: create what the target lacks, leave the rest."""
    L = listings(spark, base_dir)
    src = L.namespaces(SOURCE).select(*NAMESPACE_KEY)
    tgt = L.namespaces(TARGET).select(*NAMESPACE_KEY)
    return D.diff(src, tgt, NAMESPACE_KEY, D.CREATE_ONLY).select(*NAMESPACE_KEY, "action")


def diff_create_and_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principals, principal roles and catalog roles under CREATE_AND_OVERWRITE."""
    L = listings(spark, base_dir)
    src = L.raw("access_entities", SOURCE).select(*ENTITY_KEY)
    tgt = L.raw("access_entities", TARGET).select(*ENTITY_KEY)
    return D.diff(src, tgt, ENTITY_KEY, D.CREATE_AND_OVERWRITE).select(*ENTITY_KEY, "action")


def diff_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role assignments under REPLICATE: the whole row is the key."""
    L = listings(spark, base_dir)
    src = L.raw("access_links", SOURCE).select(*LINK_KEY)
    tgt = L.raw("access_links", TARGET).select(*LINK_KEY)
    return D.diff(src, tgt, LINK_KEY, D.REPLICATE, edge=True).select(*LINK_KEY, "action")


def detect_unchanged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principals and roles equal on both sides once audit fields and client ids are ignored."""
    L = listings(spark, base_dir)
    src = L.entities(SOURCE).select(*ENTITY_KEY, "properties")
    tgt = L.entities(TARGET).select(*ENTITY_KEY, "properties")
    return D.diff(src, tgt, ENTITY_KEY, D.REPLICATE, diff_only=True).select(*ENTITY_KEY, "action")


def stored_tags_once(tags: DataFrame) -> DataFrame:
    """Stored tags by (catalog, table_identifier); a pair stored twice counts as not stored."""
    return (tags.groupBy("catalog", "table_identifier")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("etag").alias("stored_etag"))
            .where(F.col("_n") == 1).drop("_n"))


def changed_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each source table changed since the last sync, from the stored version tag."""
    L = listings(spark, base_dir)
    tables = clean_tables(L, SOURCE).select(*TABLE_KEY, "etag") \
        .withColumn("table_identifier", dotted(F.col("namespace"), F.col("name")))
    tags = stored_tags_once(L.sync_tags())
    joined = tables.join(tags, ["catalog", "table_identifier"], "left")
    same = F.coalesce(F.col("stored_etag") == F.col("etag"), F.lit(False))
    return joined.select(*TABLE_KEY, (~same).alias("changed"))


def canonicalize_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog records without volatile and service-filled fields, maps sorted by key."""
    L = listings(spark, base_dir)
    df = L.catalogs().select("side", "name", "type", "properties", "storage", "connection",
                             "create_timestamp", "last_update_timestamp", "entity_version")
    return canonicalize_records(df, CATALOG_IGNORE)


def apply_table_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target table listing after a REPLICATE diff is applied."""
    L = listings(spark, base_dir)
    plan = table_plan(spark, base_dir, conflicts="keep")
    return parse_table_text(D.apply_diff(table_rows(L, TARGET), plan, TABLE_KEY))


def load_snapshot(spark: SparkSession, base_dir: str, side: str = SOURCE, out_dir: str | None = None) -> DataFrame:
    """Publish a clean keyed snapshot of one side's raw table listing.

    The listing is read with its declared schema.  Repeated rows count once;
    keys that still hold different rows are quarantined (written with the
    reason ``conflicting rows``) and left out.  The snapshot goes to a new
    version folder that is published last, and is returned as read back.
    """
    from lakesync.session import new_run_dir, publish
    L = listings(spark, base_dir)
    rows = table_rows(L, side)
    clean, conflicting = D.distinct_keyed(rows, TABLE_KEY)
    out_dir = out_dir or new_run_dir(spark, "snapshot")
    quarantined = D.rows_of_keys(rows, conflicting, TABLE_KEY).distinct() \
        .withColumn("reason", F.lit("conflicting rows"))
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    snap = parse_table_text(clean).select(F.lit(side).alias("side"), *clean.columns)
    return spark.read.parquet(publish(snap, f"{out_dir}/tables"))
