"""Table registration and migration jobs for one catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import dotted, full_match
from lakesync.jobs.common import SOURCE, TARGET, listings
from lakesync.operators.filters import select_tables
from lakesync.plans import migrate as M
from lakesync.schemas import TABLE_KEY
from lakesync.session import new_run_dir, publish
from lakesync.sources.identifiers import write_identifier_lists

def path_col():
    """The ``namespace`` JSON text parsed into a path array."""
    return F.from_json(F.col("namespace"), "array<string>")

TABLE_COLS = ["namespace", "name", "metadata_location", "etag", "uuid", "location", "fields",
              "identifier_field_ids", "properties"]


def _side(L, side: str, catalog: str) -> DataFrame:
    return (L.raw("deploy_tables", side).where(F.col("catalog") == catalog).drop("side", "catalog")
            .withColumn("namespace", path_col()).distinct())


def register_tables(spark: SparkSession, base_dir: str, catalog: str = "lake_staging",
                    out_dir: str | None = None, delete_from_source: bool = False, regex: str | None = None,
                    min_depth: int = 0, max_depth: int | None = None) -> DataFrame:
    """Register the listed tables of ``catalog`` from the source into the target.

    ``regex`` chooses source tables by their whole dotted identifier instead
    of the identifier lines; ``.*`` takes all.  Tables whose namespace depth
    is outside ``min_depth`` to ``max_depth``, the target's limits, fail.

    Writes the new target listing (registered tables added, missing
    namespaces created without properties), then the retry lists of failed
    identifiers and the ``summary`` (counts and success), and returns one
    outcome per identifier.  With ``delete_from_source`` the registered tables
    are then removed from a new source listing and the outcome reads
    ``migrated``, or ``failed_to_delete`` if the source table has changed since.
    """
    L = listings(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "migrate" if delete_from_source else "register")
    src, tgt = _side(L, SOURCE, catalog), _side(L, TARGET, catalog)
    ids = (M.identifiers_from_lines(L.identifier_lines()) if regex is None
           else select_tables(src, regex).select("namespace", "name").distinct())
    outcomes = M.register_outcomes(ids, src, tgt, min_depth, max_depth)
    outcomes = spark.read.parquet(publish(outcomes, f"{out_dir}/outcomes"))
    new_tables = tgt.select(*TABLE_COLS).unionByName(M.registered_rows(outcomes, TABLE_COLS))
    publish(new_tables.withColumn("catalog", F.lit(catalog)), f"{out_dir}/target_tables")
    tgt_ns = L.raw("deploy_namespaces", TARGET).where(F.col("catalog") == catalog).select(
        path_col().alias("namespace"), "properties", "tables_listed")
    created = M.namespaces_to_create(outcomes, tgt_ns).select(
        "namespace", F.lit(None).cast("string").alias("properties"), F.lit(True).alias("tables_listed"))
    publish(tgt_ns.unionByName(created).withColumn("catalog", F.lit(catalog)), f"{out_dir}/target_namespaces")
    if delete_from_source:
        outcomes = spark.read.parquet(publish(M.deletion_outcomes(outcomes, src), f"{out_dir}/deletions"))
        gone = outcomes.where(F.col("status") == M.MIGRATED).select("namespace", "name")
        publish(src.join(gone, ["namespace", "name"], "left_anti").withColumn("catalog", F.lit(catalog)),
                f"{out_dir}/source_tables")
    write_identifier_lists(outcomes, f"{out_dir}/lists", (M.FAILED_TO_REGISTER, M.FAILED_TO_DELETE))
    publish(M.summarize_migration(outcomes, M.MIGRATED if delete_from_source else M.REGISTERED), f"{out_dir}/summary")
    return outcomes


def move_deployment(spark: SparkSession, base_dir: str, out_dir: str | None = None, regex: str | None = None,
                    min_depth: int = 1, max_depth: int | None = 3, held: str | None = ".*_hist") -> DataFrame:
    """Move every source table, or those whose whole dotted identifier matches ``regex``, to the target.

    The target holds namespaces of ``min_depth`` to ``max_depth`` levels.
    Tables whose name matches ``held`` are under retention: the source refuses
    to remove them, so they end up on both sides.

    Publishes, in this order, the outcomes, the target's tables, its
    namespaces with those created for registered tables, the source without
    the migrated tables, the failed identifiers of each catalog as retry
    lists, and the ``summary``.  A run that stops in between has lost no table.
    Returns one outcome per distinct source table.
    """
    L = listings(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "move_deployment")
    src, tgt = (L.raw("deploy_tables", side).drop("side").withColumn("namespace", path_col()).distinct()
                for side in (SOURCE, TARGET))
    ids = select_tables(src, regex).select(*TABLE_KEY).distinct()
    outcomes = M.register_outcomes(ids, src, tgt, min_depth, max_depth, TABLE_KEY)
    outcomes = spark.read.parquet(publish(outcomes, f"{out_dir}/outcomes"))
    publish(tgt.unionByName(M.registered_rows(outcomes, tgt.columns, TABLE_KEY)), f"{out_dir}/target_tables")
    spaces = L.raw("deploy_namespaces", TARGET).drop("side").withColumn("namespace", path_col())
    created = M.namespaces_to_create(outcomes, spaces).select(
        "catalog", "namespace", F.lit(None).cast("string").alias("properties"), F.lit(True).alias("tables_listed"))
    publish(spaces.unionByName(created), f"{out_dir}/target_namespaces")
    refused = None if held is None else full_match(F.col("name"), held)
    outcomes = spark.read.parquet(publish(M.deletion_outcomes(outcomes, src, refused, TABLE_KEY), f"{out_dir}/deletions"))
    gone = outcomes.where(F.col("status") == M.MIGRATED).select(*TABLE_KEY)
    publish(src.join(gone, TABLE_KEY, "left_anti"), f"{out_dir}/source_tables")
    failed = outcomes.where(F.col("status").isin(M.FAILED_TO_REGISTER, M.FAILED_TO_DELETE))
    failed.select("catalog", F.col("status").alias("list"), dotted(F.col("namespace"), F.col("name")).alias("line")) \
        .write.partitionBy("catalog", "list").text(f"{out_dir}/lists")
    publish(M.summarize_migration(outcomes), f"{out_dir}/summary")
    return outcomes


def migrate_deployment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move all source tables to the target and tell what became of each."""
    return move_deployment(spark, base_dir).select(
        *TABLE_KEY, "status", F.col("row.metadata_location").alias("metadata_location"))


def register_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the listed ``lake_staging`` tables on the target; one outcome per identifier."""
    return register_tables(spark, base_dir).select("namespace", "name", "status",
                                                   F.col("row.metadata_location").alias("metadata_location"))


def migrate_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the listed ``lake_staging`` tables, then remove the registered ones from the source."""
    return register_tables(spark, base_dir, delete_from_source=True).select("namespace", "name", "status")


def migration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered, failed-to-register and failed-to-delete counts of a migration, and its success."""
    return M.summarize_migration(register_tables(spark, base_dir, delete_from_source=True))


def write_identifier_lists_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the failed identifiers of a registration as a dotted list that can feed a retry."""
    out_dir = out_dir or new_run_dir(spark, "identifier_lists")
    outcomes = register_tables(spark, base_dir, out_dir=f"{out_dir}/run")
    return write_identifier_lists(outcomes, f"{out_dir}/lists", (M.FAILED_TO_REGISTER,))
