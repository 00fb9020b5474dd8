"""Checks before clients move from the source deployment to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import dotted, map_has_key
from lakesync.jobs.common import SOURCE, TARGET, listings
from lakesync.operators import access as A
from lakesync.operators import deliveries as L
from lakesync.operators import views as V
from lakesync.operators.asof import running_max
from lakesync.operators.hierarchy import missing_prefixes
from lakesync.schemas import TABLE_KEY
from lakesync.session import cut_lineage, new_run_dir, publish

INITIAL_ATTRIBUTE = "InitialAttribute_"


def access_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every privilege that a principal would gain or lose by moving to the target."""
    lists = listings(spark, base_dir)
    return A.access_drift(*(A.resolve_access(lists.links(side), lists.grants(side)) for side in (SOURCE, TARGET)))


def _views(lists) -> DataFrame:
    return lists.views().select(*V.VIEW, "representations")


def _table_keys(lists) -> DataFrame:
    return lists.tables().select(*V.VIEW)


def broken_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views that read a table or view which their deployment lacks, as after a move of tables alone."""
    lists = listings(spark, base_dir)
    return V.broken_views(_views(lists), _table_keys(lists))


def diverged_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables registered more than once whose registrations point at different metadata, with their commits.

    Writers that commit through different registrations overwrite each
    other's changes.
    """
    lists = listings(spark, base_dir)
    rows = lists.tables().select("uuid", *V.VIEW, "metadata_location").distinct()
    per_table = rows.groupBy("uuid").agg(
        F.count_distinct(F.struct(*V.VIEW)).alias("registrations"),
        F.count_distinct("metadata_location").alias("pointers")).where("registrations > 1 AND pointers > 1")
    keys = rows.where(F.col("side") == SOURCE).select("uuid", *TABLE_KEY).distinct().join(per_table, "uuid", "left_semi")
    commits = (lists.commits().where("entity_kind = 'table'").select(*TABLE_KEY, "seq", "ts").distinct()
               .groupBy(*TABLE_KEY).agg(F.count_distinct("seq").alias("n"), F.max("ts").alias("ts")))
    activity = keys.join(commits, TABLE_KEY).groupBy("uuid").agg(F.sum("n").alias("n"), F.max("ts").alias("ts"))
    return per_table.join(activity, "uuid", "left").select(
        "uuid", "registrations", "pointers", F.coalesce("n", F.lit(0)).alias("commits"), F.col("ts").alias("last_commit"))


def verify_catalogs_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed checks of the target's catalogs and views against the source's, one row each."""
    lists = listings(spark, base_dir)
    location = lambda side: F.col(f"{side}.properties")["default-base-location"]
    differ = lambda a, b: ~a.eqNullSafe(b)
    cats = _sides(lists.catalogs().select("side", "name", "type", "properties", "storage"), ["name"])
    failed = F.array_compact(F.array(
        F.when(differ(F.col("s.type"), F.col("t.type")), F.lit("type")),
        F.when(differ(location("s"), location("t")), F.lit("base_location")),
        F.when(differ(F.get(F.col("t.storage.allowed_locations"), F.lit(0)), location("s")), F.lit("allowed_location"))))
    cats = cats.select(F.lit("catalog").alias("kind"), F.lit(None).cast("string").alias("catalog"),
                       F.lit(None).cast("array<string>").alias("namespace"), "name", _checks(failed))
    views = _sides(lists.views().select(*V.VIEW, "location", "properties"), TABLE_KEY)
    keys = F.filter(F.map_keys("s.properties"), lambda k: k.startswith(INITIAL_ATTRIBUTE)
                    & differ(F.col("s.properties")[k], F.col("t.properties")[k]))
    failed = F.concat(
        F.when(differ(F.col("s.location"), F.col("t.location")), F.array(F.lit("location"))).otherwise(F.array()),
        F.coalesce(F.transform(keys, lambda k: F.concat(F.lit("property:"), k)), F.array().cast("array<string>")))
    return cats.unionByName(views.select(F.lit("view").alias("kind"), *TABLE_KEY, _checks(failed))).distinct()


def _sides(rows: DataFrame, key: list[str]) -> DataFrame:
    """The source's rows with the target's beside them, as structs ``s`` and ``t``."""
    side = lambda which, name: rows.where(F.col("side") == which).select(
        *key, F.struct(*[c for c in rows.columns if c not in ("side", *key)]).alias(name))
    return side(SOURCE, "s").join(side(TARGET, "t"), key, "left")


def _checks(failed):
    return F.explode(F.when(F.col("t").isNull(), F.array(F.lit("missing"))).otherwise(failed)).alias("check")


def sensitive_access(spark: SparkSession, base_dir: str, mark: str = "pii") -> DataFrame:
    """Reads and writes of tables while the property ``mark`` was ``true`` for them, by the time of each request.

    The mark in force is what the highest commit up to the request says, and
    without one the listed property.  A table that takes a large share of all
    requests is spread over many tasks (see ``running_max``).
    """
    lists = listings(spark, base_dir)
    tables = lists.raw("deploy_tables", SOURCE).distinct().select(
        "catalog", "namespace", "name", (F.from_json("properties", "map<string,string>")[mark] == "true").alias("listed"))
    tables = tables.groupBy("catalog", "namespace", "name").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.max("listed"), F.lit(False)).alias("listed")).where("n = 1")
    tables = tables.select("catalog", F.from_json("namespace", "array<string>").alias("namespace"), "name", "listed")
    commits = lists.commits().where("entity_kind = 'table'")
    removed = F.coalesce(F.array_contains("removals", mark), F.lit(False))
    marks = commits.where(removed | map_has_key(F.col("updates"), mark)).select(
        *TABLE_KEY, "ts", F.struct("seq", F.coalesce(~removed & (F.col("updates")[mark] == "true"), F.lit(False))
                                   .alias("on")).alias("mark"))
    ever = (marks.where("mark.on").select(*TABLE_KEY).unionByName(tables.where("listed").select(*TABLE_KEY))).distinct()
    tables = tables.join(ever, TABLE_KEY, "left_semi")
    requests = (lists.raw("request_log").where("operation IN ('fetch_table', 'update_table') AND name IS NOT NULL "
                                               "AND status < 400")
                .select("request_id", "ts", "operation", "catalog",
                        F.from_json("namespace", "array<string>").alias("namespace"), "name")
                .join(tables, TABLE_KEY).dropDuplicates(["request_id"]))
    events = requests.select(*TABLE_KEY, "ts", F.lit(1).alias("is_request"), "operation", "listed",
                             F.lit(None).cast(marks.schema["mark"].dataType).alias("mark"))
    events = events.unionByName(marks.join(tables, TABLE_KEY).select(
        *TABLE_KEY, "ts", F.lit(0).alias("is_request"), F.lit(None).cast("string").alias("operation"), "listed", "mark"))
    judged = running_max(events, TABLE_KEY, ["ts", "is_request"], F.col("mark"), "latest")
    return (judged.where((F.col("is_request") == 1) & F.coalesce("latest.on", "listed")).groupBy(*TABLE_KEY)
            .agg(F.count_if(F.col("operation") == "fetch_table").alias("reads"),
                 F.count_if(F.col("operation") == "update_table").alias("writes"),
                 F.min("ts").alias("first_at"), F.max("ts").alias("last_at")))


def personal_data_readers(spark: SparkSession, base_dir: str, mark: str = "pii",
                          privilege: str = "TABLE_READ_DATA") -> DataFrame:
    """How many principals can read each source table whose property ``mark`` is ``true``, and by which kind of grant."""
    lists = listings(spark, base_dir)
    marked = lists.tables(SOURCE).where(F.col("properties")[mark] == "true").select(*TABLE_KEY).distinct()
    grants = lists.grants(SOURCE).where(F.col("privilege") == privilege)
    return A.table_readers(marked, A.resolve_access(lists.links(SOURCE), grants))


def _deliveries(lists) -> DataFrame:
    return lists.parsed("source_listings")


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each source table appeared, changed its metadata pointer and vanished, from the exported listings."""
    return L.listing_history(_deliveries(listings(spark, base_dir)))


def backup_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the target has every current source table, and since when its copy is out of date."""
    lists = listings(spark, base_dir)
    return L.backup_lag(_deliveries(lists), lists.tables(TARGET).select(*TABLE_KEY, "metadata_location"),
                        lists.namespaces(TARGET).select("catalog", "namespace", "tables_listed"))


def table_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each source table is read, written, committed to and used by views, so unused ones can stay behind."""
    lists = listings(spark, base_dir)
    tables = lists.tables(SOURCE).select(*V.VIEW).distinct()
    requests = (lists.requests().where("operation IN ('fetch_table', 'update_table') AND name IS NOT NULL AND status < 400")
                .select("request_id", "ts", "operation", *TABLE_KEY).dropDuplicates(["request_id"]))
    commits = (lists.commits().where("entity_kind = 'table'").select(*TABLE_KEY, "seq", "ts").dropDuplicates(["seq", *TABLE_KEY])
               .select("ts", F.lit("commit").alias("operation"), *TABLE_KEY))
    used = requests.select("ts", "operation", *TABLE_KEY).unionByName(commits).groupBy(*TABLE_KEY).agg(
        *[F.count_if(F.col("operation") == op).alias(name)
          for op, name in (("fetch_table", "reads"), ("update_table", "writes"), ("commit", "commits"))],
        F.max("ts").alias("last_used"))
    read = V.resolved(V.view_relations(_views(lists).where(F.col("side") == SOURCE)), tables, "inner")
    views = (read.select(*V.VIEW, "object").distinct().groupBy("object").agg(F.count(F.lit(1)).alias("views"))
             .select("object.catalog", "object.namespace", "object.name", "views"))
    return tables.join(used, TABLE_KEY, "left").join(views, TABLE_KEY, "left").select(
        *TABLE_KEY, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reads", "writes", "commits", "views")], "last_used")


def cutover_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the target can take over each source catalog, with counts of what stands in the way."""
    lists = listings(spark, base_dir)
    on = lambda side: F.bool_or(F.col("side") == side)
    spaces = lists.namespaces().groupBy("catalog", "namespace").agg(
        on(SOURCE).alias("s"), on(TARGET).alias("t"), F.bool_and("tables_listed").alias("listed"))
    pointers = lambda side: F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("metadata_location"))))
    tables = lists.tables().groupBy(*TABLE_KEY).agg(pointers(SOURCE).alias("s"), pointers(TARGET).alias("t"))
    tables = tables.join(spaces.where("NOT listed"), ["catalog", "namespace"], "left_anti").where(F.size("s") > 0)
    views = lists.views().groupBy(*TABLE_KEY).agg(on(SOURCE).alias("s"), on(TARGET).alias("t"))
    found = {
        "missing_namespaces": spaces.where("s AND NOT t"),
        "unlisted_namespaces": spaces.where("NOT listed"),
        "missing_tables": tables.where(F.size("t") == 0),
        "outdated_tables": tables.where((F.size("t") > 0) & (F.col("s") != F.col("t"))),
        "missing_views": views.where("s AND NOT t"),
        "broken_views": broken_views(spark, base_dir).where(F.col("side") == TARGET).select(*TABLE_KEY).distinct(),
        "lost_access": access_drift(spark, base_dir).where("change = 'lost'"),
    }
    faults = None
    for name, rows in found.items():
        part = rows.groupBy("catalog").agg(F.count(F.lit(1)).alias("n")).withColumn("fault", F.lit(name))
        faults = part if faults is None else faults.unionByName(part)
    faults = faults.groupBy("catalog").pivot("fault", list(found)).agg(F.sum("n"))
    cats = lists.raw("deploy_catalogs").groupBy(F.col("name").alias("catalog")).agg(
        on(SOURCE).alias("s"), on(TARGET).alias("on_target")).where("s")
    counts = {name: F.coalesce(name, F.lit(0)) for name in found}
    return cats.join(faults, "catalog", "left").select(
        "catalog", "on_target", *[c.alias(name) for name, c in counts.items()],
        (F.col("on_target") & (sum(counts.values(), F.lit(0)) == 0)).alias("ready"))


def migrate_views(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recreate the source's views on the target, each once everything it reads exists there.

    Works in rounds: each creates all views that only waited for what the
    round before created, so the number of rounds is the longest chain of
    views and not their number.  Publishes the target's views, then its
    namespaces, then the identifiers of blocked views for a retry.  A second
    run finds nothing left to create.
    """
    lists = listings(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "migrate_views")
    source = lists.views(SOURCE).withColumn("side", F.lit(TARGET))
    relations = cut_lineage(V.view_relations(source))
    there = _table_keys(lists).unionByName(lists.views().select(*V.VIEW)).where(F.col("side") == TARGET).distinct()
    waiting = cut_lineage(source.select(*V.VIEW).distinct().join(there, V.VIEW, "left_anti"))
    created = waiting.limit(0)
    while True:
        missing = V.resolved(relations, there.unionByName(created), "left_anti")
        new = cut_lineage(waiting.join(created, V.VIEW, "left_anti").join(missing, V.VIEW, "left_anti"))
        if new.isEmpty():
            break
        created = cut_lineage(created.unionByName(new))
    counts = missing.groupBy(*V.VIEW).agg(F.count(F.lit(1)).alias("missing"))
    flag = lambda keys, name: keys.withColumn(name, F.lit(True))
    status = F.when(F.col("new"), "created").when(F.col("waits"), "blocked").otherwise("exists")
    outcomes = (source.select(*V.VIEW).distinct().join(counts, V.VIEW, "left").join(flag(created, "new"), V.VIEW, "left")
                .join(flag(waiting, "waits"), V.VIEW, "left")
                .select(*TABLE_KEY, status.alias("status"), F.coalesce("missing", F.lit(0)).alias("missing")))
    outcomes = spark.read.parquet(publish(outcomes, f"{out_dir}/outcomes"))
    publish(lists.views(TARGET).unionByName(source.join(created, V.VIEW, "left_semi")), f"{out_dir}/target_views")
    spaces = lists.namespaces(TARGET).drop("side")
    made = missing_prefixes(created, spaces).select("catalog", "namespace", F.lit(None).cast("map<string,string>")
                                                    .alias("properties"), F.lit(True).alias("tables_listed"))
    publish(spaces.unionByName(made), f"{out_dir}/target_namespaces")
    publish(outcomes.where("status = 'blocked'").select("catalog", dotted(F.col("namespace"), F.col("name")).alias("view")),
            f"{out_dir}/blocked", "json")
    return outcomes
