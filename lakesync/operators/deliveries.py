"""Listings that arrive over time: which deliveries count, and how tables changed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.schemas import TABLE_KEY


def usable_listings(rows: DataFrame) -> DataFrame:
    """The deliveries to trust: ``delivered_at, taken_at, n, next_at``, one row each, numbered from 1 by ``taken_at``.

    One that broke off is left out, and of several deliveries of one listing
    the last counts.
    """
    whole = rows.groupBy("delivered_at", "taken_at").agg(F.bool_and("complete").alias("whole")).where("whole")
    last = whole.groupBy("taken_at").agg(F.max("delivered_at").alias("delivered_at"))
    order = Window.orderBy("taken_at")  # one row per delivery
    return last.select("delivered_at", "taken_at", F.row_number().over(order).alias("n"),
                       F.lead("taken_at").over(order).alias("next_at"))


def listed_tables(rows: DataFrame) -> DataFrame:
    """One row per usable listing and table in it: the key, ``metadata_location``, ``n``, ``taken_at``, ``next_at``."""
    kept = rows.select("delivered_at", "taken_at", *TABLE_KEY, "metadata_location").join(
        usable_listings(rows), ["delivered_at", "taken_at"])
    return kept.select(*TABLE_KEY, "metadata_location", "n", "taken_at", "next_at").distinct()


def listing_history(rows: DataFrame) -> DataFrame:
    """Since when and until when each table had each metadata pointer, and how that ended."""
    listed = listed_tables(rows)
    run = F.col("n") - F.row_number().over(Window.partitionBy(*TABLE_KEY, "metadata_location").orderBy("n"))
    runs = listed.withColumn("run", run).groupBy(*TABLE_KEY, "metadata_location", "run").agg(
        F.min("n").alias("first"), F.max("n").alias("last"), F.min("taken_at").alias("valid_from"),
        F.max_by("next_at", "n").alias("valid_to"))
    next_first = F.lead("first").over(Window.partitionBy(*TABLE_KEY).orderBy("first"))
    ended = F.when(F.col("valid_to").isNotNull(),
                   F.when(next_first == F.col("last") + 1, F.lit("changed")).otherwise(F.lit("vanished")))
    return runs.select(*TABLE_KEY, "metadata_location", "valid_from", "valid_to", ended.alias("ended_by"))


def backup_lag(rows: DataFrame, target: DataFrame, target_namespaces: DataFrame) -> DataFrame:
    """For every table of the last listing, whether ``target`` has it and since when that copy is out of date.

    ``target`` holds tables and ``target_namespaces`` the ``tables_listed``
    flag of their namespaces.  ``changes`` counts the pointers the table has
    had since its copy fell behind.
    """
    listed = listed_tables(rows)
    seen = listed.groupBy(*TABLE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("n", "metadata_location", "taken_at", "next_at"))).alias("seen"))
    newest = usable_listings(rows).agg(F.max("n").alias("newest"))
    current = seen.join(newest, F.element_at("seen", -1)["n"] == F.col("newest"))
    copies = target.groupBy(*TABLE_KEY).agg(F.min("metadata_location").alias("copy"),
                                            F.max("metadata_location").alias("_other"))
    failed = target_namespaces.where(~F.col("tables_listed")).select(
        "catalog", "namespace", F.lit(True).alias("failed")).distinct()
    j = current.join(copies, TABLE_KEY, "left").join(failed, ["catalog", "namespace"], "left")
    matching = F.filter("seen", lambda s: s["metadata_location"] == F.col("copy"))
    j = j.withColumn("match", F.when(F.size(matching) > 0, F.element_at(matching, -1)))
    status = (F.when(F.col("failed"), "unknown").when(F.col("copy").isNull(), "missing")
              .when((F.col("copy") != F.col("_other")) | F.col("match").isNull(), "unknown")
              .when(F.col("match.n") == F.col("newest"), "current").otherwise("behind"))
    since = F.array_distinct(F.transform(F.filter("seen", lambda s: s["n"] > F.col("match.n")),
                                         lambda s: s["metadata_location"]))
    return j.withColumn("status", status).select(
        *TABLE_KEY, "status",
        F.when(F.col("status") == "behind", F.col("match.next_at"))
        .when(F.col("status") == "missing", F.col("seen")[0]["taken_at"]).alias("stale_since"),
        F.when(F.col("status") == "behind", F.size(since)).when(F.col("status") == "current", 0).cast("long")
        .alias("changes"))
