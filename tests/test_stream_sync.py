"""Listings that are repeated, broken off or late change nothing, also across a restart."""

import json

from pyspark.sql import functions as F

from lakesync.session import read_pointer
from lakesync.streaming.sync import MANIFEST, applied_plans, start_sync_stream

COLUMNS = "catalog string, namespace string, name string, metadata_location string, etag string"


def deliver(spark, root, at, taken, tables, complete=True):
    rows = [("c", '["n"]', name, f"{name}-v{v}", f"e{v}", complete) for name, v in tables.items()]
    spark.createDataFrame(rows, COLUMNS + ", complete boolean").write.parquet(f"{root}/listings/{at}")
    spark.createDataFrame([(taken, f"{root}/listings/{at}")], MANIFEST).coalesce(1).write.mode("append").json(f"{root}/manifests")


def run(spark, root):
    target = spark.createDataFrame([("c", '["n"]', "old", "old-v1", "e1")], COLUMNS)
    tags = spark.createDataFrame([], "catalog string, table_identifier string, etag string")
    start_sync_stream(spark, f"{root}/manifests", target, tags, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    counts = applied_plans(spark, f"{root}/out").groupBy("snapshot_id", "action").agg(F.count(F.lit(1)).alias("n"))
    return {(r["snapshot_id"], r["action"]): r["n"] for r in counts.collect()}


def test_only_new_whole_listings_are_applied(spark, tmp_path):
    root = str(tmp_path)
    deliver(spark, root, 1, 10, {"a": 1, "b": 1})
    deliver(spark, root, 2, 20, {"a": 1}, complete=False)
    deliver(spark, root, 3, 10, {"a": 1, "b": 1})
    first = {(10, "CREATE"): 2, (10, "REMOVE"): 1}
    assert run(spark, root) == first
    deliver(spark, root, 4, 30, {"a": 2, "b": 1, "c": 1})
    deliver(spark, root, 5, 15, {"a": 1})
    second = first | {(30, "OVERWRITE"): 1, (30, "SKIP_NOT_MODIFIED"): 1, (30, "CREATE"): 1}
    assert run(spark, root) == second
    assert run(spark, root) == second
    path = json.loads(read_pointer(spark, f"{root}/out/_current"))["target"]
    assert {r["metadata_location"] for r in spark.read.parquet(path).collect()} == {"a-v2", "b-v1", "c-v1"}
