"""The repeatable sync as a stream of source listings.

Listings are exported over time and delivered in any order: one may come
again, come late or break off.  A producer writes each delivery to its own
folder and only then its manifest (``snapshot_id``, ``path``), where the id
grows with the time the listing was taken.  The stream reads manifests.  A
delivery that broke off (a row with ``complete`` false) or that is not newer
than what was applied last changes nothing; any other is planned against the
current target, applied, and the version tags are carried forward.  Each
listing's target and tags go to a folder named by its id, and the pointer to
the latest is published last, so a replayed micro-batch finds its listing
already applied and a restart from the checkpoint neither skips nor repeats
one.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.operators import diff as D
from lakesync.plans import sync as S
from lakesync.schemas import TABLE_KEY
from lakesync.session import publish, read_pointer, write_pointer
from lakesync.sources.version_state import read_version_state, write_new_version

MANIFEST = T.StructType([T.StructField("snapshot_id", T.LongType()), T.StructField("path", T.StringType())])


def _rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Listing rows keyed by parsed namespace, other nested columns kept as text."""
    return raw.select(*[F.from_json("namespace", "array<string>").alias("namespace") if c == "namespace"
                        else F.col(c) for c in columns])


def _state(spark: SparkSession, out_dir: str) -> dict | None:
    try:
        text = read_pointer(spark, f"{out_dir}/_current")
    except (AnalysisException, IndexError):
        return None
    return json.loads(text)


def apply_snapshot(spark: SparkSession, snapshot: DataFrame, target: DataFrame, tags: DataFrame,
                   out_dir: str, snapshot_id: int) -> dict:
    """Sync one complete snapshot into the target; returns the new state pointer."""
    tgt_rows = _rows(target, target.columns)
    plan = S.plan_tables(_rows(snapshot, target.columns), tgt_rows, tags, None, S.SyncOptions())
    base = f"{out_dir}/snapshot_id={snapshot_id}"
    plan_path = publish(plan.select(F.lit(snapshot_id).alias("snapshot_id"), *TABLE_KEY, "action"), f"{base}/plan")
    applied = D.apply_diff(tgt_rows, plan, TABLE_KEY)
    new_target = applied.select(*[F.to_json("namespace").alias("namespace") if c == "namespace" else F.col(c)
                                  for c in applied.columns])
    target_path = publish(new_target, f"{base}/target")
    upd = plan.where(F.col("action").isin(D.CREATE, D.OVERWRITE)).select(
        "catalog", F.array_join(F.concat("namespace", F.array("name")), ".").alias("table_identifier"),
        F.col("source.etag").alias("etag"))
    per_pair = upd.groupBy("catalog", "table_identifier").agg(
        F.min(F.struct("etag")).alias("_lo"), F.max(F.struct("etag")).alias("_hi"))
    single = per_pair.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        "catalog", "table_identifier", F.col("_lo.etag").alias("etag"))
    kept = tags.join(single.select("catalog", "table_identifier"), ["catalog", "table_identifier"], "left_anti")
    tags_path = write_new_version(kept.select("catalog", "table_identifier", "etag").unionByName(single), f"{base}/tags")
    state = {"snapshot_id": snapshot_id, "target": target_path, "tags": tags_path, "plan": plan_path}
    write_pointer(spark, f"{out_dir}/_current", json.dumps(state))
    return state


def start_sync_stream(spark: SparkSession, manifest_dir: str, target: DataFrame, tags: DataFrame,
                      out_dir: str, checkpoint_dir: str):
    """Start the stream over manifests (``availableNow``); returns the ``StreamingQuery``.

    ``target`` holds the target's tables with the columns to keep, which every
    listing has too; ``tags`` are the stored version tags to start from.
    """
    target = target.drop("side")
    manifests = spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", 1).json(manifest_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        state = _state(spark, out_dir)
        last = state["snapshot_id"] if state else None
        for row in sorted(batch.select("snapshot_id", "path").collect()):
            if last is not None and row.snapshot_id <= last:
                continue
            snap = spark.read.parquet(row.path)
            if "complete" in snap.columns and not snap.where("NOT complete").isEmpty():
                continue
            if state:
                cur_target = spark.read.schema(target.schema).parquet(state["target"])
                cur_tags = read_version_state(spark, state["tags"])
            else:
                cur_target, cur_tags = target, tags
            state = apply_snapshot(spark, snap, cur_target, cur_tags, out_dir, row.snapshot_id)
            last = row.snapshot_id

    return (manifests.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def applied_plans(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every applied snapshot's plan: ``snapshot_id``, key and action.

    Only plans that a state names count; attempts that were cut short are left out.
    """
    states = spark.read.text(f"{out_dir}/_current").select(F.split("value", "\t", 2)[1].alias("state"))
    paths = [row["plan"] for row in states.select(F.get_json_object("state", "$.plan").alias("plan")).collect()]
    return spark.read.parquet(*paths)
