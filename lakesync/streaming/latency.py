"""Hourly request statistics from a live request log.

Rows are counted in one-hour tumbling windows on ``ts``.  A row counts only
when it arrives before its window's end plus the allowed delay; later rows
are dropped by that rule, and the watermark on ``ts`` lets Spark forget
closed windows.  The query runs in update mode and every micro-batch writes
its changed windows to a folder named by batch id, so the last, still open
window is reported too and a replayed batch only adds an attempt holding
the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.schemas import RAW


def request_feed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The request log as a stream of raw rows, files taken in arrival order."""
    return (spark.readStream.schema(RAW["request_log"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def windowed_latency(feed: DataFrame, window: str = "1 hour", delay: str = "2 hours",
                     accuracy: int = 10000) -> DataFrame:
    """Per window and group: requests, errors and approximate p50 and p99 of latency."""
    w = F.window("ts", window)
    # A row that still counts can be as old as its window's start when the window's end plus the delay comes.
    rows = (feed.withWatermark("ts", f"{window} {delay}")
            .dropDuplicates(["request_id", "ts"])
            .where(F.col("arrived_at") < w.end + F.expr(f"INTERVAL {delay}")))
    return (rows.groupBy(w.alias("w"), "op_group")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status") >= 400).alias("errors"),
                 F.percentile_approx("latency_ms", [0.5, 0.99], accuracy).alias("_p"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op_group",
                    "requests", "errors", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p99")))


def start_latency_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str, window: str = "1 hour",
                         delay: str = "2 hours"):
    """Start the windowed query; returns the ``StreamingQuery`` (``availableNow`` trigger)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt folder holding the same rows.
        batch.withColumn("batch_id", F.lit(batch_id)).write \
            .parquet(f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return (windowed_latency(feed, window, delay).writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def final_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last reported row of every window and group."""
    b = spark.read.parquet(out_dir).drop("attempt")
    return (b.groupBy("window_start", "op_group")
            .agg(F.max_by(F.struct("window_end", "requests", "errors", "p50", "p99"), F.col("batch_id")).alias("r"))
            .select("window_start", "r.window_end", "op_group", "r.requests", "r.errors", "r.p50", "r.p99"))
