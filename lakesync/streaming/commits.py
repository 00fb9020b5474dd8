"""Keep current entity properties up to date from a live commit feed.

The stream keeps, per entity and property, the change with the highest
``seq`` in Spark's state store: a late commit with a lower ``seq`` never
overrides a newer one, a repeated commit changes nothing, and a removal
stays as a tombstone so an older update cannot revive the key.  Each
micro-batch writes the rows it changed to a folder named by its batch id;
a replayed batch adds an attempt with the same rows, so a restart neither
loses nor doubles commits, and nothing written is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.commits import ENTITY, commit_changes, fold_properties, latest_per_property
from lakesync.schemas import NESTED, RAW


def commit_feed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The commit feed as a stream of raw rows, files taken in arrival order."""
    return (spark.readStream.schema(RAW["property_commits"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def start_commit_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                        kinds=("namespace", "table")):
    """Start the stateful query; returns the ``StreamingQuery`` (``availableNow`` trigger)."""
    parsed = feed.select(*[F.from_json(F.col(c), NESTED[c]).alias(c) if c in ("namespace", "updates", "removals")
                           else F.col(c) for c in feed.columns])
    changes = commit_changes(parsed.where(F.col("entity_kind").isin(*kinds)))
    winners = latest_per_property(changes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt folder; winners of two attempts are the same rows.
        batch.write.parquet(f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return (winners.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_properties(spark: SparkSession, out_dir: str, start: DataFrame) -> DataFrame:
    """Fold every batch's winners into the start entities' properties."""
    batches = spark.read.parquet(out_dir).drop("attempt")
    latest = (batches.groupBy(*ENTITY, "property")
              .agg(F.max_by(F.struct("seq", "value", "removed"), F.col("seq")).alias("w"))
              .select(*ENTITY, "property", "w.seq", "w.value", "w.removed"))
    return fold_properties(start, latest)
