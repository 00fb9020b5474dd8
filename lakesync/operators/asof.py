"""Values in force at a point in time, also for a group that is spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.session import cut_lineage


def running_max(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` of the group up to each row, by ``order``.

    Rows are range-partitioned by group and order, so a group of any size is
    cut into stretches that different tasks hold.  Only a group that reaches
    past the end of a partition needs to hand anything on, so the summary that
    carries values across has one row per partition.
    """
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = cut_lineage(rows.withColumn("_value", value).repartitionByRange(width, *group, *order)
                         .withColumn("_part", F.spark_partition_id()))
    key = F.struct(*group)
    last = parted.groupBy("_part").agg(F.max(key).alias("_last"))
    last = last.withColumn("_next", F.lead("_part").over(Window.orderBy("_part")))
    tops = (parted.join(last, "_part").where(key.eqNullSafe(F.col("_last")))
            .groupBy("_last", "_part", "_next").agg(F.max("_value").alias("_top")))
    handed_on = F.max("_top").over(Window.partitionBy("_last").orderBy("_part"))
    carried = tops.select(F.col("_last").alias("_group"), F.col("_next").alias("_to"), handed_on.alias("_carried")) \
        .where("_to IS NOT NULL")
    local = F.max("_value").over(Window.partitionBy("_part", *group).orderBy(*order))
    joined = parted.withColumn("_local", local).join(
        carried, (F.col("_part") == F.col("_to")) & key.eqNullSafe(F.col("_group")), "left")
    return joined.select(*rows.columns, F.greatest("_local", "_carried").alias(name))
