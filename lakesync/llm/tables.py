"""Intermediate tables in the shared checkpoint folder, and column helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.session import new_run_dir


def saved(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what led
    to the table, and every later reader sees the same rows.

    Spark's Parquet reader holds up to 4,096 rows of a row group in memory.
    For rows of several MB, ``rows_at_once`` limits the rows of a group.
    """
    path = new_run_dir(df.sparkSession, label)
    writer = df.write.option("compression", "zstd")
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
