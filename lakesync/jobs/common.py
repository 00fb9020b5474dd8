"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.diff import distinct_keyed
from lakesync.schemas import NESTED, TABLE_KEY
from lakesync.sources.listings import Listings

TABLE_TEXT = ("fields", "identifier_field_ids", "properties")
SOURCE, TARGET = "source", "target"


def listings(spark: SparkSession, base_dir: str) -> Listings:
    return Listings(spark, base_dir)


def table_rows(L: Listings, side: str) -> DataFrame:
    """Table listing rows of one side: namespace parsed, other nested columns as text."""
    return L.parsed("deploy_tables", side, keep_text=TABLE_TEXT).drop("side")


def clean_tables(L: Listings, side: str) -> DataFrame:
    """One row per table key of a side; repeated rows once, conflicting keys left out."""
    clean, _ = distinct_keyed(table_rows(L, side), TABLE_KEY)
    return clean


def parse_table_text(df: DataFrame) -> DataFrame:
    """Parse the table columns kept as text by ``table_rows``."""
    return df.select(*[
        F.from_json(F.col(c), NESTED[c]).alias(c) if c in TABLE_TEXT else F.col(c)
        for c in df.columns])
