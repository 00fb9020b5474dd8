"""Read catalog listings as typed DataFrames.

A listing is a flat Parquet table whose nested values are JSON text.  The
readers declare the flat schema (nothing is inferred), parse each JSON column
with ``from_json`` into its declared nested type and leave the rest to
Catalyst: columns a query never uses are pruned from the scan together with
their parsing, and filters on plain columns such as ``side`` reach the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.schemas import NESTED, RAW


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The listing ``table`` stored at ``path``, with its declared flat schema."""
    return spark.read.schema(RAW[table]).parquet(path)


def parse_nested(df: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Replace JSON text columns by their parsed nested values.

    Malformed JSON parses to null.  Columns named in ``keep_text`` stay text.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in NESTED and f.name not in keep_text:
            cols.append(F.from_json(F.col(f.name), NESTED[f.name]).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_listing(spark: SparkSession, path: str, table: str, side: str | None = None,
                 keep_text: tuple[str, ...] = ()) -> DataFrame:
    """A listing, parsed, optionally restricted to one deployment side."""
    df = read_raw(spark, path, table)
    if side is not None:
        df = df.where(F.col("side") == side)
    return parse_nested(df, keep_text)


class Listings:
    """The listings of one folder, one Parquet directory per table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.base_dir}/{table}.parquet"

    def raw(self, table: str, side: str | None = None) -> DataFrame:
        df = read_raw(self.spark, self.path(table), table)
        return df if side is None else df.where(F.col("side") == side)

    def parsed(self, table: str, side: str | None = None,
               keep_text: tuple[str, ...] = ()) -> DataFrame:
        return read_listing(self.spark, self.path(table), table, side, keep_text)

    def catalogs(self, side=None):
        return self.parsed("deploy_catalogs", side)

    def namespaces(self, side=None):
        return self.parsed("deploy_namespaces", side)

    def tables(self, side=None):
        return self.parsed("deploy_tables", side)

    def views(self, side=None):
        return self.parsed("deploy_views", side)

    def policies(self):
        return self.parsed("catalog_policies")

    def entities(self, side=None):
        return self.parsed("access_entities", side)

    def links(self, side=None):
        return self.parsed("access_links", side)

    def grants(self, side=None):
        return self.parsed("access_grants", side)

    def commits(self):
        return self.parsed("property_commits")

    def requests(self):
        return self.parsed("request_log")

    def sync_tags(self):
        return self.raw("sync_tags")

    def identifier_lines(self):
        return self.raw("identifier_lines")
