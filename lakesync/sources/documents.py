"""Table and view metadata documents (JSON text) as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.schemas import FIELDS, PATH, REPRESENTATION

TABLE_DOCUMENT = T.StructType([
    T.StructField("metadata_location", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("fields", FIELDS),
])

VIEW_DOCUMENT = T.StructType([
    T.StructField("catalog", T.StringType()),
    T.StructField("namespace", PATH),
    T.StructField("name", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("version_id", T.IntegerType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("representations", T.ArrayType(REPRESENTATION)),
])


def read_table_documents(docs: DataFrame, col: str = "doc_text") -> DataFrame:
    """Pointer, tag, uuid, location and one row per column of each table document.

    A document that does not parse as a JSON object gives one row with
    ``corrupt`` true and only ``doc_text`` set; a document without columns
    gives one row with null column fields.
    """
    parsed = docs.select(F.col(col).alias("doc_text"),
                         F.when(F.try_parse_json(F.col(col)).isNotNull()
                                & F.col(col).rlike(r"^\s*\{"), F.from_json(F.col(col), TABLE_DOCUMENT))
                         .alias("d"))
    corrupt = F.col("d").isNull()
    rows = parsed.select("doc_text", "d", corrupt.alias("corrupt"),
                         F.explode_outer(F.when(~corrupt, F.col("d.fields"))).alias("f"))
    def pick(c):
        return F.when(~F.col("corrupt"), F.col(c))

    return rows.select(
        pick("d.metadata_location").alias("metadata_location"), pick("d.etag").alias("etag"),
        pick("d.uuid").alias("uuid"), pick("d.location").alias("location"),
        F.col("f.id").alias("field_id"), F.col("f.name").alias("field_name"),
        F.col("f.type").alias("field_type"), F.col("f.required").alias("required"),
        "corrupt", "doc_text")


def read_view_documents(docs: DataFrame, col: str = "doc_text") -> DataFrame:
    """One row per view document and SQL representation; SQL text is kept byte for byte."""
    d = docs.select(F.from_json(F.col(col), VIEW_DOCUMENT).alias("d")).where(F.col("d").isNotNull())
    return d.select("d.catalog", "d.namespace", "d.name", "d.uuid", "d.location", "d.version_id",
                    "d.timestamp_ms", F.explode("d.representations").alias("r")) \
        .select("catalog", "namespace", "name", "uuid", "location", "version_id", "timestamp_ms",
                F.col("r.type").alias("type"), F.col("r.sql").alias("sql"), F.col("r.dialect").alias("dialect"))
