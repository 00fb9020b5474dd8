"""Identifier files: one dotted table identifier per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import java_trim, strip_whitespace


def clean_identifiers(lines: DataFrame, by: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Distinct identifiers per file: ends trimmed (U+0000 to U+0020), blanks dropped.

    Inner spaces and letter case stay.  ``parts`` splits on '.', keeping
    empty parts, so 'abc. def' gives ['abc', ' def'].
    """
    ident = java_trim(F.col("value"))
    return (lines.select(*by, ident.alias("identifier")).where(F.col("identifier") != "")
            .distinct().withColumn("parts", F.split(F.col("identifier"), r"\.", -1)))


def read_identifier_files(spark: SparkSession, path: str) -> DataFrame:
    """Read identifier text files (a folder or glob) as ``file_name, line_no, value`` rows."""
    df = spark.read.text(path).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.col("value"))
    return df.withColumn("line_no", F.lit(None).cast("int")).select("file_name", "line_no", "value")


def normalize_namespaces(lines: DataFrame) -> DataFrame:
    """Raw dotted namespaces into path arrays; null, blank or empty-part values are rejected.

    Unicode white space is removed from both ends of the whole string only.
    """
    s = strip_whitespace(F.col("value"))
    parts = F.split(s, r"\.", -1)
    bad = F.col("value").isNull() | (s == "") | F.exists(parts, lambda p: p == "")
    rejected = F.coalesce(bad, F.lit(True))
    return lines.select("file_name", "line_no",
                        F.when(~rejected, parts).alias("namespace"), rejected.alias("rejected"))


def write_identifier_lists(outcomes: DataFrame, out_dir: str,
                           lists: tuple[str, ...] = ("failed_to_register",)) -> DataFrame:
    """Write one text file per list, one dotted identifier per line, for a retry.

    ``outcomes`` holds ``namespace, name, status``.  Returns the written
    ``list, line`` rows.  An empty list still gets its (empty) file.
    """
    spark = outcomes.sparkSession
    rows = (outcomes.where(F.col("status").isin(*lists))
            .select(F.col("status").alias("list"),
                    F.array_join(F.concat("namespace", F.array("name")), ".").alias("line")))
    for name in lists:
        rows.where(F.col("list") == name).select("line").repartition(1) \
            .write.mode("errorifexists").text(f"{out_dir}/{name}")
    return spark.read.text([f"{out_dir}/{n}" for n in lists]) \
        .select(F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]*$", 1).alias("list"),
                F.col("value").alias("line"))
