"""The version-tag state of a sync, stored as CSV headed ``Catalog,TableIdentifier,ETag``.

Values holding commas, quotes or line breaks are quoted, with quotes doubled,
and white space at the edges is kept, so every value survives byte for byte; only an empty one reads back as null.  A missing file is an empty state.  A
save always goes to a new folder: the state being read is never overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = ["Catalog", "TableIdentifier", "ETag"]
COLUMNS = ["catalog", "table_identifier", "etag"]
_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in HEADER])
_OPTIONS = {"header": "true", "quote": "\"", "escape": "\"", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_version_state(spark: SparkSession, path: str) -> DataFrame:
    """The stored tags at ``path``; an empty state when nothing is stored there."""
    try:
        df = spark.read.options(**_OPTIONS, multiLine="true").schema(_SCHEMA).csv(path)
        df.schema  # resolve the path now
        spark.read.text(path).limit(1).collect()
    except AnalysisException:
        return spark.createDataFrame([], _SCHEMA).toDF(*COLUMNS)
    return df.toDF(*COLUMNS)


def write_version_state(df: DataFrame, path: str) -> None:
    """Write the whole state to ``path``, a folder that must not exist yet."""
    (df.select(*[F.col(c).alias(h) for c, h in zip(COLUMNS, HEADER)])
     .write.mode("errorifexists").options(**_OPTIONS).csv(path))


def write_new_version(df: DataFrame, root: str) -> str:
    """Write the whole state to a new folder under ``root``; returns the folder, for a pointer to name."""
    path = f"{root}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_version_state(df, path)
    return path
