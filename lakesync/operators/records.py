"""Make nested catalog records comparable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions import canonical, strip_fields


def _has_path(dtype: T.DataType, parts: list[str]) -> bool:
    for p in parts:
        if not isinstance(dtype, T.StructType) or p not in dtype.fieldNames():
            return False
        dtype = dtype[p].dataType
    return True


def canonicalize_records(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop dotted field paths and remove map order, keeping array order.

    Absent paths are ignored.  Map columns, at any depth, become arrays of
    ``(key, value)`` sorted by key, so two records compare with ``<=>`` once
    their volatile fields are gone.
    """
    top = {p for p in ignore if "." not in p}
    nested: dict[str, list[str]] = {}
    for p in ignore:
        if "." in p:
            head, rest = p.split(".", 1)
            if head in df.columns and _has_path(df.schema[head].dataType, rest.split(".")):
                nested.setdefault(head, []).append(rest)
    cols = []
    for f in df.schema.fields:
        if f.name in top:
            continue
        col, dtype = F.col(f.name), f.dataType
        if f.name in nested:
            col, dtype = strip_fields(col, dtype, nested[f.name])
        cols.append(canonical(col, dtype).alias(f.name))
    return df.select(*cols)
