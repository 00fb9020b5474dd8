"""Reusable column expressions.

Every helper returns a ``Column`` made of built-in Spark functions, so the
expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters U+0000 to U+0020: what Java's String.trim removes from both ends.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Unicode white space (including the ASCII controls \t\n\v\f\r and U+0085, U+00A0).
_UNICODE_EDGES = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+\z"


def java_trim(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends, tabs included."""
    return F.regexp_replace(col, _CONTROL_EDGES, "")


def strip_whitespace(col: Column) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.regexp_replace(col, _UNICODE_EDGES, "")


def validate_regex(regex: str | None) -> str | None:
    """Check a selection pattern the way the command line does.

    ``None`` means no filter.  A blank pattern or one that Spark cannot compile
    is an error, never an empty result.
    """
    if regex is None:
        return None
    if not regex.strip():
        raise ValueError("the regular expression must not be blank")
    try:
        SparkSession.active().range(1).select(F.lit("").rlike(regex)).collect()
    except Exception as exc:
        raise ValueError(f"invalid regular expression {regex!r}: {exc}") from exc
    return regex


def full_match(col: Column, regex: str) -> Column:
    """True when ``regex`` matches the whole string (``rlike`` only searches)."""
    return col.rlike(r"\A(?:" + regex + r")\z")


def dotted(namespace: Column, name: Column | None = None) -> Column:
    """Dotted identifier: namespace parts, then the name, joined by '.'."""
    parts = namespace if name is None else F.concat(namespace, F.array(name))
    return F.array_join(parts, ".")


def parent_path(namespace: Column) -> Column:
    """The parent namespace: the path without its last part, null for top-level paths."""
    n = F.size(namespace)
    return F.when(n > 1, F.slice(namespace, 1, n - 1))


def path_prefixes(namespace: Column, include_self: bool = True) -> Column:
    """All non-empty prefixes of a path, shortest first."""
    n = F.size(namespace) if include_self else F.size(namespace) - 1
    return F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: i <= n),
        lambda i: F.slice(namespace, 1, i),
    )


def is_prefix(prefix: Column, path: Column) -> Column:
    """True when ``prefix`` is an element-wise prefix of ``path`` ('ab' is not under 'a')."""
    n = F.size(prefix)
    return (F.size(path) >= n) & F.slice(path, 1, n).eqNullSafe(prefix)


def map_has_key(m: Column, key: str) -> Column:
    """``map_contains_key`` that treats a null map as having no keys."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def canonical(col: Column, dtype: T.DataType) -> Column:
    """A comparable, orderable form of a value: maps become key-sorted entry arrays.

    Array order is kept; struct fields are converted one by one.  Values of
    types without maps are returned unchanged.
    """
    if not has_map(dtype):
        return col
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(col)
        if has_map(dtype.valueType):
            entries = F.transform(entries, lambda e: F.struct(
                e["key"].alias("key"), canonical(e["value"], dtype.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: canonical(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        fields = [canonical(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    return col


def has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(has_map(f.dataType) for f in dtype.fields)
    return False


def strip_fields(col: Column, dtype: T.DataType, paths) -> tuple[Column, T.DataType]:
    """Rebuild a struct without the dotted field ``paths``; absent paths are ignored.

    The result is a plain ``struct(...)`` expression, which stays small where
    chained ``dropFields`` calls would grow the generated code.
    """
    paths = list(paths)
    if not paths or not isinstance(dtype, T.StructType):
        return col, dtype
    drop = {p for p in paths if "." not in p}
    cols, fields = [], []
    for f in dtype.fields:
        if f.name in drop:
            continue
        sub = [p.split(".", 1)[1] for p in paths if p.startswith(f.name + ".")]
        c, t = strip_fields(col[f.name], f.dataType, sub) if sub else (col[f.name], f.dataType)
        cols.append(c.alias(f.name))
        fields.append(T.StructField(f.name, t))
    if not cols:
        return F.lit(None).cast("struct<>"), T.StructType([])
    return F.when(col.isNotNull(), F.struct(*cols)), T.StructType(fields)
