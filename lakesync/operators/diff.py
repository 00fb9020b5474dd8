"""Keyed comparison of two deployments and the change plan between them.

``side_by_side`` puts the source and target rows of every key next to each
other with a single aggregation: both sides are unioned, tagged, and grouped
by the key.  The same aggregation removes repeated rows, finds keys that hold
two different rows on one side (a stale or conflicting listing) and keeps one
payload per side.  It is one shuffle on the key, combinable map-side, so a
key repeated across a third of the input is folded before it moves.  Null
key values group together, which is the null-safe key match a catalog needs.

``diff`` turns that into one action per key under a strategy:

=====================  ===========  =====================  ===========
case                   CREATE_ONLY  CREATE_AND_OVERWRITE   REPLICATE
=====================  ===========  =====================  ===========
protected              caller's     caller's               caller's
outside the scope      SKIP_AND_SKIP_CHILDREN (all strategies)
unchanged, diff_only   SKIP_NOT_MODIFIED (all strategies)
source only            CREATE       CREATE                 CREATE
both sides, entity     SKIP         OVERWRITE              OVERWRITE
both sides, edge       SKIP         CREATE                 CREATE
target only            SKIP_AND_SKIP_CHILDREN  (same)      REMOVE
=====================  ===========  =====================  ===========

The first matching line wins.  ``apply_diff`` produces the target after the
plan is carried out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions import canonical, has_map, strip_fields

CREATE_ONLY = "CREATE_ONLY"
CREATE_AND_OVERWRITE = "CREATE_AND_OVERWRITE"
REPLICATE = "REPLICATE"
STRATEGIES = (CREATE_ONLY, CREATE_AND_OVERWRITE, REPLICATE)

CREATE = "CREATE"
OVERWRITE = "OVERWRITE"
REMOVE = "REMOVE"
SKIP = "SKIP"
SKIP_NOT_MODIFIED = "SKIP_NOT_MODIFIED"
SKIP_AND_SKIP_CHILDREN = "SKIP_AND_SKIP_CHILDREN"
CONFLICT = "CONFLICT"

# Actions that change the target.
WORK_ACTIONS = (CREATE, OVERWRITE, REMOVE)


def side_by_side(source: DataFrame, target: DataFrame, key: Sequence[str],
                 conflicts: str = "drop", ignore: Sequence[str] = ()) -> DataFrame:
    """One row per key present on either side.

    Columns: the key, ``source`` and ``target`` (the payload struct of each
    side, null where absent), ``_s_cmp`` and ``_t_cmp`` (their comparable
    form, maps as sorted entries) and ``conflict`` (true when a side holds two
    different rows for the key).  ``_s_cmp`` and ``_t_cmp`` leave out the
    dotted ``ignore`` paths, so they compare what a change check compares.
    ``conflicts`` is ``"drop"`` to leave such keys out, or ``"keep"`` to
    return them flagged.
    """
    key = list(key)
    payload_cols = [c for c in source.columns if c not in key]
    if sorted(payload_cols) != sorted(c for c in target.columns if c not in key):
        raise ValueError("source and target must have the same columns")

    def tag(df: DataFrame, is_source: bool) -> DataFrame:
        cols = [F.col(k) for k in key] + [F.lit(is_source).alias("_src")]
        if payload_cols:
            cols.append(F.struct(*[F.col(c) for c in payload_cols]).alias("_pay"))
        return df.select(*cols)

    both = tag(source, True).unionByName(tag(target, False))
    is_src = F.col("_src")
    aggs = [
        F.count_if(is_src).alias("_s_n"),
        F.count_if(~is_src).alias("_t_n"),
    ]
    if payload_cols:
        pay_type = both.schema["_pay"].dataType
        cmp = canonical(F.col("_pay"), pay_type)
        s_cmp, t_cmp = F.when(is_src, cmp), F.when(~is_src, cmp)
        aggs += [F.min(s_cmp).alias("_s_lo"), F.max(s_cmp).alias("_s_hi"),
                 F.min(t_cmp).alias("_t_lo"), F.max(t_cmp).alias("_t_hi")]
        if ignore:
            stripped, stripped_type = strip_fields(F.col("_pay"), pay_type, ignore)
            cmp2 = canonical(stripped, stripped_type)
            aggs += [F.min(F.when(is_src, cmp2)).alias("_s_cmp"), F.min(F.when(~is_src, cmp2)).alias("_t_cmp")]
        if has_map(pay_type):
            aggs += [F.min_by("_pay", s_cmp).alias("source"), F.min_by("_pay", t_cmp).alias("target")]
    grouped = both.groupBy(*key).agg(*aggs)
    if payload_cols:
        conflict = ~(F.col("_s_lo").eqNullSafe(F.col("_s_hi")) & F.col("_t_lo").eqNullSafe(F.col("_t_hi")))
        if "source" not in grouped.columns:
            grouped = grouped.withColumn("source", F.col("_s_lo")).withColumn("target", F.col("_t_lo"))
        if "_s_cmp" not in grouped.columns:
            grouped = grouped.withColumn("_s_cmp", F.col("_s_lo")).withColumn("_t_cmp", F.col("_t_lo"))
    else:
        conflict = F.lit(False)
        grouped = grouped.withColumn("source", F.when(F.col("_s_n") > 0, F.struct())) \
                         .withColumn("target", F.when(F.col("_t_n") > 0, F.struct())) \
                         .withColumn("_s_cmp", F.col("source")).withColumn("_t_cmp", F.col("target"))
    out = grouped.withColumn("conflict", conflict)
    if conflicts == "drop":
        out = out.where(~F.col("conflict"))
    elif conflicts != "keep":
        raise ValueError("conflicts must be 'drop' or 'keep'")
    return out.select(*key, "source", "target", "_s_cmp", "_t_cmp", "conflict")


def canonical_type(dtype: T.DataType) -> T.DataType:
    """The data type that ``canonical`` produces for ``dtype``."""
    if isinstance(dtype, T.MapType):
        return T.ArrayType(T.StructType([
            T.StructField("key", dtype.keyType, False),
            T.StructField("value", canonical_type(dtype.valueType)),
        ]))
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(canonical_type(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, canonical_type(f.dataType)) for f in dtype.fields])
    return dtype


def _equal_types(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() == b.simpleString()


def payload_unchanged() -> Column:
    """True when both sides' comparable payloads are equal.

    Maps compare without order, arrays with order; ignored paths were left
    out by ``side_by_side``.
    """
    return F.col("_s_cmp").eqNullSafe(F.col("_t_cmp"))


def diff(source: DataFrame, target: DataFrame, key: Sequence[str],
         strategy: str = REPLICATE, *, edge: bool = False, diff_only: bool = False,
         ignore: Sequence[str] = (), unchanged: Column | None = None,
         protect: Column | None = None, scope: Column | None = None,
         conflicts: str = "drop") -> DataFrame:
    """Classify every key of two frames under a strategy.

    ``source`` and ``target`` hold the same columns.  ``key`` names the key
    columns; for an edge (an assignment or a grant) the whole row is the key
    and a match is re-issued, never overwritten.  With ``diff_only``, keys
    whose payloads are equal once ``ignore`` paths are dropped become
    ``SKIP_NOT_MODIFIED``; ``unchanged`` replaces that test by any predicate
    over the ``source`` and ``target`` structs.  ``protect`` is an action
    column (null when not protected) and ``scope`` a predicate that is false
    for keys outside the sync.  Returns the key, ``action``, ``source``,
    ``target`` and ``conflict``.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    sbs = side_by_side(source, target, key, conflicts, ignore if diff_only else ())
    s_in, t_in = F.col("source").isNotNull(), F.col("target").isNotNull()
    both_action = SKIP if strategy == CREATE_ONLY else (CREATE if edge else OVERWRITE)
    target_only = REMOVE if strategy == REPLICATE else SKIP_AND_SKIP_CHILDREN

    action = F.when(F.col("conflict"), F.lit(CONFLICT))
    if protect is not None:
        action = action.when(protect.isNotNull(), protect)
    if scope is not None:
        action = action.when(~F.coalesce(scope, F.lit(False)), F.lit(SKIP_AND_SKIP_CHILDREN))
    if not edge:
        if unchanged is None and diff_only:
            unchanged = payload_unchanged()
        if unchanged is not None:
            action = action.when(s_in & t_in & F.coalesce(unchanged, F.lit(False)),
                                 F.lit(SKIP_NOT_MODIFIED))
    action = (action.when(s_in & t_in, F.lit(both_action))
                    .when(s_in, F.lit(CREATE))
                    .otherwise(F.lit(target_only)))
    return sbs.select(*key, action.alias("action"), "source", "target", "conflict")


def payload_of_action(action: Column | None = None) -> Column:
    """The payload to apply: the target's for REMOVE, the source's otherwise."""
    action = F.col("action") if action is None else action
    return F.when(action == REMOVE, F.col("target")).otherwise(F.coalesce(F.col("source"), F.col("target")))


def apply_diff(target: DataFrame, plan: DataFrame, key: Sequence[str]) -> DataFrame:
    """The target after carrying out a plan made by ``diff``.

    Keys with ``REMOVE`` disappear; ``CREATE`` and ``OVERWRITE`` take the
    source row; every other planned key keeps its target row.  Keys the plan
    left out as conflicting keep all their distinct target rows; they are
    found with a semi join against the conflicting keys alone, which adaptive
    execution broadcasts when that set is small.
    """
    key = list(key)
    cols = target.columns
    payload = [c for c in cols if c not in key]
    planned = plan.where(F.col("action") != CONFLICT)
    row = (F.when(F.col("action").isin(CREATE, OVERWRITE), F.col("source"))
            .when(F.col("action") != REMOVE, F.col("target")))
    kept = (planned.select(*key, row.alias("_row")).where(F.col("_row").isNotNull())
            .select(*key, *[F.col("_row")[c].alias(c) for c in payload]))
    conflict_keys = plan.where(F.col("action") == CONFLICT).select(*key)
    cond = [target[k].eqNullSafe(conflict_keys[k]) for k in key]
    left_out = distinct_rows(target.join(conflict_keys, cond, "left_semi"))
    return kept.select(*cols).unionByName(left_out.select(*cols))


def distinct_rows(df: DataFrame) -> DataFrame:
    """``distinct`` that also works on rows holding maps (compared without order)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    if not has_map(row_type):
        return df.dropDuplicates()
    return (df.select(row.alias("_r"), canonical(row, row_type).alias("_k"))
            .groupBy("_k").agg(F.first("_r").alias("_r")).select("_r.*"))


def distinct_keyed(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a listing into clean rows and conflicting keys.

    Rows equal in every column count once.  A key that still holds two or
    more different rows is quarantined.  Returns ``(clean, conflicting_keys)``:
    one row per clean key with its columns unchanged, and the quarantined
    keys.  One aggregation on the key does both, combinable map-side.
    """
    key = list(key)
    payload_cols = [c for c in df.columns if c not in key]
    if not payload_cols:
        clean = df.select(*key).distinct()
        return clean, clean.limit(0)
    pay = F.struct(*[F.col(c) for c in payload_cols])
    pay_type = df.select(pay.alias("p")).schema["p"].dataType
    cmp = canonical(pay, pay_type)
    aggs = [F.min(cmp).alias("_lo"), F.max(cmp).alias("_hi")]
    if has_map(pay_type):
        aggs.append(F.min_by(pay, cmp).alias("_row"))
    grouped = df.groupBy(*key).agg(*aggs)
    if "_row" not in grouped.columns:
        grouped = grouped.withColumn("_row", F.col("_lo"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = grouped.where(same).select(*key, *[F.col("_row")[c].alias(c) for c in payload_cols])
    conflicting = grouped.where(~same).select(*key)
    return clean.select(*df.columns), conflicting


def rows_of_keys(df: DataFrame, keys: DataFrame, key: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is (``left_semi``) or is not (``left_anti``) in ``keys``, null-safe."""
    cond = [df[k].eqNullSafe(keys[k]) for k in key]
    return df.join(keys, cond, how)


def summarize(plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows per group and action, and the work to do (creates, overwrites, removes)."""
    return (plan.groupBy(*by, "action")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("action").isin(*WORK_ACTIONS)).alias("work")))
