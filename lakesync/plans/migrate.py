"""Register or migrate tables between catalogs by copying their metadata pointers.

Registration copies a table's pointer to the target and creates the
namespaces it needs there; no data file is read or moved.  A migration then
removes the registered tables from the source.  Every identifier gets an
outcome, and the failures are written as dotted lists that can feed a retry.
The target is always written before the source is reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.operators.hierarchy import missing_prefixes
from lakesync.sources.identifiers import clean_identifiers

REGISTERED = "registered"
MIGRATED = "migrated"
FAILED_TO_REGISTER = "failed_to_register"
FAILED_TO_DELETE = "failed_to_delete"


def identifiers_from_lines(lines: DataFrame) -> DataFrame:
    """Identifier lines as distinct ``namespace, name`` keys (the last part is the name)."""
    ids = clean_identifiers(lines, by=()).select("parts")
    n = F.size("parts")
    return ids.select(F.slice("parts", 1, n - 1).alias("namespace"), F.element_at("parts", -1).alias("name")) \
        .distinct()


KEY = ("namespace", "name")


def register_outcomes(ids: DataFrame, source: DataFrame, target: DataFrame,
                      min_depth: int = 0, max_depth: int | None = None, key: Sequence[str] = KEY) -> DataFrame:
    """One outcome per identifier, with the pointer to copy for registered ones.

    A row fails alone when the source lacks the table or holds two different
    rows for it, when the target already has it, or when its namespace depth
    is outside what the target can hold.
    """
    key = list(key)
    src = (source.groupBy(*key)
           .agg(F.min(F.struct(*[c for c in source.columns if c not in key])).alias("_lo"),
                F.max(F.struct(*[c for c in source.columns if c not in key])).alias("_hi")))
    tgt = target.select(*key).distinct().withColumn("_on_target", F.lit(True))
    j = ids.join(src, key, "left").join(tgt, key, "left")
    depth = F.size("namespace")
    depth_ok = depth >= min_depth
    if max_depth is not None:
        depth_ok = depth_ok & (depth <= max_depth)
    ok = (F.col("_lo").isNotNull() & F.col("_lo").eqNullSafe(F.col("_hi"))
          & F.col("_on_target").isNull() & depth_ok)
    return j.select(*key, F.when(ok, F.lit(REGISTERED)).otherwise(F.lit(FAILED_TO_REGISTER)).alias("status"),
                    F.when(ok, F.col("_lo")).alias("row"))


def registered_rows(outcomes: DataFrame, columns, key: Sequence[str] = KEY) -> DataFrame:
    """The source rows to add to the target, pointers copied unchanged."""
    reg = outcomes.where(F.col("row").isNotNull())
    return reg.select(*[F.col(c) if c in key else F.col("row")[c].alias(c) for c in columns])


def deletion_outcomes(outcomes: DataFrame, source: DataFrame, held: Column | None = None,
                      key: Sequence[str] = KEY) -> DataFrame:
    """Turn registered tables into ``migrated`` ones, or ``failed_to_delete`` where they must stay in the source.

    A table may only be removed while ``source`` still holds the pointer that
    was registered.  One that has been committed to or dropped since stays as
    it is there, and its identifier goes on the list of failed deletions.  So
    does one that is ``held``, which the source refuses to let go.
    """
    key = list(key)
    pointer = F.col("metadata_location")
    now = source.groupBy(*key).agg(F.collect_set(F.coalesce(pointer, F.lit(""))).alias("_now"))
    same = F.coalesce(F.col("_now") == F.array(F.coalesce(F.col("row.metadata_location"), F.lit(""))), F.lit(False))
    if held is not None:
        same = same & ~held
    status = F.when(F.col("status") != REGISTERED, F.col("status")).when(same, MIGRATED).otherwise(FAILED_TO_DELETE)
    return outcomes.join(now, key, "left").withColumn("status", status).select(outcomes.columns)


def namespaces_to_create(outcomes: DataFrame, target_namespaces: DataFrame) -> DataFrame:
    """Missing non-empty namespace prefixes of the registered tables."""
    return missing_prefixes(outcomes.where(F.col("row").isNotNull()), target_namespaces)


def summarize_migration(outcomes: DataFrame, registered_status: str = MIGRATED) -> DataFrame:
    """Registered, failed-to-register and failed-to-delete counts, and whether the run succeeded.

    Success needs no failure and at least one registration.
    """
    agg = outcomes.agg(
        F.count_if(F.col("status").isin(registered_status, FAILED_TO_DELETE)).alias("registered"),
        F.count_if(F.col("status") == FAILED_TO_REGISTER).alias("failed_to_register"),
        F.count_if(F.col("status") == FAILED_TO_DELETE).alias("failed_to_delete"))
    return agg.withColumn("success", (F.col("failed_to_register") == 0) & (F.col("failed_to_delete") == 0)
                          & (F.col("registered") >= 1))
