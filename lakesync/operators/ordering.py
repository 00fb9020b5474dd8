"""Order a change plan in waves that can each be loaded in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_waves(plan: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add ``wave`` to a namespace and table plan (``kind, catalog, namespace, name, action``).

    Creates and overwrites run top-down (a namespace at depth d in wave d, a
    table of a depth-d namespace in wave d + 1), so parents exist first.
    Removals follow, bottom-up: with K the deepest path, a table removed from
    a depth-e namespace gets wave K + 2 + 2(K - e) and a removed depth-d
    namespace K + 3 + 2(K - d), after everything below it.  K is one
    aggregated number, taken from the ``namespace`` column of ``paths``:
    listings that hold every path of the plan, so that the plan itself need
    not be computed twice.
    """
    depth = F.size("namespace")
    k = (plan if paths is None else paths).agg(F.max(depth)).collect()[0][0] or 0
    is_table = F.col("kind") == "table"
    removing = F.col("action") == "REMOVE"
    up = F.when(is_table, depth + 1).otherwise(depth)
    down = F.lit(k + 2) + 2 * (F.lit(k) - depth) + F.when(is_table, 0).otherwise(1)
    return plan.withColumn("wave", F.when(removing, down).otherwise(F.greatest(up, F.lit(1))).cast("int"))
