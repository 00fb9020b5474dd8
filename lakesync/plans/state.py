"""The target deployment as a sync leaves it.

What a plan creates or overwrites holds the source's row and what it removes
is gone.  Every other target row stays unless something it hangs on was
removed or recreated: its catalog, principal or role, or, for namespaces and
tables, a namespace at or above it was removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.operators import diff as D
from lakesync.operators.hierarchy import inside_roots
from lakesync.plans.sync import RECREATED

EMPTY = "map<string,string>"


def written_rows(plan: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The source rows that a plan creates or overwrites."""
    return plan.where(F.col("action").isin(*RECREATED)).select(
        *[F.col(c) if c in key else F.col("source")[c].alias(c) for c in columns])


def without(rows: DataFrame, plan: DataFrame, names: dict[str, str], actions: Sequence[str] = D.WORK_ACTIONS) -> DataFrame:
    """``rows`` but those whose key has one of ``actions``; ``names`` maps their columns to the plan's."""
    changed = plan.where(F.col("action").isin(*actions)).select(*[F.col(v).alias("_" + k) for k, v in names.items()])
    return rows.join(changed, [rows[k].eqNullSafe(changed["_" + k]) for k in names], "left_anti")


def entities_after(target: DataFrame, plan: DataFrame, key: Sequence[str],
                   parents: Sequence[tuple[DataFrame, dict[str, str]]] = ()) -> DataFrame:
    """A kind's target rows after ``plan``, without what hangs on a changed row of the ``parents``' plans."""
    kept = without(target, plan, {k: k for k in key})
    for parent, names in parents:
        kept = without(kept, parent, names)
    return D.distinct_rows(kept).unionByName(written_rows(plan, key, target.columns))


def outside_removed(rows: DataFrame, namespaces: DataFrame) -> DataFrame:
    """``rows`` that don't lie in or under a namespace that the plan ``namespaces`` removes."""
    removed = namespaces.where(F.col("action") == D.REMOVE).select("catalog", "namespace")
    gone = inside_roots(rows.select("catalog", "namespace").distinct(), removed).distinct()
    return rows.join(gone, ["catalog", "namespace"], "left_anti")


def merged_properties(old: Column, new: Column) -> Column:
    """``old`` with ``new`` set over it; a key set to null counts as set."""
    empty = F.create_map().cast(EMPTY)
    old, new = F.coalesce(old, empty), F.coalesce(new, empty)
    return F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(new, k)), new)


def namespaces_after(target: DataFrame, plan: DataFrame, catalogs: DataFrame) -> DataFrame:
    """``catalog, namespace, properties`` after the plan; an overwritten namespace keeps its other properties."""
    key = ["catalog", "namespace"]
    kept = without(without(target.select(*key, "properties"), plan, {k: k for k in key}), catalogs, {"catalog": "name"})
    merged = F.when(F.col("action") == D.OVERWRITE, merged_properties(F.col("target.properties"), F.col("properties"))) \
        .otherwise(F.col("properties"))
    return D.distinct_rows(outside_removed(kept, plan)).unionByName(
        plan.where(F.col("action").isin(*RECREATED)).select(*key, merged.alias("properties")))


def tables_after(target: DataFrame, plan: DataFrame, catalogs: DataFrame, namespaces: DataFrame,
                 new_namespaces: DataFrame) -> DataFrame:
    """Target tables after the plan.

    Tables that could not be compared (``CONFLICT``) outlive a recreated
    catalog where their namespace exists afterwards, so a partial listing
    never loses a table.
    """
    key = ["catalog", "namespace", "name"]
    seen = plan.select(*[F.col(k).alias("_" + k) for k in key], F.col("action").alias("_action"))
    cats = catalogs.select(F.col("name").alias("_cat"), F.col("action").alias("_cat_action"))
    rows = target.join(seen, [target[k].eqNullSafe(seen["_" + k]) for k in key], "left")
    rows = rows.join(cats, rows["catalog"] == cats["_cat"], "left")
    action, parent = (F.coalesce(F.col(c), F.lit("")) for c in ("_action", "_cat_action"))
    rows = rows.where(~action.isin(*D.WORK_ACTIONS) & (parent != D.REMOVE))
    there = new_namespaces.select("catalog", "namespace").distinct()
    recreated = rows.where(parent.isin(*RECREATED) & (action == D.CONFLICT)).select(*target.columns)
    kept = (recreated.where(F.size("namespace") == 0)
            .unionByName(recreated.where(F.size("namespace") > 0).join(there, ["catalog", "namespace"], "left_semi"))
            .unionByName(outside_removed(rows.where(~parent.isin(*RECREATED)).select(*target.columns), namespaces)))
    return D.distinct_rows(kept.select(*target.columns)).unionByName(written_rows(plan, key, target.columns))
