"""Batches of change requests applied to a catalog state.

Each operator takes the current state and a frame of requests and returns
the outcome of every request; the caller writes the new state.  Within a
batch, requests are judged against the state before the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.operators.hierarchy import below_gaps, root_depths


def create_namespaces(state: DataFrame, requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Outcome of creating namespaces: ``conflict``, ``missing_parent`` or ``created``.

    ``state`` and ``requests`` hold ``catalog, namespace``; ``catalogs`` the
    existing catalog names (``name``).  A parent is satisfied by the state or
    by another request of the batch.
    """
    have = state.select("catalog", "namespace").distinct()
    req_keys = requests.select("catalog", "namespace").distinct()
    orphan = below_gaps(req_keys, have.unionByName(req_keys)).withColumn("_orphan", F.lit(True))
    cats = catalogs.select(F.col("name").alias("catalog")).distinct().withColumn("_cat", F.lit(True))
    out = (requests.join(have.withColumn("_exists", F.lit(True)), ["catalog", "namespace"], "left")
           .join(orphan, ["catalog", "namespace"], "left")
           .join(cats, ["catalog"], "left"))
    status = (F.when(F.col("_exists").isNotNull(), F.lit("conflict"))
              .when(F.col("_cat").isNull() | F.col("_orphan").isNotNull(), F.lit("missing_parent"))
              .otherwise(F.lit("created")))
    return out.withColumn("status", status).drop("_exists", "_orphan", "_cat")


def update_versioned(state: DataFrame, requests: DataFrame, key: Sequence[str] = ("name",),
                     version: str = "entity_version") -> DataFrame:
    """Outcome of versioned updates: ``not_found``, ``version_conflict`` or ``updated``.

    A request carries the version it expects; it applies only when that is
    the stored one, and the stored version then rises by one.
    """
    key = list(key)
    st = state.select(*key, F.col(version).alias("_stored")).dropDuplicates(key)
    out = requests.join(st, key, "left")
    status = (F.when(F.col("_stored").isNull(), F.lit("not_found"))
              .when(~F.col(version).eqNullSafe(F.col("_stored")), F.lit("version_conflict"))
              .otherwise(F.lit("updated")))
    new_version = F.when(status == "updated", F.col("_stored") + 1).otherwise(F.col("_stored"))
    return out.withColumn("status", status).withColumn("new_version", new_version.cast("int")).drop("_stored")


def delete_namespaces(requests: DataFrame, namespaces: DataFrame, contents: DataFrame) -> DataFrame:
    """Outcome of deleting namespaces: ``not_empty`` when it holds a child namespace,
    table or view in the state before the batch, else ``deleted``.

    ``contents`` holds the ``catalog, namespace`` of every table and view.
    """
    child_parents = namespaces.where(F.size("namespace") > 1).select(
        "catalog", F.slice("namespace", 1, F.size("namespace") - 1).alias("namespace"))
    busy = child_parents.unionByName(contents.select("catalog", "namespace")).distinct() \
        .withColumn("_busy", F.lit(True))
    out = requests.join(busy, ["catalog", "namespace"], "left")
    return out.withColumn("status", F.when(F.col("_busy").isNotNull(), "not_empty").otherwise("deleted")) \
        .drop("_busy")


def revoke_cascade(grants: DataFrame, requests: DataFrame, cascade: bool = True) -> DataFrame:
    """Grants left after revoking ``requests`` (same catalog, role and privilege).

    With ``cascade`` a request also takes every grant whose namespace lies
    under the request's namespace ('ab' is not under 'a').  Only prefixes at
    the requests' own depths are formed, then anti-joined.
    """
    role = ["catalog", "catalog_role", "privilege"]
    reqs = requests.select(*role, F.col("namespace").alias("_root")).distinct()
    if not cascade:
        cond = [grants[c].eqNullSafe(requests[c]) for c in grants.columns]
        return grants.join(requests, cond, "left_anti")
    depths = root_depths(reqs, "_root")
    if not depths:
        return grants
    lengths = F.array(*[F.lit(int(d)) for d in depths])
    ns = F.coalesce(F.col("namespace"), F.array().cast("array<string>"))
    cand = grants.withColumn("_prefixes", F.transform(
        F.filter(lengths, lambda d: (d <= F.size(ns)) & (d > 0)), lambda d: F.slice(ns, 1, d)))
    hit = cand.select(*grants.columns, F.explode("_prefixes").alias("_root")) \
        .join(reqs, role + ["_root"], "left_semi").select(*grants.columns).distinct()
    return grants.join(hit, [grants[c].eqNullSafe(hit[c]) for c in grants.columns], "left_anti")


def change_edges(edges: DataFrame, requests: DataFrame, key: Sequence[str]) -> DataFrame:
    """Edges after assign and revoke requests; the highest ``seq`` per edge wins.

    ``requests`` holds the edge key, ``op`` (``assign``, ``revoke`` or
    ``add_grant``) and ``seq``.  Repeating a request changes nothing.
    """
    key = list(key)
    last = requests.groupBy(*key).agg(F.max_by("op", "seq").alias("op"))
    revoked = last.where(F.col("op") == "revoke").select(*key)
    added = last.where(F.col("op") != "revoke").select(*key)
    cond = [edges[k].eqNullSafe(revoked[k]) for k in key]
    kept = edges.select(*key).join(revoked, cond, "left_anti")
    return kept.unionByName(added).distinct()


def attach_policies(mappings: DataFrame, policies: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach or detach policies; a request for an unknown policy is rejected.

    ``mappings`` and ``requests`` hold ``catalog, policy_namespace,
    policy_name, target_type, target_path`` (requests add ``op`` and
    ``seq``).  Returns ``(new_mappings, outcomes)``.
    """
    pkey = ["catalog", "policy_namespace", "policy_name"]
    mkey = pkey + ["target_type", "target_path"]
    known = policies.select(F.col("catalog"), F.col("namespace").alias("policy_namespace"),
                            F.col("name").alias("policy_name")).distinct().withColumn("_known", F.lit(True))
    judged = requests.join(known, pkey, "left").withColumn(
        "status", F.when(F.col("_known").isNull(), "policy_not_found")
        .when(F.col("op") == "attach", "attached").otherwise("detached")).drop("_known")
    valid = judged.where(F.col("status") != "policy_not_found")
    last = valid.groupBy(*mkey).agg(F.max_by("op", "seq").alias("op"))
    gone = last.where(F.col("op") == "detach").select(*mkey)
    added = last.where(F.col("op") == "attach").select(*mkey)
    kept = mappings.select(*mkey).join(gone, mkey, "left_anti")
    return kept.unionByName(added).distinct(), judged
