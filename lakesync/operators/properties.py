"""Property maps: projection, drift, redaction, verification and policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions import path_prefixes
from lakesync.operators.diff import side_by_side

# Header names whose values are credentials, compared in any letter case.
SECRET_HEADERS = ("authorization", "x-api-key", "cookie", "set-cookie")
REDACTED = "[REDACTED]"


def project_properties(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """One row per entity and property whose key starts with ``prefix`` (case-sensitive)."""
    e = F.explode(F.map_entries(F.col("properties"))).alias("e")
    return (df.select(*keys, e).where(F.col("e.key").startswith(prefix))
            .select(*keys, F.col("e.key").alias("key"), F.col("e.value").alias("value")).distinct())


def redact_headers(df: DataFrame, col: str = "headers", secret_keys: Sequence[str] = SECRET_HEADERS) -> DataFrame:
    """Replace the values of credential headers, matched in any letter case, by ``[REDACTED]``."""
    keys = [k.lower() for k in secret_keys]
    return df.withColumn(col, F.transform_values(
        F.col(col), lambda k, v: F.when(F.lower(k).isin(*keys), F.lit(REDACTED)).otherwise(v)))


def property_drift(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Property keys whose values differ between sides, for keys present on both.

    A null map counts as empty.  One aggregation puts both sides' maps side
    by side; ``map_zip_with`` then pairs the values key by key.  A key that
    only one side has counts as different even if its value is null.
    """
    empty = F.create_map().cast("map<string,string>")
    s = source.select(*key, F.coalesce(F.col("properties"), empty).alias("properties"))
    t = target.select(*key, F.coalesce(F.col("properties"), empty).alias("properties"))
    sbs = side_by_side(s, t, key, conflicts="keep").where(
        F.col("source").isNotNull() & F.col("target").isNotNull())
    present = lambda side: F.transform_values(F.col(f"{side}.properties"), lambda k, v: F.struct(v.alias("value")))
    zipped = F.map_zip_with(present("source"), present("target"),
                            lambda k, a, b: F.struct(a.alias("s"), b.alias("t")))
    e = sbs.select(*key, F.explode(zipped).alias("key", "v"))
    return (e.where(~F.col("v.s").eqNullSafe(F.col("v.t")))
            .select(*key, "key", F.col("v.s.value").alias("source_value"), F.col("v.t.value").alias("target_value")))


def verify_entities(expected: DataFrame, actual: DataFrame, key: Sequence[str], prefix: str,
                    compare: Sequence[str] = ()) -> DataFrame:
    """Failed checks of expected rows against actual rows, one row per key and check.

    ``check`` is ``missing`` when no actual row has the key, the column name
    for each of ``compare`` that differs, and ``property:K`` for each
    expected property K starting with ``prefix`` that the actual row lacks or
    holds with another value.  A key with several actual rows is checked
    against each.  Extra rows and other properties pass.
    """
    key = list(key)
    empty = F.create_map().cast("map<string,string>")
    exp = expected.select(*key, *compare, F.coalesce(F.col("properties"), empty).alias("properties"))
    act = actual.select(*[F.col(k).alias("_a_" + k) for k in key],
                        *[F.col(c).alias("_a_" + c) for c in compare],
                        F.coalesce(F.col("properties"), empty).alias("_a_props"),
                        F.lit(True).alias("_found"))
    cond = [exp[k].eqNullSafe(act["_a_" + k]) for k in key]
    j = exp.join(act, cond, "left")
    props = F.map_filter(F.col("properties"), lambda k, v: k.startswith(prefix))
    prop_fail = F.transform(
        F.filter(F.map_entries(props),
                 lambda e: ~F.coalesce(F.map_contains_key(F.col("_a_props"), e["key"]), F.lit(False))
                 | ~F.element_at(F.col("_a_props"), e["key"]).eqNullSafe(e["value"])),
        lambda e: F.concat(F.lit("property:"), e["key"]))
    col_fail = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_a_" + c)), F.lit(c)) for c in compare]) \
        if compare else F.array().cast("array<string>")
    checks = F.when(F.col("_found").isNull(), F.array(F.lit("missing"))) \
        .otherwise(F.array_compact(F.concat(col_fail, prop_fail)))
    return j.select(*key, F.explode(checks).alias("check")).distinct()


def nearest_policies(tables: DataFrame, attachments: DataFrame) -> DataFrame:
    """Per table and policy type, the policy attached nearest to it.

    ``tables`` holds ``catalog, namespace, name``; ``attachments`` holds
    ``catalog, policy_namespace, policy_name, policy_type, target_type,
    target_path``.  A table attachment is distance 0, a namespace prefix of
    length p is ``depth - p + 1``, the catalog ``depth + 1``.  Namespace and
    catalog attachments are resolved once per distinct table namespace, not
    per table.  Ties go to the smallest policy name, then namespace; they are
    settled per target first, so each target passes on one policy of a type.
    """
    pol = ["policy_type", "policy_name", "policy_namespace"]

    def first_policies(target_type: str, *target: str) -> DataFrame:
        return (attachments.where(F.col("target_type") == target_type).groupBy("catalog", *target, "policy_type")
                .agg(F.min(F.struct("policy_name", "policy_namespace")).alias("p"))
                .select("catalog", *[F.col(t).alias("_path") for t in target], "policy_type", "p.*"))

    t_att = first_policies("table", "target_path")
    tb = tables.select("catalog", "namespace", "name").distinct()
    direct = tb.withColumn("_path", F.concat("namespace", F.array("name"))) \
        .join(t_att, ["catalog", "_path"]).select("catalog", "namespace", "name", *pol,
                                                   F.lit(0).alias("distance"))
    spaces = tb.select("catalog", "namespace").distinct()
    pre = spaces.select("catalog", "namespace", F.explode(path_prefixes(F.col("namespace"))).alias("_path"))
    n_att = first_policies("namespace", "target_path").where(F.size("_path") > 0)
    by_ns = pre.join(n_att, ["catalog", "_path"]).select(
        "catalog", "namespace", *pol, (F.size("namespace") - F.size("_path") + 1).alias("distance"))
    c_att = first_policies("catalog")
    by_cat = spaces.join(c_att, ["catalog"]).select("catalog", "namespace", *pol,
                                                    (F.size("namespace") + 1).alias("distance"))
    best_ns = (by_ns.unionByName(by_cat).groupBy("catalog", "namespace", "policy_type")
               .agg(F.min(F.struct("distance", "policy_name", "policy_namespace")).alias("b")))
    via_ns = tb.join(best_ns, ["catalog", "namespace"]).select(
        "catalog", "namespace", "name", "policy_type", F.col("b.policy_name").alias("policy_name"),
        F.col("b.policy_namespace").alias("policy_namespace"), F.col("b.distance").alias("distance"))
    best = (direct.unionByName(via_ns).groupBy("catalog", "namespace", "name", "policy_type")
            .agg(F.min(F.struct("distance", "policy_name", "policy_namespace")).alias("b")))
    return best.select("catalog", "namespace", "name", "policy_type",
                       F.col("b.policy_namespace").alias("policy_namespace"),
                       F.col("b.policy_name").alias("policy_name"),
                       F.col("b.distance").cast("int").alias("distance"))
