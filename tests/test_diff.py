"""Strategy matrix, change detection, protection, conflicts and apply, on small built frames."""

import pytest
from pyspark.sql import functions as F

from lakesync.operators import diff as D
from lakesync.operators.filters import in_scope, protection
from lakesync.operators.records import canonicalize_records
from lakesync.plans.sync import CATALOG_IGNORE


def actions(df, key="name"):
    return {r[key]: r["action"] for r in df.collect()}


@pytest.mark.parametrize("strategy,expected", [
    (D.CREATE_ONLY, {"1": "CREATE", "2": "SKIP", "3": "SKIP_AND_SKIP_CHILDREN"}),
    (D.CREATE_AND_OVERWRITE, {"1": "CREATE", "2": "OVERWRITE", "3": "SKIP_AND_SKIP_CHILDREN"}),
    (D.REPLICATE, {"1": "CREATE", "2": "OVERWRITE", "3": "REMOVE"}),
])
def test_strategy_matrix_entities(spark, strategy, expected):
    src = spark.createDataFrame([("1",), ("2",)], "name string")
    tgt = spark.createDataFrame([("2",), ("3",)], "name string")
    assert actions(D.diff(src, tgt, ["name"], strategy)) == expected


@pytest.mark.parametrize("strategy,shared", [
    (D.CREATE_ONLY, "SKIP"), (D.CREATE_AND_OVERWRITE, "CREATE"), (D.REPLICATE, "CREATE")])
def test_strategy_matrix_edges(spark, strategy, shared):
    schema = "principal string, principal_role string"
    src = spark.createDataFrame([("p", "r1"), ("p", "r2")], schema)
    tgt = spark.createDataFrame([("p", "r2"), ("p", "r3")], schema)
    got = actions(D.diff(src, tgt, ["principal", "principal_role"], strategy, edge=True), "principal_role")
    assert got["r1"] == "CREATE" and got["r2"] == shared
    assert got["r3"] == ("REMOVE" if strategy == D.REPLICATE else "SKIP_AND_SKIP_CHILDREN")


def test_null_keys_match_and_one_action_per_key(spark):
    schema = "catalog string, type string, namespace array<string>, privilege string"
    src = spark.createDataFrame([("c", "catalog", None, "P"), ("c", "catalog", None, "P")], schema)
    tgt = spark.createDataFrame([("c", "catalog", None, "P")], schema)
    rows = D.diff(src, tgt, ["catalog", "type", "namespace", "privilege"], edge=True).collect()
    assert len(rows) == 1 and rows[0]["action"] == "CREATE"


def test_keys_compare_exactly(spark):
    schema = "namespace array<string>, name string"
    src = spark.createDataFrame([(["a.b"], "t"), (["Foo"], "t")], schema)
    tgt = spark.createDataFrame([(["a", "b"], "t"), (["foo"], "t")], schema)
    rows = D.diff(src, tgt, ["namespace", "name"]).collect()
    assert sorted(r["action"] for r in rows) == ["CREATE", "CREATE", "REMOVE", "REMOVE"]


def test_change_detection_ignores_order_client_id_and_audit(spark):
    schema = "name string, client_id string, properties map<string,string>, entity_version int"
    src = spark.createDataFrame([
        ("same", "a", {"x": "1", "y": "2"}, 1), ("client", "a", {}, 1), ("added", "a", {"x": "1"}, 1),
        ("nullmap", "a", None, 1)], schema)
    tgt = spark.createDataFrame([
        ("same", "a", {"y": "2", "x": "1"}, 7), ("client", "b", {}, 1), ("added", "a", {"x": "1", "z": "3"}, 1),
        ("nullmap", "a", {}, 1)], schema)
    got = actions(D.diff(src, tgt, ["name"], diff_only=True, ignore=["client_id", "entity_version"]))
    assert got == {"same": "SKIP_NOT_MODIFIED", "client": "SKIP_NOT_MODIFIED", "added": "OVERWRITE",
                   "nullmap": "OVERWRITE"}


def test_catalog_comparison_ignores_service_fields_but_not_location_order(spark):
    schema = ("name string, type string, properties map<string,string>, "
              "storage struct<storage_type:string,allowed_locations:array<string>,user_arn:string,"
              "consent_url:string,gcs_service_account:string>, create_timestamp long")
    src = spark.createDataFrame([
        ("arn", "INTERNAL", {}, ("S3", ["a"], "u1", None, None), 1),
        ("order", "INTERNAL", {}, ("S3", ["a", "b"], None, None, None), 1),
        ("type", "INTERNAL", {}, ("S3", ["a"], None, None, None), 1),
        ("azure", "INTERNAL", {}, ("S3", ["a"], None, None, None), 1)], schema)
    tgt = spark.createDataFrame([
        ("arn", "INTERNAL", {}, ("S3", ["a"], "u2", "c", "g"), 9),
        ("order", "INTERNAL", {}, ("S3", ["b", "a"], None, None, None), 1),
        ("type", "EXTERNAL", {}, ("S3", ["a"], None, None, None), 1),
        ("azure", "INTERNAL", {}, ("AZURE", ["a"], None, None, None), 1)], schema)
    got = actions(D.diff(src, tgt, ["name"], diff_only=True, ignore=CATALOG_IGNORE))
    assert got == {"arn": "SKIP_NOT_MODIFIED", "order": "OVERWRITE", "type": "OVERWRITE", "azure": "OVERWRITE"}
    canon = canonicalize_records(src.unionByName(tgt), CATALOG_IGNORE)
    assert "user_arn" not in canon.schema["storage"].dataType.fieldNames()


def test_protection_and_scope(spark):
    schema = "name string, properties map<string,string>"
    # Made-up administrative entities for the test.
    src = spark.createDataFrame([("root", {}), ("svc", {"IS_OMNIPOTENT_PRINCIPAL": ""}), ("u", {})], schema)
    tgt = spark.createDataFrame([("root", {}), ("u", {}), ("old", None)], schema)
    prot = protection("principal", F.col("name"), F.col("source.properties"), F.col("target.properties"))
    got = actions(D.diff(src, tgt, ["name"], protect=prot))
    assert got == {"root": "SKIP_AND_SKIP_CHILDREN", "svc": "SKIP_AND_SKIP_CHILDREN", "u": "OVERWRITE",
                   "old": "REMOVE"}
    cats_s = spark.createDataFrame([("catalog-1",), ("catalog-2",)], "name string")
    cats_t = spark.createDataFrame([("catalog-2",), ("catalog-3",)], "name string")
    scoped = actions(D.diff(cats_s, cats_t, ["name"], scope=in_scope(F.col("name"), "catalog-1")))
    assert scoped == {"catalog-1": "CREATE", "catalog-2": "SKIP_AND_SKIP_CHILDREN",
                      "catalog-3": "SKIP_AND_SKIP_CHILDREN"}
    with pytest.raises(ValueError):
        in_scope(F.col("name"), "  ")
    with pytest.raises(ValueError):
        in_scope(F.col("name"), "(")


def test_conflicting_keys_are_left_out_and_apply_keeps_them(spark):
    schema = "name string, ptr string"
    src = spark.createDataFrame([("a", "s1"), ("a", "s1"), ("b", "s2"), ("c", "x"), ("c", "y"), ("n", "s9")], schema)
    tgt = spark.createDataFrame([("a", "t1"), ("c", "t3"), ("d", "t4"), ("d", "t5")], schema)
    plan = D.diff(src, tgt, ["name"], conflicts="keep")
    got = actions(plan)
    assert got == {"a": "OVERWRITE", "b": "CREATE", "c": "CONFLICT", "d": "CONFLICT", "n": "CREATE"}
    applied = sorted(tuple(r) for r in D.apply_diff(tgt, plan, ["name"]).collect())
    assert applied == [("a", "s1"), ("b", "s2"), ("c", "t3"), ("d", "t4"), ("d", "t5"), ("n", "s9")]
    clean, bad = D.distinct_keyed(src, ["name"])
    assert sorted(r["name"] for r in bad.collect()) == ["c"]
    assert sorted(tuple(r) for r in clean.collect()) == [("a", "s1"), ("b", "s2"), ("n", "s9")]


def test_partitioning_does_not_change_the_plan(spark):
    src = spark.range(200).selectExpr("cast(id % 50 as string) as name", "cast(id as string) as v")
    tgt = spark.range(100, 300).selectExpr("cast(id % 70 as string) as name", "cast(id as string) as v")
    a = sorted(tuple(r) for r in D.diff(src, tgt, ["name"]).select("name", "action").collect())
    b = sorted(tuple(r) for r in D.diff(src.repartition(7), tgt.repartition(3), ["name"])
               .select("name", "action").collect())
    assert a == b
