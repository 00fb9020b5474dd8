"""Commits, versioned updates, revocations, version state and workload sampling."""

import datetime
import math

from pyspark.sql import functions as F

from lakesync.operators import changes as C
from lakesync.sources.version_state import read_version_state, write_version_state

T0 = datetime.datetime(2026, 3, 1)


def test_versioned_update_and_cascading_revoke(spark):
    state = spark.createDataFrame([("a", 1), ("b", 2)], "name string, entity_version int")
    req = spark.createDataFrame([("a", 1), ("b", 1), ("z", 1)], "name string, entity_version int")
    got = {r["name"]: (r["status"], r["new_version"]) for r in C.update_versioned(state, req).collect()}
    assert got == {"a": ("updated", 2), "b": ("version_conflict", 2), "z": ("not_found", None)}
    schema = ("catalog string, catalog_role string, type string, namespace array<string>, object_name string, "
              "privilege string")
    grants = spark.createDataFrame([
        ("c", "r", "namespace", ["a"], None, "TABLE_READ_DATA"),
        ("c", "r", "table", ["a", "b"], "t", "TABLE_READ_DATA"),
        ("c", "r", "table", ["ab"], "t", "TABLE_READ_DATA"),
        ("c", "r", "table", ["a"], "t", "TABLE_WRITE_DATA"),
        ("c", "other", "table", ["a"], "t", "TABLE_READ_DATA"),
        ("c", "r", "catalog", None, None, "TABLE_READ_DATA")], schema)
    req = grants.where((F.col("type") == "namespace"))
    left = {(r["type"], tuple(r["namespace"] or ()), r["catalog_role"], r["privilege"])
            for r in C.revoke_cascade(grants, req).collect()}
    assert left == {("table", ("ab",), "r", "TABLE_READ_DATA"), ("table", ("a",), "r", "TABLE_WRITE_DATA"),
                    ("table", ("a",), "other", "TABLE_READ_DATA"), ("catalog", (), "r", "TABLE_READ_DATA")}


def test_version_state_round_trip(spark, tmp_path):
    rows = [("c", "a.b", 'W/"abc"'), ("c", "x,y", None), ("d", 'q"t', "plain"), ("c", " a.b ", "\ttag "),
            ("c", "two\nlines", "x\r\ny")]
    df = spark.createDataFrame(rows, "catalog string, table_identifier string, etag string")
    path = str(tmp_path / "state.csv")
    write_version_state(df, path)
    assert sorted(map(tuple, read_version_state(spark, path).collect()), key=str) == sorted(rows, key=str)
    assert read_version_state(spark, str(tmp_path / "missing.csv")).count() == 0
    header = open(next((tmp_path / "state.csv").glob("part-*"))).readline().strip()
    assert header == "Catalog,TableIdentifier,ETag"


def test_work_dir_is_usable_for_checkpoints(spark):
    from lakesync.session import cut_lineage, work_dir
    assert work_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert cut_lineage(spark.range(5)).count() == 5


def test_the_last_request_for_an_edge_counts(spark):
    edges = spark.createDataFrame([("a", "r"), ("b", "r"), (None, "r"), ("c", "r")], "who string, role string")
    asked = spark.createDataFrame([
        ("a", "r", "assign", 1),                             # there already
        ("b", "r", "revoke", 1), ("b", "r", "revoke", 2),    # repeated
        ("c", "r", "revoke", 2), ("c", "r", "assign", 3),    # revoked and given back
        ("d", "r", "assign", 5), ("d", "r", "revoke", 4),    # out of order
        ("e", "r", "revoke", 1),                             # never there
        (None, "r", "revoke", 1), ("f", None, "add_grant", 1)], "who string, role string, op string, seq long")
    got = C.change_edges(edges, asked, ["who", "role"])
    want = {("a", "r"), ("c", "r"), ("d", "r"), ("f", None)}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert {tuple(r) for r in C.change_edges(got, asked, ["who", "role"]).collect()} == want


MAPPING = "catalog string, policy_namespace array<string>, policy_name string, target_type string, target_path array<string>"


def test_policies_are_attached_detached_and_refused(spark):
    policies = spark.createDataFrame([("c", ["n"], "keep"), ("c", ["n"], "trim")],
                                     "catalog string, namespace array<string>, name string")
    have = spark.createDataFrame([("c", ["n"], "keep", "table", ["n", "t"]), ("c", ["n"], "trim", "catalog", [])], MAPPING)
    asked = spark.createDataFrame([
        ("c", ["n"], "keep", "table", ["n", "t"], "detach", 1), ("c", ["n"], "keep", "namespace", ["n"], "attach", 2),
        ("c", ["n"], "trim", "catalog", [], "attach", 3), ("c", ["m"], "keep", "catalog", [], "attach", 4),
        ("d", ["n"], "keep", "catalog", [], "detach", 5)], MAPPING + ", op string, seq long")
    now, outcomes = C.attach_policies(have, policies, asked)
    assert sorted((r["policy_name"], r["target_type"]) for r in now.collect()) == [("keep", "namespace"), ("trim", "catalog")]
    assert [r["status"] for r in outcomes.orderBy("seq").collect()] == \
        ["detached", "attached", "attached", "policy_not_found", "policy_not_found"]
