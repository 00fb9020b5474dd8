"""Sync plans on small built deployments: children see their parent's change."""

from pyspark.sql import functions as F

from lakesync.jobs import sync as J
from lakesync.operators import diff as D
from lakesync.plans import state as T
from lakesync.plans import sync as S

OPTS = S.SyncOptions()
TABLE_SCHEMA = "catalog string, namespace array<string>, name string, metadata_location string, etag string"
TAGS_SCHEMA = "catalog string, table_identifier string, etag string"


def _actions(df, *cols):
    return {tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols): r["action"]
            for r in df.collect()}


def _catalog_plan(spark, rows):
    return spark.createDataFrame(rows, "name string, action string")


def test_tables_of_a_recreated_catalog_are_created(spark):
    tables = spark.createDataFrame([("c", ["n"], "t", "m1", "e1"), ("d", ["n"], "t", "m1", "e1")], TABLE_SCHEMA)
    tags = spark.createDataFrame([("c", "n.t", "e1"), ("d", "n.t", "e1")], TAGS_SCHEMA)
    cats = _catalog_plan(spark, [("c", "OVERWRITE"), ("d", "SKIP_NOT_MODIFIED")])
    plan = S.plan_tables(tables, tables, tags, None, OPTS, cats)
    assert _actions(plan, "catalog") == {("c",): "CREATE", ("d",): "SKIP_NOT_MODIFIED"}


def test_a_failed_listing_removes_nothing(spark):
    src = spark.createDataFrame([("c", ["ok"], "a", "m", "e")], TABLE_SCHEMA)
    tgt = spark.createDataFrame([("c", ["ok"], "a", "m", "e"), ("c", ["ok"], "b", "m", "e"),
                                 ("c", ["broken"], "x", "m", "e")], TABLE_SCHEMA)
    failed = spark.createDataFrame([("c", ["broken"])], "catalog string, namespace array<string>")
    plan = S.plan_tables(src, tgt, None, failed, OPTS)
    got = _actions(plan, "namespace", "name")
    assert got[(("broken",), "x")] == D.CONFLICT and got[(("ok",), "b")] == "REMOVE"
    applied = {r["name"] for r in D.apply_diff(tgt, plan, ["catalog", "namespace", "name"]).collect()}
    assert applied == {"a", "x"}


def test_null_tags_count_as_changed(spark):
    tables = spark.createDataFrame([("c", ["n"], "t", "m", None), ("c", ["n"], "u", "m", "e")], TABLE_SCHEMA)
    tags = spark.createDataFrame([("c", "n.t", None), ("c", "n.u", "e")], TAGS_SCHEMA)
    got = _actions(S.plan_tables(tables, tables, tags, None, OPTS), "name")
    assert got == {("t",): "OVERWRITE", ("u",): "SKIP_NOT_MODIFIED"}


def test_catalog_admin_grants_give_no_rows(spark):
    ents = spark.createDataFrame([("catalog_role", "c", "catalog_admin", {}), ("catalog_role", "c", "r", {})],
                                 "kind string, catalog string, name string, properties map<string,string>")
    cats = _catalog_plan(spark, [("c", "SKIP_NOT_MODIFIED")])
    roles = S.plan_catalog_roles(ents, ents, cats, OPTS)
    assert _actions(roles, "name") == {("catalog_admin",): "SKIP_AND_SKIP_CHILDREN", ("r",): "SKIP_NOT_MODIFIED"}
    schema = ("catalog string, catalog_role string, type string, namespace array<string>, object_name string, "
              "privilege string")
    src = spark.createDataFrame([("c", "catalog_admin", "catalog", None, None, "CATALOG_MANAGE_ACCESS"),
                                 ("c", "r", "catalog", None, None, "TABLE_LIST")], schema)
    tgt = spark.createDataFrame([("c", "catalog_admin", "catalog", None, None, "CATALOG_MANAGE_CONTENT"),
                                 ("c", "r", "catalog", None, None, "TABLE_LIST")], schema)
    grants = S.plan_grants(src, tgt, roles, OPTS).collect()
    assert [(g["catalog_role"], g["action"]) for g in grants] == [("r", "CREATE")]


def test_namespace_overwrite_does_not_cascade(spark):
    schema = "catalog string, namespace array<string>, properties map<string,string>"
    src = spark.createDataFrame([("c", ["a"], {"k": "new"}), ("c", ["a", "b"], None)], schema)
    tgt = spark.createDataFrame([("c", ["a"], {"k": "old"}), ("c", ["a", "b"], {}),
                                 ("c", ["z"], None), ("c", ["z", "y"], None)], schema)
    cats = _catalog_plan(spark, [("c", "SKIP_NOT_MODIFIED")])
    got = {tuple(r["namespace"]): (r["action"], r["properties"])
           for r in S.plan_namespaces(src, tgt, cats, OPTS).collect()}
    assert got == {("a",): ("OVERWRITE", {"k": "new"}), ("a", "b"): ("SKIP_NOT_MODIFIED", None),
                   ("z",): ("REMOVE", None)}


def test_unvisited_catalogs_plan_nothing(spark):
    schema = "catalog string, namespace array<string>, properties map<string,string>"
    ns = spark.createDataFrame([("gone", ["a"], None), ("skipped", ["a"], None)], schema)
    cats = _catalog_plan(spark, [("gone", "REMOVE"), ("skipped", "SKIP_AND_SKIP_CHILDREN")])
    assert S.plan_namespaces(ns, ns.where(F.lit(False)), cats, OPTS).count() == 0


def test_children_follow_their_parents_change(spark):
    schema = "catalog string, name string, ptr string"
    src = spark.createDataFrame([("kept", "a", "new"), ("same", "a", "new"), ("same", "b", "s"),
                                 ("redo", "a", "s")], schema)
    tgt = spark.createDataFrame([("kept", "a", "old"), ("same", "a", "old"), ("same", "c", "t"),
                                 ("gone", "a", "t"), ("redo", "a", "s"), ("redo", "z", "t"),
                                 ("orphan", "a", "t")], schema)
    cats = _catalog_plan(spark, [("kept", "SKIP_AND_SKIP_CHILDREN"), ("same", "SKIP_NOT_MODIFIED"),
                                 ("gone", "REMOVE"), ("redo", "OVERWRITE")])
    s, t = S.scoped(src, tgt, cats, {"catalog": "name"})
    plan = D.diff(s, t, ["catalog", "name"], D.REPLICATE, conflicts="keep")
    new = {tuple(r) for r in T.entities_after(tgt, plan, ["catalog", "name"], [(cats, {"catalog": "name"})]).collect()}
    assert new == {("kept", "a", "old"), ("same", "a", "new"), ("same", "b", "s"), ("redo", "a", "s"),
                   ("orphan", "a", "t")}


def test_a_sync_loses_no_table_that_it_cannot_compare(spark):
    """An overwritten catalog keeps conflicting and unlisted tables, and no table outlives its namespace."""
    cats = _catalog_plan(spark, [("redo", "OVERWRITE"), ("same", "SKIP_NOT_MODIFIED")])
    src = spark.createDataFrame([("redo", ["n"], "both", "s", "e"), ("redo", ["n"], "plain", "s", "e")], TABLE_SCHEMA)
    tgt = spark.createDataFrame(
        [("redo", ["n"], "twice", "t1", "e"), ("redo", ["n"], "twice", "t2", "e"), ("redo", ["n"], "plain", "t", "e"),
         ("redo", ["n"], "both", "t1", "e"), ("redo", ["n"], "both", "t2", "e"), ("redo", ["n"], "only", "t", "e"),
         ("redo", ["gone"], "twice", "t1", "e"), ("redo", ["gone"], "twice", "t2", "e"), ("redo", [], "root", "t1", "e"),
         ("redo", [], "root", "t2", "e"), ("same", ["old", "deep"], "unlisted", "t", "e")], TABLE_SCHEMA)
    failed = spark.createDataFrame([("same", ["old", "deep"])], "catalog string, namespace array<string>")
    spaces = "catalog string, namespace array<string>, properties map<string,string>"
    planned = S.plan_namespaces(
        spark.createDataFrame([("redo", ["n"], {"a": None})], spaces),
        spark.createDataFrame([("same", ["old"], None), ("same", ["old", "deep"], None), ("redo", ["gone"], None)], spaces),
        cats, OPTS)
    new = spark.createDataFrame([("redo", ["n"])], "catalog string, namespace array<string>")
    plan = S.plan_tables(src, tgt, None, failed, OPTS, cats)
    got = sorted((tuple(r[1]), r[2], r[3]) for r in T.tables_after(tgt, plan, cats, planned, new).collect())
    assert got == [((), "root", "t1"), ((), "root", "t2"), (("n",), "both", "t1"), (("n",), "both", "t2"),
                   (("n",), "plain", "s"), (("n",), "twice", "t1"), (("n",), "twice", "t2")]


def test_source_properties_win_even_when_null(spark):
    row = spark.sql("SELECT map('a', '1', 'b', '2') AS old, map('b', CAST(NULL AS STRING), 'c', '3') AS new")
    assert row.select(T.merged_properties(F.col("old"), F.col("new"))).first()[0] == {"a": "1", "b": None, "c": "3"}


def test_every_plan_takes_the_options(spark, data_root):
    opts = S.SyncOptions(strategy=D.CREATE_ONLY, diff_only=False, catalog_regex="lake_.*")
    for job in (J.sync_catalogs, J.sync_namespaces, J.sync_catalog_roles, J.sync_grants, J.sync_tables):
        rows = job(spark, f"{data_root}/sf0.001", opts=opts).collect()
        assert rows and not {r["action"] for r in rows} & {"OVERWRITE", "REMOVE", "SKIP_NOT_MODIFIED"}, job
        if "catalog" in rows[0]:
            assert all(r["catalog"].startswith("lake_") for r in rows), job
