"""Paths, trees, identifiers, properties and migrations on small built frames."""

from pyspark.sql import functions as F

from lakesync.functions import is_prefix, path_prefixes
from lakesync.operators import hierarchy as H
from lakesync.operators.properties import redact_headers
from lakesync.plans import migrate as M
from lakesync.sources.identifiers import clean_identifiers, normalize_namespaces


def test_prefixes_and_element_wise_containment(spark):
    df = spark.createDataFrame([(["a", "b", "c"], ["a", "b"]), (["ab"], ["a"]), ([], [])],
                               "p array<string>, q array<string>")
    rows = df.select(path_prefixes(F.col("p")).alias("x"), is_prefix(F.col("q"), F.col("p")).alias("y")).collect()
    assert rows[0]["x"] == [["a"], ["a", "b"], ["a", "b", "c"]] and rows[0]["y"]
    assert rows[1]["y"] is False
    assert rows[2]["x"] == []


def test_tree_relations_on_a_deep_chain(spark):
    chain = [("c", [f"d{i}" for i in range(k)]) for k in range(1, 1001)]
    extra = [("c", ["d0", "x"]), ("c", ["top2"])]
    ns = spark.createDataFrame(chain + extra, "catalog string, namespace array<string>")
    rows = {len(r["namespace"]): r for r in H.tree_relations(ns).collect() if r["namespace"][0] == "d0"
            and (len(r["namespace"]) < 3 and r["namespace"][-1] != "x" or len(r["namespace"]) == 1000)}
    assert rows[1]["children"] == 2 and rows[1]["siblings"] == 1 and rows[1]["depth"] == 0
    assert rows[2]["siblings"] == 1
    assert rows[1000]["leaf"] and rows[1000]["depth"] == 999


def test_missing_prefixes_counts_each_once(spark):
    tables = spark.createDataFrame([(["a", "b", "c", "d", "e"],), (["a", "c"],), ([],)], "namespace array<string>")
    existing = spark.createDataFrame([], "namespace array<string>")
    assert H.missing_prefixes(tables, existing).count() == 6


def test_identifier_lines(spark):
    """Made-up lines: every control character at the ends, empty parts, letter case, repeats within and across files."""
    edges = [chr(c) for c in range(0x21)]
    lines = [("trim", f"{c}Zeta{c}.k{c}") for c in edges] + [("blank", c) for c in [*edges, "", "".join(edges)]]
    lines += [("parts", "..q"), ("parts", "q.."), ("case", "Kappa.t"), ("case", "kappa.t"), ("copy", "kappa.t"),
              ("copy", "kappa.t\t")]
    df = spark.createDataFrame([(f, i, v) for i, (f, v) in enumerate(lines)], "file_name string, line_no int, value string")
    got = sorted((r["file_name"], r["parts"]) for r in clean_identifiers(df).collect())
    inner = [("trim", [f"Zeta{c}", "k"]) for c in edges]
    assert got == sorted(inner + [("parts", ["", "", "q"]), ("parts", ["q", "", ""]), ("case", ["Kappa", "t"]),
                                  ("case", ["kappa", "t"]), ("copy", ["kappa", "t"])])


def test_normalize_namespaces_rejects(spark):
    lines = spark.createDataFrame([("f", 1, " analytics.daily "), ("f", 2, None), ("f", 3, "  "),
                                   ("f", 4, "a..b"), ("f", 5, "a."), ("f", 6, "A. b")],
                                  "file_name string, line_no int, value string")
    got = {r["line_no"]: (r["namespace"], r["rejected"]) for r in normalize_namespaces(lines).collect()}
    assert got[1] == (["analytics", "daily"], False)
    assert all(got[i] == (None, True) for i in (2, 3, 4, 5))
    assert got[6] == (["A", " b"], False)


def test_redaction_in_any_case(spark):
    # Made-up credentials for the test.
    df = spark.createDataFrame([(1, {"Authorization": "Bearer x", "accept": "json", "X-API-KEY": "k"}), (2, None)],
                               "request_id long, headers map<string,string>")
    got = {r["request_id"]: r["headers"] for r in redact_headers(df).collect()}
    assert got[1] == {"Authorization": "[REDACTED]", "accept": "json", "X-API-KEY": "[REDACTED]"}
    assert got[2] is None


def test_registration_outcomes(spark):
    """One table per reason to fail, and one that has none."""
    schema = "namespace array<string>, name string, metadata_location string"
    path = ["p1", "p2"]
    src = spark.createDataFrame([(path, "fine", "v7"), (path, "two_pointers", "v1"), (path, "two_pointers", "v2"),
                                 (path, "taken", "v3"), (path, "Taken", "v4"), ([], "at_root", "v5"),
                                 (path * 2, "deep", "v6")], schema)
    tgt = spark.createDataFrame([(path, "taken", "elsewhere")], schema)
    ids = src.select("namespace", "name").distinct().union(
        spark.createDataFrame([(path, "unknown")], "namespace array<string>, name string"))
    out = M.register_outcomes(ids, src, tgt, min_depth=1, max_depth=3)
    rows = {r["name"]: r["row"] and r["row"]["metadata_location"] for r in out.collect()}
    assert rows == {"fine": "v7", "Taken": "v4", "two_pointers": None, "taken": None, "at_root": None, "deep": None,
                    "unknown": None}
    assert {r["status"] for r in out.where("row IS NULL").collect()} == {"failed_to_register"}
    made = M.namespaces_to_create(out, spark.createDataFrame([(["p1"],)], "namespace array<string>")).collect()
    assert [r["namespace"] for r in made] == [path]
    counts = M.summarize_migration(out, "registered").first()
    assert tuple(counts) == (2, 5, 0, False)


def test_no_break_space_is_white_space_only_for_namespaces(spark):
    nbsp = " "
    lines = spark.createDataFrame([("f", 1, f"{nbsp}a.b{nbsp}\t")], "file_name string, line_no int, value string")
    assert normalize_namespaces(lines).collect()[0]["namespace"] == ["a", "b"]
    assert clean_identifiers(lines).collect()[0]["identifier"] == f"{nbsp}a.b{nbsp}"


def test_gaps_hide_everything_below_them(spark):
    """Against a check of every ancestor, with gaps at the top, in the middle, next to each other and of like names."""
    listed = [("c", p.split("/")) for p in ("a", "a/b", "a/b/c", "a/x/y", "a/x/y/z", "a/x/y/z/w/v", "ab/c", "top/1/2/3", "m")]
    listed += [("d", ["a", "x"]), ("d", ["a", "x"]), ("d", ["b"])]
    ns = spark.createDataFrame(listed, "catalog string, namespace array<string>")
    have = {(c, tuple(p)) for c, p in listed}
    want = {(c, p) for c, p in have if any((c, p[:i]) not in have for i in range(1, len(p)))}
    got = [(r[0], tuple(r[1])) for r in H.unreached(ns).collect()]
    assert len(got) == len(want) and set(got) == want
    assert H.unreached(ns.where("size(namespace) = 1")).collect() == []
