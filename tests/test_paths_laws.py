"""Path operators against brute force on generated trees (repeated and odd names included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesync.operators import hierarchy as H

PART = st.sampled_from(["a", "b", "ab", "a.b", " "])
PATHS = st.lists(st.lists(PART, min_size=1, max_size=4), min_size=1, max_size=10)


def _closed(paths):
    """Every ancestor present, as a listing promises."""
    out = set()
    for p in paths:
        for i in range(1, len(p) + 1):
            out.add(tuple(p[:i]))
    return sorted(out)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths=PATHS, roots=st.lists(st.lists(PART, min_size=1, max_size=2), min_size=1, max_size=3))
def test_inside_roots_matches_brute_force(spark, paths, roots):
    ns = [("c", list(p)) for p in _closed(paths)]
    df = spark.createDataFrame(ns, "catalog string, namespace array<string>")
    rdf = spark.createDataFrame([("c", r) for r in roots], "catalog string, namespace array<string>")
    got = {tuple(r["namespace"]) for r in H.inside_roots(df, rdf).select("namespace").distinct().collect()}
    want = {tuple(p) for _, p in ns if any(tuple(p[:len(r)]) == tuple(r) for r in roots)}
    assert got == want


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths=PATHS)
def test_tree_relations_match_brute_force(spark, paths):
    nodes = _closed(paths)
    df = spark.createDataFrame([("c", list(p)) for p in nodes], "catalog string, namespace array<string>")
    got = {tuple(r["namespace"]): r for r in H.tree_relations(df).collect()}
    for p in nodes:
        r = got[p]
        parent = p[:-1] if len(p) > 1 else None
        kids = [q for q in nodes if len(q) == len(p) + 1 and q[:len(p)] == p]
        sibs = [q for q in nodes if q != p and (q[:-1] if len(q) > 1 else None) == parent]
        assert (tuple(r["parent"]) if r["parent"] is not None else None) == parent
        assert (r["children"], r["siblings"], r["leaf"], r["depth"]) == (len(kids), len(sibs), not kids, len(p) - 1)
