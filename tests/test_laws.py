"""Laws of the diff, checked on generated frames (nulls, repeats and conflicts included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesync.operators import diff as D

NAMES = st.sampled_from(["a", "b", "A", "a b", None])
PTRS = st.sampled_from(["p1", "p2", None])
ROWS = st.lists(st.tuples(NAMES, NAMES, PTRS), max_size=12)
SCHEMA = "ns string, name string, ptr string"
KEY = ["ns", "name"]


def _conflicting(rows):
    seen = {}
    for ns, name, ptr in rows:
        seen.setdefault((ns, name), set()).add(ptr)
    return {k for k, v in seen.items() if len(v) > 1}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(src=ROWS, tgt=ROWS)
def test_replicate_then_apply_mirrors_the_source(spark, src, tgt):
    s, t = spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    plan = D.diff(s, t, KEY, D.REPLICATE, conflicts="keep")
    rows = plan.collect()
    keys = [(r["ns"], r["name"]) for r in rows]
    assert len(keys) == len(set(keys))
    bad = _conflicting(src) | _conflicting(tgt)
    assert {k for k, r in zip(keys, rows) if r["action"] == D.CONFLICT} == bad
    applied = {(r["ns"], r["name"], r["ptr"]) for r in D.apply_diff(t, plan, KEY).collect()}
    want = {r for r in set(src) if (r[0], r[1]) not in bad} | {r for r in set(tgt) if (r[0], r[1]) in bad}
    assert applied == want


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(src=ROWS, tgt=ROWS)
def test_create_only_changes_no_existing_row(spark, src, tgt):
    s, t = spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    plan = D.diff(s, t, KEY, D.CREATE_ONLY, conflicts="keep")
    applied = {(r["ns"], r["name"], r["ptr"]) for r in D.apply_diff(t, plan, KEY).collect()}
    assert set(tgt) <= applied
    tgt_keys = {(r[0], r[1]) for r in tgt}
    assert all(r["action"] != D.CREATE for r in plan.collect() if (r["ns"], r["name"]) in tgt_keys)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(src=ROWS)
def test_a_second_diff_only_pass_has_no_work(spark, src):
    s = spark.createDataFrame(src, SCHEMA)
    plan = D.diff(s, s, KEY, D.REPLICATE, diff_only=True)
    assert all(r["action"] == D.SKIP_NOT_MODIFIED for r in plan.collect())
