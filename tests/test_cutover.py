"""The cutover checks against SQL statements of their results, and their harder cases on built rows."""

import pytest
from pyspark.sql import functions as F

from lakesync.jobs import cutover, migration, sync
from lakesync.jobs import cutover_sql as SQL
from lakesync.jobs.expected_sql import NS
from lakesync.operators.access import table_readers
from lakesync.operators.asof import running_max
from tests.compare import duck_rows, multiset

JOBS = {
    cutover.access_drift: SQL.ACCESS_ON_ONE_SIDE,
    cutover.broken_views: SQL.RELATIONS_MISSING,
    cutover.diverged_tables: SQL.TABLES_WITH_SEVERAL_POINTERS,
    cutover.verify_catalogs_views: SQL.CATALOG_AND_VIEW_FAULTS,
    cutover.sensitive_access: SQL.REQUESTS_WHILE_MARKED,
    cutover.personal_data_readers: SQL.READERS_OF_MARKED_TABLES,
    cutover.listing_history: SQL.POINTER_PERIODS,
    cutover.backup_lag: SQL.COPIES_BEHIND,
    cutover.table_usage: SQL.USES_PER_TABLE,
    cutover.cutover_report: SQL.CATALOGS_READY,
    sync.compare_strategies: SQL.ACTIONS_PER_STRATEGY,
    migration.migrate_deployment: SQL.MOVED_TABLES,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_matches_sql(spark, data_root, job, folder):
    base = f"{data_root}/{folder}"
    got, want = multiset(job(spark, base).collect()), multiset(duck_rows(base, JOBS[job]))
    assert got == want, (list((got - want).items())[:4], list((want - got).items())[:4])
    assert got or folder == "odd"


def test_running_max_reaches_across_partitions(spark):
    rows = [("hot", t, (t * 7919) % 1000 if t % 50 == 0 else None) for t in range(2000)]
    rows += [("cold", t, t if t == 3 else None) for t in range(9)] + [(None, 1, 5), (None, 2, None)]
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(7)
    got = {(r["k"], r["t"]): r["m"] for r in running_max(df, ["k"], ["t"], F.col("v"), "m").collect()}
    assert len(got) == len(rows)
    for (k, t), m in got.items():
        assert m == max((v for a, b, v in rows if a == k and b <= t and v is not None), default=None), (k, t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_views_are_created_once_all_they_read_exists(spark, data_root, folder):
    """Against a loop that creates one view at a time; a second run over its result creates nothing."""
    base = f"{data_root}/{folder}"
    con_rows = duck_rows(base, f"WITH {SQL._RELATIONS} SELECT catalog, namespace, name, relation FROM relations "
                               "WHERE side = 'source' AND relation <> ''")
    key = lambda c, n, name: (c, tuple(n), name)
    there = {key(*r) for r in duck_rows(base, f"WITH {SQL._RELATIONS} SELECT catalog, namespace, name FROM objects "
                                              "WHERE side = 'target'")}
    views = {key(*r) for r in duck_rows(base, f"SELECT catalog, {NS}, name FROM deploy_views WHERE side = 'source'")}
    reads = {v: set() for v in views}
    for c, n, name, relation in con_rows:
        reads[key(c, n, name)].add(relation)

    def lacks(view, names):
        return [r for r in reads[view] if (r not in names if "." in r else (view[0], view[1], r) not in have)]

    have, status = set(there), {v: "exists" if v in there else "blocked" for v in views}
    dots = lambda v: ".".join([v[0], *v[1], v[2]])
    names, changed = {dots(v) for v in have}, True
    while changed:
        changed = False
        for v in views:
            if status[v] == "blocked" and not lacks(v, names):
                status[v], changed = "created", True
                have.add(v)
                names.add(dots(v))
    got = {key(*r[:3]): (r["status"], r["missing"]) for r in cutover.migrate_views(spark, base).collect()}
    assert got == {v: (status[v], len(lacks(v, names))) for v in views}


def test_readers_count_once_at_their_widest_grant(spark):
    """Made-up grants: nested namespaces, a table inside them, and one principal that has all of it."""
    grant = lambda who, kind, path=None, name=None: (who, "c", kind, path, name, "TABLE_READ_DATA")
    access = spark.createDataFrame([
        grant("ann", "catalog"), grant("ann", "namespace", ["a"]), grant("ann", "table", ["a", "b"], "t"),
        grant("bo", "namespace", ["a"]), grant("bo", "namespace", ["a", "b"]), grant("bo", "table", ["a", "b"], "t"),
        grant("cy", "table", ["a", "b"], "t"), grant("cy", "namespace", ["ab"]), grant("cy", "view", ["a", "b"], "t"),
        grant("di", "namespace", []), grant("di", "namespace"), grant("di", "table", None, "t")],
        "principal string, catalog string, type string, namespace array<string>, object_name string, privilege string")
    tables = spark.createDataFrame([("c", ["a", "b"], "t"), ("c", ["a"], "t"), ("c", ["x"], "t"), ("d", ["a"], "t")],
                                   "catalog string, namespace array<string>, name string")
    got = {(r[0], tuple(r[1])): tuple(r[3:]) for r in table_readers(tables, access).collect()}
    assert got == {("c", ("a", "b")): (3, 1, 2, 3), ("c", ("a",)): (2, 1, 2, 0), ("c", ("x",)): (1, 1, 0, 0),
                   ("d", ("a",)): (0, 0, 0, 0)}
