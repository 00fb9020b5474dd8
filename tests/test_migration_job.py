"""Moving tables end to end over listings that hold every combination of where a table is."""

import json
from itertools import product

import pytest

from lakesync.jobs import migration
from lakesync.plans.migrate import deletion_outcomes
from lakesync.schemas import RAW
from lakesync.session import current_version

CATALOG = "lake_staging"
#: Copies of a table on the source (2: they differ) and on the target, its depth, and whether it is under retention.
CASES = list(product([1, 2], [0, 1], [0, 1, 2, 4], [False, True]))


def key(case):
    copies, there, depth, held = case
    return [f"level{i}" for i in range(depth)], f"t_{copies}{there}{depth}" + "_hist" * held


def row(side, case, version):
    path, name = key(case)
    place = "/".join(["mem:/", *path, name])
    return (side, CATALOG, json.dumps(path), name, f"{place}/{side}{version}", None, name, place, "[]", None, None)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("listings"))
    rows = [row("source", c, v) for c in CASES for v in range(c[0])] + [row("target", c, 0) for c in CASES if c[1]]
    rows += rows[:5]
    spark.createDataFrame(rows, RAW["deploy_tables"]).write.parquet(f"{folder}/deploy_tables.parquet")
    spark.createDataFrame([("target", CATALOG, '["level0"]', None, True)], RAW["deploy_namespaces"]) \
        .write.parquet(f"{folder}/deploy_namespaces.parquet")
    # Made-up identifier file lines for the test: every table, padded, and one that exists nowhere.
    lines = [".".join([*key(c)[0], key(c)[1]]) + "\t" for c in CASES] + ["level0.nowhere"]
    spark.createDataFrame([("all", i, v) for i, v in enumerate(lines)], RAW["identifier_lines"]) \
        .write.parquet(f"{folder}/identifier_lines.parquet")
    return folder


def names(spark, path):
    return sorted(r["name"] for r in spark.read.parquet(current_version(spark, path)).collect())


def expected(case, min_depth, max_depth, retention):
    copies, there, depth, held = case
    if copies > 1 or there or not min_depth <= depth <= max_depth:
        return "failed_to_register"
    return "failed_to_delete" if held and retention else "migrated"


def check_run(spark, out, outcomes, min_depth, max_depth, retention):
    want = {key(c)[1]: expected(c, min_depth, max_depth, retention) for c in CASES}
    got = {r["name"]: r["status"] for r in outcomes.collect()}
    assert {n: s for n, s in got.items() if n != "nowhere"} == want
    moved = [n for n, s in want.items() if s != "failed_to_register"]
    assert names(spark, f"{out}/target_tables") == sorted(moved + [key(c)[1] for c in CASES if c[1]])
    assert set(names(spark, f"{out}/source_tables")) == {n for n, s in want.items() if s != "migrated"}
    summary = spark.read.parquet(current_version(spark, f"{out}/summary")).first()
    failed = [s for s in got.values() if s != "migrated"]
    assert (summary["registered"], summary["success"]) == (len(moved), False)
    assert summary["failed_to_register"] + summary["failed_to_delete"] == len(failed)
    for r in spark.read.parquet(current_version(spark, f"{out}/target_tables")).where("name LIKE 't_10%'").collect():
        assert r["metadata_location"].endswith("/source0")


def test_listed_tables_move_and_none_is_lost(spark, base, tmp_path):
    out = str(tmp_path)
    outcomes = migration.register_tables(spark, base, out_dir=out, delete_from_source=True)
    check_run(spark, out, outcomes, 0, 9, retention=False)
    retry = {r["value"].split(".")[-1] for r in spark.read.text(f"{out}/lists/failed_to_register").collect()}
    assert retry == {r["name"] for r in outcomes.where("status = 'failed_to_register'").collect()}


def test_a_whole_deployment_moves_within_the_depth_and_retention(spark, base, tmp_path):
    out = str(tmp_path)
    check_run(spark, out, migration.move_deployment(spark, base, out), 1, 3, retention=True)
    made = spark.read.parquet(current_version(spark, f"{out}/target_namespaces"))
    assert sorted(r["namespace"] for r in made.collect()) == [["level0"], ["level0", "level1"]]
    lists = spark.read.text(f"{out}/lists")
    assert {r["value"] for r in lists.where("list = 'failed_to_delete'").collect()} == {
        "level0.t_101_hist", "level0.level1.t_102_hist"}


def test_registration_by_pattern_reports_its_counts(spark, base, tmp_path):
    for at, (regex, wanted) in enumerate({r"level0\.t_101": (1, 0, True), r".*t_11.": (0, 4, False), "t_10": (0, 0, False)}.items()):
        out = str(tmp_path / str(at))
        migration.register_tables(spark, base, out_dir=out, regex=regex)
        summary = spark.read.parquet(current_version(spark, f"{out}/summary")).first()
        assert (summary["registered"], summary["failed_to_register"], summary["success"]) == wanted, regex


def test_tables_changed_since_registration_stay_in_the_source(spark):
    outcomes = spark.createDataFrame(
        [(["s"], "same", "registered", ("v1",)), (["s"], "moved", "registered", ("v1",)),
         (["s"], "dropped", "registered", ("v1",)), (["s"], "refused", "failed_to_register", None)],
        "namespace array<string>, name string, status string, row struct<metadata_location:string>")
    source = spark.createDataFrame([(["s"], "same", "v1"), (["s"], "moved", "v2"), (["s"], "refused", "v1")],
                                   "namespace array<string>, name string, metadata_location string")
    status = {r["name"]: r["status"] for r in deletion_outcomes(outcomes, source).collect()}
    assert status == {"same": "migrated", "moved": "failed_to_delete", "dropped": "failed_to_delete",
                      "refused": "failed_to_register"}
