"""Edge cases of text handling, property comparison, late stream rows and interrupted syncs (rows made up for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from lakesync.functions.columns import java_trim, validate_regex
from lakesync.jobs import sync
from lakesync.operators.properties import property_drift
from lakesync.schemas import RAW
from lakesync.streaming.latency import final_windows, start_latency_stream


def test_inner_spaces_before_line_separators_stay(spark):
    text = " a \u2028"
    assert spark.createDataFrame([(text,)], "v string").select(java_trim(F.col("v"))).first()[0] == "a \u2028"


def test_patterns_are_checked_as_spark_reads_them(spark):
    assert validate_regex(r"\p{Lu}.*") == r"\p{Lu}.*"
    with pytest.raises(ValueError):
        validate_regex("(")


def test_a_null_value_on_one_side_is_a_difference(spark):
    schema = "name string, properties map<string,string>"
    left = spark.createDataFrame([("a", {"k": None, "same": "1"})], schema)
    right = spark.createDataFrame([("a", {"same": "1"})], schema)
    assert [tuple(r) for r in property_drift(left, right, ["name"]).collect()] == [("a", "k", None, None)]


@pytest.mark.parametrize("files", [1, 4])
def test_rows_that_arrive_in_time_count_however_the_feed_is_cut(spark, tmp_path, files):
    at = lambda h, m: datetime.datetime(2026, 3, 1, h, m)
    rows = [(1, at(10, 50), at(10, 50)), (2, at(12, 50), at(12, 50)), (3, at(10, 5), at(12, 55)),
            (4, at(10, 6), at(13, 5))]
    fields = [f.name for f in RAW["request_log"].fields]
    for part in range(files):
        batch = [tuple({"request_id": i, "ts": ts, "arrived_at": arrived, "op_group": "Read", "operation": "fetch_table",
                        "catalog": "c", "namespace": "[]", "latency_ms": 1.0, "status": 200}.get(f) for f in fields)
                 for i, ts, arrived in (rows if files == 1 else [rows[part]])]
        spark.createDataFrame(batch, RAW["request_log"]).coalesce(1).write.parquet(str(tmp_path / f"in/{part}"))
    feed = spark.readStream.schema(RAW["request_log"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    start_latency_stream(feed, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    got = {r["window_start"].hour: r["requests"] for r in final_windows(spark, str(tmp_path / "out")).collect()}
    assert sorted(got.values()) == [1, 2]


def test_a_sync_stopped_during_its_tag_write_resumes(spark, data_root, tmp_path, monkeypatch):
    base, out = f"{data_root}/sf0.001", str(tmp_path / "run")
    pointer = sync.write_pointer

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(sync, "write_pointer", stop)
    with pytest.raises(KeyboardInterrupt):
        sync.sync_tables(spark, base, out)
    monkeypatch.setattr(sync, "write_pointer", pointer)
    first = sync.sync_tables(spark, base, out)
    assert first.count() > 0
    again = sync.sync_tables(spark, base, str(tmp_path / "next"), last_run=out)
    stored = sync.stored_tags(spark, None, out).where("etag IS NOT NULL").count()
    assert stored > 0
    assert again.where("action = 'SKIP_NOT_MODIFIED'").count() > first.where("action = 'SKIP_NOT_MODIFIED'").count()


def test_a_full_sync_keeps_tables_it_could_not_compare(spark, data_root, tmp_path):
    import json
    from lakesync.jobs.common import TARGET, listings
    from lakesync.session import read_pointer
    base, out = f"{data_root}/sf0.01", str(tmp_path / "full")
    report = sync.sync_all(spark, base, out)
    gone = report.where("kind = 'catalog' AND action = 'REMOVE'").select(F.col("name").alias("catalog"))
    L = listings(spark, base)
    key = ["catalog", "namespace", "name"]
    unlisted = (L.raw("deploy_tables", TARGET).withColumn("namespace", F.from_json("namespace", "array<string>"))
                .join(sync.failed_scopes(L), ["catalog", "namespace"], "left_semi").join(gone, "catalog", "left_anti")
                .select(*key).distinct())
    after = spark.read.parquet(json.loads(read_pointer(spark, f"{out}/state/_current"))["tables"])
    assert unlisted.count() > 0 and unlisted.join(after, key, "left_anti").count() == 0
