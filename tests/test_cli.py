"""The command line lists jobs and runs one into a folder."""

import subprocess
import sys

from lakesync.__main__ import main
from lakesync.jobs.catalog import JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_the_result(spark, data_root, tmp_path):
    out = tmp_path / "summary"
    main(["run", "diff_summary", "--listings", f"{data_root}/sf0.001", "--out", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert rows and set(rows[0].asDict()) == {"catalog", "action", "n", "work"}


def test_unknown_job_is_an_error():
    proc = subprocess.run([sys.executable, "-m", "lakesync", "run", "nope", "--listings", "x", "--show", "1"],
                          capture_output=True, text=True)
    assert proc.returncode != 0 and "unknown job" in proc.stderr
