"""Where jobs keep their intermediate and published output.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder survives lost executors and is visible
to every node.  Only a local session without the setting gets a private
folder of its own, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lakesync-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{work_dir(spark)}/lakesync/{label}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame in the shared checkpoint folder (reliable, not local)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def started(spark: SparkSession, jobs: dict[str, Callable]) -> dict[str, Future]:
    """Start functions that run Spark jobs side by side; ``result()`` waits for one and raises what it raised.

    Small jobs then share the cluster's free cores instead of waiting for the
    slowest task of the job before.
    """
    work_dir(spark)
    with_properties = {name: inheritable_thread_target(spark)(job) for name, job in jobs.items()}
    pool = ThreadPoolExecutor(max(1, len(jobs)))
    futures = {name: pool.submit(job) for name, job in with_properties.items()}
    pool.shutdown(wait=False)
    return futures


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[5:].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)


def publish(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new version folder under ``root``, then publish it.

    The data lands in ``root/v-<time>-<id>`` first; only once it is complete
    is the ``root/_current`` pointer written, so readers never see a partial
    state and the folder being read is never overwritten.  Returns the
    version folder.
    """
    version = write_version(df, root, fmt)
    write_pointer(df.sparkSession, f"{root}/_current", version)
    return version


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new version folder under ``root`` without publishing it; returns the folder."""
    import time
    version = f"{root}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(version)
    return version


def write_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Add a time-stamped line to the pointer folder at ``path``; nothing is ever deleted.

    The newest line is the current value (see ``read_pointer``).  The line is
    written by the JVM, with no Python rows.
    """
    import time
    from pyspark.sql import functions as F
    line = f"{time.time_ns():020d}\t{text}"
    spark.range(1).select(F.lit(line).alias("value")).write.mode("append").text(path)


def read_pointer(spark: SparkSession, path: str) -> str:
    """The newest value written to the pointer folder at ``path``."""
    from pyspark.sql import functions as F
    row = spark.read.text(path).agg(F.max("value")).collect()[0][0]
    if row is None:
        raise IndexError(f"no pointer at {path}")
    return row.split("\t", 1)[1]


def current_version(spark: SparkSession, root: str) -> str:
    """The folder most recently published under ``root``."""
    return read_pointer(spark, f"{root}/_current")
