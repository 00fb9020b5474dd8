"""Send a change plan to an external catalog and record one outcome per row.

The plan goes out wave by wave (see ``lakesync.operators.ordering``): a wave
starts once every row of the one before has its outcome, and its rows are
spread over tasks, so even a single large tree is sent by many at a time.
Small waves that follow each other, as in a long chain of namespaces, go out
one after the other from a single task instead of starting a job each.
Outcomes are written out at once, before anything reads them.  A client must
treat "already there with the same pointer" as success, so a retried task
repeats nothing harmful.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.session import new_run_dir

OUTCOME_SCHEMA = "kind string, catalog string, namespace array<string>, name string, action string, " \
                 "wave int, status string, reason string"


#: Rows up to which a wave is small: sending them in turn takes no longer than starting a job, unless requests are slow.
SMALL_WAVE = 50


def _send(client_factory: Callable[[], object], halt_on_failure: bool):
    """Sends rows in the order they come in, which is by wave where a task has several."""
    def run(batches):
        client, failed = client_factory(), None
        for pdf in batches:
            status, reason = [], []
            for row in pdf.itertuples(index=False):
                if halt_on_failure and failed is not None and row.wave > failed:
                    status.append("not_attempted")
                    reason.append("halted")
                    continue
                try:
                    client.apply(row.kind, row.catalog, list(row.namespace) if row.namespace is not None else None,
                                 row.name, row.action, row.payload)
                    status.append("ok")
                    reason.append(None)
                except Exception as exc:  # an outcome per row, whatever the client raises
                    failed = row.wave
                    status.append("failed")
                    reason.append(f"{type(exc).__name__}: {exc}")
            yield pdf.drop(columns=["payload"]).assign(status=status, reason=reason)
    return run


def _wave_groups(sizes: list[tuple[int, int]]) -> list[tuple[int, int, bool]]:
    """First and last wave of each job, and whether all its waves are small, from waves in order and their row counts."""
    groups = []
    for wave, rows in sizes:
        small = rows <= SMALL_WAVE
        if small and groups and groups[-1][2]:
            groups[-1] = (groups[-1][0], wave, True)
        else:
            groups.append((wave, wave, small))
    return groups


def push_changes(plan: DataFrame, client_factory: Callable[[], object], out_dir: str,
                 halt_on_failure: bool = False, requests_at_once: int | None = None) -> DataFrame:
    """Apply ``plan`` (``kind, catalog, namespace, name, action, wave, payload``) through a client.

    Rows whose action changes nothing are not sent.  Each wave of more than
    ``SMALL_WAVE`` rows is sent by up to ``requests_at_once`` tasks (by default
    as many as the cluster runs at a time), whatever trees its rows belong to.  With ``halt_on_failure`` no row
    of a later wave is sent after a failure anywhere; such rows are recorded
    as ``not_attempted``.  Returns the outcomes, read back from ``out_dir``.
    """
    # Tasks run this module's code even where the package is not installed on the workers.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = plan.sparkSession
    width = requests_at_once or spark.sparkContext.defaultParallelism
    stored = new_run_dir(spark, "push_plan")
    # Sorted by wave, so that a job reads little more than its own rows and no wave needs files of its own.
    plan.where(F.col("action").isin("CREATE", "OVERWRITE", "REMOVE")).sortWithinPartitions("wave").write.parquet(stored)
    work = spark.read.schema(plan.schema).parquet(stored)
    outcomes = spark.read.schema(OUTCOME_SCHEMA)
    # The number of waves follows the depth of the deepest path, not the number of changes.
    sizes = work.where("wave IS NOT NULL").groupBy("wave").count().orderBy("wave").collect()
    for first, last, small in _wave_groups([tuple(row) for row in sizes]):
        rows = work.where(F.col("wave").between(first, last))
        rows = rows.repartition(1).sortWithinPartitions("wave") if small else rows.repartition(width)
        rows.mapInPandas(_send(client_factory, halt_on_failure), OUTCOME_SCHEMA).write.mode("append").parquet(out_dir)
        if halt_on_failure and not outcomes.parquet(out_dir).where("status = 'failed'").isEmpty():
            work.where(F.col("wave") > last).drop("payload").select(
                "*", F.lit("not_attempted").alias("status"), F.lit("halted").alias("reason")) \
                .write.mode("append").parquet(out_dir)
            break
    else:
        spark.createDataFrame([], OUTCOME_SCHEMA).write.mode("append").parquet(out_dir)
    return outcomes.parquet(out_dir)
