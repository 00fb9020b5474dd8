"""Sending a plan through a client: outcomes per row, failures kept, halting between waves."""

from pyspark import TaskContext

from lakesync.sources.push import push_changes


class FailingClient:
    """Fails for table names starting with 'bad' (made-up failures for the test)."""

    def apply(self, kind, catalog, namespace, name, action, payload):
        if name and name.startswith("bad"):
            raise RuntimeError("refused")


def make_failing():
    return FailingClient()


PLAN_SCHEMA = "kind string, catalog string, namespace array<string>, name string, action string, wave int, payload string"


def test_outcomes_and_halting(spark, tmp_path):
    plan = spark.createDataFrame([
        ("namespace", "c", ["a"], None, "CREATE", 1, None),
        ("table", "c", ["a"], "bad1", "CREATE", 2, "m1"),
        ("table", "c", ["a"], "good", "CREATE", 2, "m2"),
        ("table", "c", ["a"], "later", "CREATE", 3, "m3"),
        ("table", "c", ["a"], "same", "SKIP", 3, "m4")], PLAN_SCHEMA)
    out = {r["name"] or "ns": r["status"] for r in push_changes(plan, make_failing, str(tmp_path / "go")).collect()}
    assert out == {"ns": "ok", "bad1": "failed", "good": "ok", "later": "ok"}
    halted = {r["name"] or "ns": r["status"]
              for r in push_changes(plan, make_failing, str(tmp_path / "halt"), halt_on_failure=True).collect()}
    assert halted["later"] == "not_attempted" and halted["good"] == "ok"


class RefusingClient:
    """Refuses everything with a very long reason (made up for the test)."""

    def apply(self, kind, catalog, namespace, name, action, payload):
        raise RuntimeError("x" * 5000)


def test_whole_reasons_and_waves_of_any_size(spark, tmp_path):
    rows = [("namespace", "c", ["a"], None, "CREATE", 1, None)]
    rows += [("table", "c", ["a"], f"t{i}", "CREATE", 2, "m") for i in range(6000)]
    plan = spark.createDataFrame(rows, PLAN_SCHEMA)
    out = push_changes(plan, RefusingClient, str(tmp_path / "long")).collect()
    assert len(out) == 6001 and all(len(r["reason"]) > 5000 for r in out)


class MarkingClient:
    """Leaves a file for every process that sends something, and refuses the table ``bad`` (made up for the test)."""

    def __init__(self, root):
        self.root = root

    def apply(self, kind, catalog, namespace, name, action, payload):
        if name == "bad":
            raise RuntimeError("refused")
        with open(f"{self.root}/{TaskContext.get().partitionId()}", "a") as out:
            out.write(f"{catalog}.{name}\n")


def test_a_failure_stops_later_waves_of_all_trees_and_one_tree_takes_several_tasks(spark, tmp_path):
    rows = [("table", "one", ["a"], f"t{i}", "CREATE", 2, "m") for i in range(200)]
    rows += [("table", "other", ["z"], "bad", "CREATE", 2, "m"), ("table", "one", ["a", "b"], "late", "CREATE", 3, "m"),
             ("table", "third", ["k"], "late", "REMOVE", 9, None)]
    seen = tmp_path / "seen"
    seen.mkdir()
    plan = spark.createDataFrame(rows, PLAN_SCHEMA)
    out = push_changes(plan, lambda: MarkingClient(str(seen)), str(tmp_path / "out"), True, 4).collect()
    status = {(r["catalog"], r["name"]): r["status"] for r in out}
    assert len(out) == len(rows) and status["other", "bad"] == "failed"
    assert status["one", "late"] == status["third", "late"] == "not_attempted"
    assert all(status["one", f"t{i}"] == "ok" for i in range(200))
    sent = [line for part in seen.iterdir() for line in part.read_text().split()]
    assert len(list(seen.iterdir())) == 4 and sorted(sent) == sorted(f"one.t{i}" for i in range(200))


def test_a_plan_without_changes_gives_no_outcomes(spark, tmp_path):
    plan = spark.createDataFrame([("table", "c", ["a"], "t", "SKIP", 1, "m")], PLAN_SCHEMA)
    assert push_changes(plan, make_failing, str(tmp_path / "none")).collect() == []


class OrderedClient:
    """Notes the order and the task of what it sends, and refuses the namespace ``n30`` (made up for the test)."""

    def __init__(self, path):
        self.path = path

    def apply(self, kind, catalog, namespace, name, action, payload):
        with open(self.path, "a") as out:
            out.write(f"{TaskContext.get().taskAttemptId()} {len(namespace)}\n")
        if namespace[-1] == "n30":
            raise RuntimeError("refused")


def test_a_long_chain_is_sent_in_order_by_one_task(spark, tmp_path):
    rows = [("namespace", "c", [f"n{j}" for j in range(1, i + 1)], None, "CREATE", i, None) for i in range(40, 0, -1)]
    plan = spark.createDataFrame(rows, PLAN_SCHEMA).repartition(5)
    for halt, reached in ((False, 40), (True, 30)):
        log = str(tmp_path / f"log{halt}")
        out = push_changes(plan, lambda: OrderedClient(log), str(tmp_path / f"out{halt}"), halt).collect()
        status = {r["wave"]: r["status"] for r in out}
        assert len(out) == 40 and status[30] == "failed" and status[29] == "ok"
        assert status[31] == ("not_attempted" if halt else "ok")
        sent = [line.split() for line in open(log)]
        assert [int(depth) for _, depth in sent] == list(range(1, reached + 1)) and len({task for task, _ in sent}) == 1
