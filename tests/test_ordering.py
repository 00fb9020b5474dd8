"""Waves of a namespace and table plan respect parent-child order both ways."""

from lakesync.jobs import structure


def test_waves_follow_the_tree(spark, data_root):
    rows = structure.order_changes(spark, f"{data_root}/sf0.01").collect()
    ns = {(r["catalog"], tuple(r["namespace"])): r for r in rows if r["kind"] == "namespace"}
    tables = [r for r in rows if r["kind"] == "table"]
    assert all(r["wave"] >= 1 for r in rows)
    for (cat, path), r in ns.items():
        parent = ns.get((cat, path[:-1]))
        if r["action"] in ("CREATE", "OVERWRITE") and parent is not None and parent["action"] == "CREATE":
            assert r["wave"] > parent["wave"]
        if r["action"] == "REMOVE":
            below = [x for (c, p), x in ns.items()
                     if c == cat and len(p) > len(path) and p[:len(path)] == path and x["action"] == "REMOVE"]
            assert all(r["wave"] > x["wave"] for x in below)
    for t in tables:
        home = ns.get((t["catalog"], tuple(t["namespace"])))
        if home is None:
            continue
        if t["action"] in ("CREATE", "OVERWRITE") and home["action"] == "CREATE":
            assert t["wave"] > home["wave"]
        if t["action"] == "REMOVE" and home["action"] == "REMOVE":
            assert home["wave"] > t["wave"]
    removed_ns = [r for r in ns.values() if r["action"] == "REMOVE"]
    for r in removed_ns:
        inside = [t for t in tables if t["catalog"] == r["catalog"] and t["action"] == "REMOVE"
                  and tuple(t["namespace"])[:len(r["namespace"])] == tuple(r["namespace"])]
        assert all(r["wave"] > t["wave"] for t in inside)
