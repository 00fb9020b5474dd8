"""Near-duplicate vectors within a label, found by navigable small-world graphs over shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.components import connected_components
from lakesync.llm.hnsw import Hnsw
from lakesync.llm.tables import saved

ROWS_AT_ONCE = 1024
FOUND = "node long, links long, root long, graph binary"


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that every one of ``n`` nodes reaches by the links ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(left: np.ndarray, right: np.ndarray, weights: np.ndarray, a: np.ndarray, b: np.ndarray,
           cosine: float) -> np.ndarray:
    """How many vectors on the right each one on the left links with, exactly, within the groups found by search."""
    total = np.zeros(len(left), np.int64)
    order_a, order_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    for group in np.intersect1d(a, b):
        ours = order_a[np.searchsorted(a[order_a], group):np.searchsorted(a[order_a], group, "right")]
        theirs = order_b[np.searchsorted(b[order_b], group):np.searchsorted(b[order_b], group, "right")]
        for at in range(0, len(ours), ROWS_AT_ONCE):
            some = ours[at:at + ROWS_AT_ONCE]
            for to in range(0, len(theirs), ROWS_AT_ONCE):
                others = theirs[to:to + ROWS_AT_ONCE]
                total[some] += (left[some] @ right[others].T >= cosine) @ weights[others]
    return total


def _candidates(index: Hnsw, queries: np.ndarray, vectors: np.ndarray, cosine: float, recall: float):
    """Pairs (query, node) that a search audited for ``recall`` finds and whose exact cosine is high enough.

    Also returns the queries that may have more partners than the search returns nodes.
    """
    ids, sims = index.search(queries, index.beam_for(cosine, recall))
    query, place = np.nonzero((ids >= 0) & (sims >= cosine - 1e-3))
    node = ids[query, place]
    exact = np.einsum("ij,ij->i", queries[query], vectors[node]) >= cosine
    more = (sims[:, -1] >= cosine - 1e-3) & (ids.shape[1] < len(vectors))
    return query[exact], node[exact], np.flatnonzero(more)


def _remaining(queries: np.ndarray, vectors: np.ndarray, more: np.ndarray, group: np.ndarray, cosine: float):
    """Pairs (query, node) that join each query in ``more`` to every group with a vector it links with.

    All vectors are compared exactly.  One node stands for the nodes of its
    group, so a dense group gives few pairs.
    """
    order = np.argsort(group, kind="stable")
    pairs = [np.zeros((2, 0), np.int64)]
    for to in range(0, len(order) if len(more) else 0, ROWS_AT_ONCE):
        others = order[to:to + ROWS_AT_ONCE]
        first = np.flatnonzero(np.diff(group[others], prepend=-1))
        for at in range(0, len(more), ROWS_AT_ONCE):
            some = more[at:at + ROWS_AT_ONCE]
            linked = np.logical_or.reduceat(queries[some] @ vectors[others].T >= cosine, first, axis=1)
            query, place = np.nonzero(linked)
            pairs.append(np.stack([some[query], others[first[place]]]))
    return np.concatenate(pairs, 1)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, shard_rows: int = 16_384,
                           recall: float = 0.99) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine`` and group what is linked.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  A vector with a null label, or one that is null, empty, all zero
    or has a null or non-finite component, links with nothing.  Vectors of
    different lengths never link.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own).

    Equal vectors are folded into one with a weight.  The rest of a label is
    dealt into shards of at most ``shard_rows``; each shard gets a graph, and
    every shard is searched for every vector of the label.  Beams widen until
    a search for planted probes reaches ``recall``, and a vector whose beam
    fills up with partners is compared with the whole shard.  Links are then
    counted exactly, in double precision, inside the groups so connected.
    """
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    rows = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")))
    sizes = (rows.where("node IS NOT NULL").groupBy(F.col("label").alias("of"), F.size("embedding").alias("length"))
             .agg(F.ceil(F.approx_count_distinct("node") * 1.1 / shard_rows).alias("shards")))
    distinct = (rows.where("node IS NOT NULL").groupBy("node", "label", "embedding")
                .agg(F.count(F.lit(1)).alias("weight"))
                .join(sizes, (F.col("label") == F.col("of")) & (F.size("embedding") == F.col("length")))
                .withColumn("shard", F.pmod("node", "shards")))

    def within(key, table):
        node, weights = np.asarray(table["node"].combine_chunks()), np.asarray(table["weight"].combine_chunks())
        order = np.argsort(node)
        exact = np.stack(table["embedding"].to_numpy())[order]
        node, weights = node[order], weights[order]
        exact = exact / np.abs(exact).max(1, keepdims=True)
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        index = Hnsw(exact)
        *found, more = _candidates(index, exact, exact, cosine, recall)
        root = _roots(len(node), *found)
        a, b = _remaining(exact, exact, more, root, cosine)
        root = _roots(len(node), np.concatenate([np.arange(len(node)), a]), np.concatenate([root, b]))
        links = _links(exact, exact, weights, root, root, cosine) - (np.einsum("ij,ij->i", exact, exact) >= cosine)
        graph = [None] * len(node)
        if table["shards"][0].as_py() > 1:
            graph[0] = np.array([len(node)], "<i8").tobytes() + node.tobytes() + weights.tobytes() + exact.tobytes() \
                + index.dump()
        return pa.table({"node": node, "links": links, "root": node[root], "graph": pa.array(graph, pa.binary()),
                         "label": pa.array([str(key[0].as_py())] * len(node)),
                         "shard": pa.array([key[2].as_py()] * len(node), pa.int64()),
                         "length": pa.array([exact.shape[1]] * len(node), pa.int64())})

    found = saved(distinct.select("label", "length", "shard", "shards", "node", "embedding", "weight")
                  .groupBy("label", "length", "shard")
                  .applyInArrow(within, FOUND + ", label string, shard long, length long"), "vector_links")

    def between(key, table):
        sides = []
        for name in ("graph", "other_graph"):
            data = table[name][0].as_py()
            n = int(np.frombuffer(data, "<i8", 1)[0])
            node, weights = (np.frombuffer(data, "<i8", n, 8 + 8 * n * i) for i in (0, 1))
            length = key[1].as_py()
            exact = np.frombuffer(data, "<f8", n * length, 8 + 16 * n).reshape(n, length)
            sides.append((node, weights, exact, Hnsw.load(data[8 + 16 * n + 8 * n * length:])))
        (node_a, weights_a, a, index_a), (node_b, weights_b, b, index_b) = sides
        from_a, to_b, more_a = _candidates(index_b, a, b, cosine, recall)
        from_b, to_a, more_b = _candidates(index_a, b, a, cosine, recall)
        root = _roots(len(a) + len(b), np.concatenate([from_a, to_a]), np.concatenate([to_b, from_b]) + len(a))
        from_a, to_b = _remaining(a, b, more_a, root[len(a):], cosine)
        from_b, to_a = _remaining(b, a, more_b, root[:len(a)], cosine)
        root = _roots(len(root), np.concatenate([np.arange(len(root)), from_a, to_a]),
                      np.concatenate([root, to_b + len(a), from_b + len(a)]))
        root_a, root_b = root[:len(a)], root[len(a):]
        links = np.concatenate([_links(a, b, weights_b, root_a, root_b, cosine),
                                _links(b, a, weights_a, root_b, root_a, cosine)])
        node = np.concatenate([node_a, node_b])
        keep = links > 0
        return pa.table({"node": node[keep], "links": links[keep], "root": node[root][keep]})

    graphs = found.where("graph IS NOT NULL").select("label", "length", "shard", "graph")
    others = graphs.select("label", "length", F.col("shard").alias("other"), F.col("graph").alias("other_graph"))
    across = (graphs.join(others, ["label", "length"]).where("shard < other")
              .groupBy("label", "length", "shard", "other").applyInArrow(between, "node long, links long, root long"))
    links = saved(found.select("node", "links", "root").unionByName(across), "vector_links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = (links.groupBy(F.col("node").alias("of")).agg(F.sum("links").alias("links"))
               .join(groups.withColumnRenamed("node", "member"), F.col("of") == F.col("member"), "left")
               .select("of", "links", F.coalesce("component", "of").alias("component")))
    labelled = rows.select("vec_id", "node").join(counted, F.col("node") == F.col("of"), "left")
    smallest = (labelled.where("component IS NOT NULL").groupBy(F.col("component").alias("group"))
                .agg(F.min("vec_id").alias("least_id")))
    component_id = F.coalesce("least_id", "vec_id")
    return (labelled.join(smallest, F.col("component") == F.col("group"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component_id.alias("component_id"), F.col("vec_id").eqNullSafe(component_id).alias("kept")))
