"""Set similarity join of documents on their distinct word shingles, by prefix filtering.

A document's shingles are ordered by how rare they are in the whole corpus.
Two documents that are similar enough share one of their first, rarest few.
Those meet in buckets, bounds on length, position and on the rest of the two
sets discard most pairs, and the pairs that are left are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm import buckets
from lakesync.llm.components import connected_components
from lakesync.llm.tables import saved, shuffle_width
from lakesync.llm.words import mix, shingles, word_blocks

FREQUENCY_BITS = 20
SLICE_BITS = 15
PROFILE = 128
PAIRS_AT_ONCE = 1 << 18
POSTING_BLOCK = 20_000
LOOK_AHEAD = 64
CELLS = 4
PARTNERS = 16
PAIR_BYTES = 4 << 20


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents the shingles of each of 2^20 hash bins occur.

    Every task counts its own documents, and the counts are summed in slices
    of bins, so the result has 4 MB whatever the corpus holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column("text"), lower=True):
                _, hashes = shingles(words, width)
                total += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64),
                                     minlength=len(total))
        parts = total.reshape(-1, 1 << SLICE_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()),
                                          pa.array([c.tobytes() for c in total.values()], pa.binary())],
                                         names=["slice", "counts"])

    schema = "slice int, counts binary"
    slices = 1 << (FREQUENCY_BITS - SLICE_BITS)
    parts = docs.select("text").mapInArrow(count, schema).repartition(slices, "slice").mapInArrow(add, schema).collect()
    total = np.zeros((slices, 1 << SLICE_BITS), np.int64)
    for row in parts:
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: number of shingles, a hash of the set, its rarest shingles in order, and a profile of the set.

    The profile counts the shingles in each of 128 hash classes, modulo 256.
    The summed difference of two profiles is at most the number of shingles
    that only one of the documents has.
    """
    rank = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text"), lower=True):
                doc, hashes = shingles(words, width)
                n_docs = words.rows.stop - words.rows.start
                size = np.bincount(doc, minlength=n_docs)
                first = np.concatenate([[0], np.cumsum(size)])
                sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes), ])
                others = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5)))])
                profile = np.bincount(doc * PROFILE + (hashes & np.uint64(PROFILE - 1)).astype(np.int64),
                                      minlength=n_docs * PROFILE).astype(np.uint8).reshape(-1, PROFILE)
                common = rank.value[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                order = np.lexsort((hashes, common, doc))
                ordered = hashes[order]
                keep = size - -(-size * percent // 100) + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(words.rows.start, n_docs) for c in ("doc_id", "text_hash")]
                    + [pa.array(size, pa.int64()), pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                       pa.array((others[first[1:]] - others[first[:-1]]).view(np.int64)),
                       pa.array([ordered[a:a + k].tobytes() for a, k in zip(first, np.minimum(keep, size))], pa.binary()),
                       pa.array([p.tobytes() for p in profile], pa.binary())],
                    names=["doc_id", "text_hash", "n_shingles", "sum1", "sum2", "prefix", "profile"])

    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, sum1 long, sum2 long, prefix binary, profile binary")
    node = F.when(F.col("n_shingles") > 0, F.xxhash64("n_shingles", "sum1", "sum2"))
    return found.withColumn("node", node).drop("sum1", "sum2")


def _shared_prefixes(classes: DataFrame) -> DataFrame:
    """Every prefix shingle that several classes have: ``key, node, place, size`` (how many have it)."""
    width = shuffle_width(classes.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column("prefix").to_pylist()
            counts = np.array([len(p) // 8 for p in prefixes], np.int64)
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield buckets.deal(np.repeat(np.asarray(batch.column("node")), counts),
                               np.frombuffer(b"".join(prefixes), "<u8"), places, width)

    def meet(key, table):
        owner, keys, places = buckets.gather(table)
        start, length = buckets.runs(keys)
        length = np.repeat(length, length)
        keep = length > 1
        return pa.table({"key": keys[keep].view(np.int64), "node": owner[keep], "place": places[keep],
                         "size": length[keep].astype(np.int64)})

    return (classes.select("node", "prefix").mapInArrow(send, buckets.SCHEMA).groupBy("bucket")
            .applyInArrow(meet, "key long, node long, place int, size long"))


def _drawn_cells(shared: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Four cells for each node to look for a partner in: ``cell, node, place, n_shingles, profile``.

    A node picks the shared shingles that hash lowest, by another hash for each
    pick and turn, so near copies mostly pick the same ones.  A shingle that more
    than 20,000 nodes share counts as several, one for each part of its nodes.
    """
    part = F.pmod(F.xxhash64("node", F.lit(turn)), F.ceil(F.col("size") / POSTING_BLOCK))
    picks = [F.min(F.xxhash64("key", part, F.lit(n))) for n in range(turn * CELLS, (turn + 1) * CELLS)]
    picked = shared.groupBy("node").agg(F.array(*picks).alias("cells"))
    return (picked.join(classes.select("node", "n_shingles", "profile"), "node")
            .select(F.explode("cells").alias("cell"), "node", F.lit(0).alias("place"), "n_shingles", "profile"))


def _all_cells(shared: DataFrame) -> DataFrame:
    """Cells in which all nodes that share a shingle meet: ``cell, node, place, n_shingles, profile``.

    A shingle that more than 20,000 nodes share has a cell for each pair of blocks of its nodes.
    """
    parts = F.ceil(F.col("size") / POSTING_BLOCK)
    return (shared.withColumn("part", F.pmod(F.xxhash64("node"), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                    "node", "place", "n_shingles", "profile"))


def _candidates(cells: DataFrame, percent: int, partners: int | None = None) -> DataFrame:
    """Pairs ``a, b`` of nodes that meet in a cell, are in different groups and that no bound rules out.

    Without ``partners`` that is every such pair.  Otherwise each node of a cell
    takes that many at most, from the next few nodes of other groups, so both the
    work and the pairs grow with the number of nodes.  Only groups that are as
    large there or larger count: a few nodes look for a large group, not all of
    the large group for them.
    """
    width = shuffle_width(cells.sparkSession)

    def pair(key, table):
        # In another order in every cell, so that a node meets other members of a group in each.
        for name, of in (("dealt", "grp"), ("order", "node")):
            mixed = mix((np.asarray(table["cell"]) ^ np.asarray(table[of])).view(np.uint64))
            table = table.append_column(name, pa.array(mixed.view(np.int64)))
        table = table.sort_by([("cell", "ascending"), ("dealt", "ascending"), ("order", "ascending")])
        cell, node, dealt, size, place = (np.asarray(table[c].combine_chunks())
                                          for c in ("cell", "node", "dealt", "n_shingles", "place"))
        profile = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE)
        start, length = buckets.runs(cell)
        end, length = np.repeat(start + length, length), np.repeat(length, length)
        start, members = buckets.runs(dealt)
        after, members = np.repeat(start + members, members), np.repeat(members, members)
        ahead = np.minimum(length - members, LOOK_AHEAD) if partners else end - after
        wanted = np.full(len(cell), partners or 0)
        found, step, rows = [], 0, np.arange(len(cell))
        while len(rows := rows[ahead[rows] > step]):
            low, high = rows, after[rows] + step
            high = high - np.where(high < end[rows], 0, length[rows])
            step += 1
            need = -(-(size[low] + size[high]) * percent // (100 + percent))
            # Where a pair first meets, all it shares lies from there on; later meetings of it need not pass.
            most = np.minimum(size[low] - place[low], size[high] - place[high])
            fits = (most >= need) & (np.minimum(size[low], size[high]) >= need)
            if partners:
                fits &= members[low] <= members[high]
            low, high, need = low[fits], high[fits], need[fits]
            for at in range(0, len(low), PAIRS_AT_ONCE):
                a, b = low[at:at + PAIRS_AT_ONCE], high[at:at + PAIRS_AT_ONCE]
                apart = np.abs((profile[a] - profile[b]).view(np.int8).astype(np.int16)).sum(1)
                near = apart <= size[a] + size[b] - 2 * need[at:at + PAIRS_AT_ONCE]
                found.append(np.sort(np.stack([node[a[near]], node[b[near]]], 1), axis=1))
                if partners:
                    wanted[a[near]] -= 1
                    ahead[a[wanted[a] == 0]] = 0
            if sum(map(len, found)) > 1 << 22:
                found = [np.unique(np.concatenate(found), axis=0)]
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (cells.withColumn("bucket", F.pmod("cell", F.lit(width)))
            .select("bucket", "cell", "node", "grp", "n_shingles", "place", "profile").groupBy("bucket")
            .applyInArrow(pair, "a long, b long").distinct())


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose exact similarity reaches ``percent``."""
    pairs = saved(pairs, "pairs")
    chosen = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    chosen = chosen.select("node", F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"))
    texts = saved(docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_hash")))
                  .select("node", "text").dropDuplicates(["node"]), "texts")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = sum(pc.binary_length(batch.column(side)).to_numpy() for side in ("text_a", "text_b"))
            block = np.cumsum(size.astype(np.int64)) // PAIR_BYTES
            edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
            for at, to in zip(edges[:-1], edges[1:]):
                yield similar(batch.slice(at, to - at))

    def similar(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = []
        for side in ("text_a", "text_b"):
            doc, hashes = zip(*[(d + w.rows.start, h) for w in word_blocks(batch.column(side), lower=True)
                                for d, h in [shingles(w, width)]])
            sets.append((np.concatenate(doc), np.concatenate(hashes)))
        doc, hashes = (np.concatenate([s[i] for s in sets]) for i in (0, 1))
        order = np.lexsort((hashes, doc))
        doc, hashes = doc[order], hashes[order]
        twice = (doc[1:] == doc[:-1]) & (hashes[1:] == hashes[:-1])
        both = np.bincount(doc[1:][twice], minlength=len(batch))
        union = np.bincount(doc, minlength=len(batch)) - both
        enough = pa.array(100 * both >= percent * union)
        return pa.RecordBatch.from_arrays([batch.column(c).filter(enough) for c in ("a", "b")], names=["a", "b"])

    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return saved(joined.select("a", "b", "text_a", "text_b").mapInArrow(test, "a long, b long"), "links")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked by a similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Letters A
    to Z are lower-cased and words end at white space.  A text with fewer than
    ``width`` words has its whole sequence as its one shingle; one without
    words, or null, is linked with nothing.

    Returns one row per input row: ``doc_id, n_shingles, component_id``, the
    smallest id that can be reached by links.  Repeated rows give repeated
    results; a null id stays null and names no component but its own.

    Documents with equal sets count as one from the start.  In each of several
    turns every document is tested against a few of other components that share
    one of four shingles with it, until a turn joins few components.  Then every
    pair between the components that are left is tested.  So a large group of near
    copies costs a few tests for each member, and no link between components is missed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = saved(signatures(docs, width, percent), "signatures")
    classes = saved(signed.where("node IS NOT NULL").dropDuplicates(["node"]), "classes")
    shared = saved(_shared_prefixes(classes).join(classes.select("node", "n_shingles", "profile"), "node"), "shared")
    groups, n_joined = None, 0

    def grouped(rows: DataFrame) -> DataFrame:
        if groups is None:
            return rows.withColumn("grp", F.col("node"))
        return rows.join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node"))

    def link(cells: DataFrame, partners: int | None = None) -> int:
        """Test pairs that meet in ``cells``; returns how many groups fewer there are."""
        nonlocal groups, n_joined
        found = _verified(_candidates(grouped(cells), percent, partners), classes, docs, width, percent)
        before = n_joined
        if groups is None or not found.isEmpty():
            known = found if groups is None else found.unionByName(groups.toDF("a", "b"))
            groups = connected_components(known)
            n_joined = groups.where("node <> component").count()
        return n_joined - before

    # Where a turn still joins n groups, some n * n pairs of groups can be left to test.
    few = classes.count() ** 0.5
    for turn in count():
        if link(_drawn_cells(shared, classes, turn), PARTNERS if turn else 1) <= few:
            break
    link(_all_cells(shared))
    groups = groups.withColumnRenamed("node", "member")
    labelled = signed.join(groups, signed["node"] == groups["member"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = (labelled.where("component IS NOT NULL").groupBy(F.col("component").alias("of"))
                .agg(F.min("doc_id").alias("least_id")))
    return (labelled.join(smallest, labelled["component"] == smallest["of"], "left")
            .select("doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id")))
