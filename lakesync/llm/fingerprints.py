"""Short document fingerprints from closed syncmers.

A syncmer is a piece of the text whose smallest inner piece lies at one of its
ends.  Whether a piece is one depends on nothing around it, so equal passages
have the same anchors wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakesync.llm.tables import shuffle_width
from lakesync.llm.words import mix, text_blocks

PIECE, INNER = 24, 8
SLOTS = 128


def syncmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first byte and hash of every anchor in a block of texts.

    A text shorter than a piece, or without a syncmer, has itself as its one
    anchor; an empty text has none.
    """
    eight = np.ndarray(max(0, len(data) - INNER + 1), "<u8", np.ascontiguousarray(data), strides=(1,)).copy() \
        if len(data) >= INNER else np.zeros(0, np.uint64)
    inner = mix(eight * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    span = PIECE - INNER
    n = max(0, len(inner) - span)
    least, covered = inner, 1
    while covered * 2 <= span + 1:
        least = np.minimum(least[:-covered], least[covered:]) if len(least) > covered else least[:0]
        covered *= 2
    least = np.minimum(least[:n], least[span + 1 - covered:][:n])
    at = np.flatnonzero((inner[:n] == least) | (inner[span:span + n] == least))
    doc = np.searchsorted(offsets, at, "right") - 1
    whole = at + PIECE <= offsets[doc + 1]
    at, doc = at[whole], doc[whole]
    hashes = mix(eight[at] + mix(eight[at + 8] + mix(eight[at + 16])))
    sizes = np.diff(offsets)
    alone = np.flatnonzero((sizes > 0) & (np.bincount(doc, minlength=len(sizes)) == 0))
    if len(alone):
        own = []
        for d in alone:
            text = data[offsets[d]:offsets[d + 1]]
            padded = np.zeros(-(-len(text) // 8) * 8, np.uint8)
            padded[:len(text)] = text
            value = np.uint64(len(text))
            for word in padded.view("<u8"):
                value = mix(np.array([value ^ word]))[0]
            own.append(value)
        doc, at = np.concatenate([doc, alone]), np.concatenate([at, offsets[alone]])
        hashes = np.concatenate([hashes, np.array(own, np.uint64)])
    return doc, at - offsets[doc], hashes


def sketch(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the smallest anchor hash in each of 128 hash classes, as 16 bits; 0 where a class has no anchor."""
    doc, _, hashes = syncmers(data, offsets)
    least = np.full((len(offsets) - 1) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, doc * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64), hashes)
    short = (mix(least) % np.uint64(65535) + np.uint64(1)).astype("<u2")
    short[least == np.iinfo(np.uint64).max] = 0
    return short.reshape(-1, SLOTS)


def fingerprint_documents(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column in ``columns`` (text column to new column), as 512 hex digits.

    Equal texts have equal fingerprints.  A null or empty text has only zeros.
    All other columns and the order of the rows are kept, and an existing
    column with a new column's name is replaced.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text, name in columns.items():
                found[name] = pa.array([s.tobytes().hex() for _, data, offsets in text_blocks(batch.column(text))
                                        for s in sketch(data, offsets)], pa.string())
            yield pa.RecordBatch.from_arrays([found.get(n, c) for n, c in zip(batch.schema.names, batch.columns)],
                                             names=batch.schema.names)

    asked = docs.withColumns({name: F.lit("") for name in columns.values()})
    return asked.mapInArrow(add, StructType([StructField(f.name, StringType()) if f.name in columns.values() else f
                                             for f in asked.schema]))


def likeness(a: pa.Array, b: pa.Array) -> np.ndarray:
    """How many hash classes of two fingerprints agree, of those in use: an estimate of the shared share of anchors.

    Two fingerprints without anchors are alike.
    """
    return _alike(*(np.frombuffer(bytes.fromhex("".join(x.to_pylist())), "<u2").reshape(-1, SLOTS) for x in (a, b)))


def _alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    used = ((left > 0) | (right > 0)).sum(1)
    same = ((left == right) & (left > 0)).sum(1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt into ranges of ids, each range followed by a copy of the row after it (``ahead``), in order."""
    width = shuffle_width(docs.sparkSession)
    steps = [i / width for i in range(1, width)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", steps, 10_000).alias("at"), F.min("doc_id").alias("first")).first()
    starts = sorted(set(bounds["at"] or []) - {bounds["first"]})
    place = F.lit(0)
    for i in range(0, len(starts), 100):  # nested no deeper than a sum of comparisons
        place = place + sum((F.col("doc_id") >= s).cast("int") for s in starts[i:i + 100])
    place = F.coalesce(place, F.lit(0))
    begins = F.col("doc_id").isin([bounds["first"], *starts])
    before = F.when(F.col("doc_id") == bounds["first"], len(starts)).otherwise(place - 1)
    here = F.struct(place.alias("range"), F.lit(False).alias("ahead"))
    copies = F.when(begins, F.array(here, F.struct(before.alias("range"), F.lit(True).alias("ahead")))) \
        .otherwise(F.array(here))
    return (docs.withColumn("copy", F.explode(copies)).select("copy.range", "copy.ahead", "doc_id", "text")
            .repartition(width, "range").sortWithinPartitions("range", "ahead", "doc_id"))


def follow_edits(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """How far every text's fingerprint follows an edit, and how well it tells the text from the next one.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``edit``
    makes the edited text from a text and that of the next ``doc_id`` (after
    the last: the first).  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``, one row per
    row.  A null text is empty.  A single document is its own next one.  Rows
    that share an id are each other's next in any order; rows without an id
    come first.

    One pass over the ordered texts does it all, a few MB of them at a time.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], np.zeros((0, SLOTS), "<u2")
        for batch in batches:
            for part, data, offsets in text_blocks(batch.column("text")):
                block = batch.slice(part.start, part.stop - part.start)
                rows += zip(*(block.column(c).to_pylist() for c in ("ahead", "doc_id", "text")))
                marks = np.concatenate([marks, sketch(data, offsets)])
                yield judged(rows, marks)
                rows, marks = rows[-1:], marks[-1:]
        yield judged(rows + rows, np.concatenate([marks, marks]))

    def judged(rows: list[tuple], marks: np.ndarray) -> pa.RecordBatch:
        """All rows but the last, each beside the one after it."""
        own = np.array([i for i in range(len(rows) - 1) if not rows[i][0]], np.int64)
        edited = pa.array([edit(rows[i][2], rows[i + 1][2]) for i in own], pa.string())
        after = np.concatenate([np.zeros((0, SLOTS), "<u2")] + [sketch(d, o) for _, d, o in text_blocks(edited)])
        return pa.RecordBatch.from_arrays([
            pa.array([rows[i][1] for i in own], pa.int64()), pa.array([len(rows[i][2]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited.to_pylist()], pa.string()),
            pa.array([marks[i].tobytes().hex() for i in own], pa.string()),
            pa.array([m.tobytes().hex() for m in after], pa.string()),
            pa.array(_alike(marks[own], after), pa.float64()), pa.array(_alike(marks[own], marks[own + 1]), pa.float64())],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return _with_next(docs).select("ahead", "doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
