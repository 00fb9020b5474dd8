"""Removing passages that an earlier document already has, found from fixed-block anchors.

Every document is cut into blocks of half a window.  Any repeated window
holds one whole block of the document that had it first, so looking up every
rolling block of every text among those fixed blocks finds all repeats.  From
a hit the match is extended over the windows around it as far as they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm import buckets
from lakesync.llm.tables import shuffle_width
from lakesync.llm.words import Words, window_hashes, word_blocks

ANCHOR_BYTES = 5
_LOW = np.uint64((1 << 8 * ANCHOR_BYTES) - 1)


def _anchors(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every rolling block; the lowest bit of the key marks the document's own fixed blocks."""
    at, hashes = window_hashes(words, block)
    fixed = (at - words.first[words.doc[at]]) % block == 0
    return at, (hashes & ~np.uint64(1)) | fixed


def _answers(owner: np.ndarray, keys: np.ndarray, width: int, key_bytes: int = 8) -> pa.Table:
    """The documents' keys, packed for the buckets that gather each document's answers."""
    order = np.argsort(owner, kind="stable")
    return pa.Table.from_batches([buckets.deal(owner[order], keys[order], None, width, key_bytes, by_owner=True)])


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """The texts with the hashes of their windows that start in a document with a smaller id too.

    Returns ``doc_id, text, found`` for every input row.
    """
    block = (window + 1) // 2
    width = shuffle_width(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            for words in word_blocks(batch.column("text")):
                at, keys = _anchors(words, block)
                yield buckets.deal(ids[words.doc[at] + words.rows.start], keys, None, width, ANCHOR_BYTES)

    def meet(key, table):
        owner, keys, _ = buckets.gather(table, ANCHOR_BYTES)
        fixed = (keys & np.uint64(1)) == 1
        order = np.lexsort((owner, keys >> np.uint64(1)))
        owner, keys, fixed = owner[order], keys[order] & ~np.uint64(1), fixed[order]
        start, length = buckets.runs(keys)
        if not len(start):
            return _answers(owner, keys, width, ANCHOR_BYTES)
        first_fixed = np.minimum.reduceat(np.where(fixed, owner, np.iinfo(np.int64).max), start)
        last = np.maximum.reduceat(owner, start)
        hit = (np.repeat(first_fixed, length) < owner) | (fixed & (np.repeat(last, length) > owner))
        return _answers(owner[hit], keys[hit], width, ANCHOR_BYTES)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(0).to_numpy()  # rows without an id have no answers
            found = batch.column("found")
            for words in word_blocks(batch.column("text")):
                at, keys = _anchors(words, block)
                hit = np.zeros(len(words.hash) + window, np.int32)
                edges = np.searchsorted(at, words.first)
                for doc in range(len(edges) - 1):
                    part = slice(edges[doc], edges[doc + 1])
                    hits = buckets.unpacked(np.frombuffer(found[words.rows.start + doc].as_py() or b"", np.uint8),
                                            ANCHOR_BYTES)
                    hit[at[part]] = np.isin(keys[part] & _LOW & ~np.uint64(1), hits)
                near = np.concatenate([[0], np.cumsum(hit)])
                start, hashes = window_hashes(words, window)
                around = near[start + window - block + 1] > near[start]
                yield buckets.deal(ids[words.doc[start[around]] + words.rows.start], hashes[around], None, width)

    def repeated(key, table):
        owner, keys, _ = buckets.gather(table)
        start, length = buckets.runs(keys)
        again = owner > np.repeat(owner[start], length)
        return _answers(owner[again], keys[again], width)

    def asked(answers: DataFrame, key_bytes: int) -> DataFrame:
        # Both uses join the same rows in the same way, so Spark shuffles the texts once.
        each = answers.groupBy("bucket").applyInArrow(
            lambda table: buckets.by_owner(table, key_bytes), "owner long, found binary")
        return docs.join(each, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "found")

    hits = (docs.where("doc_id IS NOT NULL").mapInArrow(probe, buckets.SCHEMA).groupBy("bucket")
            .applyInArrow(meet, buckets.SCHEMA))
    again = (asked(hits, ANCHOR_BYTES).mapInArrow(extend, buckets.SCHEMA).groupBy("bucket")
             .applyInArrow(repeated, buckets.SCHEMA))
    return asked(again, 8)


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that starts in a document with a smaller id too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words end
    at white space and are compared unchanged.  Windows are judged on the
    input, so a passage stays exactly where it came first.  A null or empty
    text has no words; rows with a null id keep all of theirs; rows that share
    an id are never compared with each other.

    Returns ``doc_id, n_words, n_removed, kept_text``, one row per input row;
    the kept words are joined by single spaces.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            for words in word_blocks(batch.column("text")):
                start, hashes = window_hashes(words, window)
                edges = np.searchsorted(start, words.first)
                gone = np.zeros(len(words.hash) + window + 1, np.int32)
                for doc in range(len(edges) - 1):
                    hits = found[words.rows.start + doc].as_py()
                    if hits:
                        part = slice(edges[doc], edges[doc + 1])
                        again = start[part][np.isin(hashes[part], np.frombuffer(hits, np.uint64))]
                        gone[again] += 1
                        gone[again + window] -= 1
                gone = np.cumsum(gone)[:len(words.hash)] > 0
                removed = np.concatenate([[0], np.cumsum(gone)])
                removed = removed[words.first[1:]] - removed[words.first[:-1]]
                kept = []
                for doc in range(len(edges) - 1):
                    a, b = words.first[doc], words.first[doc + 1]
                    if a == b:
                        kept.append("")
                        continue
                    parts = bytes(words.data[words.start[a]:words.end[b - 1]]).split()
                    if removed[doc]:
                        parts = [p for p, g in zip(parts, gone[a:b]) if not g]
                    kept.append(b" ".join(parts).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.rows.start, len(kept)), pa.array(words.n_words, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    return repeated_windows(docs, window).mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")
