"""Collocations: phrases of up to four words that occur together more than their parts suggest.

Counting goes by width.  A phrase can only be frequent if the two phrases one
word shorter that it holds are, so each pass over the texts counts only what
the pass before leaves possible.  The frequent phrases then form two streams,
one in the order of their words (prefix order) and one in the order of their
reversed words (suffix order).  A phrase's beginnings come right before it in
the first stream and its endings in the second, so one sorted pass over each
gives the counts of all parts, and merge joins of the streams put them
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm import buckets
from lakesync.llm.tables import saved, shuffle_width
from lakesync.llm.words import Words, mix, window_hashes, word_blocks

FREQUENT = "owner long, key long, f long"
PHRASES = "lang string, words array<string>, f long"
#: 64-bit words in the filter of frequent phrases, 8 MB; it must be a power of two.
FILTER_WORDS = 1 << 20

_PIECE_END = np.isin(np.arange(256), [10, 11, 12, 13] + [ord(c) for c in ".,;:!?"])
_SEPARATOR = _PIECE_END | np.isin(np.arange(256), [9, 32])


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray]]:
    """Blocks of words whose ``doc`` numbers the pieces between punctuation, and the document of each word."""
    for words in word_blocks(batch["text"], lower=True, separators=_SEPARATOR):
        ends = np.cumsum(_PIECE_END[words.data])
        piece = ends[words.start] + words.doc if len(words.doc) else words.doc
        yield replace(words, doc=piece), words.doc


def _keys(words: Words, doc: np.ndarray, lang: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every phrase of ``width`` words; equal phrases of one language have equal keys."""
    at, hashes = window_hashes(words, width)
    return at, mix(hashes + lang[doc[at]])


def _counted(width: int, known: np.ndarray | None, n_buckets: int):
    """Counts of a block's phrases, dealt by key; ``known`` marks the keys of frequent phrases one word shorter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, lang = (batch[c].to_numpy(zero_copy_only=False) for c in ("owner", "lang_hash"))
            lang = lang.view(np.uint64)
            for words, doc in _pieces(batch):
                at, keys = _keys(words, doc, lang[words.rows], width)
                if known is not None:
                    inner, shorter = _keys(words, doc, lang[words.rows], width - 1)
                    possible = np.zeros(len(doc) + 1, bool)
                    bit = (known[(shorter >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)] >> (shorter & np.uint64(63)))
                    possible[inner] = bit & np.uint64(1) == 1
                    some = possible[at] & possible[at + 1]
                    at, keys = at[some], keys[some]
                order = np.argsort(keys, kind="stable")
                start, n = buckets.runs(keys[order])
                first = order[start]
                by_place = np.argsort(first)
                first, n = first[by_place], n[by_place]
                yield buckets.deal(owner[words.rows][doc[at[first]]], keys[first], n.astype(np.int32), n_buckets)
    return count


def _frequent(least: int):
    def total(table: pa.Table) -> pa.Table:
        owner, keys, counts = buckets.gather(table)
        start, _ = buckets.runs(keys)
        f = np.add.reduceat(counts.astype(np.int64), start) if len(start) else np.zeros(0, np.int64)
        start, f = start[f >= least], f[f >= least]
        return pa.table({"owner": owner[start], "key": keys[start].view(np.int64), "f": f})
    return total


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for every key of ``frequent``; other keys may share it, which costs counting but changes no result."""
    bits = frequent.groupBy(F.shiftrightunsigned("key", 6).bitwiseAND(FILTER_WORDS - 1).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits")).toArrow()
    known = np.zeros(FILTER_WORDS, np.int64)
    known[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return known.view(np.uint64)


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted keys, looked up in a document that has them."""
    for batch in batches:
        lang = batch["lang_hash"].to_numpy(zero_copy_only=False).view(np.uint64)
        for words, doc in _pieces(batch):
            wanted = batch["wanted"][words.rows.start:words.rows.stop].flatten()
            keys, widths, counts = (wanted.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            found, f, language = [], [], []
            for width in np.unique(widths):
                these = widths == width
                key, first = np.unique(keys[these].view(np.uint64), return_index=True)
                at, here = _keys(words, doc, lang[words.rows], int(width))
                place = np.minimum(np.searchsorted(key, here), len(key) - 1)
                hit = np.flatnonzero(key[place] == here)
                which, start = np.unique(place[hit], return_index=True)
                for i, n in zip(at[hit[start]], counts[these][first[which]]):
                    found.append([words.data[a:b].tobytes().decode() for a, b in
                                  zip(words.start[i:i + width], words.end[i:i + width])])
                    f.append(n)
                    language.append(words.rows.start + doc[i])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(language, pa.int64())), pa.array(found, pa.list_(pa.string())),
                 pa.array(f, pa.int64())], names=["lang", "words", "f"])


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang, words, f`` of every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    Phrases are counted by 64-bit hashes of language and words, which travel
    packed.  Each frequent one is then spelled out from the first document
    that has it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("owner"),
                       "lang", F.xxhash64("lang").alias("lang_hash"), "text")
    known, frequent = None, []
    for width in range(1, longest + 1):
        counts = rows.select("owner", "lang_hash", "text").mapInArrow(
            _counted(width, known, shuffle_width(spark)), buckets.SCHEMA)
        found = saved(counts.groupBy("bucket").applyInArrow(_frequent(least), FREQUENT), f"phrases_{width}")
        frequent.append(found.withColumn("width", F.lit(width)))
        known = _filter(found)
    wanted = frequent[0]
    for found in frequent[1:]:
        wanted = wanted.unionByName(found)
    wanted = saved(wanted.groupBy("owner").agg(F.collect_list(F.struct("key", "width", "f")).alias("wanted")),
                   "phrases_wanted")
    return rows.join(wanted, "owner").select("lang", "lang_hash", "text", "wanted").mapInArrow(_spelled, PHRASES) \
        .dropDuplicates(["lang", "words"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch["text"], separators=_SEPARATOR):
            yield pa.RecordBatch.from_arrays(
                [batch["lang"][words.rows.start:words.rows.stop], pa.array(words.n_words)], names=["lang", "n"])


def _part_counts(phrases: DataFrame, order: Column, longest: int, name: str) -> DataFrame:
    """Adds the counts of the first 1, 2, ... words in ``order`` as ``name``.

    Sorted, a phrase's beginnings lie before it, with only longer phrases that
    share them in between, so the last phrase of k words is its own beginning.
    """
    sofar = (Window.partitionBy("lang", order[0]).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = [F.last(F.when(F.size("words") == k, F.col("f")), ignorenulls=True).over(sofar) for k in range(1, longest)]
    return phrases.withColumn(name, F.array(*parts))


def mine_collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered_percent: int = 80,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language whose parts stick together most.

    ``docs`` has ``doc_id, text, lang``; texts are lower-cased (A to Z), cut at
    punctuation and line ends, and a phrase lies within one piece.  With ``a``
    occurrences of a phrase and ``l`` and ``r`` of the two parts that a cut
    leaves, the cut scores 2,000,000 a / (l + r), rounded down; the lowest cut
    counts, the earliest one of equals.  Phrases of fewer than ``least``
    occurrences don't count, nor do those of which ``covered_percent`` or more
    lie inside one longer phrase that does.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the
    language's words.  Equal scores go by ``a``, then by the phrase's bytes.

    Null texts are empty and a null ``lang`` is ``und``.  Repeated rows count
    each time, whatever their ids.  Very long texts are read whole.  Other
    columns are ignored.  No rows, or no frequent phrase, give no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = docs.select("lang", "text").mapInArrow(_word_counts, "lang string, n long").groupBy("lang") \
        .agg(F.sum("n").alias("n"))
    phrases = saved(frequent_phrases(docs, least, longest), "phrases")
    begin = _part_counts(phrases, F.col("words"), longest, "begins")
    end = _part_counts(phrases, F.reverse("words"), longest, "ends").drop("f")
    both = saved(begin.where(F.size("words") > 1).hint("merge").join(end, ["lang", "words"]), "phrase_parts")
    size = F.size("words")
    covers = lambda part: F.col("f") * 100 >= part * covered_percent
    covered = both.where(size > 2).select("lang", F.explode(F.array_compact(F.array(
        F.when(covers(F.col("begins")[size - 2]), F.slice("words", 1, size - 1)),
        F.when(covers(F.col("ends")[size - 2]), F.slice("words", 2, size - 1))))).alias("words")).distinct()
    exact = lambda c: c.cast("decimal(19,0)")
    cut = lambda k: F.struct(
        F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * exact(F.col("f")),
                        exact(F.col("begins")[k - 1]) + exact(F.col("ends")[size - k - 1])).alias("score"),
        k.alias("k"), F.col("begins")[k - 1].alias("l"), F.col("ends")[size - k - 1].alias("r"))
    scored = (both.hint("merge").join(covered, ["lang", "words"], "left_anti")
              .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut)))
              .select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r",
                      "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shuffle_width(docs.sparkSession)))).orderBy(*best)
    scored = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(words, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
