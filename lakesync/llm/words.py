"""Words of whole texts as numpy arrays: hashes of words and of word windows, without a loop over documents.

A word is a run of bytes other than space and the controls 9 to 13.  The
functions work straight on the UTF-8 buffer of an Arrow string column, a block
of documents at a time, so memory follows the block and not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_WEIGHTS = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, _WEIGHTS, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Separators of search terms: every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a block of documents, in order."""

    rows: slice          #: the documents of the block within the batch
    hash: np.ndarray     #: uint64 of each word
    doc: np.ndarray      #: int64 of each word: its document within the block
    first: np.ndarray    #: int64 of each document and one more: its first word
    data: np.ndarray     #: the block's bytes
    start: np.ndarray    #: int64 of each word: its first byte in ``data``
    end: np.ndarray      #: int64 of each word: the byte after its last

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of whole documents: their rows, bytes and byte offsets.  A null text has no bytes."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.null_count:
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield slice(at, to), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_blocks(texts: pa.Array, lower: bool = False, separators: np.ndarray = _SPACE) -> Iterator[Words]:
    """The words of an Arrow string column, block by block; ``lower`` lower-cases A to Z first.

    ``separators`` says of each byte value whether it ends a word.
    """
    for rows, data, offsets in text_blocks(texts):
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        if len(start):
            place = np.arange(len(data)) - np.repeat(start, np.diff(start, append=len(data)))
            place[:start[0]] = 0
            value = _BYTE[data] * (_PLACE[place & (_WEIGHTS - 1)] + (place >> 16).astype(np.uint64) * _MULTIPLIER)
            value[~inside[1:-1]] = 0
            hashes = mix(np.add.reduceat(value, start))
        else:
            hashes = np.zeros(0, np.uint64)
        first = np.searchsorted(start, offsets)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        yield Words(rows, hashes, doc, first, data, start, end)


def window_hashes(words: Words, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of ``width`` words that lies in one document."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, seed * 2 + width, np.uint64)
    for j in range(width):
        total = total * _MULTIPLIER + words.hash[j:j + n]
    at = np.flatnonzero(words.doc[:n] == words.doc[width - 1:])
    return at, mix(total[at])


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct ``width``-word shingle, sorted by both.

    A document with fewer words has its whole sequence as its only shingle;
    one without words has none.
    """
    at, hashes = window_hashes(words, width)
    doc = words.doc[at]
    count = words.n_words
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        total = count[short].astype(np.uint64)
        for j in range(width - 1):
            has = count[short] > j
            word = words.hash[np.where(has, words.first[short] + j, 0)]
            total = np.where(has, total * _MULTIPLIER + word, total)
        doc, hashes = np.concatenate([doc, short]), np.concatenate([hashes, mix(total)])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]
