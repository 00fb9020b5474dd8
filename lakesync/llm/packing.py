"""Packing documents into fixed token windows in one pass with bounded memory."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import saved

#: Splits as the vocabulary's own pattern does; the possessive runs only save time.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, part int, window long, offset long, "
          "open boolean, piece long")


def load_tokenizer(rank_file: str):
    """The function from text to ids of a byte-level BPE vocabulary, a file of base64 tokens and their ranks.

    The JSON file of the same name lists the added tokens.  They are cut out
    of a text first and give their own ids.
    """
    import tiktoken
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as f:
        added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    return partial(encoding.encode, allowed_special="all")


class OpenWindows:
    """A fixed number of windows being filled.  A piece goes where it leaves the least room.

    When no open window has room and all places are taken, the fullest is
    closed to make way for a new one.
    """

    def __init__(self, size: int, places: int):
        self.size, self.places, self.next = size, places, 0
        self.room: list[int] = []
        self.name: list[int] = []

    def put(self, length: int) -> tuple[int, int]:
        """Place a piece; returns its window and its offset there."""
        if length == self.size:
            self.next += 1
            return self.next - 1, 0
        best = -1
        for i, room in enumerate(self.room):
            if room >= length and (best < 0 or room < self.room[best]):
                best = i
        if best < 0:
            if len(self.room) == self.places:
                fullest = self.room.index(min(self.room))
                del self.room[fullest], self.name[fullest]
            self.room.append(self.size)
            self.name.append(self.next)
            self.next += 1
            best = len(self.room) - 1
        offset = self.size - self.room[best]
        self.room[best] -= length
        window = self.name[best]
        if not self.room[best]:
            del self.room[best], self.name[best]
        return window, offset


def pack(docs: DataFrame, rank_file: str, window: int = 1024, open_windows: int = 128, end_id: int = 0,
         partitions_per_merge: int = 64) -> DataFrame:
    """Cut tokenised documents into pieces and place every piece in a sequence of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each
    document is its token ids followed by ``end_id``, so a null or empty text
    is that one id.  Full windows are cut off a long document first, and its
    rest is placed best-fit among a fixed number of open windows per
    partition.  The windows still open at the end of the partitions are taken
    apart and packed anew, largest piece first, for ``partitions_per_merge``
    partitions at a time.  Repeated rows and rows with a null id are packed
    like any other; an empty table gives no sequences.

    Returns ``doc_id, start, length, ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset``, one row per piece.
    """
    schema = PIECES

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(rank_file)
        part = TaskContext.get().partitionId()
        windows = OpenWindows(window, open_windows)
        pieces = 0
        held: dict[int, list] = {}

        def rows(found):
            columns = list(zip(*found)) if found else [[]] * 9
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[i], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                                                               pa.int64()))]
                + [pa.array([part] * len(found), pa.int32())]
                + [pa.array(columns[i], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.bool_(), pa.int64()), 5)],
                names=[c.split()[0] for c in schema.split(", ")])

        for batch in batches:
            out, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                ids = np.array([*(encode(text) if text else ()), end_id], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    at, offset = windows.put(len(piece))
                    row = [doc_id, start, len(piece), piece.tobytes(), len(ids), at, offset, False, pieces]
                    pieces += 1
                    size += len(piece)
                    if len(piece) == window:
                        out.append(row)
                    else:
                        held.setdefault(at, []).append(row)
                if size > 1 << 20:
                    still = set(windows.name)
                    for at in [at for at in held if at not in still]:
                        out += held.pop(at)
                    yield rows(out)
                    out, size = [], 0
            yield rows(out)
        still = set(windows.name)
        yield rows([row[:7] + [at in still, row[8]] for at, group in held.items() for row in group])

    placed = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(place, schema),
                   "packed_pieces")

    def merge(key, table):
        rows = sorted(zip(table["length"].to_pylist(), table["part"].to_pylist(), table["piece"].to_pylist()),
                      key=lambda r: (-r[0], r[1], r[2]))
        windows = OpenWindows(window, len(rows))
        at = [windows.put(length) for length, _, _ in rows]
        return pa.table({"m_part": pa.array([r[1] for r in rows], pa.int32()),
                         "m_piece": pa.array([r[2] for r in rows], pa.int64()),
                         "sequence_id": pa.array([-1 - (key[0].as_py() << 32) - w for w, _ in at], pa.int64()),
                         "m_offset": pa.array([o for _, o in at], pa.int64())})

    group = F.floor(F.col("part") / F.lit(partitions_per_merge)).cast("long").alias("group")
    merged = (placed.where("open").select(group, "part", "piece", "length").groupBy("group")
              .applyInArrow(merge, "m_part int, m_piece long, sequence_id long, m_offset long"))
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    closed = placed.where("NOT open").withColumn(
        "sequence_id", F.shiftleft(F.col("part").cast("long"), 32) + F.col("window"))
    reopened = (placed.where("open").join(merged, (F.col("part") == F.col("m_part"))
                                          & (F.col("piece") == F.col("m_piece")))
                .withColumn("offset", F.col("m_offset")))
    return closed.select(columns).unionByName(reopened.select(columns))
