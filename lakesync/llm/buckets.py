"""Meeting equal hashes of different documents without one row per hash.

A task that hashes a block of documents sends each bucket of the hash space
one row: the owners, how many hashes each has there, and the packed hashes.
The bucket then finds what repeats with array operations.  A shuffled hash
costs its own bytes instead of a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lakesync.llm.words import mix

SCHEMA = "bucket int, owners binary, counts binary, keys binary, places binary"


def deal(owner: np.ndarray, keys: np.ndarray, places: np.ndarray | None, buckets: int,
         key_bytes: int = 8, by_owner: bool = False) -> pa.RecordBatch:
    """Rows of ``SCHEMA`` for hashes ``keys`` of documents ``owner``; equal owners must lie together.

    With fewer than 8 ``key_bytes`` only the lowest bytes travel; the bucket is chosen by the others.
    With ``by_owner`` a document's hashes all go to one bucket instead, to answer it.
    """
    chosen = mix(owner.astype(np.int64).view(np.uint64)) if by_owner else keys >> np.uint64(8 * key_bytes % 64)
    bucket = (chosen % np.uint64(buckets)).astype(np.int32)
    places = np.zeros(0, np.int32) if places is None else places
    order = np.argsort(bucket, kind="stable")
    bucket, owner, keys = bucket[order], owner[order], keys[order].astype("<u8")
    places = places[order] if len(places) else places
    packed = keys.view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, int)
    rows = {"bucket": [], "owners": [], "counts": [], "keys": [], "places": []}
    for at, to in zip(edges[:-1], edges[1:]):
        starts = np.flatnonzero(np.diff(owner[at:to], prepend=owner[at] - 1))
        rows["bucket"].append(int(bucket[at]))
        rows["owners"].append(owner[at:to][starts].astype("<i8").tobytes())
        rows["counts"].append(np.diff(starts, append=to - at).astype("<i4").tobytes())
        rows["keys"].append(packed[at:to].tobytes())
        rows["places"].append(places[at:to].astype("<i4").tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["bucket"], pa.int32())] + [pa.array(rows[c], pa.binary()) for c in list(rows)[1:]],
        names=list(rows))


def unpacked(data: np.ndarray, key_bytes: int = 8) -> np.ndarray:
    """Hashes from their lowest ``key_bytes`` bytes each; the others are 0."""
    whole = np.zeros((len(data) // key_bytes, 8), np.uint8)
    whole[:, :key_bytes] = data.reshape(-1, key_bytes)
    return whole.view("<u8").ravel()


def gather(table: pa.Table, key_bytes: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owners, hashes and places (if any) of all rows of one bucket, sorted by hash, then owner."""
    joined = {c: np.frombuffer(b"".join(table[c].to_pylist()), t)
              for c, t in (("owners", "<i8"), ("counts", "<i4"), ("keys", np.uint8), ("places", "<i4"))}
    owner = np.repeat(joined["owners"], joined["counts"])
    keys, places = unpacked(joined["keys"], key_bytes), joined["places"]
    order = np.lexsort((owner, keys))
    return owner[order], keys[order], places[order] if len(places) else places


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every run of equal values."""
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return start, np.diff(start, append=len(keys))


def by_owner(table: pa.Table, key_bytes: int = 8) -> pa.Table:
    """One row per document with all its packed hashes, from the rows dealt to its bucket."""
    owner, keys, _ = gather(table, key_bytes)
    order = np.argsort(owner, kind="stable")
    owner, packed = owner[order], keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    start, length = runs(owner)
    return pa.table({"owner": owner[start], "found": pa.array(
        [packed[a:a + n].tobytes() for a, n in zip(start, length)], pa.binary())})
