"""Fingerprints of edited texts against a plain loop over all documents.  All texts are made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from lakesync.llm.fingerprints import fingerprint_documents, follow_edits, likeness

COLUMNS = "doc_id long, text string, range string, ahead string"


def end_replaced(text, following):
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_every_text_is_compared_with_its_edit_and_the_next(spark, n):
    rng = random.Random(n)
    text = lambda: " ".join(rng.choice(["ümlaut", "word", "\U0001f600", "x" * 9, str(rng.random())]) for _ in range(rng.randint(0, 300)))
    texts = {i * 3: text() for i in range(n)}
    if n > 2:
        texts |= {3: None, 6: "", 9: "long text " * 900_000, 12: texts[15]}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], COLUMNS).repartition(5)
    got = {r["doc_id"]: r for r in follow_edits(docs, end_replaced).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    marks = lambda rows: {r["doc_id"]: r["f"] for r in fingerprint_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), {"text": "f"}).collect()}
    if not n:
        return
    edited = {i: end_replaced(texts[i] or "", texts[j] or "") for i, j in zip(ids, ids[1:] + ids[:1])}
    own, after = marks(list(texts.items())), marks(list(edited.items()))
    for i, j in zip(ids, ids[1:] + ids[:1]):
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(texts[i] or ""), hashlib.sha256(edited[i].encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (own[i], after[i])
        assert np.isclose(r["near_edited"], likeness(pa.array([own[i]]), pa.array([after[i]]))[0])
        assert np.isclose(r["near_next"], likeness(pa.array([own[i]]), pa.array([own[j]]))[0])
