"""Collocations against counts of every phrase in plain Python.  All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakesync.llm import phrases
from lakesync.llm.phrases import mine_collocations

COLUMNS = "doc_id long, text string, lang string, words string, f string, owner string"


def expected(docs, least, top=2000):
    rows, by_lang = [], defaultdict(list)
    for _, text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        by_lang[lang or "und"] += [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n-\r]", text)]
    for lang, pieces in by_lang.items():
        f = Counter(tuple(p[i:i + k]) for p in pieces for k in range(1, 5) for i in range(len(p) - k + 1))
        n = sum(len(p) for p in pieces)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * f[p[i:i + k]]}
        found = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    words = ["of", "the", "state", "New", "york", "Été", "\U0001f600", "a b"] + [f"w{i}" for i in range(25)]
    def text(n):
        out = []
        while len(out) < n:
            out += rng.choice([["New", "York", "City"], ["as", "well", "as"], ["a", "a", "a", "a", "a"],
                               [rng.choice(words)], [rng.choice(words)], [rng.choice(words) + rng.choice(".,;:!?\n\r\x0b")]])
        return rng.choice([" ", "\t", "  "]).join(out)
    rows = [(i, text(rng.randint(0, 300)), rng.choice(["en", "en", "de", None, "und"])) for i in range(120)]
    rows += [(500, "same text here " * 20, "en")] * 9 + [(None, "same text here " * 20, "en"), (None, "only once", "xx"),
                                                        (501, None, "en"), (502, "", "fr"), (503, "...", "fr"),
                                                        (504, "very long text " * 50_000, "long")]
    return rows


@pytest.mark.parametrize("least,partitions,filter_words", [(30, 3, 1 << 20), (5, 9, 1)])
def test_counts_and_ranks_like_a_full_count(spark, docs, monkeypatch, least, partitions, filter_words):
    monkeypatch.setattr(phrases, "FILTER_WORDS", filter_words)
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in docs], COLUMNS).repartition(partitions)
    assert sorted(tuple(r) for r in mine_collocations(table, least).collect()) == expected(docs, least)


def test_keeps_the_best(spark, docs):
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in docs], COLUMNS)
    assert sorted(tuple(r) for r in mine_collocations(table, 10, top=7).collect()) == expected(docs, 10, 7)


def test_no_rows(spark, docs):
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in docs], COLUMNS)
    assert mine_collocations(table.where(F.lit(False))).count() == 0
    assert mine_collocations(table, least=10**7).count() == 0
