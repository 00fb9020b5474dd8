"""Chat windows against plain Python.  All conversations here are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lakesync.llm.chats import HEAD_END, TURN, TURN_END, chat_digests, format_chats, read_chats

TURNS = "conv_id long, turn long, role string, text string, size string, origin string"
CONTROL = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|eot_id|>", TURN, HEAD_END, "\\", "\\\\<|", "\\n"]


@pytest.fixture(scope="module")
def chats(spark):
    rng = random.Random(5)
    rows = []
    for conv, n in enumerate([1, 2, 3, 9, 40, 700, 1100]):
        for turn in range(n):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            words = [rng.choice(["ünder", "so", "\n", "\U0001f600", *CONTROL]) for _ in range(rng.randint(0, 60))]
            rows.append((conv, turn, role, " ".join(words)))
    rows += [(50, 0, "user", None), (50, 1, None, "no role"), (50, None, "assistant", "no number"),
             (51, 3, "a\nb<|eot_id|>", "odd role"), (51, 3, "a\nb<|eot_id|>", "odd role"),
             (52, 0, "user", "long " * 100_000), (52, 1, "assistant", "reply " * 100_000),
             (None, 0, "assistant", "no conversation"), (53, 300, "system", "late rules"), (53, 600, "assistant", "ok"),
             (54, -5, "user", "before zero")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(5)


def expected(chats):
    found = {}
    for r in chats.collect():
        found.setdefault(r["conv_id"], []).append(
            (-10**9 if r["turn"] is None else r["turn"], r["role"] or "", r["text"] or ""))
    return {conv: [t[1:] for t in sorted(turns)] for conv, turns in found.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("budget,history", [(4096, 512), (200, 50), (60, 0)])
def test_every_turn_comes_back_and_every_reply_counts_once(chats, budget, history):
    got = {r["conv_id"]: r for r in chat_digests(format_chats(chats, budget, history)).collect()}
    want = expected(chats)
    assert set(got) == set(want)
    for conv, turns in want.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for r, t in turns)), conv
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), sha(loss)), conv


def test_windows_keep_the_budget_the_system_turn_and_recent_history(chats):
    budget, history = 300, 80
    windows = read_chats(format_chats(chats, budget, history)).collect()
    want = expected(chats)
    by_conv = {}
    for w in sorted(windows, key=lambda w: (w["segment"], w["window"])):
        by_conv.setdefault(w["conv_id"], []).append(w)
    for conv in range(7):
        turns, at = want[conv], 0
        for w in by_conv[conv]:
            pieces = [p for p in w["text"].split(TURN_END) if p]
            repeated = pieces[:w["n_repeated"]]
            if conv % 2 and at:
                assert repeated[0].startswith(TURN + "system")
                repeated = repeated[1:]
            raw = [re.sub(r"(?s)\\(.)", r"\1", p.split(HEAD_END, 1)[1]) for p in repeated]
            assert raw == [t for _, t in turns[at - len(raw):at]]
            assert len(w["turns"]) == len(pieces) - w["n_repeated"] > 0
            assert w["n_tokens"] <= budget or len(w["turns"]) == 1
            at += len(w["turns"])
        assert at == len(turns)
    assert any(w["n_repeated"] > 1 for w in by_conv[5])


def test_texts_hold_no_control_strings_but_the_marks(chats):
    for w in format_chats(chats.where("conv_id < 5")).collect():
        rest = w["text"].replace(TURN, "").replace(HEAD_END, "").replace(TURN_END, "")
        assert not re.search(r"<\||</?s>|<</?SYS>>|\[/?INST\]", rest)


def test_no_rows(chats):
    assert chat_digests(format_chats(chats.where(F.lit(False)))).count() == 0
