"""Chat turns as training text: windows of whole turns within a token budget, with the characters that carry loss.

A text is a run of turns, each ``<|start_header_id|>role<|end_header_id|>``,
an empty line, the turn's text and ``<|eot_id|>``.  Strings inside roles and
texts that a model could take for control tokens get a backslash inside, and
so do backslashes; ``read_chats`` takes them out again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, HEAD_END, TURN_END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
SEGMENT_TURNS = 256
#: Where a backslash goes: before a backslash, and after the first character of <|, <s>, </s>, <<SYS>>, <</SYS>>,
#: [INST] and [/INST].
_BREAKS = r"(?=\\)|(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings in ``text``; ``unescape`` gives the text back."""
    return F.regexp_replace(text, _BREAKS, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """Four bytes to a token, rounded up."""
    return F.ceil(F.octet_length(text) / 4)


def _with_context(turns: DataFrame, context_turns: int) -> DataFrame:
    """The turns by segment, with copies of what a later segment repeats of earlier ones.

    A segment is a range of ``SEGMENT_TURNS`` turn numbers, so that a very
    long conversation is spread over tasks.  ``origin`` is 0 for a copied
    system turn, 1 for a copied last turn and 2 for the turns themselves.
    """
    turns = turns.withColumn("segment", F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(0)))
    later = turns.where("segment > 0").select("conv_id", "segment").distinct()
    first = (turns.where("role = 'system'").groupBy("conv_id")
             .agg(F.min(F.struct("segment", "turn", "role", "text")).alias("s")))
    later = later.select(F.col("conv_id").alias("_conv"), F.col("segment").alias("_segment"))
    system = (first.join(later, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("s.segment") < F.col("_segment")))
              .select("conv_id", "s.turn", "s.role", "s.text", F.col("_segment").alias("segment"),
                      F.lit(0).alias("origin")))
    last = (turns.where(F.pmod("turn", F.lit(SEGMENT_TURNS)) >= SEGMENT_TURNS - context_turns)
            .withColumn("segment", F.col("segment") + 1)
            .join(later, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("segment") == F.col("_segment")),
                  "left_semi"))
    return (turns.withColumn("origin", F.lit(2)).unionByName(last.withColumn("origin", F.lit(1)))
            .unionByName(system))


def format_chats(turns: DataFrame, budget: int = 4096, history: int = 512, context_turns: int = 16,
                 tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """Training windows of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Prefix sums of the turns' tokens, as ``tokens`` counts them, cut a
    conversation at turn boundaries: turns that end in the same stretch of the
    budget share a window, and one that crosses into the next stretch gets its
    own.  Each later window repeats the first system turn and the last turns
    of the window before, as far as they fit in ``history`` tokens.  Only an
    assistant's texts carry loss, and only where they are not repeated, so
    every one of them counts once.  A window exceeds ``budget`` only where a
    single turn does, alone or with the system turn; no text is cut.

    Returns one row per window: ``conv_id``; ``segment`` and ``window``, whose
    order is that of the turns; ``text``; ``n_tokens``; ``n_repeated``, how
    many turns at the start were in earlier windows; and ``loss``, the
    character ranges of ``text`` that carry loss (``start`` from 0, ``end``
    exclusive).

    Null roles and texts count as empty.  Turns with equal numbers, repeated
    rows too, all stay, ordered by role and text; those without a number come
    first.  Rows without ``conv_id`` form one conversation.  Other columns are
    ignored.  No rows give no windows.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = _with_context(turns, context_turns)
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(HEAD_END))
    rows = rows.select(
        "conv_id", "segment", "turn", "role", "text", "origin", head.alias("head"), escape(F.col("text")).alias("body"),
        (tokens(F.col("text")) + 4).cast("long").alias("size"))
    own = F.col("origin") == 2
    group = Window.partitionBy("conv_id", "segment")
    order = group.orderBy("origin", "turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copied = F.coalesce(F.sum(F.when(~own, F.col("size"))).over(group), F.lit(0))
    system_size = F.coalesce(F.min(F.when(F.col("role") == "system", F.struct("turn", "size"))).over(group)["size"],
                             F.lit(0))
    chars = F.length("head") + F.length("body") + len(TURN_END)
    rows = (rows.withColumn("n", F.row_number().over(order))
            .withColumn("to", F.sum("size").over(so_far) - copied)
            .withColumn("chars_to", F.sum(chars).over(so_far))
            .withColumn("room", F.greatest(budget - history - system_size, F.lit(budget // 4))))
    start = F.col("to") - F.col("size")
    window = F.when(own, F.floor(start / F.col("room")) + F.floor((F.col("to") - 1) / F.col("room"))) \
        .otherwise(F.col("origin") - 2)
    turn = F.struct(
        "n", (F.col("role") == "system").alias("system"), start.alias("start"), "to",
        F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        (F.col("chars_to") - chars).alias("at"), F.length("head").alias("head"), F.length("body").alias("body"),
        (own & (F.col("role") == "assistant")).alias("loss"))
    windows = (rows.groupBy("conv_id", "segment", window.alias("window"))
               .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    by_window = group.orderBy("window")
    first_system = F.filter("turns", lambda t: t["system"])[0]
    windows = (windows.withColumn("before", F.lag("turns").over(by_window))
               .withColumn("system", F.first(F.when(F.size(F.filter("turns", lambda t: t["system"])) > 0, first_system),
                                             ignorenulls=True)
                           .over(by_window.rowsBetween(Window.unboundedPreceding, -1)))
               .where("window >= 0"))
    recent = F.filter("before", lambda t: (t["start"] >= F.col("turns")[0]["start"] - history)
                      & ~t["n"].eqNullSafe(F.col("system")["n"]))
    none = F.filter("turns", lambda t: F.lit(False))
    windows = windows.withColumn("repeated", F.concat(
        F.when(F.col("system").isNotNull(), F.array("system")).otherwise(none), F.coalesce(recent, none)))
    pieces = lambda c: F.array_join(F.transform(c, lambda t: t["piece"]), "")
    shift = F.length(pieces("repeated")) - F.col("turns")[0]["at"]
    loss = F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(
        (t["at"] + t["head"] + F.col("shift")).cast("long").alias("start"),
        (t["at"] + t["head"] + t["body"] + F.col("shift")).cast("long").alias("end")))
    size = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda s, t: s + t["to"] - t["start"])
    return windows.withColumn("shift", shift).select(
        "conv_id", "segment", "window", F.concat(pieces("repeated"), pieces("turns")).alias("text"),
        (size("repeated") + size("turns")).alias("n_tokens"), F.size("repeated").alias("n_repeated"),
        loss.alias("loss"))


def read_chats(windows: DataFrame) -> DataFrame:
    """The turns and the loss texts of ``format_chats``'s windows, read back from their texts.

    Adds ``turns`` (``role, text``, without the repeated ones) and
    ``loss_texts``, in order.
    """
    pieces = F.filter(F.split("text", r"<\|eot_id\|>"), lambda p: p != "")
    own = F.slice(pieces, F.col("n_repeated") + 1, F.greatest(F.size(pieces) - F.col("n_repeated"), F.lit(0)))
    head = len(TURN)
    turn = lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, head + 1, 2**31 - 1), HEAD_END, 1)).alias("role"),
        unescape(F.substr(p, F.locate(HEAD_END, p) + len(HEAD_END))).alias("text"))
    loss = F.transform("loss", lambda s: unescape(
        F.substr("text", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return windows.withColumn("turns", F.transform(own, turn)).withColumn("loss_texts", loss)


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per conversation: its turns and loss texts as read back, as counts and checksums, and the formatted length.

    A checksum covers a whole conversation, so its text meets in one row here,
    which ``format_chats`` itself never needs.
    """
    read = read_chats(windows)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("segment", "window", turns.alias("turns"), F.array_join("loss_texts", "").alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"), F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"), F.count(F.lit(1)).alias("n_windows"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    whole = whole.withColumn("all_loss", joined("loss"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length("all_loss").cast("long").alias("loss_chars"), F.sha2("all_loss", 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")
