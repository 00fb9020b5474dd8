"""Finding and masking credentials in text with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, what a text must contain to have a secret of it, and the pattern whose leftmost non-overlapping matches
#: count if the pattern's group is long enough.
KNOWN = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
     r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]{14}", r"(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"[0-9a-f]{16}", r"([0-9a-f]{16,})", 16),
)
#: Strings that may be random: unbroken runs of the letters that encodings use.
CANDIDATE_HINT, CANDIDATE = r"[A-Za-z0-9+/_=-]{20}", r"([A-Za-z0-9+/_=-]{20,})"
WINDOW = 20
#: Character class of a whole candidate, and the bits per character that a window of it must reach.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"^", 3.9))
#: Candidates that are no secrets: without a digit or without a letter, plain words joined by signs with a number at
#: the end, UUIDs, and the sample keys of manuals.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^[A-Za-z]?[a-z]+([-_/=+][A-Za-z]?[a-z]+)*[-_/=]?[0-9]{0,4}$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|x{6}|123456789",
)
MASK = "[SECRET]"


def _matches(text: Column, hint: str, pattern: str, least: int) -> Column:
    """Matches whose group has ``least`` characters or more, as an array of (start, end, value) in code points."""
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        counts = F.length(F.regexp_extract(pair["value"], pattern, 1)) >= least
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"),
                        F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(hint), found).otherwise(empty)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string.

    One pass over the string: the counts of the characters in the window and
    the sum of count * log2(count) are updated for the character that enters
    and the one that leaves.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    part = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    steps = F.zip_with(
        codes, F.concat(F.array_repeat(F.lit(-1), window), F.slice(codes, 1, F.greatest(F.size(codes) - window, F.lit(0)))),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("seen"),
                     F.lit(0.0).alias("best"))

    def step(state: Column, x: Column) -> Column:
        same = x["enters"] == x["leaves"]
        more = F.element_at(state["counts"], x["enters"] + 1)
        less = F.when(x["leaves"] >= 0, F.element_at(state["counts"], F.greatest(x["leaves"], F.lit(0)) + 1))
        total = F.when(same, state["total"]).otherwise(
            state["total"] - part(more) + part(more + 1)
            + F.coalesce(part(less - 1) - part(less), F.lit(0.0)))
        counts = F.transform(state["counts"], lambda n, code: n + (code == x["enters"]).cast("int")
                             - (code == x["leaves"]).cast("int"))
        seen = state["seen"] + 1
        entropy = F.when(seen >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"),
                        F.greatest(state["best"], entropy).alias("best"))

    return F.aggregate(F.filter(steps, lambda x: x["enters"].isNotNull()), start, step, lambda s: s["best"])


def _random(value: Column) -> Column:
    """Whether a candidate is random enough for its character class and on no allow-list."""
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(value) >= least)


def _uncovered(span: Column, known: Column) -> Column:
    """The parts of a candidate outside all known spans that are long enough to be judged."""
    part = lambda start, end: F.struct(start.alias("start"), end.alias("end"), F.substring(
        span["value"], start - span["start"] + 1, end - start).alias("value"))
    add = lambda parts, start, end: F.when(end - start >= WINDOW, F.concat(parts, F.array(part(start, end)))) \
        .otherwise(parts)
    covers = F.array_sort(F.filter(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"])))
    start = F.struct(span["start"].alias("at"),
                     F.array().cast("array<struct<start:int,end:int,value:string>>").alias("parts"))
    return F.aggregate(
        covers, start, lambda state, k: F.struct(F.greatest(state["at"], k["end"]).alias("at"),
                                                 add(state["parts"], state["at"], k["start"]).alias("parts")),
        lambda state: add(state["parts"], state["at"], span["end"]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secret_spans`` to every row: (start, rank, kind, end) of each secret in ``text``, by start and rank.

    Known forms (``assign``, ``access``, ``hex``) come from patterns.  The
    kind ``entropy`` adds long strings with a window of high entropy; what a
    known form covers is cut out of them first.  Positions count code points; ends are exclusive.  A
    null or empty text has no spans.  All other columns are kept, and a column
    that is already called ``secret_spans`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    label = lambda spans, rank, kind: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    known = F.concat(*(label(_matches(text, hint, pattern, least), rank, kind)
                       for rank, (kind, hint, pattern, least) in enumerate(KNOWN)))
    found = docs.withColumn("secret_spans", F.struct(
        known.alias("known"), _matches(text, CANDIDATE_HINT, CANDIDATE, WINDOW).alias("maybe")))
    known, maybe = F.col("secret_spans.known"), F.col("secret_spans.maybe")
    uncovered = F.filter(F.flatten(F.transform(maybe, lambda s: _uncovered(s, known))), lambda s: _random(s["value"]))
    return found.withColumn("secret_spans", F.array_sort(F.concat(known, label(uncovered, len(KNOWN), "entropy"))))


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping spans are masked once, null texts stay null."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(between, F.lit(mask)))) \
            .otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    masked = F.aggregate(F.col("secret_spans"), start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length(F.col("text")))))
    return (scan_secrets(docs)
            .withColumn("text", F.when(F.size("secret_spans") > 0, masked).otherwise(F.col("text")))
            .drop("secret_spans"))
