"""Mixing sources at a chosen temperature and drawing documents to match, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALVINGS = 50


def token_count(text: Column) -> Column:
    """White-space separated tokens of a text, 1 at least, so that every document costs something."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text.cast("string"), F.lit(""))), r"\s+")), F.lit(1)).cast("long")


def _weights(shares: Column, exponent: Column) -> Column:
    raised = F.transform(shares, lambda p: F.pow(p, exponent))
    total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
    return F.transform(raised, lambda x: x / total)


def _bisect(too_low: callable) -> Column:
    """The exponent in [0, 1] where ``too_low`` turns from true to false, by halving the interval."""
    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = (state["low"] + state["high"]) / 2
        low = too_low(middle)
        return F.struct(F.when(low, middle).otherwise(state["low"]).alias("low"),
                        F.when(low, state["high"]).otherwise(middle).alias("high"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda s: s["high"])


def mixture_weights(docs: DataFrame, evenness: float = 0.95, max_repeats: float = 4.0,
                    budget: float | None = 1.0) -> DataFrame:
    """The weight and token quota of every source: ``source, docs, tokens, share, exponent, weight, quota``.

    A source's weight is its share of the tokens raised to an exponent between
    0 (all equal) and 1 (as they are), normalised.  The exponent is the
    largest that gives ``evenness`` times the highest possible entropy, raised
    where needed so that no source is read more than ``max_repeats`` times
    within the ``budget``, a multiple of all tokens.  Without a budget it is
    the least that reads every source in full.  Rows with a null source
    form a source of their own.  The sources meet in one row: 16 bytes each.
    """
    sources = docs.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("tokens").alias("tokens"))
    row = sources.agg(F.sort_array(F.collect_list(F.struct("tokens", "source", "docs"))).alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda a, s: a + s["tokens"])
    row = row.withColumn("shares", F.transform("all", lambda s: s["tokens"] / F.lit(1.0) / total))
    shares = F.col("shares")
    entropy = lambda e: -F.aggregate(_weights(shares, e), F.lit(0.0), lambda a, w: a + w * F.log(w))
    most = lambda e, up=True: F.array_max(F.zip_with(_weights(shares, e), shares, lambda w, p: w / p if up else p / w))
    size = lambda e: F.lit(budget) if budget else most(e, up=False)
    goal = F.log(F.size("shares").cast("double")) * evenness
    for_entropy = F.when(entropy(F.lit(1.0)) >= goal, 1.0).otherwise(_bisect(lambda e: entropy(e) > goal))
    for_repeats = F.when(most(F.lit(0.0)) * size(F.lit(0.0)) <= max_repeats, 0.0).otherwise(
        _bisect(lambda e: most(e) * size(e) > max_repeats))
    row = row.withColumn("exponent", F.greatest(for_entropy, for_repeats))
    row = row.withColumn("size", size(F.col("exponent")))
    row = row.withColumn("weights", _weights(shares, F.col("exponent")))
    each = row.select("exponent", "size", F.explode(F.arrays_zip("all", "shares", "weights")).alias("s"))
    tokens = F.sum(F.col("s.all.tokens")).over(Window.partitionBy("exponent"))
    return each.select(F.col("s.all.source").alias("source"), F.col("s.all.docs").alias("docs"),
                       F.col("s.all.tokens").alias("tokens"), F.col("s.shares").alias("share"), "exponent",
                       F.col("s.weights").alias("weight"), F.round(F.col("s.weights") * tokens * F.col("size")).cast("long").alias("quota"))


def draw_mixture(docs: DataFrame, evenness: float = 0.95, max_repeats: float = 4.0,
                 budget: float | None = 1.0, block_docs: int = 1000, seed: int = 17,
                 whole_rows: bool = False) -> DataFrame:
    """Draw documents so that every source fills its quota: ``doc_id, source, tokens, epoch, block, place``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored, unless ``whole_rows`` asks for the drawn rows as they came, in a
    struct ``row``.  A source is dealt into blocks of about ``block_docs``
    documents by a hash of the id, or of the text where there is no id.  Each pass over the source takes its blocks in
    another order and the documents of a block in another order, until the
    quota is used up; the document that would exceed it is left out.
    ``place`` is the fraction of the source's quota before the document, so
    reading the result by ``place`` keeps every stretch close to the weights.
    No source meets in one task, only one row for each of its blocks.
    Repeated rows are drawn as separate documents, and an empty table gives
    no rows.
    """
    counted = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                          token_count(F.col("text")).alias("tokens"),
                          F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
                          *([F.struct(*docs.columns).alias("row")] if whole_rows else []))
    weights = mixture_weights(counted, evenness, max_repeats, budget).select(
        F.col("source").alias("of"), "quota", F.col("tokens").alias("all_tokens"),
        F.ceil(F.col("docs") / block_docs).alias("n_blocks"))
    dealt = (counted.join(weights, counted["source"].eqNullSafe(weights["of"])).drop("of")
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("n_blocks")))
             .withColumn("in_source", F.struct("source")))
    passes = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("all_tokens")).cast("int") - 1)
    in_pass = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    blocks = (dealt.groupBy("source", "in_source", "block", "quota", "all_tokens").agg(F.sum("tokens").alias("block_tokens"))
              .withColumn("epoch", F.explode(passes))
              .withColumn("before", F.col("epoch") * F.col("all_tokens") - F.col("block_tokens")
                          + F.sum("block_tokens").over(in_pass.rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("before") < F.col("quota"))
              .select(F.col("in_source").alias("of"), F.col("block").alias("of_block"), "epoch", "before"))
    # A struct equals another with the same null, so one shuffle serves both the join and the window.
    in_block = (Window.partitionBy("in_source", "block", "epoch")
                .orderBy(F.xxhash64(F.lit(seed), "epoch", "key"), "key", "tokens")
                .rowsBetween(Window.unboundedPreceding, 0))
    return (dealt.join(blocks, (dealt["in_source"] == blocks["of"]) & (dealt["block"] == blocks["of_block"]))
            .withColumn("until", F.col("before") + F.sum("tokens").over(in_block))
            .where(F.col("until") <= F.col("quota"))
            .select("doc_id", "source", "tokens", "epoch", "block",
                    ((F.col("until") - F.col("tokens")) / F.col("quota")).alias("place"),
                    *(["row"] if whole_rows else [])))
