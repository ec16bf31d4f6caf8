"""Mix sources to target weights by temperature, and plan how often each document is read.

A source's weight is its share of all tokens to the power of an exponent: 1 keeps the
shares, 0 makes all sources equal. The exponent is searched so that the weights reach a
wanted entropy, or so that no source is read more than a given number of times.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightledger.llm.tables import keep, sent_if_small, table

MAX_REPEATS = 2.0
# Documents are dealt to blocks of about this many; each pass reads the blocks in an order of its own.
BLOCK_DOCS = 1000


def temperature_exponent(shares: DataFrame, max_repeats: float = MAX_REPEATS,
                         target_entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 for ``shares(share)`` whose weights stay within
    the entropy given (in nats), or else within the repeats given when the largest source
    is read once. Bisection, four halvings for each pass over the shares."""
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / 16 for k in range(17)]
        powers = [F.pow("share", F.lit(a)) for a in tried]
        found = shares.agg(F.array(*map(F.sum, powers)), F.array(*(F.sum(p * F.log("share")) for p in powers)),
                           F.max("share"), F.min("share")).first()
        if found[2] is None:
            return 1.0
        if target_entropy is None:
            fits = [(found[2] / found[3]) ** (1 - a) <= max_repeats for a in tried]
        else:
            fits = [math.log(total) - a * logs / total <= target_entropy
                    for a, total, logs in zip(tried, found[0], found[1], strict=True)]
        first = fits.index(True) if True in fits else 16
        low, high = tried[max(first - 1, 0)], tried[first]
    return high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None,
                budget_tokens: int | None = None, seed: int = 0) -> DataFrame:
    """A reading plan for ``docs(doc_id, text, source)``: one row for each time a document is
    read, with all its columns and ``pass``, ``block`` and ``place``. Reading in the order of
    pass, block and place visits the documents in a random order.

    Each source gets its weight's part of ``budget_tokens`` in full passes and one last,
    partial pass. By default the budget is the smallest with which every document is read
    at least once. Tokens are words between white space. A source that is NULL is a source
    of its own. Texts that are NULL or empty cost nothing and are read in full passes only;
    if no text has a token, every document is read once. Repeated rows are read each.
    Columns named pass, block or place are replaced.

    Quotas are filled with whole blocks first; only the block in which a quota ends is
    summed by document, so a source that holds most rows is never sorted in one task.
    """
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    dealt = docs.drop("pass", "block", "place").select("*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
                                                       n_tokens.alias("_tokens"))
    sources = keep(dealt.groupBy("_source").agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("docs")), "sources")
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return docs.drop("pass", "block", "place").select("*", F.lit(1).alias("pass"), F.lit(0).cast("long").alias("block"),
                                                          F.xxhash64("doc_id", F.lit(seed)).alias("place"))
    filled = sources.filter("tokens > 0").withColumn("share", F.col("tokens") / F.lit(total))
    exponent = temperature_exponent(filled, max_repeats, target_entropy)
    weight = F.pow("share", F.lit(exponent))
    if budget_tokens is None:
        scale = largest / (largest / total) ** exponent
    else:
        scale = budget_tokens / filled.agg(F.sum(weight)).first()[0]
    # Rounding keeps a source that is read exactly once from losing its last token.
    quotas = filled.select("_source", "tokens", F.ceil(F.col("docs") / BLOCK_DOCS).alias("_blocks"),
                           F.round(weight * scale).cast("long").alias("quota"))
    quotas = keep(sources.select("_source").join(quotas, "_source", "left").select(
        "_source", F.coalesce("_blocks", F.lit(1)).alias("_blocks"),
        F.coalesce(F.floor(F.col("quota") / F.col("tokens")), F.lit(1)).cast("int").alias("_full"),
        F.coalesce(F.col("quota") % F.col("tokens"), F.lit(0)).alias("_rest")), "quotas")
    dealt = dealt.join(quotas, "_source").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "_blocks"))

    full = dealt.filter("_full > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), "_full")))
    last = _partial_pass(dealt.filter("_rest > 0").withColumn("pass", F.col("_full") + 1), seed)
    drawn = full.unionByName(last)
    hidden = ["_source", "_tokens", "_blocks", "_full", "_rest"]
    return (drawn.withColumn("place", F.xxhash64("doc_id", "pass", F.lit(seed)))
            .withColumn("block", F.xxhash64("_source", "block", "pass", F.lit(seed))).drop(*hidden))


def _partial_pass(dealt: DataFrame, seed: int) -> DataFrame:
    """The documents of a pass that ends when its source's remaining quota is used up."""
    blocks = dealt.groupBy("_source", "block", "pass", "_rest").agg(F.sum("_tokens").alias("tokens"))
    turn = Window.partitionBy("_source").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    spent = F.coalesce(F.sum("tokens").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = (blocks.withColumn("_left", F.col("_rest") - spent).filter("_left > 0")
             .select("_source", "block", "_left", (F.col("tokens") <= F.col("_left")).alias("_whole")))
    held = dealt.join(sent_if_small(keep(begun, "blocks")), ["_source", "block"])
    within = (Window.partitionBy("_source", "block").orderBy(F.xxhash64("doc_id", "pass", F.lit(seed)), "doc_id", "_tokens")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = held.filter("not _whole").withColumn("_used", F.sum("_tokens").over(within)).filter("_used <= _left").drop("_used")
    return held.filter("_whole").unionByName(cut).filter("_tokens > 0").drop("_left", "_whole")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading plan of the whole ``documents`` table, without the texts."""
    plan = mix_sources(table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "source", "n_chars", "pass", "block", "place")
