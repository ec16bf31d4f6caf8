"""Benchmark passages in a corpus, found with a positional inverted index.

The index stores where in the corpus the rarest terms of the benchmark occur. A passage
can only stand where the lists of its rare terms, each shifted by the term's place in the
passage, meet; those places are then compared word by word. All steps are joins and
aggregations of DataFrames.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from nightledger.llm.tables import keep, sent_if_small, table

WINDOW = 13
# Terms looked up for each window, rarest first.
LISTS = 2
# Terms looked up for each item at least, as far as it has words.
ITEM_LISTS = 4
# Share of a text's words inside benchmark passages from which it counts as contaminated: one in this many.
ONE_IN = 20
# Rare terms of a passage that stand in order, but up to this many words off, make a near match.
SLACK = 10


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    folded = (F.when(F.length(text) == F.octet_length(text), F.lower(text))
              .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _only(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Tokens whose term is in ``terms``; the terms are sent to all workers if few."""
    return tokens.join(sent_if_small(terms, F.octet_length("term") + 60), "term")


def _rare_terms(items: DataFrame, frequency: DataFrame) -> DataFrame:
    """``item_id, place, term`` of the rarest terms of each window, and of more of an item's
    rarest where its windows give fewer than four."""
    placed = (items.select("item_id", "n", F.posexplode("words").alias("place", "term"))
              .join(frequency, "term", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0))))
    windows = placed.select("item_id", "place", "term", "frequency", F.explode(
        F.sequence(F.greatest(F.lit(0), F.col("place") - WINDOW + 1),
                   F.least(F.col("place"), F.greatest(F.lit(0), F.col("n") - WINDOW)))).alias("start"))
    rank = F.row_number().over(Window.partitionBy("item_id", "start").orderBy("frequency", "term", "place"))
    places = windows.withColumn("rank", rank).groupBy("item_id", "place", "term", "frequency").agg((F.min("rank") <= LISTS).alias("chosen"))
    order = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("chosen"), "frequency", "term", "place"))
    return places.withColumn("order", order).filter(F.col("chosen") | (F.col("order") <= ITEM_LISTS)).select("item_id", "place", "term")


def passage_matches(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where passages of ``items(item_id, text)`` stand in ``docs(doc_id, text)``.

    Returns the exact matches as ``doc_id, item_id, position`` (one row for each document
    word inside a window of 13 item words, or inside a whole item if that is shorter), and
    the near matches as ``doc_id, item_id``: most of the item's rare terms, in order, but
    some up to ten words off. Of items of up to three words, all have to be there. Texts that are NULL or hold no words match nothing. Repeated
    items count once; an item_id with several texts matches where any of them does.
    """
    tokens = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    items = keep(items.select("item_id", words(F.col("text")).alias("words")).filter("size(words) > 0").distinct()
                 .select(F.xxhash64("item_id", "words").alias("key"), "item_id", "words", F.size("words").alias("n")), "items")
    texts = items.select(F.col("key").alias("item_id"), "words", "n")
    vocabulary = keep(texts.select(F.explode("words").alias("term")).distinct(), "vocabulary")
    frequency = keep(_only(tokens, vocabulary).groupBy("term").agg(F.count("*").alias("frequency")), "frequencies")
    rare = keep(_rare_terms(texts, frequency), "rare_terms")
    postings = keep(_only(tokens, keep(rare.select("term").distinct(), "terms")), "postings")

    met = postings.join(rare, "term").select("doc_id", "item_id", "place", (F.col("position") - F.col("place")).alias("shift"))
    lists = F.least(F.lit(LISTS), F.col("n"))
    meeting = (met.groupBy("doc_id", "item_id", "shift").agg(F.count_distinct("place").alias("lists"))
               .join(texts, "item_id").filter(F.col("lists") >= lists).select("doc_id", "item_id", "shift", "words", "n"))
    meeting = keep(meeting, "meeting")
    near = _near(met, rare)
    exact = _compared(docs, meeting)
    names = items.select(F.col("key").alias("item"), "item_id")
    return tuple(found.withColumnRenamed("item_id", "item").join(names, "item").drop("item").distinct()
                 for found in (exact, near))


def _compared(docs: DataFrame, meeting: DataFrame) -> DataFrame:
    """Compare the documents word by word with the items laid over them."""
    seen = (docs.join(sent_if_small(meeting.select("doc_id").distinct(), 24), "doc_id", "left_semi")
            .select("doc_id", words(F.col("text")).alias("text_words")).join(meeting, "doc_id"))
    start = F.greatest(F.col("shift"), F.lit(0))
    same = F.zip_with(F.slice("text_words", start + 1, F.col("n")), F.slice("words", start - F.col("shift") + 1, F.col("n")),
                      lambda a, b: a == b)
    equal = (seen.select("doc_id", "item_id", "shift", "n", start.alias("start"), F.posexplode(same).alias("k", "same"))
             .filter("same").withColumn("position", F.col("start") + F.col("k")))
    place = Window.partitionBy("doc_id", "item_id", "shift")
    run = equal.withColumn("run", F.col("position") - F.row_number().over(place.orderBy("position")))
    length = F.count("*").over(Window.partitionBy("doc_id", "item_id", "shift", "run"))
    return (run.withColumn("length", length).filter(F.col("length") >= F.least(F.lit(WINDOW), F.col("n")))
            .select("doc_id", "item_id", "position"))


def _near(met: DataFrame, rare: DataFrame) -> DataFrame:
    needed = rare.groupBy("item_id").agg(F.count("*").alias("needed"))
    # A term that an item repeats has to be there as often: one word of a document fills one place.
    found = F.least(F.count_distinct("place"), F.size(F.collect_set(F.col("shift") + F.col("place"))))
    band = F.explode(F.array(F.floor(F.col("shift") / (2 * SLACK)), F.floor((F.col("shift") + SLACK) / (2 * SLACK)) + 0.5))
    return (met.select("doc_id", "item_id", "place", "shift", band.alias("band")).groupBy("doc_id", "item_id", "band")
            .agg(found.alias("found")).join(needed, "item_id").filter("4 * found >= 3 * needed")
            .select("doc_id", "item_id").distinct())


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: its words, those inside benchmark passages, the
    items found, and whether at least one word in twenty is such a word. A text that is
    NULL or has no words is clean. Documents that share a doc_id share their matches."""
    exact, near = passage_matches(docs, benchmark)
    exact = keep(exact, "matches")
    hits = exact.select("doc_id", "position").distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = exact.select("doc_id", "item_id").distinct().groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("items"))
    close = near.join(exact, ["doc_id", "item_id"], "left_anti").groupBy("doc_id").agg(F.count("*").alias("n_near_items"))
    n_words = F.coalesce(F.size(words(F.col("text"))), F.lit(0))
    return (docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(n_words).cast("long").alias("n_words"))
            .join(hits.join(items, "doc_id").join(close, "doc_id", "full"), "doc_id", "left")
            .fillna(0, ["n_hit", "n_near_items"])
            .withColumn("items", F.coalesce("items", F.array().cast(T.ArrayType(T.StringType()))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document against every benchmark item."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near_items")
