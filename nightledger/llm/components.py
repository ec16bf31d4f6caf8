"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links(src, dst)``: the smallest node it reaches.

    Each step ties a node's neighbours to the smallest of them: the large-star step its
    larger neighbours, the small-star step its smaller ones. The number of links never
    grows, and the steps end with one star around each component's smallest node. Only
    two sums reach the driver. Self-links and NULL ends are ignored.
    """
    links = keep(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .filter("src <> dst").distinct(), "links")
    state = _fingerprint(links)
    while True:
        links = keep(_small_star(_large_star(links)), "links")
        state, before = _fingerprint(links), state
        if state == before:
            break
    inner = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return inner.unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("least"))
    return (both.filter("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    return (links.join(least, "src")
            .select(F.explode(F.array(F.struct("src", F.col("least").alias("dst")),
                                      F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))).alias("link"))
            .select("link.*").filter("src <> dst").distinct())
