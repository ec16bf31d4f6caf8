"""Which feed days a run may load, and when each day was loaded.

A business day loads once all three feeds (transactions, passport blacklist, terminals)
have arrived for it. Days load in date order after the file mark; a day with one or two
feeds blocks itself and every later day, a day with no files blocks nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.config import FEED_NAMES, FILE_MARK_START
from nightledger.functions import ntz_lit
from nightledger.functions.frames import small_frame


def day_completeness(manifest: DataFrame, as_of=None) -> DataFrame:
    """Per business date with a valid file arrived by ``as_of``: the feeds present and missing."""
    files = manifest.where(F.col("valid"))
    if as_of is not None:
        files = files.where(F.col("arrived_at") <= ntz_lit(as_of))
    all_feeds = F.array(*[F.lit(f) for f in FEED_NAMES])
    return (files.groupBy("file_date")
            .agg(F.array_sort(F.collect_set("feed")).alias("present"))
            .withColumn("missing", F.array_sort(F.array_except(all_feeds, F.col("present"))))
            .select("file_date", (F.size("missing") == 0).alias("complete"), "present", "missing"))


def loadable_days(manifest: DataFrame, as_of=None, mark: dt.date = FILE_MARK_START) -> DataFrame:
    """Days one run may load: complete dates after the mark, in date order, up to the
    first incomplete one. The mark is applied first, so leftovers of loaded days block nothing."""
    days = day_completeness(manifest, as_of).where(F.col("file_date") > F.lit(mark))
    # One row per business date: a single ordered window over the calendar is fine.
    w = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("_prefix_ok", F.min(F.col("complete").cast("int")).over(w))
            .where(F.col("_prefix_ok") == 1).select("file_date"))


def feed_arrivals(listing: list) -> list:
    """Per business date, the earliest arrival of a valid file of each feed, from the
    classified file listing (rows with ``valid``, ``file_date``, ``feed``, ``arrived_at``)."""
    arrivals: dict = {}
    for r in listing:
        if not r["valid"]:
            continue
        feeds = arrivals.setdefault(r["file_date"], {})
        if r["feed"] not in feeds or r["arrived_at"] < feeds[r["feed"]]:
            feeds[r["feed"]] = r["arrived_at"]
    return sorted(arrivals.items())


def plan_loads(arrivals: list, runs: Sequence[dt.datetime],
               mark: dt.date = FILE_MARK_START) -> list[tuple[dt.date, dt.datetime]]:
    """Replay the nightly gate over the runs: (file_date, run that loaded it), in load order."""
    first = {d: min(f.values()) for d, f in arrivals}
    done = {d: (max(f.values()) if len(f) == len(FEED_NAMES) else None) for d, f in arrivals}
    dates = [d for d, _ in arrivals]
    loads = []
    for run in sorted(runs):
        for d in (d for d in dates if d > mark and first[d] <= run):
            if done[d] is None or done[d] > run:
                break
            loads.append((d, run))
            mark = d
    return loads


def schedule_frame(spark: SparkSession, loads: list) -> DataFrame:
    """(file_date, load_run) rows of a load plan; one row per loaded day."""
    return small_frame(spark, loads, "file_date date, load_run timestamp_ntz")
