"""Validation of stored tables: history timelines and report snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions import minus_one_second, open_end


def history_problems(history: DataFrame, name: str, key: str) -> DataFrame:
    """One row per (history, key, problem): ``reversed``, ``gap_or_overlap``,
    ``open_count`` or ``bad_flag``. A correct history gives no rows."""
    w = Window.partitionBy(key).orderBy("effective_from")
    h = history.select(F.col(key).alias("key"), "effective_from", "effective_to", "deleted_flg") \
        .withColumn("_next", F.lead("effective_from").over(w.partitionBy("key")))
    per_row = h.select(
        "key",
        F.when(F.col("effective_to") < F.col("effective_from"), "reversed").alias("p1"),
        F.when(F.col("_next").isNotNull() & (F.col("effective_to") != minus_one_second("_next")),
               "gap_or_overlap").alias("p2"),
        F.when(~F.coalesce(F.col("deleted_flg").isin("Y", "N"), F.lit(False)), "bad_flag").alias("p3"))
    row_problems = per_row.select("key", F.explode(F.array("p1", "p2", "p3")).alias("problem")) \
        .where(F.col("problem").isNotNull())
    open_problems = (h.groupBy("key").agg(F.count_if(F.col("effective_to") == open_end()).alias("n_open"))
                     .where(F.col("n_open") != 1).select("key", F.lit("open_count").alias("problem")))
    return (row_problems.unionByName(open_problems).distinct()
            .select(F.lit(name).alias("history"), "key", "problem"))


def report_containment(report: DataFrame) -> DataFrame:
    """For consecutive report dates D1 < D2: rows of D1's snapshot missing from D2's
    (as a bag, ignoring report_dt) and rows of D2 whose event date is after D2."""
    cols = ["event_dt", "passport", "fio", "phone", "event_type"]
    w = Window.orderBy("report_dt")
    # one row per report date
    dates = report.select("report_dt").distinct()
    pairs = dates.withColumn("prev_dt", F.lag("report_dt").over(w)).where(F.col("prev_dt").isNotNull())
    # Rows are compared by a hash of 128 bits, in which NULLs have their place, and shuffled once.
    marked = [*cols, *(F.col(c).isNull() for c in cols)]
    same = Window.partitionBy("h1", "h2").orderBy("report_dt")
    counts = (report.select("report_dt", F.xxhash64(*marked).alias("h1"), F.xxhash64(F.lit(1), *reversed(marked)).alias("h2"))
              .repartition("h1", "h2").groupBy("h1", "h2", "report_dt").agg(F.count(F.lit(1)).alias("n1"))
              .withColumns({"then": F.lead("report_dt").over(same), "n2": F.lead("n1").over(same)}))
    following = pairs.select(F.col("report_dt").alias("d2"), F.col("prev_dt").alias("report_dt"))
    held = F.when(F.col("then") == F.col("d2"), F.col("n2")).otherwise(0)
    missing = (counts.join(F.broadcast(following), "report_dt").groupBy("d2")
               .agg(F.sum(F.greatest(F.col("n1") - held, F.lit(0))).alias("missing")))
    future = (report.where(F.col("event_dt").cast("date") > F.col("report_dt"))
              .groupBy(F.col("report_dt").alias("d2")).agg(F.count(F.lit(1)).alias("future")))
    return (pairs.select(F.col("report_dt").alias("d2")).join(missing, "d2", "left").join(future, "d2", "left")
            .select(F.col("d2").alias("report_dt"), F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
                    F.coalesce("future", F.lit(0)).cast("bigint").alias("future")))
