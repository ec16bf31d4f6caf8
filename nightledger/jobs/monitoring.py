"""Monitoring jobs over the stored transaction facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.config import PROBING_SECONDS, SUCCESS
from nightledger.functions import epoch_seconds, from_epoch_seconds, hour_start
from nightledger.jobs.common import warehouse
from nightledger.operators.temporal import point_in_time_join
from nightledger.plans.facts import classify_transaction_lines, feed_rows, split_repeated, transaction_facts
from nightledger.sources.manifest import file_manifest
from nightledger.tables import load_tables

# Counters that the search for heavy cards keeps: its error is about 3.5 / TRACKED_CARDS of all lines.
TRACKED_CARDS = 16384


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions delivered in a file of a later day than their event day."""
    f = warehouse(spark, tables_dir).facts
    event_date = F.col("trans_date").cast("date")
    return (f.where(event_date < F.col("file_date"))
            .select("trans_id", F.col("trans_date").alias("event_dt"), "file_date",
                    F.datediff("file_date", event_date).cast("int").alias("days_late")))


def duplicate_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated exactly within one transaction file, with their copy counts."""
    t = load_tables(spark, tables_dir).card_txns
    # A line without a copy never enters the grouping of whole lines.
    _, repeated = split_repeated(t, t.columns)
    return (repeated.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("file_name", "trans_id", "copies"))


def card_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and event day: attempts, successes, successful amount, distinct terminals."""
    f = warehouse(spark, tables_dir).facts
    ok = F.col("oper_result") == SUCCESS
    return (f.groupBy("card_num", F.col("trans_date").cast("date").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
                 F.sum(F.when(ok, F.col("amt"))).cast("decimal(28,2)").alias("success_amt"),
                 F.count_distinct("terminal").alias("terminals")))


def _city_of_successes(wh) -> DataFrame:
    succ = wh.facts.where(F.col("oper_result") == SUCCESS)
    return point_in_time_join(succ, wh.terminal_history, "terminal", "terminal_id", "trans_date",
                              ["terminal_city"], how="left", live_only=True).withColumnRenamed("terminal_city", "city")


def city_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful volume per city (as of each transaction's time) and hour."""
    rows = _city_of_successes(warehouse(spark, tables_dir))
    return (rows.groupBy("city", hour_start("trans_date").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("amt").cast("decimal(28,2)").alias("amount")))


def reject_rate_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal and day: attempts, rejects (anything but success) and their share."""
    f = warehouse(spark, tables_dir).facts
    rejected = ~F.coalesce(F.col("oper_result") == SUCCESS, F.lit(False))
    return (f.groupBy("terminal", F.col("trans_date").cast("date").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(rejected).alias("rejects"))
            .withColumn("reject_rate", (F.col("rejects") / F.col("attempts")).cast("double")))


def approx_distinct_cards_per_terminal_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards per terminal and day (a HyperLogLog sketch, which
    is exact for small groups and within about 1% beyond)."""
    f = warehouse(spark, tables_dir).facts
    return (f.groupBy("terminal", F.col("trans_date").cast("date").alias("event_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_num", 13)).cast("double").alias("cards")))


def approx_amount_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of successful amounts per city."""
    rows = _city_of_successes(warehouse(spark, tables_dir)).where(F.col("amt").isNotNull())
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.95], 10000)
    return (rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_heavy_cards(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Cards carrying at least ``share`` of all transaction lines.

    One scan keeps at most ``TRACKED_CARDS`` counters a task (a mergeable frequent-items
    sketch), which is exact to well under a thousandth of all lines."""
    t = load_tables(spark, tables_dir).card_txns
    found = t.agg(F.expr(f"approx_top_k(card_num, {int(2 / share)}, {TRACKED_CARDS})").alias("cards"), F.count(F.lit(1)).alias("n"))
    return (found.select(F.explode("cards").alias("card"), "n").where(F.col("card.count") >= F.col("n") * (share * 0.95))
            .select(F.col("card.item").alias("card_num"), F.col("card.count").cast("double").alias("approx_rows")))


def card_session_windows(spark: SparkSession, tables_dir: str, gap_seconds: int = PROBING_SECONDS) -> DataFrame:
    """Per card, maximal runs of attempts with gaps of at most ``gap_seconds``, over every
    validly named transaction file.

    Sessions are first cut within each (card, day), so a busy card spreads over many
    tasks; the few partial sessions per card are then chained across midnights."""
    t = load_tables(spark, tables_dir)
    lines = feed_rows(t.card_txns, file_manifest(t.feed_files), "transactions")
    f = transaction_facts(classify_transaction_lines(lines)).where(F.col("trans_date").isNotNull())
    local_w = Window.partitionBy("card_num", "day").orderBy("ts_s")
    local = (f.select("card_num", F.col("trans_date").cast("date").alias("day"),
                      epoch_seconds("trans_date").alias("ts_s"),
                      (F.col("oper_result") == SUCCESS).alias("ok"))
             .withColumn("_new", F.coalesce(F.col("ts_s") - F.lag("ts_s").over(local_w) > gap_seconds, F.lit(True)))
             .withColumn("part", F.sum(F.col("_new").cast("int")).over(
                 local_w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("card_num", "day", "part")
             .agg(F.min("ts_s").alias("s"), F.max("ts_s").alias("e"), F.count(F.lit(1)).alias("attempts"),
                  F.count_if(F.col("ok")).alias("successes")))
    w = Window.partitionBy("card_num").orderBy("s")
    chained = (local.withColumn("_new", F.coalesce(F.col("s") - F.lag("e").over(w) > gap_seconds, F.lit(True)))
               .withColumn("session", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (chained.groupBy("card_num", "session")
            .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("attempts").alias("attempts"),
                 F.sum("successes").alias("successes"))
            .select("card_num", from_epoch_seconds("s").alias("session_start"),
                    from_epoch_seconds("e").alias("session_end"), F.col("attempts").cast("bigint"),
                    F.col("successes").cast("bigint")))
