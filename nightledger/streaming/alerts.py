"""Rules 3 and 4 and velocity counts over the rows the stream has ingested.

Results are final whatever the arrival order: they are computed from the stored rows
with the same bucketed look-back windows as the daily report, so late rows count as
context and may themselves be flagged. No card, account or holder join is made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import MULTI_CITY_SECONDS, SUCCESS
from nightledger.functions import epoch_seconds, from_epoch_seconds
from nightledger.operators.lookback import LANE, multi_city_flag, probing_flag, rule_features, slotted, suspect_slots
from nightledger.operators.temporal import point_in_time_join


def _flagged(facts: DataFrame, terminal_history: DataFrame | None) -> DataFrame:
    if terminal_history is None:
        rows = facts.withColumn("city", F.lit(None).cast("string"))
    else:
        succ = facts.where(F.col("oper_result") == SUCCESS)
        resolved = point_in_time_join(succ, terminal_history, "terminal", "terminal_id", "trans_date",
                                      ["terminal_city"], how="left", live_only=True)
        other = facts.where(~F.coalesce(F.col("oper_result") == SUCCESS, F.lit(False))) \
            .withColumn("terminal_city", F.lit(None).cast("string"))
        rows = resolved.unionByName(other).withColumnRenamed("terminal_city", "city")
    slots = slotted(rows.where(F.col("trans_date").isNotNull()), MULTI_CITY_SECONDS)
    feats = rule_features(suspect_slots(
        slots.select("trans_id", "trans_date", "amt", "oper_result", "ts_s", "is_target", "city", *LANE)))
    return feats.where(F.col("is_target") & (F.col("oper_result") == SUCCESS))


def multi_city_alerts(facts: DataFrame, terminal_history: DataFrame) -> DataFrame:
    return (_flagged(facts, terminal_history).where(multi_city_flag())
            .select("trans_id", "card_num", F.col("trans_date").alias("event_dt")))


def amount_probing_alerts(facts: DataFrame) -> DataFrame:
    return (_flagged(facts, None).where(probing_flag())
            .select("trans_id", "card_num", F.col("trans_date").alias("event_dt")))


def card_minute_counts(facts: DataFrame) -> DataFrame:
    """Attempts and rejects per card in tumbling one-minute windows of event time."""
    s = epoch_seconds("trans_date")
    return (facts.where(F.col("trans_date").isNotNull())
            .groupBy("card_num", (s - F.pmod(s, F.lit(60))).alias("w"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~F.coalesce(F.col("oper_result") == SUCCESS, F.lit(False))).alias("rejects"))
            .select("card_num", from_epoch_seconds("w").alias("window_start"), "attempts", "rejects"))
