"""Per-card look-back features for the multi-city and amount-probing rules.

Both rules look at the same card's transactions in a short window before each
transaction. Rows are partitioned by card and a slot of a few hours, so a very busy card is
spread over many tasks: each row lives in its own slot and, when it lies within the
look-back of the next slot, is copied there as context. Inside a slot every feature of the
rules is a running or offset window (``lag``, ``last``) that costs O(1) per row; no frame is
re-scanned and no pairs are built. Rows without a card belong to no card: each stays alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.config import MULTI_CITY_SECONDS, PROBING_ATTEMPTS, PROBING_SECONDS, SUCCESS
from nightledger.functions import epoch_seconds

LAGS = PROBING_ATTEMPTS + 1
# Length of a slot. It divides a day, and no look-back may be longer.
SLOT_SECONDS = 4 * 3600
# What the look-back windows are partitioned by. The hash of the others comes first, since rows are
# sorted several times faster by a number than by card numbers that begin alike.
LANE = ("lane", "card_num", "alone", "slot")


def slotted(rows: DataFrame, lookback_s: int, days: DataFrame | None = None) -> DataFrame:
    """Assign rows (``trans_date``, ``trans_id`` and ``card_num`` required) to slots that overlap
    by the look-back.

    Adds ``ts_s`` (epoch seconds), ``slot``, ``slot_dt`` (the slot's day), ``is_target`` (the
    row's own slot), ``alone`` (the row's id if it has no card) and ``lane`` (a hash of card, id
    and slot). With ``days`` (``report_dt`` plus any columns to carry, such as ``report_run``) only the slots of those
    days are built."""
    own = F.floor(F.col("ts_s") / SLOT_SECONDS)
    near_end = F.col("ts_s") >= (own + 1) * SLOT_SECONDS - lookback_s
    out = (rows.withColumn("ts_s", epoch_seconds("trans_date"))
           .withColumn("slot", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
           .withColumn("slot_dt", F.date_from_unix_date(F.floor(F.col("slot") * SLOT_SECONDS / 86400).cast("int")))
           .withColumn("is_target", F.col("slot") == own)
           .withColumn("alone", F.when(F.col("card_num").isNull(), F.col("trans_id")))
           .withColumn("lane", F.xxhash64("card_num", "alone", "slot")))
    if days is not None:
        # One row per report day: bounded by the calendar.
        out = out.join(F.broadcast(days.withColumnRenamed("report_dt", "slot_dt")), "slot_dt")
    return out


def total_before(value: Column, lookback_s: int) -> Column:
    """Sum of ``value`` over the rows of the slot in ``[t - lookback, t)``, as the difference of two
    running sums, so a busy card's look-back is not read again for each row."""
    upto = Window.partitionBy(*LANE).orderBy("ts_s")

    def running(end: int) -> Column:
        return F.coalesce(F.sum(value).over(upto.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))

    return running(-1) - running(-lookback_s - 1)


def suspect_slots(rows: DataFrame) -> DataFrame:
    """Rows of the slots of a card in which a rule can apply at all: with successes in different
    cities (rule 3) or enough failed attempts (rule 4). Most slots hold a row or two."""
    whole = Window.partitionBy(*LANE).orderBy("ts_s", "trans_id").rowsBetween(Window.unboundedPreceding,
                                                                              Window.unboundedFollowing)
    success = F.coalesce(F.col("oper_result") == SUCCESS, F.lit(False))
    city = F.when(success, F.col("city"))
    return (rows.withColumns({"_cities": F.coalesce(F.min(city).over(whole) != F.max(city).over(whole), F.lit(False)),
                              "_failed": F.count_if(~success).over(whole)})
            .where(F.col("_cities") | (F.col("_failed") >= PROBING_ATTEMPTS)).drop("_cities", "_failed"))


def read_apart(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Rows of slots for two readings of the tables, given whether each holds a row (``one`` and
    ``other``). A slot that is the same in both stays one slot; any other is parted into one of each."""
    differs = F.max(F.col(one) != F.col(other)).over(Window.partitionBy(*LANE))
    both = F.struct(F.lit(True).alias(one), F.lit(True).alias(other), F.col("lane"))
    first = F.struct(F.lit(True).alias(one), F.lit(False).alias(other), F.col("lane"))
    # Another number than the first reading's, so that the windows tell the two apart.
    second = F.struct(F.lit(False).alias(one), F.lit(True).alias(other), F.bitwise_not("lane").alias("lane"))
    held = F.filter(F.array(first, second), lambda r: (r[one] & F.col(one)) | (r[other] & F.col(other)))
    return (rows.withColumn("_differs", differs).withColumn("_reading", F.explode(F.when(F.col("_differs"), held).otherwise(F.array(both))))
            .withColumns({c: F.col(f"_reading.{c}") for c in (one, other, "lane")}).drop("_differs", "_reading"))


def rule_features(rows: DataFrame) -> DataFrame:
    """Rule 3 and rule 4 flags for every row of each slot.

    Expects the columns of :func:`slotted` with ``amt``, ``oper_result`` and ``city`` (the terminal's city as of the row's time, NULL when unresolved).

    Rule 4 reads the attempts strictly before the row's second: the previous rows of the
    first row of that second (``_prev``). Rule 3 tracks, among successful rows with a city, the time of
    the latest row with a different city than the newest one (``_elsewhere_ts``, the same for all rows of
    a second); the card used several cities in ``[t - 3600, t]`` exactly when that time is inside the hour.

    All windows follow one order of the rows, so a slot is sorted once.
    """
    ordered = Window.partitionBy(*LANE).orderBy("ts_s", "trans_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    second = Window.partitionBy(*LANE, "ts_s").orderBy("trans_id").rowsBetween(Window.unboundedPreceding,
                                                                               Window.unboundedFollowing)
    resolved = F.when((F.col("oper_result") == SUCCESS) & F.col("card_num").isNotNull(), F.col("city"))
    df = rows.withColumns({
        "_attempt": F.struct(F.col("ts_s").alias("ts"), "amt", F.col("oper_result").alias("res"), F.col("trans_id").alias("id")),
        "_seen": F.when(resolved.isNotNull(), F.struct(resolved.alias("city"), "ts_s"))})
    df = df.select("*", *(F.lag("_attempt", k).over(ordered).alias(f"lag{k}") for k in range(1, LAGS + 1)),
                   F.last("_seen", ignorenulls=True).over(before).alias("_last"))
    # A row in another city than the one before it: from then on, that one is the latest elsewhere.
    change = F.when(F.col("_seen.city") != F.col("_last.city"), F.col("_last.ts_s"))
    df = df.withColumn("_other_city_ts", F.last(change, ignorenulls=True).over(upto))
    lags = [f"lag{k}" for k in range(1, LAGS + 1)]
    return (df.select("*", F.first(F.struct(*lags)).over(second).alias("_prev"),
                      F.last("_other_city_ts").over(second).alias("_elsewhere_ts"))
            .drop("_attempt", "_seen", "_last", "_other_city_ts", *lags))


def probing_flag(lookback_s: int = PROBING_SECONDS) -> F.Column:
    """Rule 4 on a row of :func:`rule_features`: three failed attempts of falling amounts
    within the look-back, all above the row's amount; an earlier fourth attempt in the
    window cancels unless it is larger."""
    p = F.col("_prev")
    lo = F.col("ts_s") - F.lit(lookback_s)
    a1, a2, a3, a4 = (p[f"lag{k}"] for k in range(1, 5))

    def below(x, y):
        return F.coalesce(x["amt"] < y["amt"], F.lit(True))

    def in_window(a):
        return a["ts"].isNotNull() & (a["ts"] >= lo)

    def failed(a):
        return F.coalesce(a["res"] != SUCCESS, F.lit(True))

    fourth_ok = ~in_window(a4) | below(a3, a4)
    return F.coalesce(
        in_window(a3) & failed(a1) & failed(a2) & failed(a3)
        & below(a1, a2) & below(a2, a3) & fourth_ok
        & (F.least(a1["amt"], a2["amt"], a3["amt"]) > F.col("amt")),
        F.lit(False))


def multi_city_flag(lookback_s: int = MULTI_CITY_SECONDS) -> F.Column:
    """Rule 3 on a row of :func:`rule_features`: successful rows of the card in
    ``[t - lookback, t]`` resolve to more than one city."""
    return F.coalesce(F.col("_elsewhere_ts") >= F.col("ts_s") - F.lit(lookback_s), F.lit(False)) & F.col("card_num").isNotNull()


def city_counts(rows: DataFrame, lookback_s: int = MULTI_CITY_SECONDS) -> DataFrame:
    """Exact number of distinct cities of successful rows in ``[t - lookback, t]``. Rows
    without a card belong to no card, so theirs is 0.

    A city counts from its first row until the look-back after its last one has passed, and
    anew after a longer gap. The count is a running sum of these starts and ends, so a busy
    card's hour is not read again for each row."""
    resolved = F.when((F.col("oper_result") == SUCCESS) & F.col("card_num").isNotNull(), F.col("city"))
    same_city = Window.partitionBy(*LANE, "_city").orderBy("ts_s")
    starts = F.coalesce(F.col("ts_s") - F.lag("ts_s").over(same_city) > lookback_s, F.lit(True))
    ends = F.coalesce(F.lead("ts_s").over(same_city) - F.col("ts_s") > lookback_s, F.lit(True))
    known = F.col("_city").isNotNull()
    row = F.struct(F.col("ts_s").alias("at"), (known & F.col("_starts")).cast("int").alias("change"), F.lit(True).alias("is_row"))
    end = F.struct((F.col("ts_s") + lookback_s + 1).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("is_row"))
    so_far = Window.partitionBy(*LANE).orderBy("_event.at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_city", resolved).repartition(*LANE).withColumns({"_starts": starts, "_ends": ends})
            .withColumn("_event", F.explode(F.when(known & F.col("_ends"), F.array(row, end)).otherwise(F.array(row))))
            .withColumn("city_count", F.sum("_event.change").over(so_far).cast("int"))
            .where("_event.is_row").drop("_city", "_starts", "_ends", "_event"))
