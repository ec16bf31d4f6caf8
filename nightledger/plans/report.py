"""Enrichment, the four fraud rules and the cumulative daily report.

A report day D holds D's original alerts plus every earlier reported day's originals.
All days are computed in one plan: each successful transaction is reported on its own
event day, the rules run once over all days, and snapshots are derived by pairing the
originals with the (few) report dates that include them.

Two readings of the tables:

* ``backfill``: the final facts and histories, as when every day is reported after all
  loading;
* ``replay``: each day on the tables as they stood after the run that loaded it, so a late
  transaction or a later history change never restates an earlier report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.config import (
    MULTI_CITY_SECONDS,
    OPEN,
    OPEN_SQL,
    RULE_AMOUNT_PROBING,
    RULE_BAD_PASSPORT,
    RULE_INVALID_ACCOUNT,
    RULE_MULTI_CITY,
    SUCCESS,
)
from nightledger.functions import from_epoch_seconds, full_name
from nightledger.functions.frames import small_frame
from nightledger.operators.lookback import LANE, multi_city_flag, probing_flag, read_apart, rule_features, slotted, suspect_slots
from nightledger.operators.temporal import point_in_time_join
from nightledger.plans.warehouse import Warehouse
from nightledger.sources.pulls import ACCOUNTS, CARDS, HOLDERS

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
ENRICHED_COLUMNS = ("trans_id", "event_dt", "passport", "fio", "phone", "passport_valid_to",
                    "acc_valid_to", "acc_deleted_flg")
HOLDER_COLUMNS = ("k.passport", "k.fio", "k.phone", "k.passport_valid_to", "k.acc_valid_to", "k.acc_deleted_flg")
LOOK_BACK_COLUMNS = ("trans_id", "amt", "oper_result", "ts_s", "slot_dt", "is_target", "city", *LANE)


def report_days(wh: Warehouse, replay: bool, days=None) -> DataFrame:
    """(report_dt, report_run) of the days to report; ``days`` narrows the loaded days.

    In replay a day is read as of the run that loaded it; otherwise as of the end of time."""
    rows = [(d, r) for d, r in wh.loads if days is None or d in days]
    df = small_frame(wh.spark, rows, "report_dt date, load_run timestamp_ntz")
    run = F.col("load_run") if replay else F.expr(OPEN_SQL)
    return df.select("report_dt", run.alias("report_run"))


def given_days(wh: Warehouse, days) -> DataFrame:
    """(report_dt, report_run) of any days, loaded or not, read from the final tables."""
    return small_frame(wh.spark, [(d, OPEN) for d in days], "report_dt date, report_run timestamp_ntz")


def _visible(col_run: str = "report_run") -> F.Column:
    """The fact was stored by the report's run and no differing line of its id had come
    (facts without a run are always visible)."""
    return (F.coalesce(F.col("load_run") <= F.col(col_run), F.lit(True))
            & F.coalesce(F.col("conflict_run") > F.col(col_run), F.lit(True)))


def _history(wh: Warehouse, spec, replay: bool) -> DataFrame:
    bt = wh.bitemporal(spec)
    return bt if replay else bt.where(F.col("sys_to").isNull())


def _overlap(left: str, right: str) -> F.Column:
    """Valid-time and stored-time intervals of two version rows overlap."""
    return ((F.col(f"{left}.effective_from") <= F.col(f"{right}.effective_to"))
            & (F.col(f"{right}.effective_from") <= F.col(f"{left}.effective_to"))
            & (F.col(f"{left}.sys_from") < F.coalesce(F.col(f"{right}.sys_to"), F.expr(OPEN_SQL)))
            & (F.col(f"{right}.sys_from") < F.coalesce(F.col(f"{left}.sys_to"), F.expr(OPEN_SQL))))


def card_chain(wh: Warehouse, replay: bool) -> DataFrame:
    """Per live card version, the account version and live holder version in force with
    it: one row per combination whose intervals overlap, carrying the intersected valid
    time and stored time. Built on dimension-sized tables (versions per key are few), so
    transactions then need a single join, on the card number."""
    c = _history(wh, CARDS, replay).where(F.col("deleted_flg") == "N").alias("c")
    a = _history(wh, ACCOUNTS, replay).alias("a")
    h = _history(wh, HOLDERS, replay).where(F.col("deleted_flg") == "N").alias("h")
    ca = c.join(a, (F.col("c.account_num") == F.col("a.account_num")) & _overlap("c", "a")).select(
        F.col("c.card_num").alias("card_num"), F.col("a.client").alias("client"),
        F.col("a.valid_to").alias("acc_valid_to"), F.col("a.deleted_flg").alias("acc_deleted_flg"),
        F.greatest("c.effective_from", "a.effective_from").alias("effective_from"),
        F.least("c.effective_to", "a.effective_to").alias("effective_to"),
        F.greatest("c.sys_from", "a.sys_from").alias("sys_from"),
        F.least(F.coalesce("c.sys_to", F.expr(OPEN_SQL)), F.coalesce("a.sys_to", F.expr(OPEN_SQL))).alias("sys_to"))
    ca = ca.alias("ca")
    chain = ca.join(h, (F.col("ca.client") == F.col("h.client_id")) & _overlap("ca", "h")).select(
        "ca.card_num", "ca.acc_valid_to", "ca.acc_deleted_flg",
        F.col("h.passport_num").alias("passport"),
        full_name("h.last_name", "h.first_name", "h.patronymic").alias("fio"),
        F.col("h.phone").alias("phone"), F.col("h.passport_valid_to").alias("passport_valid_to"),
        F.greatest("ca.effective_from", "h.effective_from").alias("effective_from"),
        F.least("ca.effective_to", "h.effective_to").alias("effective_to"),
        F.greatest("ca.sys_from", "h.sys_from").alias("sys_from"),
        F.least("ca.sys_to", F.coalesce("h.sys_to", F.expr(OPEN_SQL))).alias("sys_to"))
    return chain


def _since(facts: DataFrame, days: DataFrame, lookback_s: int = 0) -> DataFrame:
    """Facts from the first to the last of ``days`` and the look-back before them, as a plain
    range that reaches the scan of the stored facts."""
    first, last = days.agg(F.min("report_dt"), F.max("report_dt")).first()
    if first is None:
        return facts.limit(0)
    start = dt.datetime.combine(first, dt.time()) - dt.timedelta(seconds=lookback_s)
    end = dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)
    return facts.where((F.col("trans_date") >= F.lit(str(start)).cast("timestamp_ntz"))
                       & (F.col("trans_date") < F.lit(str(end)).cast("timestamp_ntz")))


def _successes_ever(wh: Warehouse, days: DataFrame) -> DataFrame:
    return (_since(wh.fact_spans, days).where(F.col("oper_result") == SUCCESS)
            .withColumn("report_dt", F.col("trans_date").cast("date"))
            # one row per report day
            .join(F.broadcast(days), "report_dt"))


def successes(wh: Warehouse, days: DataFrame) -> DataFrame:
    """The successful transactions of the report days, with the columns of ``days``."""
    return (_successes_ever(wh, days).where(_visible()).select("trans_id", "trans_date", "card_num", "amt", *days.columns))


def _in_force() -> F.Column:
    return ((F.col("t.card_num") == F.col("k.card_num"))
            & F.col("t.trans_date").between(F.col("k.effective_from"), F.col("k.effective_to")))


def with_holders(wh: Warehouse, transactions: DataFrame, replay: bool) -> DataFrame:
    """``transactions`` joined to the card, account and holder versions in force at their time
    (card and holder live, the account live or deleted)."""
    chain = card_chain(wh, replay).alias("k")
    cond = _in_force()
    if replay:
        cond = cond & (F.col("k.sys_from") <= F.col("t.report_run")) & (F.col("k.sys_to") > F.col("t.report_run"))
    return transactions.alias("t").join(chain, cond).select("t.*", *HOLDER_COLUMNS).withColumnRenamed("trans_date", "event_dt")


def enrich(wh: Warehouse, days: DataFrame, replay: bool) -> DataFrame:
    """Each successful transaction of a report day with the card, account and holder versions in
    force at its time."""
    return with_holders(wh, successes(wh, days), replay).select(*ENRICHED_COLUMNS, "report_dt", "card_num", "amt")


def city_resolved(facts: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """Facts with the city of their terminal as of their own time (NULL when the terminal
    has no live version then); only successful rows get one."""
    resolved = point_in_time_join(facts, terminal_history, "terminal", "terminal_id", "trans_date",
                                  ["terminal_city"], how="left", live_only=True)
    return resolved.withColumn("city", F.when(F.col("oper_result") == SUCCESS, F.col("terminal_city"))).drop("terminal_city")


def _look_back_slots(wh: Warehouse, days: DataFrame, lookback_s: int) -> DataFrame:
    facts = city_resolved(_since(wh.fact_spans, days, lookback_s), wh.terminal_history)
    return slotted(facts, lookback_s, days)


def _targets(slots: DataFrame) -> DataFrame:
    return (rule_features(slots).where(F.col("is_target") & (F.col("oper_result") == SUCCESS) & F.col("trans_id").isNotNull())
            .withColumnRenamed("slot_dt", "report_dt").withColumn("trans_date", from_epoch_seconds("ts_s")))


def look_back_features(wh: Warehouse, days: DataFrame, lookback_s: int = MULTI_CITY_SECONDS) -> DataFrame:
    """Successful transactions of report days that a look-back rule may flag, with what the rules
    read, good for look-backs of up to ``lookback_s`` seconds. One without an id is never flagged."""
    rows = _look_back_slots(wh, days, lookback_s).where(_visible())
    return _targets(suspect_slots(rows.select(*LOOK_BACK_COLUMNS)))


def _with_rule_flags(features: DataFrame, *also: str) -> DataFrame:
    return features.select("trans_id", "report_dt", multi_city_flag().alias("multi_city"), probing_flag().alias("probing"),
                           "card_num", "trans_date", "amt", *also)


def rule_flags(wh: Warehouse, days: DataFrame) -> DataFrame:
    """(trans_id, report_dt, multi_city, probing) for successful transactions of report days that
    either rule may flag, with their card, time and amount."""
    return _with_rule_flags(look_back_features(wh, days))


def _alerts(rows: DataFrame, times: dict[int, F.Column], *also: str) -> DataFrame:
    """One alert of each rule for each time that it applies to a row, with the columns ``also``."""
    kinds = F.flatten(F.array(*(F.array_repeat(F.lit(rule).cast("smallint"), n.cast("int")) for rule, n in times.items())))
    return rows.withColumn("event_type", F.explode(kinds)).select(*REPORT_COLUMNS, *also)


def blacklist_matches(enriched: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Left join of enriched rows to blacklist entries of their passport dated on or
    before the report day: one row per entry, or one row with NULL entry_dt."""
    e = enriched.alias("e")
    b = blacklist.select("passport_num", "entry_dt").alias("b")
    cond = (F.col("e.passport") == F.col("b.passport_num")) & (F.col("b.entry_dt") <= F.col("e.report_dt"))
    return e.join(b, cond, "left").select("e.*", F.col("b.entry_dt").alias("entry_dt"))


def with_bad_passports(enriched: DataFrame, blacklist: DataFrame) -> DataFrame:
    """``enriched`` with ``bad_passport``, how often rule 1 applies: once per blacklist entry in
    force, else once when the passport expired before the report day (a NULL validity never
    expires). Entries are first counted per passport and day, so no row is repeated."""
    listed = (blacklist.groupBy("passport_num", "entry_dt").agg(F.count("*").alias("n"))
              .groupBy("passport_num").agg(F.collect_list(F.struct("entry_dt", "n")).alias("listed")))
    in_force = F.filter("listed", lambda e: e["entry_dt"] <= F.col("report_dt"))
    entries = F.coalesce(F.aggregate(in_force, F.lit(0).cast("long"), lambda total, e: total + e["n"]), F.lit(0))
    expired = F.coalesce(F.col("passport_valid_to") < F.col("report_dt"), F.lit(False))
    return (enriched.join(listed, F.col("passport") == F.col("passport_num"), "left")
            .withColumn("bad_passport", F.greatest(entries, expired.cast("long"))).drop("passport_num", "listed"))


def account_invalid() -> F.Column:
    """Rule 2: the account expired before the report day or was deleted by then."""
    return (F.coalesce(F.col("acc_valid_to") < F.col("report_dt"), F.lit(False))
            | F.coalesce(F.col("acc_deleted_flg") == "Y", F.lit(False)))


def bad_passport_alerts(enriched: DataFrame, blacklist: DataFrame) -> DataFrame:
    """The alerts of rule 1."""
    return _alerts(with_bad_passports(enriched, blacklist), {RULE_BAD_PASSPORT: F.col("bad_passport")})


def invalid_account_alerts(enriched: DataFrame) -> DataFrame:
    """The alerts of rule 2."""
    return _alerts(enriched, {RULE_INVALID_ACCOUNT: account_invalid()})


def look_back_alerts(enriched: DataFrame, flags: DataFrame, rule: int) -> DataFrame:
    """The alerts of rule 3 or 4."""
    hit = "multi_city" if rule == RULE_MULTI_CITY else "probing"
    return _alerts(enriched.join(flags.where(hit).select("trans_id", "report_dt", hit), ["trans_id", "report_dt"]), {rule: F.col(hit)})


def rule_hits(wh: Warehouse, days: DataFrame, replay: bool) -> DataFrame:
    """Enriched transactions of the report days with what each rule says of them:
    ``bad_passport`` (a count), ``invalid_account``, ``multi_city`` and ``probing``."""
    flags = rule_flags(wh, days).where("multi_city or probing").select("trans_id", "report_dt", "multi_city", "probing")
    return (with_bad_passports(enrich(wh, days, replay), wh.blacklist)
            .withColumn("invalid_account", account_invalid())
            .join(flags, ["trans_id", "report_dt"], "left").fillna(False, ["multi_city", "probing"]))


def original_alerts(wh: Warehouse, replay: bool, days=None) -> DataFrame:
    """Original alerts (report_dt = event day) of every report day under all four rules.

    Transactions that a look-back rule flags are few. They come a second time, for these rules alone,
    so that both kinds find their holders in one join and none has to be found again by its id."""
    days = report_days(wh, replay, days)
    flagged = (rule_flags(wh, days).where("multi_city or probing")
               .join(F.broadcast(days), "report_dt").withColumn("again", F.lit(True)))
    rows = _with_flagged(successes(wh, days), flagged)
    return _all_alerts(with_holders(wh, rows, replay), wh.blacklist)


def _with_flagged(rows: DataFrame, flagged: DataFrame) -> DataFrame:
    no = F.lit(False)
    return rows.withColumns({"multi_city": no, "probing": no, "again": no}).unionByName(flagged)


def _all_alerts(rows: DataFrame, blacklist: DataFrame, *also: str) -> DataFrame:
    first = ~F.col("again")
    return _alerts(with_bad_passports(rows, blacklist), {
        RULE_BAD_PASSPORT: F.when(first, F.col("bad_passport")).otherwise(0), RULE_INVALID_ACCOUNT: first & account_invalid(),
        RULE_MULTI_CITY: F.col("multi_city"), RULE_AMOUNT_PROBING: F.col("probing")}, *also)


def alerts_of_both_readings(wh: Warehouse) -> DataFrame:
    """Original alerts of every report day with ``reported`` and ``recomputed``: whether the replay
    and the backfill make them.

    The two readings differ in few rows, so transactions are looked back on and find their
    holders once for both. An alert of both comes as one row, or as one of each."""
    days = report_days(wh, replay=True)
    readings = ("reported", "recomputed")
    held = {"reported": _visible(), "recomputed": F.col("conflict_run").isNull()}
    rows = (_successes_ever(wh, days).withColumns(held).where("reported or recomputed")
            .select("trans_id", "trans_date", "card_num", "amt", *days.columns, *readings))
    slots = _look_back_slots(wh, days, MULTI_CITY_SECONDS).withColumns(held).where("reported or recomputed")
    apart = read_apart(suspect_slots(slots.select(*LOOK_BACK_COLUMNS, *readings)), *readings)
    flagged = (_with_rule_flags(_targets(apart), *readings).where("multi_city or probing")
               .join(F.broadcast(days), "report_dt").withColumn("again", F.lit(True)))
    t = _with_flagged(rows, flagged).alias("t")
    k = card_chain(wh, replay=True).alias("k")
    as_stored = (F.col("k.sys_from") <= F.col("t.report_run")) & (F.col("k.sys_to") > F.col("t.report_run"))
    reported = F.col("t.reported") & as_stored
    recomputed = F.col("t.recomputed") & (F.col("k.sys_to") == F.expr(OPEN_SQL))
    with_both = t.join(k, _in_force() & (reported | recomputed)).select(
        *(f"t.{c}" for c in rows.columns if c not in (*readings, "trans_date")), "t.multi_city", "t.probing", "t.again",
        F.col("t.trans_date").alias("event_dt"), *HOLDER_COLUMNS, reported.alias("reported"), recomputed.alias("recomputed"))
    return _all_alerts(with_both, wh.blacklist, *readings)


def cumulative_report(originals: DataFrame, snapshot_days: DataFrame) -> DataFrame:
    """Snapshot of each report day: the originals of that day and every earlier one.

    ``snapshot_days`` has one row per report date (bounded by the calendar): each day's list of
    the dates from it on is broadcast. The output is as large as the report itself."""
    later = Window.orderBy("report_dt").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    s = snapshot_days.select("report_dt", F.collect_list("report_dt").over(later).alias("reports"))
    return (originals.join(F.broadcast(s), "report_dt").withColumn("report_dt", F.explode("reports"))
            .select(*REPORT_COLUMNS))
