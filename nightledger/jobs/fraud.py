"""Jobs of the fraud report: enrichment, the four rules, snapshots and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.config import MULTI_CITY_SECONDS, PROBING_SECONDS, SUCCESS
from nightledger.jobs.common import as_date, as_datetime, last_loaded_day, last_run, warehouse
from nightledger.operators.lookback import city_counts, rule_features, slotted, total_before
from nightledger.operators.temporal import point_in_time_join
from nightledger.plans import report as rep
from nightledger.plans.checks import report_containment
from nightledger.storage import DayPartitions, new_work_dir


def _day(wh, day):
    return as_date(day) if day is not None else last_loaded_day(wh)


def enrich_transactions(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Successful transactions of ``day`` with the card, account and holder in force."""
    wh = warehouse(spark, tables_dir)
    d = rep.given_days(wh, [_day(wh, day)])
    return rep.enrich(wh, d, replay=False).select(*rep.ENRICHED_COLUMNS)


def _rule(spark, tables_dir, day, which: int) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    d = rep.given_days(wh, [_day(wh, day)])
    enriched = rep.enrich(wh, d, replay=False)
    if which == 1:
        return rep.bad_passport_alerts(enriched, wh.blacklist)
    if which == 2:
        return rep.invalid_account_alerts(enriched)
    return rep.look_back_alerts(enriched, rep.rule_flags(wh, d), which)


def fraud_bad_passport(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Rule 1 for one day: blacklisted or expired passport."""
    return _rule(spark, tables_dir, day, 1)


def fraud_invalid_account(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Rule 2 for one day: expired or deleted account."""
    return _rule(spark, tables_dir, day, 2)


def fraud_multi_city(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Rule 3 for one day: the card was used in more than one city within the hour."""
    return _rule(spark, tables_dir, day, 3)


def fraud_amount_probing(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Rule 4 for one day: three falling failed attempts within 20 minutes, then a smaller success."""
    return _rule(spark, tables_dir, day, 4)


def report_carry_forward(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Every earlier loaded day's original alerts, copied into the report of ``day``."""
    wh = warehouse(spark, tables_dir)
    d = _day(wh, day)
    earlier = [x for x in wh.loaded_days if x < d]
    if not earlier:
        return rep.original_alerts(wh, replay=False, days=[]).limit(0)
    return rep.original_alerts(wh, replay=False, days=earlier).withColumn("report_dt", F.lit(d))


def _stored_report(spark: SparkSession, report: DataFrame, days: list, store: str | None) -> DataFrame:
    """Write the report partitions of ``days`` as a unit and return them as stored."""
    held = DayPartitions(spark, store or new_work_dir(spark, "report"), "report_dt")
    held.replace(report, days)
    return held.read(report.schema).where(F.col("report_dt").isin(*map(F.lit, days)))


def fraud_report_for_day(spark: SparkSession, tables_dir: str, day=None, store: str | None = None) -> DataFrame:
    """The cumulative report snapshot of ``day``: its alerts plus every earlier one. It replaces the
    day's partition in the report folder ``store`` (a fresh one if not given)."""
    wh = warehouse(spark, tables_dir)
    d = _day(wh, day)
    days = [x for x in wh.loaded_days if x <= d]
    report = rep.original_alerts(wh, replay=False, days=days).withColumn("report_dt", F.lit(d))
    return _stored_report(spark, report, [d], store)


def fraud_report_backfill(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Report snapshots of every loaded day in one pass on the final tables, each replacing its
    day's partition in the report folder ``store`` (a fresh one if not given)."""
    wh = warehouse(spark, tables_dir)
    originals = rep.original_alerts(wh, replay=False)
    return _stored_report(spark, rep.cumulative_report(originals, rep.report_days(wh, replay=False)), wh.loaded_days, store)


def replay_all_runs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The stored report after every nightly run: each day reported on the tables as they
    stood after the run that loaded it, written as that day's partition in the report folder
    ``store`` (a fresh one if not given)."""
    wh = warehouse(spark, tables_dir)
    originals = rep.original_alerts(wh, replay=True)
    return _stored_report(spark, rep.cumulative_report(originals, rep.report_days(wh, replay=True)), wh.loaded_days, store)


def _run_with_loads(wh, as_of):
    if as_of is not None:
        return as_datetime(as_of)
    runs = [r for _, r in wh.loads]
    return runs[-1] if runs else last_run(wh)


def _stored_night(spark, tables_dir, as_of, stop_after=None):
    """Bootstrap a store with the state before ``as_of``, then run the night at ``as_of``
    (stopping it once at ``stop_after`` and restarting it when given)."""
    from nightledger.plans.runner import NightlyStore, StoppedRun, bootstrap_store, run_night

    whole = warehouse(spark, tables_dir)
    run = _run_with_loads(whole, as_of)
    store = NightlyStore(spark, new_work_dir(spark, "nightly-store"))
    before = [r for r in whole.runs if r < run]
    if before:
        bootstrap_store(whole.left_by(before[-1]), store)
    wh = whole.left_by(run)
    if stop_after is not None:
        try:
            run_night(wh, store, run, stop_after=stop_after)
        except StoppedRun:
            pass
    days = run_night(wh, store, run)
    if not days:
        return store.spark.range(0).select(*[F.lit(None).cast(t).alias(c) for c, t in (
            ("event_dt", "timestamp_ntz"), ("passport", "string"), ("fio", "string"), ("phone", "string"),
            ("event_type", "smallint"), ("report_dt", "date"))])
    return (store.read("report").where(F.col("report_dt").isin(*[F.lit(d) for d in days]))
            .select(*rep.REPORT_COLUMNS))


def nightly_run(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Report rows written by the nightly run at ``as_of`` (default: the last run that
    loaded a day), executed on the stored state the earlier runs left."""
    return _stored_night(spark, tables_dir, as_of)


def resume_after_stop(spark: SparkSession, tables_dir: str, as_of=None, stop_after: str = "loads") -> DataFrame:
    """The run at ``as_of`` stopped after ``stop_after`` and started again: the report rows
    it writes, which equal those of an uninterrupted run."""
    return _stored_night(spark, tables_dir, as_of, stop_after=stop_after)


def point_in_time_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded transaction with the card version in force at its exact time."""
    wh = warehouse(spark, tables_dir)
    j = point_in_time_join(wh.facts, wh.cards, "card_num", "card_num", "trans_date",
                           ["account_num", "effective_from"], live_only=True)
    return j.select("trans_id", "trans_date", "card_num", "account_num", "effective_from")


def blacklist_lookup(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Blacklist entries in force on ``day`` for each enriched transaction of that day."""
    wh = warehouse(spark, tables_dir)
    d = rep.given_days(wh, [_day(wh, day)])
    return rep.blacklist_matches(rep.enrich(wh, d, replay=False), wh.blacklist).select("trans_id", "passport",
                                                                                        "entry_dt")


def city_count_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every successful transaction, the distinct cities of its card's successful
    transactions in the hour up to it."""
    wh = warehouse(spark, tables_dir)
    rows = slotted(rep.city_resolved(wh.facts, wh.terminal_history), MULTI_CITY_SECONDS)
    counted = city_counts(rows)
    return (counted.where(F.col("is_target") & (F.col("oper_result") == SUCCESS))
            .select("trans_id", "card_num", F.col("trans_date").alias("event_dt"), "city_count"))


def last_three_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three latest attempts before each successful transaction within 20 minutes."""
    wh = warehouse(spark, tables_dir)
    rows = slotted(wh.facts.withColumn("city", F.lit(None).cast("string")), PROBING_SECONDS)
    feats = rule_features(rows)
    feats = feats.withColumn("attempt_count", total_before(F.lit(1), PROBING_SECONDS))
    t = feats.where(F.col("is_target") & (F.col("oper_result") == SUCCESS) & (F.col("attempt_count") >= 3))
    lo = F.col("ts_s") - PROBING_SECONDS

    def attempt(rank: int) -> F.Column:
        a, b = (F.col("_prev")[f"lag{k}"] for k in (rank, rank + 1))
        before = F.when(b["ts"] >= lo, b["amt"])
        return F.struct(F.lit(rank).alias("attempt_rank"), a["id"].alias("attempt_trans_id"), a["amt"].alias("attempt_amt"),
                        F.coalesce(before, a["amt"] + F.lit(1)).cast("decimal(18,2)").alias("prev_amt"),
                        a["res"].alias("attempt_result"))

    return (t.select("trans_id", "attempt_count", F.explode(F.array(*map(attempt, (1, 2, 3)))).alias("attempt"))
            .select("trans_id", "attempt.*", F.col("attempt_count").cast("bigint")))


def unresolved_terminal_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful transactions whose terminal gives no city at their time, with why."""
    wh = warehouse(spark, tables_dir)
    succ = wh.facts.where(F.col("oper_result") == SUCCESS).alias("f")
    th = wh.terminal_history.alias("h")
    cover = (F.col("f.terminal") == F.col("h.terminal_id")) & F.col("f.trans_date").between(
        F.col("h.effective_from"), F.col("h.effective_to"))
    covering = succ.join(th, cover, "left").select("f.*", F.col("h.deleted_flg").alias("flg"),
                                                   F.col("h.terminal_city").alias("city"),
                                                   F.col("h.terminal_id").alias("hid"))
    known = wh.terminal_history.select(F.col("terminal_id").alias("terminal")).distinct()
    reason = (F.when(F.col("_known").isNull(), "unknown")
              .when(F.col("flg") == "Y", "deleted")
              .when(F.col("hid").isNull(), "not_yet")
              .when(F.col("city").isNull(), "null_city"))
    return (covering.join(known.withColumn("_known", F.lit(True)), "terminal", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("trans_id", "terminal", F.col("trans_date").alias("event_dt"), "reason"))


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful transactions that no live card, account or holder covers at their time."""
    wh = warehouse(spark, tables_dir)
    succ = wh.facts.where(F.col("oper_result") == SUCCESS)
    # A live card version with a NULL account still joins, so the join itself is marked.
    cards_live = wh.cards.where(F.col("deleted_flg") == "N").select(
        "card_num", "account_num", "effective_from", "effective_to", F.lit(True).alias("_hit"))
    c = point_in_time_join(succ, cards_live, "card_num", "card_num", "trans_date", ["account_num", "_hit"],
                           how="left", live_only=False, prefix="c_")
    a = point_in_time_join(c, wh.accounts.withColumn("_hit", F.lit(True)), "c_account_num", "account_num",
                           "trans_date", ["client", "_hit"], how="left", live_only=False, prefix="a_")
    h = point_in_time_join(a, wh.holders.withColumn("_hit", F.lit(True)), "a_client", "client_id", "trans_date",
                           ["_hit"], how="left", live_only=True, prefix="h_")
    reason = (F.when(F.col("c__hit").isNull(), "card").when(F.col("a__hit").isNull(), "account")
              .when(F.col("h__hit").isNull(), "holder"))
    return (h.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("trans_id", F.col("trans_date").alias("event_dt"), "card_num", "reason"))


def report_containment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks on the stored report: each snapshot holds the previous one and no future rows."""
    return report_containment(replay_all_runs(spark, tables_dir))


def report_snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per report date of the stored report, split into new and carried alerts."""
    r = replay_all_runs(spark, tables_dir)
    return (r.groupBy("report_dt")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("event_dt").cast("date") == F.col("report_dt")).alias("new"))
            .withColumn("carried", F.col("total") - F.col("new")))


def _originals(spark, tables_dir) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return rep.original_alerts(wh, replay=False)


def alerts_by_day_and_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of original alerts per event day and rule."""
    return (_originals(spark, tables_dir)
            .groupBy(F.col("event_dt").cast("date").alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("alerts")))


def top_alerted_passports(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The passports with the most original alerts (a top-k report)."""
    per = (_originals(spark, tables_dir).groupBy("passport")
           .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("event_type").cast("int").alias("rule_count")))
    order = [F.col("alerts").desc(), F.col("passport").asc_nulls_last()]
    # A distributed top-k; the ranking window then sees at most ``top`` rows.
    best = per.orderBy(*order).limit(top)
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.col("rank").cast("int"), "passport", "alerts", "rule_count"))


