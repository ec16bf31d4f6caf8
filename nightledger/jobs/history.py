"""Jobs over the versioned histories of holders, accounts, cards and terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions import ntz_lit
from nightledger.functions.frames import small_frame
from nightledger.jobs.common import as_date, as_datetime, last_loaded_day, last_run, warehouse
from nightledger.operators.scd2 import final_history, inserted_versions, rebuild_timelines
from nightledger.plans.checks import history_problems
from nightledger.sources.pulls import ACCOUNTS, CARDS, SOURCES, conform_pull_rows, extract_keys, key_problems
from nightledger.tables import load_tables


def sync_holder_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder history with delete markers after applying every holder pull in order."""
    return warehouse(spark, tables_dir).holders


def sync_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account history with delete markers after applying every account pull in order."""
    return warehouse(spark, tables_dir).accounts


def sync_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card history with delete markers after applying every card pull in order."""
    return warehouse(spark, tables_dir).cards


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account pull, the staged rows that became new versions."""
    bt = warehouse(spark, tables_dir).bitemporal(ACCOUNTS)
    return (inserted_versions(bt, ACCOUNTS.columns).where(F.col("deleted_flg") == "N")
            .select(F.col("inserted_at").alias("pulled_at"), "account_num", "valid_to", "client",
                    F.col("effective_from").alias("start_dt")))


def scd2_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card pull, the delete markers of cards that vanished from the source."""
    bt = warehouse(spark, tables_dir).bitemporal(CARDS)
    return (inserted_versions(bt, CARDS.columns).where(F.col("deleted_flg") == "Y")
            .select(F.col("inserted_at").alias("pulled_at"), "card_num", "account_num", "effective_from",
                    "deleted_flg"))


def extract_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card pull, the rows changed since the mark, as the run stages them."""
    d = warehouse(spark, tables_dir).delta(CARDS)
    return d.select("pulled_at", "card_num", "account_num", F.col("change_time").alias("start_dt"))


def extract_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live trimmed keys of every pull of every source."""
    t = load_tables(spark, tables_dir)
    out = None
    for spec in SOURCES:
        part = extract_keys(getattr(t, spec.table), spec)
        out = part if out is None else out.unionByName(part)
    return out


def key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that are NULL or repeated within one pull; such pulls are not synced."""
    t = load_tables(spark, tables_dir)
    out = None
    for spec in SOURCES:
        part = key_problems(getattr(t, spec.table), spec)
        out = part if out is None else out.unionByName(part)
    return out


def advance_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-water mark of every source after all runs."""
    wh = warehouse(spark, tables_dir)
    out = None
    for spec in SOURCES:
        part = wh.staged(spec).agg(F.max("change_time").alias("mark")).select(
            F.lit(spec.name).alias("source"), "mark")
        out = part if out is None else out.unionByName(part)
    last = wh.loaded_days[-1] if wh.loaded_days else None
    files = small_frame(spark, [("files", last)], "source string, d date").select(
        "source", F.coalesce(F.col("d").cast("timestamp_ntz"),
                             F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")).alias("mark"))
    return out.unionByName(files)


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the four histories: reversed, gaps or overlaps, open count, bad flags."""
    wh = warehouse(spark, tables_dir)
    return (history_problems(wh.holders, "holders", "client_id")
            .unionByName(history_problems(wh.accounts, "accounts", "account_num"))
            .unionByName(history_problems(wh.cards, "cards", "card_num"))
            .unionByName(history_problems(wh.terminal_history, "terminals", "terminal_id")))


def rebuild_key_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account history rebuilt from every version ever inserted, whatever their order."""
    bt = warehouse(spark, tables_dir).bitemporal(ACCOUNTS)
    return rebuild_timelines(inserted_versions(bt, ACCOUNTS.columns), "account_num", ACCOUNTS.columns)


def full_resync_history(spark: SparkSession, tables_dir: str, pull=None) -> DataFrame:
    """Account history where one pull is extracted in full, taking changes the mark had
    skipped. Defaults to the middle accepted pull."""
    wh = warehouse(spark, tables_dir)
    accepted, _ = wh.pull_plan(ACCOUNTS)
    if pull is None and not accepted:
        return wh.accounts
    at = as_datetime(pull) if pull is not None else accepted[len(accepted) // 2]
    return final_history(wh.bitemporal(ACCOUNTS, full_at=at), ACCOUNTS.columns)


def dimension_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source pull: keys added, removed, changed or only touched since the previous pull."""
    t = load_tables(spark, tables_dir)
    out = None
    for spec in SOURCES:
        rows = conform_pull_rows(getattr(t, spec.table), spec).where(F.col(spec.key).isNotNull())
        pulls = rows.select("pulled_at").distinct()
        order = Window.orderBy("pulled_at")
        # one row per pull of this source
        pull_idx = pulls.withColumn("idx", F.row_number().over(order))
        r = rows.join(F.broadcast(pull_idx), "pulled_at")
        values = [c for c in spec.columns if c != spec.key]
        cur = r.select(F.col(spec.key).alias("k"), "idx", "pulled_at",
                       F.struct(*values).alias("v"), F.col("update_dt").alias("u"))
        prev = r.select(F.col(spec.key).alias("k"), (F.col("idx") + 1).alias("idx"),
                        F.struct(*values).alias("pv"), F.col("update_dt").alias("pu"))
        both = cur.join(prev, ["k", "idx"], "full_outer")
        status = (F.when(F.col("pv").isNull() & F.col("v").isNotNull(), "added")
                  .when(F.col("v").isNull(), "removed")
                  .when(~F.col("v").eqNullSafe(F.col("pv")), "changed")
                  .when(~F.col("u").eqNullSafe(F.col("pu")), "touched"))
        counted = (both.withColumn("status", status)
                   .groupBy("idx").agg(*[F.count_distinct(F.when(F.col("status") == s, F.col("k"))).alias(s)
                                         for s in ("added", "removed", "changed", "touched")]))
        part = (pull_idx.where(F.col("idx") > 1).join(counted, "idx", "left")
                .select(F.lit(spec.name).alias("source"), "pulled_at",
                        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s)
                          for s in ("added", "removed", "changed", "touched")]))
        out = part if out is None else out.unionByName(part)
    return out


def _covering(df: DataFrame, t) -> DataFrame:
    return df.where((F.col("effective_from") <= t) & (F.col("effective_to") >= t))


def history_as_of(spark: SparkSession, tables_dir: str, t=None) -> DataFrame:
    """The card, account and holder chain at moment ``t`` (default: the last run)."""
    wh = warehouse(spark, tables_dir)
    tt = ntz_lit(as_datetime(t) if t is not None else last_run(wh))
    cards = _covering(wh.cards, tt).where(F.col("deleted_flg") == "N").select("card_num", "account_num")
    accts = _covering(wh.accounts, tt).select("account_num", "valid_to", F.col("deleted_flg").alias("account_deleted_flg"),
                                              "client")
    holders = _covering(wh.holders, tt).where(F.col("deleted_flg") == "N").select(
        F.col("client_id").alias("client"), F.col("passport_num").alias("holder_passport"))
    chain = cards.join(accts, "account_num", "left")
    return (chain.join(holders, chain["client"].eqNullSafe(holders["client"]) & chain["client"].isNotNull(), "left")
            .select("card_num", "account_num", "valid_to", "account_deleted_flg", chain["client"].alias("client"),
                    "holder_passport"))


def _moves(history: DataFrame, key: str, col: str, at_name: str, from_name: str, to_name: str,
           extra: tuple = ()) -> DataFrame:
    live = history.where(F.col("deleted_flg") == "N")
    w = Window.partitionBy(key).orderBy("effective_from")
    prev = F.lag(col).over(w)
    has_prev = F.lag("effective_from").over(w).isNotNull()
    cols = [F.lag(c).over(w).alias(f"old_{c}") for c in extra] + [F.col(c).alias(f"new_{c}") for c in extra]
    return (live.select(key, "effective_from", F.col(col).alias(to_name), prev.alias(from_name),
                        has_prev.alias("_has_prev"), *cols)
            .where(F.col("_has_prev") & ~F.col(from_name).eqNullSafe(F.col(to_name)))
            .withColumnRenamed("effective_from", at_name).drop("_has_prev"))


def card_account_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards re-pointed to another account, with the moment and both accounts."""
    m = _moves(warehouse(spark, tables_dir).cards, "card_num", "account_num", "moved_at", "from_account", "to_account")
    return m.select("card_num", "moved_at", "from_account", "to_account")


def passport_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders whose passport number changed, with old and new numbers and validity."""
    m = _moves(warehouse(spark, tables_dir).holders, "client_id", "passport_num", "renewed_at", "old_passport",
               "new_passport", extra=("passport_valid_to",))
    return m.select("client_id", "renewed_at", "old_passport", "new_passport",
                    F.col("old_passport_valid_to").alias("old_valid_to"),
                    F.col("new_passport_valid_to").alias("new_valid_to"))


def terminal_city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals whose city changed between consecutive live versions."""
    m = _moves(warehouse(spark, tables_dir).terminal_history, "terminal_id", "terminal_city", "moved_at",
               "from_city", "to_city")
    return m.select("terminal_id", "moved_at", "from_city", "to_city")


def expiring_documents(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Passports and accounts whose validity ends within 30 days of ``day``, as the
    histories stood at its last second (default: the last loaded day)."""
    wh = warehouse(spark, tables_dir)
    d = as_date(day) if day is not None else last_loaded_day(wh)
    t = ntz_lit(d) + F.expr("INTERVAL 86399 SECONDS")
    lo, hi = F.lit(d), F.date_add(F.lit(d), 30)
    holders = (_covering(wh.holders, t).where((F.col("deleted_flg") == "N")
                                              & F.col("passport_valid_to").between(lo, hi))
               .select(F.lit("passport").alias("kind"), F.col("client_id").alias("id"),
                       F.col("passport_valid_to").alias("valid_to")))
    accts = (_covering(wh.accounts, t).where((F.col("deleted_flg") == "N") & F.col("valid_to").between(lo, hi))
             .select(F.lit("account").alias("kind"), F.col("account_num").alias("id"), "valid_to"))
    return holders.unionByName(accts)


def holder_portfolio_as_of(spark: SparkSession, tables_dir: str, t=None) -> DataFrame:
    """Per live holder at ``t``: live accounts and live cards (default: the last run)."""
    wh = warehouse(spark, tables_dir)
    tt = ntz_lit(as_datetime(t) if t is not None else last_run(wh))
    holders = _covering(wh.holders, tt).where(F.col("deleted_flg") == "N").select("client_id").distinct()
    accts = _covering(wh.accounts, tt).where(F.col("deleted_flg") == "N").select(
        F.col("client").alias("client_id"), "account_num")
    cards = _covering(wh.cards, tt).where(F.col("deleted_flg") == "N").select("account_num", "card_num")
    n_accts = accts.groupBy("client_id").agg(F.count(F.lit(1)).alias("accounts"))
    n_cards = accts.join(cards, "account_num").groupBy("client_id").agg(F.count(F.lit(1)).alias("cards"))
    return (holders.join(n_accts, "client_id", "left").join(n_cards, "client_id", "left")
            .select("client_id", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards")))


