"""Jobs over the arrival folder and the daily feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.config import FILE_MARK_START
from nightledger.functions.frames import small_frame
from nightledger.jobs.common import as_date, as_datetime, last_loaded_day, warehouse
from nightledger.plans import facts as facts_mod
from nightledger.plans import schedule
from nightledger.sources.manifest import file_manifest as classify_files
from nightledger.storage import DayPartitions, new_work_dir
from nightledger.tables import load_tables


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file with its feed and business date, or marked invalid."""
    return classify_files(load_tables(spark, tables_dir).feed_files)


def day_completeness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per business date with a valid file: which feeds arrived (by ``as_of``) and which are missing."""
    manifest = classify_files(load_tables(spark, tables_dir).feed_files)
    return schedule.day_completeness(manifest, None if as_of is None else as_datetime(as_of))


def loadable_days(spark: SparkSession, tables_dir: str, as_of=None, mark=FILE_MARK_START) -> DataFrame:
    """Days one run at ``as_of`` may load after the file ``mark``."""
    manifest = classify_files(load_tables(spark, tables_dir).feed_files)
    return schedule.loadable_days(manifest, None if as_of is None else as_datetime(as_of), as_date(mark))


def read_transaction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every validly named transaction file, typed, with ``parse_ok``."""
    t = load_tables(spark, tables_dir)
    lines = facts_mod.feed_rows(t.card_txns, classify_files(t.feed_files), "transactions")
    return facts_mod.parse_transaction_lines(lines)


def transaction_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of loaded days that cannot be stored as facts, with the reason."""
    return warehouse(spark, tables_dir).quarantine.select("file_name", "trans_id", "trans_date", "amt", "reason")


def _stored_days(spark: SparkSession, rows: DataFrame, days: list, store: str | None) -> DataFrame:
    held = DayPartitions(spark, store or new_work_dir(spark, "facts"), "file_date")
    held.replace(rows, days)
    return held.read(rows.schema)


def load_transaction_facts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Typed, deduplicated transaction facts of every loaded day, stored by file day in the folder
    ``store`` (a fresh one if not given). Loading a day again replaces it."""
    wh = warehouse(spark, tables_dir)
    facts = facts_mod.transaction_facts(wh.classified_lines).select(*facts_mod.FACT_COLUMNS)
    return _stored_days(spark, facts, wh.loaded_days, store)


def blacklist_daily_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of each valid blacklist workbook dated on its own day (no load gating)."""
    t = load_tables(spark, tables_dir)
    return facts_mod.blacklist_daily_delta(t.blacklist_rows, classify_files(t.feed_files))


def load_blacklist_facts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Blacklist entries of loaded days, dated on their workbook's day, stored by that day as
    :func:`load_transaction_facts` does."""
    wh = warehouse(spark, tables_dir)
    return _stored_days(spark, wh.blacklist, wh.loaded_days, store).select("passport_num", "entry_dt")


def blacklist_as_of(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Passports on the blacklist on ``day`` (the last loaded day by default), with the first
    day each was listed."""
    wh = warehouse(spark, tables_dir)
    return facts_mod.blacklist_as_of(wh.blacklist, as_date(day) if day is not None else last_loaded_day(wh))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, loaded and skipped per valid feed file of a loaded day."""
    wh = warehouse(spark, tables_dir)
    return facts_mod.load_counts(wh.tables, wh.manifest, wh.schedule, wh.classified_lines)


def read_terminal_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid terminal workbook as a dated snapshot of distinct rows."""
    t = load_tables(spark, tables_dir)
    return facts_mod.terminal_snapshots(t.terminal_snapshots, classify_files(t.feed_files))


def terminal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned terminal history from the loaded days' snapshots."""
    return warehouse(spark, tables_dir).terminal_history


def terminal_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each loaded day after the first, its snapshot rows that differ from the
    terminals open (live) after the previous loaded day."""
    wh = warehouse(spark, tables_dir)
    days = wh.loaded_days
    pairs = small_frame(spark, list(zip(days[1:], days[:-1])), "file_date date, prev_date date")
    snap = wh.terminal_snapshots.join(F.broadcast(pairs), "file_date").alias("s")
    hist = wh.terminal_history.where(F.col("deleted_flg") == "N").alias("h")
    prev_midnight = F.col("s.prev_date").cast("timestamp_ntz")
    same = F.col("s.terminal_id").eqNullSafe(F.col("h.terminal_id")) \
        & prev_midnight.between(F.col("h.effective_from"), F.col("h.effective_to"))
    for c in ("terminal_type", "terminal_city", "terminal_address"):
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}"))
    return snap.join(hist, same, "left_anti").select("file_date", *facts_mod.TERMINAL_COLUMNS)


def pending_report_days(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Days loaded but not yet reported when the run at ``as_of`` stops before reporting:
    the days that run loads, oldest first."""
    wh = warehouse(spark, tables_dir)
    runs = [r for _, r in wh.loads]
    run = as_datetime(as_of) if as_of is not None else (runs[-1] if runs else wh.runs[-1])
    rows = [(d,) for d, r in wh.loads if r == run]
    return small_frame(spark, rows, "load_dt date").orderBy("load_dt")


