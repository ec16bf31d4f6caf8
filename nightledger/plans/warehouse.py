"""The warehouse derived from the input tables: load plan, facts and histories.

:class:`Warehouse` names every intermediate table of the nightly job once, as a lazy
DataFrame, so the report, the checks and the monitoring queries share one definition.
Only metadata reaches the driver: the run times and the per-date feed arrivals (one row
per run or business date), from which the load plan is made.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import FILE_MARK_START
from nightledger.functions import ntz_lit
from nightledger.functions.frames import small_frame
from nightledger.operators.scd2 import (
    final_history,
    history_from_pulls,
    history_from_snapshots,
    pull_marks,
    staged_rows,
)
from nightledger.plans import facts as facts_mod
from nightledger.plans.schedule import feed_arrivals, plan_loads, schedule_frame
from nightledger.sources.manifest import file_manifest
from nightledger.sources.pulls import CARDS, HOLDERS, ACCOUNTS, SourceSpec, conform_pull_rows, repeated_keys
from nightledger.storage import materialize
from nightledger.tables import Tables

_EPOCH = dt.datetime(1970, 1, 1)
TERMINAL_KEY = "terminal_id"


def to_epoch(t: dt.datetime) -> int:
    return int((t - _EPOCH).total_seconds())


class Warehouse:
    """Warehouse tables over one set of input tables.

    The stored tables (facts, histories, terminal history) are
    materialized once when first used, since the report, the checks and the rules all read
    them. ``until`` limits the replay to runs at or before that time (the state a nightly
    run at that time leaves behind)."""

    def __init__(self, tables: Tables, until: dt.datetime | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.until = until
        self._histories: dict = {}
        self._repeated: dict = {}

    def left_by(self, run: dt.datetime) -> Warehouse:
        """The warehouse that the runs up to ``run`` leave behind. What is known of the files and of
        each pull is taken over, not read again."""
        earlier = Warehouse(self.tables, until=run)
        earlier.listing = self.listing
        earlier._pull_listing = {name: tuple([t for t in times if t <= run] for times in plan) for name, plan in self._pull_listing.items()}
        earlier._repeated = {name: keys.where(F.col("pulled_at") <= ntz_lit(run)) for name, keys in self._repeated.items()}
        return earlier

    # ----- files -------------------------------------------------------------------------
    @cached_property
    def listing(self) -> list:
        """The classified arrival-folder listing: one small row per file."""
        return file_manifest(self.tables.feed_files).collect()

    @cached_property
    def manifest(self) -> DataFrame:
        """The listing as a DataFrame, materialized so that joins with the feeds do not
        re-derive the name checks on every feed row."""
        schema = file_manifest(self.tables.feed_files).schema
        return small_frame(self.spark, [tuple(r) for r in self.listing], schema)

    @cached_property
    def _pull_listing(self) -> dict:
        """Per source, its pull times and whether each may be synced.
        One row per pull of each source, read in one job."""
        parts = None
        for spec in (HOLDERS, ACCOUNTS, CARDS):
            pulls = self.pulls(spec)
            bad = self.repeated(spec).where(F.col("differing") & F.lit(not spec.sets_aside)).select("pulled_at").distinct()
            part = (pulls.select("pulled_at").distinct()
                    .join(bad.withColumn("rejected", F.lit(True)), "pulled_at", "left")
                    .select(F.lit(spec.name).alias("source"), "pulled_at",
                            F.coalesce("rejected", F.lit(False)).alias("rejected")))
            parts = part if parts is None else parts.unionByName(part)
        out: dict = {spec.name: ([], []) for spec in (HOLDERS, ACCOUNTS, CARDS)}
        for r in parts.collect():
            out[r["source"]][1 if r["rejected"] else 0].append(r["pulled_at"])
        return {k: (sorted(a), sorted(b)) for k, (a, b) in out.items()}

    @cached_property
    def runs(self) -> list[dt.datetime]:
        """Nightly run times: every pulled_at of the three sources, ascending."""
        return sorted({t for acc, rej in self._pull_listing.values() for t in acc + rej})

    @cached_property
    def loads(self) -> list[tuple[dt.date, dt.datetime]]:
        """(file_date, run that loaded it), in load order."""
        return plan_loads(feed_arrivals(self.listing), self.runs, FILE_MARK_START)

    @cached_property
    def loaded_days(self) -> list[dt.date]:
        return [d for d, _ in self.loads]

    @cached_property
    def schedule(self) -> DataFrame:
        """(file_date, load_run): one row per loaded day."""
        return schedule_frame(self.spark, self.loads)

    @cached_property
    def transaction_lines(self) -> DataFrame:
        return facts_mod.feed_rows(self.tables.card_txns, self.manifest, "transactions", self.schedule)

    @cached_property
    def classified_lines(self) -> DataFrame:
        return facts_mod.classify_transaction_lines(self.transaction_lines)

    @cached_property
    def fact_spans(self) -> DataFrame:
        """Every transaction that ever was a fact, with the runs between which it counted:
        ``load_run`` stored it, and in ``conflict_run`` a differing line of its id arrived."""
        # One row per loaded day.
        conflicts = F.broadcast(self.schedule.toDF("conflict_day", "conflict_run"))
        return materialize(facts_mod.transaction_facts(self.classified_lines, ever=True)
                           .join(F.broadcast(self.schedule), "file_date").join(conflicts, "conflict_day", "left")
                           .select(*facts_mod.FACT_COLUMNS, "content", "load_run", "conflict_run"), "facts")

    @property
    def facts(self) -> DataFrame:
        """Transaction facts of every loaded day, with ``load_run``, the run that stored them."""
        return self.fact_spans.where("conflict_run is null").drop("conflict_run")

    @cached_property
    def quarantine(self) -> DataFrame:
        return facts_mod.transaction_quarantine(self.classified_lines)

    @cached_property
    def blacklist(self) -> DataFrame:
        """Blacklist facts: (passport_num, entry_dt, file_date) of loaded days' workbooks."""
        return facts_mod.blacklist_daily_delta(self.tables.blacklist_rows, self.manifest, self.schedule)

    @cached_property
    def terminal_snapshots(self) -> DataFrame:
        return facts_mod.terminal_snapshots(self.tables.terminal_snapshots, self.manifest, self.schedule)

    @cached_property
    def terminal_history(self) -> DataFrame:
        return materialize(history_from_snapshots(self.terminal_snapshots, self.loaded_days, TERMINAL_KEY,
                                                  facts_mod.TERMINAL_COLUMNS), "terminal-history")

    # ----- source tables ----------------------------------------------------------------
    def pulls(self, spec: SourceSpec) -> DataFrame:
        df = getattr(self.tables, spec.table)
        if self.until is not None:
            df = df.where(F.col("pulled_at") <= F.lit(self.until.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
        return df

    def repeated(self, spec: SourceSpec) -> DataFrame:
        """Keys that occur more than once in a pull of one source, and whether their rows differ."""
        if spec.name not in self._repeated:
            self._repeated[spec.name] = materialize(repeated_keys(self.pulls(spec), spec), f"{spec.name}-repeated")
        return self._repeated[spec.name]

    def pull_plan(self, spec: SourceSpec) -> tuple[list[dt.datetime], list[dt.datetime]]:
        """(accepted pull times, rejected pull times) of one source, ascending.
        A pull of accounts or cards is rejected when a trimmed key has differing rows in it."""
        return self._pull_listing[spec.name]

    def staged(self, spec: SourceSpec) -> DataFrame:
        """Conformed rows of the accepted pulls, one for each key, NULL keys removed. Identical
        rows count once. A key set aside for differing rows keeps one row without a change
        time: it is present, but nothing is taken from it."""
        accepted, rejected = self.pull_plan(spec)
        rows = conform_pull_rows(self.pulls(spec), spec).where(F.col(spec.key).isNotNull())
        if not self.repeated(spec).isEmpty():
            repeated = self.repeated(spec).withColumnRenamed("key", spec.key)
            at = ["pulled_at", spec.key]
            once = (rows.join(repeated, at).dropDuplicates(at)
                    .withColumns({c: F.when(~F.col("differing"), F.col(c)) for c in ("change_time", "update_dt")}).drop("differing"))
            rows = rows.join(repeated, at, "left_anti").unionByName(once.select(*rows.columns))
        if rejected:
            bad = small_frame(self.spark, [(t,) for t in rejected], "pulled_at timestamp_ntz")
            rows = rows.join(F.broadcast(bad), "pulled_at", "left_anti")
        return rows

    def bitemporal(self, spec: SourceSpec, full_at: dt.datetime | None = None) -> DataFrame:
        key = (spec.name, full_at)
        if key not in self._histories:
            accepted, _ = self.pull_plan(spec)
            self._histories[key] = materialize(history_from_pulls(
                self.staged(spec), spec.key, spec.columns, [to_epoch(t) for t in accepted],
                None if full_at is None else to_epoch(full_at)), f"{spec.name}-history")
        return self._histories[key]

    def delta(self, spec: SourceSpec) -> DataFrame:
        """Rows each run stages from its pull: change time above the source's mark."""
        accepted, _ = self.pull_plan(spec)
        staged = self.staged(spec)
        marks = pull_marks(staged, [to_epoch(t) for t in accepted])
        return staged_rows(staged, marks).where(F.col("in_delta")).drop("pull_s", "idx")

    def history(self, spec: SourceSpec) -> DataFrame:
        return final_history(self.bitemporal(spec), spec.columns)

    @property
    def holders(self) -> DataFrame:
        return self.history(HOLDERS)

    @property
    def accounts(self) -> DataFrame:
        return self.history(ACCOUNTS)

    @property
    def cards(self) -> DataFrame:
        return self.history(CARDS)


SPECS = {"holders": HOLDERS, "accounts": ACCOUNTS, "cards": CARDS}
