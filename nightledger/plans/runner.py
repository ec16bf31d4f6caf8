"""The nightly run as a stateful job over a stored warehouse.

A run at time R reads the state the previous run left (histories, marks, the day queue),
then

1. syncs each source's history from its pull at R (skipped when the pull was refused or there
   is none) and writes it to a new folder for this run;
2. loads the days the load plan allows after the file mark: writes their transaction
   facts, quarantine and blacklist partitions (overwriting the day's own folder), merges
   each day's terminal snapshot into the stored terminal history and queues the days;
3. reports each queued day: its original alerts on the stored tables plus every earlier
   stored original, written as the day's report partition;
4. writes the new state (marks, history folders, empty queue) last.

Every write goes to a folder owned by the run or by the day, so re-running a run that
was stopped part way leaves the tables as if it had finished once.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.config import FILE_MARK_START
from nightledger.functions import ntz_lit
from nightledger.functions.frames import small_frame
from nightledger.operators.scd2 import apply_pull, apply_snapshot
from nightledger.plans import facts as facts_mod
from nightledger.plans import report as rep
from nightledger.plans.schedule import feed_arrivals, plan_loads
from nightledger.plans.warehouse import TERMINAL_KEY, Warehouse
from nightledger.sources.pulls import SOURCES

TS = "%Y-%m-%d %H:%M:%S"

# Schemas of the stored tables (partition columns last), so empty tables read back too.
STORED_SCHEMAS = {
    "report": "event_dt timestamp_ntz, passport string, fio string, phone string, event_type smallint, "
              "report_dt date",
    "facts": "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), "
             "oper_result string, terminal string, content bigint, file_date date",
    "blacklist": "passport_num string, entry_dt date, file_date date",
    "quarantine": "file_name string, trans_id string, trans_date string, amt string, reason string, file_date date",
}


class StoppedRun(RuntimeError):
    """Raised when a run is stopped on purpose after a given step."""


class NightlyStore:
    """Folders of one stored warehouse on any Hadoop-compatible filesystem. The state of
    each finished run is one small JSON document stored as a one-row table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, *parts: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def read_state(self) -> dict:
        if not self.exists("state"):
            return {"run": None, "marks": {}, "histories": {}, "file_mark": FILE_MARK_START.isoformat(),
                    "loaded": [], "reported": [], "queue": []}
        latest = self.read("state").orderBy(F.col("run").desc()).first()
        return json.loads(latest["doc"])

    def write_state(self, state: dict) -> None:
        doc = small_frame(self.spark, [(state["run"], json.dumps(state))], "run string, doc string")
        doc.coalesce(1).write.mode("overwrite").parquet(self.path("state", "tag=" + _tag(state["run"])))

    def read(self, *parts: str) -> DataFrame:
        schema = STORED_SCHEMAS.get(parts[0]) if len(parts) == 1 else None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(*parts))


def _tag(run_text: str) -> str:
    return run_text.replace(" ", "T").replace(":", "").replace("-", "")


def _run_name(run: dt.datetime) -> str:
    return run.strftime("%Y%m%dT%H%M%S")


def run_night(wh: Warehouse, store: NightlyStore, run: dt.datetime, stop_after: str | None = None) -> list:
    """Execute the nightly run at ``run`` on ``store``; returns the days it reported.

    ``stop_after`` ('histories', 'loads' or a day's report as 'report:<date>') stops the run
    at that point, as a crash would; running it again completes it."""
    spark = wh.spark
    state = store.read_state()
    if state["run"] is not None and state["run"] >= run.strftime(TS):
        return []
    run_lit = ntz_lit(run)
    tag = _run_name(run)
    new_state = {"run": run.strftime(TS), "marks": dict(state["marks"]), "histories": dict(state["histories"]),
                 "file_mark": state["file_mark"], "loaded": list(state["loaded"]),
                 "reported": list(state["reported"]), "queue": list(state["queue"])}

    # 1. Histories.
    for spec in SOURCES:
        accepted, _ = wh.pull_plan(spec)
        if run not in accepted:
            continue
        pull = wh.staged(spec).where(F.col("pulled_at") == run_lit)
        prev = state["histories"].get(spec.name)
        history = store.read("history", spec.name, prev) if prev else _empty_history(spark, pull, spec)
        mark = state["marks"].get(spec.name)
        mark_col = F.lit(mark).cast("timestamp_ntz")
        new_hist, delta = apply_pull(history, pull, spec.key, spec.columns, mark_col, run_lit)
        new_hist.write.mode("overwrite").parquet(store.path("history", spec.name, tag))
        staged_max = delta.agg(F.max("change_time")).first()[0]
        if staged_max is not None and (mark is None or staged_max.strftime(TS) > mark):
            new_state["marks"][spec.name] = staged_max.strftime(TS)
        new_state["histories"][spec.name] = tag
    if stop_after == "histories":
        raise StoppedRun(stop_after)

    # 2. Feed days.
    file_mark = dt.date.fromisoformat(state["file_mark"])
    loads = [d for d, r in plan_loads(feed_arrivals(wh.listing), [run], file_mark)]
    for day in loads:
        days = small_frame(spark, [(day,)], "file_date date")
        lines = facts_mod.feed_rows(wh.tables.card_txns, wh.manifest, "transactions", days)
        classified = facts_mod.classify_transaction_lines(lines)
        if store.exists("facts"):
            other_days = store.read("facts").where(F.col("file_date") != F.lit(day))
            facts, quarantine = facts_mod.facts_beside_stored(classified, other_days)
        else:
            facts, quarantine = facts_mod.transaction_facts(classified), facts_mod.transaction_quarantine(classified)
        # Quarantine first: it is compared with the stored facts of other days only, so a stopped load can be repeated.
        (quarantine.drop("file_date").write.mode("overwrite").parquet(store.path("quarantine", f"file_date={day}")))
        facts.drop("file_date").write.mode("overwrite").parquet(store.path("facts", f"file_date={day}"))
        (facts_mod.blacklist_daily_delta(wh.tables.blacklist_rows, wh.manifest, days).drop("file_date")
         .write.mode("overwrite").parquet(store.path("blacklist", f"file_date={day}")))
        snapshot = facts_mod.terminal_snapshots(wh.tables.terminal_snapshots, wh.manifest, days)
        terminals = apply_snapshot(StoredWarehouse(spark, store, new_state).terminal_history, snapshot, day, TERMINAL_KEY,
                                   facts_mod.TERMINAL_COLUMNS)
        new_state["histories"]["terminals"] = f"{tag}-{day}"
        terminals.write.mode("overwrite").parquet(store.path("history", "terminals", f"{tag}-{day}"))
        new_state["loaded"].append(day.isoformat())
        new_state["queue"].append(day.isoformat())
        new_state["file_mark"] = day.isoformat()
    if stop_after == "loads":
        raise StoppedRun(stop_after)

    # 3. Reports of queued days, oldest first.
    for day_s in sorted(set(new_state["queue"])):
        day = dt.date.fromisoformat(day_s)
        originals = _originals_on_store(spark, store, new_state, day)
        earlier = (store.read("report").where((F.col("report_dt") < F.lit(day))
                                              & (F.col("event_dt").cast("date") == F.col("report_dt")))
                   if store.exists("report") else None)
        snapshot = originals if earlier is None else originals.unionByName(
            earlier.select(*rep.REPORT_COLUMNS))
        (snapshot.drop("report_dt")
         .write.mode("overwrite").parquet(store.path("report", f"report_dt={day}")))
        new_state["reported"].append(day_s)
        if stop_after == f"report:{day_s}":
            raise StoppedRun(stop_after)
    new_state["queue"] = []

    # 4. State last.
    store.write_state(new_state)
    return loads


def _empty_history(spark, pull: DataFrame, spec) -> DataFrame:
    cols = [F.col(c) for c in spec.columns]
    return pull.select(*cols, F.col("change_time").alias("effective_from"),
                       F.col("change_time").alias("effective_to"), F.lit("N").alias("deleted_flg"),
                       F.col("change_time").alias("inserted_at")).limit(0)


def _originals_on_store(spark, store: NightlyStore, state: dict, day: dt.date) -> DataFrame:
    """Original alerts of ``day`` computed on the stored tables."""
    stored = StoredWarehouse(spark, store, state)
    return rep.original_alerts(stored, replay=False, days=[day])


class StoredWarehouse(Warehouse):
    """The report's view of a stored warehouse: facts, blacklist and histories as written."""

    def __init__(self, spark: SparkSession, store: NightlyStore, state: dict):
        self.spark = spark
        self.store = store
        self.state = state
        self._histories = {}

    @property
    def loads(self):
        return [(dt.date.fromisoformat(d), None) for d in self.state["loaded"]]

    @property
    def loaded_days(self):
        return [dt.date.fromisoformat(d) for d in self.state["loaded"]]

    @property
    def fact_spans(self) -> DataFrame:
        facts = facts_mod.without_conflicts(self.store.read("facts"), self.store.read("quarantine"))
        return facts.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("load_run", "conflict_run")})

    @property
    def blacklist(self) -> DataFrame:
        return self.store.read("blacklist")

    @property
    def terminal_history(self) -> DataFrame:
        tag = self.state["histories"].get("terminals")
        if tag is None:
            return small_frame(self.spark, [], ", ".join(f"{c} string" for c in facts_mod.TERMINAL_COLUMNS)
                               + ", effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
        return self.store.read("history", "terminals", tag)

    def bitemporal(self, spec, full_at=None) -> DataFrame:
        tag = self.state["histories"].get(spec.name)
        if tag is None:
            # Nothing of this source was ever synced: an empty history.
            h = _no_versions(self.spark, spec)
        else:
            h = self.store.read("history", spec.name, tag)
        return h.withColumn("sys_from", F.col("inserted_at")).withColumn("sys_to", F.lit(None).cast("timestamp_ntz"))


def bootstrap_store(wh: Warehouse, store: NightlyStore) -> None:
    """Write the state the nightly runs up to ``wh.until`` leave behind, computed in one
    pass (histories as stored after that run, facts, blacklist, snapshots and report of
    the days loaded so far), so nightly runs can continue from it."""
    spark = wh.spark
    last = wh.runs[-1]
    tag = _run_name(last)
    state = {"run": last.strftime(TS), "marks": {}, "histories": {}, "file_mark": FILE_MARK_START.isoformat(),
             "loaded": [d.isoformat() for d in wh.loaded_days], "reported": [d.isoformat() for d in wh.loaded_days],
             "queue": []}
    for spec in SOURCES:
        accepted, _ = wh.pull_plan(spec)
        if not accepted:
            continue
        bt = wh.bitemporal(spec)
        (bt.where(F.col("sys_to").isNull())
         .select(*spec.columns, "effective_from", "effective_to", "deleted_flg", "inserted_at")
         .write.mode("overwrite").parquet(store.path("history", spec.name, tag)))
        mark = wh.staged(spec).agg(F.max("change_time")).first()[0]
        if mark is not None:
            state["marks"][spec.name] = mark.strftime(TS)
        state["histories"][spec.name] = tag
    if wh.loaded_days:
        state["file_mark"] = wh.loaded_days[-1].isoformat()
        wh.facts.drop("load_run").write.mode("overwrite").partitionBy("file_date").parquet(store.path("facts"))
        (wh.quarantine.write.mode("overwrite").partitionBy("file_date").parquet(store.path("quarantine")))
        wh.blacklist.write.mode("overwrite").partitionBy("file_date").parquet(store.path("blacklist"))
        wh.terminal_history.write.mode("overwrite").parquet(store.path("history", "terminals", tag))
        state["histories"]["terminals"] = tag
        originals = rep.original_alerts(wh, replay=True)
        (rep.cumulative_report(originals, rep.report_days(wh, replay=True))
         .write.mode("overwrite").partitionBy("report_dt").parquet(store.path("report")))
    store.write_state(state)


def _no_versions(spark: SparkSession, spec) -> DataFrame:
    """An empty history of one source, typed like the stored ones."""
    types = {"date_of_birth": "date", "passport_valid_to": "date", "valid_to": "date"}
    cols = [F.lit(None).cast(types.get(c, "string")).alias(c) for c in spec.columns]
    ts = [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("effective_from", "effective_to")]
    return spark.range(0).select(*cols, *ts, F.lit(None).cast("string").alias("deleted_flg"),
                                 F.lit(None).cast("timestamp_ntz").alias("inserted_at"))
