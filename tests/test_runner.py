"""Nightly runs on a stored warehouse agree with the one-pass replay."""

import os
from collections import Counter

from pyspark.sql import functions as F

from nightledger.jobs.common import warehouse
from nightledger.operators.scd2 import final_history
from nightledger.plans import report as rep
from nightledger.plans.runner import NightlyStore, StoppedRun, run_night
from nightledger.sources.pulls import SOURCES


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_nightly_runs_match_one_pass_replay(spark, sf0001, tmp_path):
    runs = warehouse(spark, sf0001).runs[:4]
    store = NightlyStore(spark, str(tmp_path / "store"))
    for i, run in enumerate(runs):
        wh = warehouse(spark, sf0001, until=run)
        if i == 2:
            try:
                run_night(wh, store, run, stop_after="loads")
            except StoppedRun:
                pass
        run_night(wh, store, run)
    wh = warehouse(spark, sf0001, until=runs[-1])
    state = store.read_state()
    for spec in SOURCES:
        cols = [*spec.columns, "effective_from", "effective_to", "deleted_flg"]
        stored = store.read("history", spec.name, state["histories"][spec.name])
        assert _bag(stored, cols) == _bag(final_history(wh.bitemporal(spec), spec.columns), cols)
    replay = rep.cumulative_report(rep.original_alerts(wh, replay=True), rep.report_days(wh, replay=True))
    stored_report = store.read("report")
    assert _bag(stored_report, rep.REPORT_COLUMNS) == _bag(replay, rep.REPORT_COLUMNS)
    assert stored_report.count() > 0
    # a finished run is not applied twice
    assert run_night(wh, store, runs[-1]) == []
    assert os.path.isdir(str(tmp_path / "store" / "report"))
    assert stored_report.where(F.col("event_dt").cast("date") > F.col("report_dt")).count() == 0


def test_an_earlier_state_takes_over_what_is_known_of_each_pull(spark, sf0001, monkeypatch):
    whole = warehouse(spark, sf0001)
    run = whole.runs[2]
    anew = warehouse(spark, sf0001, until=run)
    plans = [anew.pull_plan(spec) for spec in SOURCES]
    monkeypatch.setattr("nightledger.plans.warehouse.repeated_keys", None)
    earlier = whole.left_by(run)
    assert [earlier.pull_plan(spec) for spec in SOURCES] == plans
    assert (earlier.runs, earlier.loads) == (anew.runs, anew.loads)
    assert all(earlier.repeated(spec).count() == anew.repeated(spec).count() for spec in SOURCES)
