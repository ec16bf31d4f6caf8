"""Golden histories from changes and from snapshots, and properties on the test tables."""

import datetime as dt

from pyspark.sql import functions as F

from nightledger.functions import epoch_seconds
from nightledger.jobs import history as jobs
from nightledger.operators.scd2 import (
    final_history,
    history_as_of_run,
    history_from_pulls,
    history_from_snapshots,
    inserted_versions,
)
from nightledger.plans.warehouse import to_epoch
from nightledger.sources.pulls import ACCOUNTS, conform_pull_rows

T = dt.datetime
OPEN = T(9999, 12, 31)
PULL_SCHEMA = ("pulled_at timestamp_ntz, account string, valid_to date, client string, "
               "create_dt timestamp_ntz, update_dt timestamp_ntz")


def _account_history(spark, rows):
    pulls = spark.createDataFrame(rows, PULL_SCHEMA)
    staged = conform_pull_rows(pulls, ACCOUNTS).where(F.col("account_num").isNotNull())
    times = sorted({r[0] for r in rows})
    return history_from_pulls(staged, "account_num", ACCOUNTS.columns, [to_epoch(t) for t in times])


def _changes_case(spark):
    old = T(1900, 1, 1)
    r1, r2, r3 = T(2021, 3, 1, 2, 30), T(2021, 3, 2, 2, 30), T(2021, 3, 3, 2, 30)
    rows = [(r1, "A1", None, "x", old, None), (r1, "A2", None, "x", old, None), (r1, "A3", None, "x", old, None)]
    later = [("A1", "y", T(2021, 3, 1, 12)), ("A3", "x", T(2021, 3, 1, 13))]
    for run in (r2, r3):
        rows += [(run, k, None, v, old, u) for k, v, u in later]
    # the account number is padded as in the source's fixed-width column
    rows = [(a, k + " ", b, c, d, e) for a, k, b, c, d, e in rows]
    return rows, (r1, r2, r3)


def test_history_from_changes(spark):
    rows, _ = _changes_case(spark)
    bt = _account_history(spark, rows)
    got = sorted((r.account_num, r.client, r.effective_from, r.effective_to, r.deleted_flg)
                 for r in final_history(bt, ACCOUNTS.columns).collect())
    assert got == [
        ("A1", "x", T(1900, 1, 1), T(2021, 3, 1, 11, 59, 59), "N"),
        ("A1", "y", T(2021, 3, 1, 12), OPEN, "N"),
        ("A2", "x", T(1900, 1, 1), T(2021, 3, 2, 2, 29, 59), "N"),
        ("A2", "x", T(2021, 3, 2, 2, 30), OPEN, "Y"),
        ("A3", "x", T(1900, 1, 1), OPEN, "N"),
    ]


def test_history_as_stored_after_first_run(spark):
    rows, (r1, r2, _) = _changes_case(spark)
    bt = _account_history(spark, rows)
    lit = F.lit(r1.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    first = sorted((r.account_num, r.effective_to) for r in history_as_of_run(bt, lit).collect())
    assert first == [("A1", OPEN), ("A2", OPEN), ("A3", OPEN)]
    # the third run repeats the second pull and inserts nothing
    ins = {r.inserted_at for r in inserted_versions(bt, ACCOUNTS.columns).collect()}
    assert ins == {r1, r2}


def test_backdated_version_splits_interval(spark):
    old = T(1900, 1, 1)
    r1, r2 = T(2021, 3, 1, 2, 30), T(2021, 3, 2, 2, 30)
    rows = [(r1, "A1", None, "x", old, T(2021, 3, 1, 1)),
            (r2, "A1", None, "y", old, T(2021, 3, 1, 0, 30))]
    # the mark after run 1 is 01:00, so the 00:30 change is never taken
    bt = _account_history(spark, rows)
    assert [(r.client, r.effective_from) for r in final_history(bt, ACCOUNTS.columns).collect()] == \
        [("x", T(2021, 3, 1, 1))]


def test_history_from_snapshots(spark):
    d1, d2, d3 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)
    snaps = [(d1, "T1", "A"), (d1, "T2", "A"), (d1, "T3", "B"), (d2, "T1", "A"), (d2, "T2", "C"),
             (d3, "T1", "A"), (d3, "T2", "C"), (d3, "T3", "B")]
    df = spark.createDataFrame(snaps, "file_date date, terminal_id string, terminal_city string")
    h = history_from_snapshots(df, [d1, d2, d3], "terminal_id", ("terminal_id", "terminal_city"))
    got = sorted(tuple(r) for r in h.collect())
    assert got == [
        ("T1", "A", T(2021, 3, 1), OPEN, "N"),
        ("T2", "A", T(2021, 3, 1), T(2021, 3, 1, 23, 59, 59), "N"),
        ("T2", "C", T(2021, 3, 2), OPEN, "N"),
        ("T3", "B", T(2021, 3, 1), T(2021, 3, 1, 23, 59, 59), "N"),
        ("T3", "B", T(2021, 3, 2), T(2021, 3, 2, 23, 59, 59), "Y"),
        ("T3", "B", T(2021, 3, 3), OPEN, "N"),
    ]


def test_empty_snapshot_tombstones_every_key(spark):
    d1, d2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    df = spark.createDataFrame([(d1, "T1", "A")], "file_date date, terminal_id string, terminal_city string")
    h = history_from_snapshots(df, [d1, d2], "terminal_id", ("terminal_id", "terminal_city"))
    assert sorted((r.effective_from, r.deleted_flg) for r in h.collect()) == [(T(2021, 3, 1), "N"),
                                                                             (T(2021, 3, 2), "Y")]


def test_histories_are_consistent(spark, sf001):
    assert jobs.history_integrity_check(spark, sf001).count() == 0
    rebuilt = jobs.rebuild_key_timelines(spark, sf001)
    final = jobs.sync_account_history(spark, sf001)
    assert rebuilt.exceptAll(final).count() == 0 and final.exceptAll(rebuilt).count() == 0


def test_changed_rows_and_tombstones_are_the_inserted_versions(spark, sf001):
    final = jobs.sync_account_history(spark, sf001)
    changed = jobs.changed_rows(spark, sf001)
    live_starts = final.where("deleted_flg = 'N'").select("account_num", F.col("effective_from").alias("start_dt"))
    assert live_starts.exceptAll(changed.select("account_num", "start_dt")).count() == 0
    ts = jobs.scd2_tombstones(spark, sf001)
    assert ts.where(epoch_seconds("effective_from") != epoch_seconds("pulled_at")).count() == 0
