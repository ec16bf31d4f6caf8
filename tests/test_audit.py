"""Audits of stored reports and histories against plain Python over the same tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from nightledger.jobs import fraud
from nightledger.jobs.common import warehouse
from nightledger.operators.lookback import read_apart
from nightledger.operators.scd2 import apply_snapshot, history_from_snapshots
from nightledger.plans import report as rep
from nightledger.plans.facts import TERMINAL_COLUMNS
from nightledger.storage import DayPartitions

OPEN = dt.datetime(9999, 12, 31)


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module")
def wh(spark, sf0001):
    return warehouse(spark, sf0001)


@pytest.fixture(scope="module")
def enriched(wh):
    return rep.enrich(wh, rep.report_days(wh, replay=False), replay=False).collect()


@pytest.fixture(scope="module")
def flagged(wh):
    return {r.trans_id: r for r in rep.rule_flags(wh, rep.report_days(wh, replay=False)).where("multi_city or probing").collect()}


def test_snapshots_applied_one_by_one_give_the_same_history(spark):
    # Made-up snapshots with a gap, a return, a NULL id and two differing rows of one terminal.
    days = [dt.date(2021, 3, d) for d in (1, 2, 4)]
    rows = [(days[0], "T1", "A"), (days[0], "T2", "A"), (days[0], None, "N"), (days[1], "T1", "B"), (days[1], "T1", "C"), (days[1], None, "N"),
            (days[2], "T1", "C"), (days[2], "T2", "A")]
    snapshots = spark.createDataFrame(rows, "file_date date, terminal_id string, terminal_city string")
    columns = ("terminal_id", "terminal_city")
    history = history_from_snapshots(snapshots.where(F.col("file_date") == days[0]), days[:1], "terminal_id", columns)
    for day in (days[1], days[2], days[2]):
        history = apply_snapshot(history, snapshots.where(F.col("file_date") == day).drop("file_date"), day, "terminal_id", columns)
    assert _bag(history) == _bag(history_from_snapshots(snapshots, days, "terminal_id", columns))


def test_days_are_replaced_as_a_whole(spark, tmp_path):
    days = [dt.date(2021, 3, d) for d in (1, 2, 3)]
    table = DayPartitions(spark, str(tmp_path / "t"), "day")
    rows = spark.createDataFrame([(d, k) for d in days for k in range(3)], "day date, n int")
    assert table.is_empty()
    table.replace(rows, days)
    table.replace(rows, days)
    assert _bag(table.read(rows.schema)) == _bag(rows)
    # the second day is written anew, the third without rows
    table.replace(rows.where(F.col("day") == days[1]).withColumn("n", F.lit(9)).limit(1), days[1:])
    assert sorted(map(tuple, table.read(rows.schema).collect())) == [(days[0], k) for k in range(3)] + [(days[1], 9)]


def test_enrichment_of_a_day_without_files(spark, sf001):
    day = dt.date(2023, 3, 14)
    assert day not in warehouse(spark, sf001).loaded_days
    found = fraud.enrich_transactions(spark, sf001, day).collect()
    assert len(found) == 1180 and {r.event_dt.date() for r in found} == {day}


def test_a_later_conflict_leaves_earlier_reports_alone(spark, data_dir):
    folder = f"{data_dir}/odd"
    wh = warehouse(spark, folder)
    assert wh.fact_spans.where("conflict_run > load_run").count() > 0
    night = fraud.nightly_run(spark, folder)
    days = [r.report_dt for r in night.select("report_dt").distinct().collect()]
    assert _bag(night) == _bag(fraud.replay_all_runs(spark, folder).where(F.col("report_dt").isin(*days)))


def test_only_slots_that_differ_are_read_twice(spark):
    rows = [("same", 1, True, True), ("same", 2, True, True), ("late", 1, True, True), ("late", 2, False, True), ("gone", 1, True, False)]
    slots = (spark.createDataFrame(rows, "card_num string, ts_s long, reported boolean, recomputed boolean")
             .withColumns({"alone": F.lit(None).cast("string"), "slot": F.lit(0), "lane": F.xxhash64("card_num")}))
    apart = read_apart(slots, "reported", "recomputed")
    assert sorted((r.card_num, r.ts_s, r.reported, r.recomputed) for r in apart.collect()) == [
        ("gone", 1, True, False), ("late", 1, False, True), ("late", 1, True, False), ("late", 2, False, True),
        ("same", 1, True, True), ("same", 2, True, True)]
    assert apart.select("card_num", "lane").distinct().count() == 4
