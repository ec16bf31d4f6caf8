"""Boundary cases of rule 3 (several cities) and rule 4 (amount probing), and a check of
both window forms against a brute-force reading of the rules on random rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nightledger.operators.lookback import multi_city_flag, probing_flag, rule_features, slotted

BASE = dt.datetime(2021, 3, 2, 10, 0, 0)
SCHEMA = "trans_id string, card_num string, trans_date timestamp_ntz, amt decimal(18,2), oper_result string, city string"


def _flags(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    feats = rule_features(slotted(df, 3600))
    out = feats.where("is_target").select("trans_id", multi_city_flag().alias("r3"), probing_flag().alias("r4"))
    return {r.trans_id: (r.r3, r.r4) for r in out.collect()}


def _seq(items, base=BASE):
    rows = []
    for i, (sec, amt, res, city) in enumerate(items):
        rows.append((f"t{i:03d}", "C", base + dt.timedelta(seconds=sec),
                     None if amt is None else Decimal(amt), res, city))
    return rows


R4_CASES = [
    ("basic", [(0, 400, "R"), (60, 300, "R"), (120, 200, "R"), (180, 100, "S")], True),
    ("exactly 1200 s", [(0, 400, "R"), (60, 300, "R"), (120, 200, "R"), (1200, 100, "S")], True),
    ("1201 s", [(0, 400, "R"), (60, 300, "R"), (120, 200, "R"), (1201, 100, "S")], False),
    ("only two attempts", [(60, 300, "R"), (120, 200, "R"), (180, 100, "S")], False),
    ("equal attempts", [(0, 400, "R"), (60, 400, "R"), (120, 200, "R"), (180, 100, "S")], False),
    ("success not smaller", [(0, 400, "R"), (60, 300, "R"), (120, 200, "R"), (180, 200, "S")], False),
    ("success among the three", [(0, 400, "R"), (60, 300, "S"), (120, 200, "R"), (180, 100, "S")], False),
    ("smaller fourth", [(0, 50, "S"), (30, 400, "R"), (60, 300, "R"), (120, 200, "R"), (180, 100, "S")], False),
    ("larger fourth", [(0, 500, "S"), (30, 400, "R"), (60, 300, "R"), (120, 200, "R"), (180, 100, "S")], True),
    ("same second", [(0, 400, "R"), (60, 300, "R"), (180, 200, "R"), (180, 100, "S")], False),
    ("null result", [(0, 400, "R"), (60, 300, None), (120, 200, "R"), (180, 100, "S")], True),
    ("null amount", [(0, 400, "R"), (60, None, "R"), (120, 200, "R"), (180, 100, "S")], True),
]


@pytest.mark.parametrize("name,items,expected", R4_CASES, ids=[c[0] for c in R4_CASES])
def test_amount_probing_cases(spark, name, items, expected):
    res = {"R": "REJECT", "S": "SUCCESS", None: None}
    rows = _seq([(s, a, res[r], "X") for s, a, r in items])
    assert _flags(spark, rows)[rows[-1][0]][1] is expected


def test_amount_probing_across_midnight(spark):
    base = dt.datetime(2021, 3, 2, 23, 58, 0)
    rows = _seq([(0, 400, "REJECT", "X"), (60, 300, "REJECT", "X"), (100, 200, "REJECT", "X"),
                 (180, 100, "SUCCESS", "X")], base)
    assert rows[-1][2].date() == dt.date(2021, 3, 3)
    assert _flags(spark, rows)[rows[-1][0]][1] is True


R3_CASES = [
    ("exactly an hour", [(0, "A"), (3600, "B")], [False, True]),
    ("3601 s", [(0, "A"), (3601, "B")], [False, False]),
    ("same second", [(0, "A"), (0, "B")], [True, True]),
    ("first one failed", [(0, "A", "REJECT"), (60, "B")], [None, False]),
    ("stays in the new city", [(0, "A"), (60, "B"), (120, "B")], [False, True, True]),
    ("own terminal unknown", [(0, "A"), (60, "B"), (120, None)], [False, True, True]),
    ("unknown is not a city", [(0, "A"), (60, None)], [False, False]),
]


@pytest.mark.parametrize("name,items,expected", R3_CASES, ids=[c[0] for c in R3_CASES])
def test_multi_city_cases(spark, name, items, expected):
    rows = _seq([(i[0], 10, i[2] if len(i) > 2 else "SUCCESS", i[1]) for i in items])
    flags = _flags(spark, rows)
    for row, exp in zip(rows, expected):
        if exp is not None:
            assert flags[row[0]][0] is exp, row


def test_multi_city_across_midnight(spark):
    base = dt.datetime(2021, 3, 2, 23, 30, 0)
    rows = _seq([(0, 10, "SUCCESS", "A"), (1800, 10, "SUCCESS", "B")], base)
    assert _flags(spark, rows)[rows[-1][0]][0] is True


def _brute(rows):
    """Rules 3 and 4 read literally, per successful row."""
    out = {}
    for r in rows:
        if r[4] != "SUCCESS":
            continue
        t = r[2]
        same = [x for x in rows if x[1] == r[1]]
        cities = {x[5] for x in same if x[4] == "SUCCESS" and x[5] is not None
                  and t - dt.timedelta(seconds=3600) <= x[2] <= t}
        att = sorted([x for x in same if t - dt.timedelta(seconds=1200) <= x[2] <= t - dt.timedelta(seconds=1)],
                     key=lambda x: (x[2], x[0]))
        r4 = False
        if len(att) >= 3:
            last = att[-3:]
            ok = all(x[4] != "SUCCESS" for x in last)
            for k in range(len(att) - 3, len(att)):
                if k > 0 and att[k][3] is not None and att[k - 1][3] is not None and not att[k][3] < att[k - 1][3]:
                    ok = False
            amts = [x[3] for x in last if x[3] is not None]
            r4 = ok and bool(amts) and r[3] is not None and min(amts) > r[3]
        out[r[0]] = (len(cities) > 1, r4)
    return out


def test_window_forms_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        card = rnd.choice(["C1", "C2", "C3"])
        ts = BASE + dt.timedelta(seconds=rnd.randint(0, 2 * 86400) // 7 * 7)
        amt = None if rnd.random() < 0.05 else Decimal(rnd.randint(1, 60) * 10)
        res = rnd.choice(["SUCCESS", "REJECT", "REJECT", None])
        city = rnd.choice(["A", "B", "B ", None])
        rows.append((f"id{i:05d}", card, ts, amt, res, city))
    got = _flags(spark, rows)
    want = _brute(rows)
    assert {k: got[k] for k in want} == want
    assert sum(v[0] for v in want.values()) > 10 and sum(v[1] for v in want.values()) > 0


def test_no_cartesian_product_in_rule_plan(spark):
    rows = _seq([(0, 400, "REJECT", "A"), (60, 100, "SUCCESS", "B")])
    df = rule_features(slotted(spark.createDataFrame(rows, SCHEMA), 3600))
    plan = df.select(F.col("trans_id"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rows_without_a_card_match_nothing(spark):
    rows = [(i, None, *rest) for i, _, *rest in _seq([(0, 400, "REJECT", "A"), (60, 300, "REJECT", "A"), (90, 250, "SUCCESS", "A"),
                                                     (120, 200, "REJECT", "A"), (180, 100, "SUCCESS", "B")])]
    assert _flags(spark, rows)["t004"] == (False, False)


def test_all_features_take_three_passes_over_a_slot(spark):
    rows = spark.createDataFrame(_seq([(0, 400, "R", "A"), (60, 300, "SUCCESS", "B")]), SCHEMA)
    plan = rule_features(slotted(rows, 3600))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("Window [") <= 3
