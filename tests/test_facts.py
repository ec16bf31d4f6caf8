"""Lines of a new day beside stored facts, and the blacklist on a day. All rows are made up for the tests."""

import datetime as dt

from nightledger.plans.facts import (
    RAW_TXN, blacklist_as_of, classify_transaction_lines, facts_beside_stored, parsed_lines, split_repeated, transaction_facts,
    without_conflicts,
)

DAY = dt.date(2021, 3, 1)


def _lines(spark, day, *id_and_amount):
    raw = {"trans_date": "2021-03-01 10:00:00", "card_num": "C", "oper_type": "PAYMENT", "oper_result": "SUCCESS", "terminal": "T"}
    rows = [(*(({**raw, "trans_id": i, "amt": a})[c] for c in RAW_TXN), f"f{day}", day) for i, a in id_and_amount]
    schema = ", ".join(f"{c} string" for c in (*RAW_TXN, "file_name")) + ", file_date date"
    return classify_transaction_lines(spark.createDataFrame(rows, schema))


def test_lines_that_differ_from_stored_ones_are_quarantined(spark):
    stored = transaction_facts(_lines(spark, DAY, ("same", "5,00"), ("differs", "5,00"), ("old", "5,00"))).cache()
    new = _lines(spark, DAY + dt.timedelta(1), ("same", "5,00"), ("differs", "6,00"), ("new", "7,00"), ("bad", "x"))
    facts, quarantine = facts_beside_stored(new, stored)
    assert [r.trans_id for r in facts.collect()] == ["new"]
    assert {r.trans_id: r.reason for r in quarantine.collect()} == {"differs": "conflicting_id", "bad": "bad_amount"}
    assert {r.trans_id for r in without_conflicts(stored, quarantine).collect()} == {"same", "old"}


def test_blacklist_on_a_day(spark):
    rows = [("P1", DAY), ("P1", DAY), ("P1", DAY + dt.timedelta(1)), ("P2", DAY + dt.timedelta(1)), (None, DAY), ("P3", None)]
    listed = spark.createDataFrame(rows, "passport_num string, entry_dt date")
    assert [tuple(r) for r in blacklist_as_of(listed, DAY).collect()] == [("P1", DAY, 2)]


def test_rows_without_a_copy_are_not_shuffled(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)], "trans_id string, n int")
    alone, repeated = split_repeated(rows, ["trans_id"])
    assert [r.n for r in alone.collect()] == [1]
    assert sorted(r.n for r in repeated.collect()) == [2, 3, 4, 5]
    assert "hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()


def test_each_line_is_parsed_once_when_facts_are_filtered(spark):
    row = ("1", "2023-03-01 10:00:00", "5,5", "c", "PAYMENT", "SUCCESS", "t", "f.txt", "2023-03-01")
    lines = spark.createDataFrame([row, ("2", "yesterday", *row[2:]), ("3", row[1], "1 000", *row[3:]), ("4", row[1], " ", *row[3:])],
                                  [*RAW_TXN, "file_name", "file_date"])
    good = parsed_lines(lines).where("parse_reason is null")
    assert {(r.trans_id, str(r.amount)) for r in good.collect()} == {("1", "5.50"), ("4", "None")}
    assert good._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
