"""Rules 1 (passport) and 2 (account) on small rows made up for the test: what a NULL
gives, and the first and last day on which a document or a listing counts."""

import datetime as dt

from nightledger.plans.report import bad_passport_alerts, invalid_account_alerts

DAY = dt.date(2021, 3, 2)
BEFORE, AFTER = DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=1)
ENRICHED = ("event_dt timestamp_ntz, passport string, fio string, phone string, passport_valid_to date, "
            "acc_valid_to date, acc_deleted_flg string, report_dt date")


def _enriched(spark, rows):
    at = dt.datetime(2021, 3, 2, 10)
    return spark.createDataFrame([(at, passport, "name", "phone", passport_to, account_to, deleted, DAY)
                                  for passport, passport_to, account_to, deleted in rows], ENRICHED)


def _alerts(found):
    return sorted((r.passport, r.event_type) for r in found.collect())


def test_bad_passports(spark):
    enriched = _enriched(spark, [
        ("expired", BEFORE, None, "N"), ("last day", DAY, None, "N"), ("endless", None, None, "N"),
        ("listed", None, None, "N"), ("listed later", None, None, "N"), ("listed twice", BEFORE, None, "N"),
        (None, None, None, "N")])
    blacklist = spark.createDataFrame([
        ("listed", DAY), ("listed later", AFTER), ("listed twice", BEFORE), ("listed twice", DAY), (None, BEFORE)],
        "passport_num string, entry_dt date")
    assert _alerts(bad_passport_alerts(enriched, blacklist)) == [
        ("expired", 1), ("listed", 1), ("listed twice", 1), ("listed twice", 1)]


def test_invalid_accounts(spark):
    enriched = _enriched(spark, [
        ("expired", None, BEFORE, "N"), ("last day", None, DAY, "N"), ("endless", None, None, "N"),
        ("deleted", None, AFTER, "Y"), ("unmarked", None, AFTER, None)])
    assert _alerts(invalid_account_alerts(enriched)) == [("deleted", 2), ("expired", 2)]
