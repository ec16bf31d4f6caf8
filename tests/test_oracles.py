"""Jobs compared with independent DuckDB SQL over the same tables, as bags of rows."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from nightledger.jobs import history, loading, monitoring
from nightledger.plans import facts as facts_mod
from nightledger.sources.manifest import file_manifest
from nightledger.sql.oracles import ORACLES
from nightledger.streaming import alerts
from nightledger.tables import INPUT_TABLES, load_tables


def _facts_of_all_files(spark, folder):
    t = load_tables(spark, folder)
    lines = facts_mod.feed_rows(t.card_txns, file_manifest(t.feed_files), "transactions")
    return facts_mod.transaction_facts(facts_mod.classify_transaction_lines(lines))


JOBS = {
    "file_manifest": loading.file_manifest,
    "day_completeness": loading.day_completeness,
    "read_transaction_feed": loading.read_transaction_feed,
    "load_transaction_facts": loading.load_transaction_facts,
    "late_transactions": monitoring.late_transactions,
    "card_daily_activity": monitoring.card_daily_activity,
    "reject_rate_by_terminal": monitoring.reject_rate_by_terminal,
    "duplicate_transaction_lines": monitoring.duplicate_transaction_lines,
    "key_uniqueness_check": history.key_uniqueness_check,
    "extract_keys": history.extract_keys_job,
    "transaction_quarantine": loading.transaction_quarantine,
    "blacklist_daily_delta": loading.blacklist_daily_delta,
    "load_blacklist_facts": loading.load_blacklist_facts,
    "read_terminal_feed": loading.read_terminal_feed,
    "stream_card_minute_counts": lambda spark, folder: alerts.card_minute_counts(_facts_of_all_files(spark, folder)),
    "card_session_windows": monitoring.card_session_windows,
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(ORACLES[name]).fetchall())
    got = Counter(tuple(_norm(x) for x in r) for r in JOBS[name](spark, folder).collect())
    assert got == want
    assert sum(want.values()) > 0 or (name == "key_uniqueness_check" and folder.endswith("sf0.01"))
