"""The transaction stream: restart from the checkpoint without duplicates, and the same
facts as the batch load of the same files."""

import datetime as dt
import os

from nightledger.plans import facts as facts_mod
from nightledger.streaming import alerts, ingest

COLS = ("trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "file_name", "file_date")


def _land(spark, folder, name, day, rows, mtime):
    # made-up feed lines for the test
    data = [(*r, name, day) for r in rows]
    spark.createDataFrame(data, ingest.LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"file_name={name}"))
    part = os.path.join(folder, f"file_name={name}")
    for f in os.listdir(part):
        os.utime(os.path.join(part, f), (mtime, mtime))


def test_restart_without_duplicates(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    ck = str(tmp_path / "checkpoint")
    d1, d2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    day1 = [("1", "2023-03-01 10:00:00", "100,00", "C1", "PAYMENT", "SUCCESS", "T1"),
            ("2", "2023-03-01 10:01:00", "bad", "C1", "PAYMENT", "REJECT", "T1"),
            ("3", "2023-03-01 10:02:00", "5", "C2", "PAYMENT", "SUCCESS", "T2")]
    day2 = [("3", "2023-03-01 10:02:00", "5", "C2", "PAYMENT", "SUCCESS", "T2"),
            ("4", "2023-03-02 10:00:00", "7,5", "C2", "PAYMENT", "SUCCESS", "T2"),
            ("4", "2023-03-02 10:00:00", "7,6", "C2", "PAYMENT", "SUCCESS", "T2")]
    _land(spark, landing, "transactions_01032023.txt", d1, day1, 1_000_000_000)
    ingest.start_transaction_ingest(spark, landing, store, ck).awaitTermination()
    first = {r.trans_id for r in ingest.ingested_facts(spark, store).collect()}
    assert first == {"1", "3"}
    # a second file arrives; the restarted stream picks up only the new file
    _land(spark, landing, "transactions_02032023.txt", d2, day2, 1_000_000_100)
    ingest.start_transaction_ingest(spark, landing, store, ck).awaitTermination()
    ingest.start_transaction_ingest(spark, landing, store, ck).awaitTermination()
    facts = ingest.ingested_facts(spark, store).collect()
    assert sorted((r.trans_id, r.file_date) for r in facts) == [("1", d1), ("3", d1)]
    q = sorted((r.trans_id, r.reason) for r in ingest.ingest_quarantine(spark, store).collect())
    assert q == [("2", "bad_amount"), ("4", "conflicting_id"), ("4", "conflicting_id")]
    lines = spark.createDataFrame([(*r, "transactions_01032023.txt", d1) for r in day1]
                                  + [(*r, "transactions_02032023.txt", d2) for r in day2], ingest.LINE_SCHEMA)
    batch = facts_mod.transaction_facts(facts_mod.classify_transaction_lines(lines))
    assert sorted(tuple(r) for r in batch.collect()) == sorted(tuple(r) for r in
                                                               ingest.ingested_facts(spark, store).collect())
    counts = alerts.card_minute_counts(ingest.ingested_facts(spark, store)).collect()
    assert sorted((r.card_num, r.attempts) for r in counts) == [("C1", 1), ("C2", 1)]


def test_a_backlog_is_taken_in_one_batch(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    for k in (1, 2, 3):
        row = (str(k), f"2023-03-0{k} 10:00:00", "5", "C1", "PAYMENT", "SUCCESS", "T1")
        _land(spark, landing, f"transactions_0{k}032023.txt", dt.date(2023, 3, k), [row], 1_000_000_000 + k)
    ingest.start_transaction_ingest(spark, landing, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert [f for f in os.listdir(f"{store}/lines") if f.startswith("batch_id")] == ["batch_id=0"]
    assert ingested_ids(spark, store) == ["1", "2", "3"]


def ingested_ids(spark, store):
    return sorted(r.trans_id for r in ingest.ingested_facts(spark, store).collect())
