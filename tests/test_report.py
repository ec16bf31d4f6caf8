"""The report of one day reads only that day and the look-back before it."""

import re

from nightledger.jobs import fraud
from nightledger.jobs.common import warehouse
from nightledger.plans.checks import report_containment


def test_one_day_reads_a_range_of_the_stored_facts(spark, sf0001):
    plan = fraud.fraud_multi_city(spark, sf0001)._jdf.queryExecution().toString()
    scans = re.findall(r"FileScan parquet \[trans_id.*", plan)
    assert scans and all("trans_date" in re.search(r"DataFilters: \[(.*?)\]", scan).group(1) for scan in scans)


def test_rows_missing_from_the_next_snapshot_are_counted(spark):
    # Made-up alerts: one of two equal ones and one without a phone are not carried on.
    report = spark.sql("""SELECT TIMESTAMP_NTZ'2023-03-01 10:00:00' AS event_dt, passport, 'F' AS fio, phone,
                          1S AS event_type, CAST(day AS DATE) AS report_dt FROM VALUES
                          ('p', '1', '2023-03-01'), ('p', '1', '2023-03-01'), ('q', NULL, '2023-03-01'),
                          ('p', '1', '2023-03-02'), (NULL, 'q', '2023-03-02'), (NULL, 'q', '2023-03-03'),
                          ('p', '1', '2023-03-03') AS t(passport, phone, day)""")
    found = report_containment(report)
    assert sorted((str(r.report_dt), r.missing, r.future) for r in found.collect()) == [("2023-03-02", 2, 0), ("2023-03-03", 0, 0)]
