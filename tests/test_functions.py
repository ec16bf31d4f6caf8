import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from nightledger.functions import (
    epoch_seconds,
    from_epoch_seconds,
    full_name,
    hour_start,
    parse_amount,
    parse_event_time,
    parse_file_date,
)


def test_parse_amount(spark):
    rows = [("1046,40",), ("500",), ("500,5",), ("1 046,40",), ("",), ("  ",), (None,), ("12,345",), ("-5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").select(parse_amount("a")).collect()]
    assert got == [Decimal("1046.40"), Decimal("500.00"), Decimal("500.50"), None, None, None, None, None, None]


def test_parse_event_time(spark):
    rows = [("2023-03-01 00:01:02",), ("2023-02-30 00:00:00",), ("01.03.2023 10:00:00",),
            ("2023-3-01 00:00:00",), ("2023-03-01 24:00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_event_time("s")).collect()]
    assert got == [dt.datetime(2023, 3, 1, 0, 1, 2), None, None, None, None, None]


def test_parse_file_date(spark):
    rows = [("01032023",), ("31022023",), ("2003202",), ("0103202x",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_file_date("s")).collect()]
    assert got == [dt.date(2023, 3, 1), None, None, None]


def test_full_name_keeps_inner_spaces(spark):
    rows = [("A", None, "C"), ("A", "B", None), (None, None, None)]
    df = spark.createDataFrame(rows, "l string, f string, p string")
    assert [r[0] for r in df.select(full_name("l", "f", "p")).collect()] == ["A  C", "A B", ""]


def test_epoch_round_trip_and_hour(spark):
    rows = [(dt.datetime(1900, 1, 1),), (dt.datetime(2023, 3, 26, 2, 30, 59),), (dt.datetime(9999, 12, 31),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    out = df.select(from_epoch_seconds(epoch_seconds("t")).alias("back"), hour_start("t").alias("h")).collect()
    assert [r.back for r in out] == [r[0] for r in rows]
    assert out[1].h == dt.datetime(2023, 3, 26, 2, 0, 0)
    assert df.select(epoch_seconds(F.lit("1970-01-02 00:00:01").cast("timestamp_ntz"))).first()[0] == 86401
