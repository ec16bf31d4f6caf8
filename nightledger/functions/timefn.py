"""Zone-free arithmetic on ``timestamp_ntz`` columns.

All results are computed from the NTZ epoch literal, so they never depend on the
session time zone (``date_trunc`` and ``unix_seconds`` go through zoned timestamps).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.config import EPOCH_SQL, OPEN_SQL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of an NTZ timestamp, as bigint."""
    diff = _col(c) - F.expr(EPOCH_SQL)
    return (F.extract(F.lit("DAY"), diff).cast("bigint") * 86400
            + F.extract(F.lit("HOUR"), diff).cast("bigint") * 3600
            + F.extract(F.lit("MINUTE"), diff).cast("bigint") * 60
            + F.floor(F.extract(F.lit("SECOND"), diff)).cast("bigint"))


def from_epoch_seconds(c) -> Column:
    """NTZ timestamp of a number of whole seconds since 1970-01-01 00:00:00."""
    secs = _col(c).cast("bigint")
    return F.expr(EPOCH_SQL) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def day_start(c) -> Column:
    """Midnight of a date or timestamp, as NTZ."""
    return _col(c).cast("date").cast("timestamp_ntz")


def hour_start(c) -> Column:
    """An NTZ timestamp truncated to its hour."""
    s = epoch_seconds(c)
    return from_epoch_seconds(s - F.pmod(s, F.lit(3600)))


def minus_one_second(c) -> Column:
    return _col(c) - F.expr("INTERVAL 1 SECOND")


def open_end() -> Column:
    """The end of an open history interval, 9999-12-31 00:00:00."""
    return F.expr(OPEN_SQL)


def ntz_lit(value) -> Column:
    """An NTZ timestamp literal from a Python datetime or date, without zone conversion."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d")).cast("date").cast("timestamp_ntz")
