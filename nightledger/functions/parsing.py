"""Strict parsing of feed text: event times, decimal-comma amounts and file-name dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.config import AMOUNT_TYPE

_EVENT_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_AMOUNT_LAYOUT = r"^[0-9]+(,[0-9]{1,2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; any other layout or an
    impossible date-time gives NULL."""
    s = _col(c)
    return F.when(s.rlike(_EVENT_TIME_LAYOUT), s.try_cast("timestamp_ntz"))


def amount_is_blank(c) -> Column:
    """True for a NULL or empty (spaces only) amount."""
    s = _col(c)
    return s.isNull() | (F.trim(s) == F.lit(""))


def parse_amount(c) -> Column:
    """Decimal-comma text (``1046,40``, ``500``) to decimal(18,2); NULL when blank,
    when the layout is anything else (such as a thousands space) or on overflow."""
    s = _col(c)
    return F.when(s.rlike(_AMOUNT_LAYOUT), F.replace(s, F.lit(","), F.lit(".")).try_cast(AMOUNT_TYPE))


def parse_file_date(c) -> Column:
    """``DDMMYYYY`` text to a date, NULL unless it is eight ASCII digits forming a real date."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, "ddMMyyyy"))
