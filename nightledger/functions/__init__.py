"""Column expressions: built-in Spark functions composed for the warehouse's needs."""

from nightledger.functions.parsing import parse_amount, parse_event_time, parse_file_date, amount_is_blank
from nightledger.functions.text import full_name, null_safe_equal, rtrim_strings
from nightledger.functions.timefn import (
    day_start,
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
    minus_one_second,
    ntz_lit,
    open_end,
)

__all__ = [
    "amount_is_blank",
    "day_start",
    "epoch_seconds",
    "from_epoch_seconds",
    "full_name",
    "hour_start",
    "minus_one_second",
    "ntz_lit",
    "null_safe_equal",
    "open_end",
    "parse_amount",
    "parse_event_time",
    "parse_file_date",
    "rtrim_strings",
]
