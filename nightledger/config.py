"""Constants shared by the warehouse jobs."""

from __future__ import annotations

import datetime as dt

# End of an open interval in every history table.
OPEN = dt.datetime(9999, 12, 31, 0, 0, 0)
OPEN_SQL = "TIMESTAMP_NTZ'9999-12-31 00:00:00'"
EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The file mark before anything was loaded.
FILE_MARK_START = dt.date(1900, 1, 1)

# Daily feeds, in the order their name prefixes are tried, with the file extension of each.
FEEDS = (
    ("transactions", ".txt"),
    ("passport_blacklist", ".xlsx"),
    ("terminals", ".xlsx"),
)
FEED_NAMES = tuple(sorted(name for name, _ in FEEDS))

# Result text of a successful transaction.
SUCCESS = "SUCCESS"

# Look-back of rule 3 (several cities) and rule 4 (amount probing), in seconds.
MULTI_CITY_SECONDS = 3600
PROBING_SECONDS = 1200
PROBING_ATTEMPTS = 3

# Rule numbers stored in the report's event_type column.
RULE_BAD_PASSPORT = 1
RULE_INVALID_ACCOUNT = 2
RULE_MULTI_CITY = 3
RULE_AMOUNT_PROBING = 4

AMOUNT_TYPE = "decimal(18,2)"
