"""Classification of the arrival folder's files by feed and business date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import FEEDS
from nightledger.functions import parse_file_date


def _pattern() -> str:
    """One alternative per feed: ``<feed>`` + any one character + 8 digits + extension.
    The feeds' names are not prefixes of one another, so at most one alternative matches."""
    alts = [f"({prefix})(?s:.)([0-9]{{8}}){ext.replace('.', chr(92) + '.')}" for prefix, ext in FEEDS]
    return "^(?:" + "|".join(alts) + r")\z"


def file_manifest(feed_files: DataFrame) -> DataFrame:
    """One row per listed file: its feed and business date, or ``valid = false``.

    A name is valid for a feed when it is the feed's prefix, one separator character of
    any kind, eight digits forming a real ``DDMMYYYY`` date and the feed's extension;
    case matters."""
    name = F.col("file_name")
    pat = _pattern()
    feed = F.coalesce(*[F.nullif(F.regexp_extract(name, pat, 2 * i + 1), F.lit("")) for i in range(len(FEEDS))])
    digits = F.coalesce(*[F.nullif(F.regexp_extract(name, pat, 2 * i + 2), F.lit("")) for i in range(len(FEEDS))])
    day = parse_file_date(digits)
    return feed_files.select(
        "file_name",
        F.when(day.isNotNull(), feed).alias("feed"),
        day.alias("file_date"),
        day.isNotNull().alias("valid"),
        "arrived_at",
    )


def valid_files(manifest: DataFrame, feed: str) -> DataFrame:
    """(file_name, file_date) of the validly named files of one feed."""
    return manifest.where(F.col("valid") & (F.col("feed") == feed)).select("file_name", "file_date")
