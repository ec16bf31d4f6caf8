"""Access to the input tables of the warehouse, one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "card_txns",
    "blacklist_rows",
    "terminal_snapshots",
    "holder_pulls",
    "account_pulls",
    "card_pulls",
    "feed_files",
)


@dataclass
class Tables:
    """Lazily read input tables under one folder (``<root>/<name>.parquet``)."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._cache[name]


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
