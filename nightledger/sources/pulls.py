"""Nightly full reads ("pulls") of the three source tables, conformed to warehouse columns.

A pull is the whole current content of a source table, taken at ``pulled_at``. The
warehouse stages from it the rows changed since the source's high-water mark and the
list of live keys, from which deletions are found.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions import rtrim_strings


@dataclass(frozen=True)
class SourceSpec:
    """How one source table maps onto its history table."""

    name: str            # source name used in marks and checks
    table: str           # input table holding its pulls
    raw_key: str         # key column as named in the source
    key: str             # key column as named in the warehouse
    columns: tuple       # business columns of the history, key first
    renames: tuple = ()  # (source name, warehouse name) pairs
    # What differing rows of one key in a pull do: their key is set aside, or the pull is refused.
    sets_aside: bool = False


HOLDERS = SourceSpec(
    "holders", "holder_pulls", "client_id", "client_id",
    ("client_id", "last_name", "first_name", "patronymic", "date_of_birth",
     "passport_num", "passport_valid_to", "phone"),
    sets_aside=True,
)
ACCOUNTS = SourceSpec(
    "accounts", "account_pulls", "account", "account_num",
    ("account_num", "valid_to", "client"), (("account", "account_num"),),
)
CARDS = SourceSpec(
    "cards", "card_pulls", "card_num", "card_num",
    ("card_num", "account_num"), (("account", "account_num"),),
)
SOURCES = (HOLDERS, ACCOUNTS, CARDS)


def conform_pull_rows(pulls: DataFrame, spec: SourceSpec) -> DataFrame:
    """Pull rows in warehouse form: renamed columns, trailing spaces removed from every
    string column, and ``change_time = coalesce(update_dt, create_dt)``. Rows with a NULL
    key are kept here; the sync ignores them."""
    df = pulls
    for old, new in spec.renames:
        df = df.withColumnRenamed(old, new)
    df = df.select("pulled_at", *spec.columns, F.coalesce("update_dt", "create_dt").alias("change_time"),
                   "update_dt")
    return rtrim_strings(df)


def extract_keys(pulls: DataFrame, spec: SourceSpec) -> DataFrame:
    """Distinct live trimmed keys of each pull: (source, pulled_at, key)."""
    return (pulls.select("pulled_at", F.rtrim(F.col(spec.raw_key)).alias("key"))
            .where(F.col("key").isNotNull())
            .distinct()
            .select(F.lit(spec.name).alias("source"), "pulled_at", "key"))


def key_problems(pulls: DataFrame, spec: SourceSpec) -> DataFrame:
    """Keys of a pull that are NULL or occur more than once after trimming.

    One row per repeated key and one row with key NULL when NULL keys occur;
    ``rows`` counts the pull's rows with that key."""
    counted = (pulls.select("pulled_at", F.rtrim(F.col(spec.raw_key)).alias("key"))
               .groupBy("pulled_at", "key").agg(F.count(F.lit(1)).alias("rows")))
    return (counted.where(F.col("key").isNull() | (F.col("rows") > 1))
            .select(F.lit(spec.name).alias("source"), "pulled_at", "key", "rows"))


def repeated_keys(pulls: DataFrame, spec: SourceSpec) -> DataFrame:
    """``pulled_at, key, differing``: trimmed keys that occur more than once in a pull, and
    whether their rows differ in anything but padding. Rows are compared by a 64-bit hash."""
    content = F.xxhash64(*(F.coalesce(F.rtrim(F.col(c).cast("string")), F.lit("\0")) for c in pulls.columns if c != "pulled_at"))
    return (pulls.select("pulled_at", F.rtrim(F.col(spec.raw_key)).alias("key"), content.alias("content"))
            .where(F.col("key").isNotNull()).groupBy("pulled_at", "key")
            .agg(F.count(F.lit(1)).alias("rows"), (F.min("content") != F.max("content")).alias("differing"))
            .where("rows > 1").drop("rows"))
