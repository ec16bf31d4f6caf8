"""Helpers shared by the jobs: the warehouse of a folder and data-derived defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from nightledger.plans.warehouse import Warehouse
from nightledger.tables import load_tables


def warehouse(spark: SparkSession, tables_dir: str, until: dt.datetime | None = None) -> Warehouse:
    return Warehouse(load_tables(spark, tables_dir), until=until)


def last_loaded_day(wh: Warehouse) -> dt.date:
    if not wh.loaded_days:
        raise ValueError("no feed day has been loaded from these tables")
    return wh.loaded_days[-1]


def last_run(wh: Warehouse) -> dt.datetime:
    if not wh.runs:
        raise ValueError("the pull tables hold no run")
    return wh.runs[-1]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
