"""Point-in-time joins: attach to each event the version of a record in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covering(event_time: Column, history_alias: str) -> Column:
    """The version's interval holds the event time, both ends inclusive."""
    return event_time.between(F.col(f"{history_alias}.effective_from"), F.col(f"{history_alias}.effective_to"))


def stored_at(run: Column, history_alias: str) -> Column:
    """The version row was stored when the run at ``run`` finished (bitemporal histories)."""
    h = history_alias
    return (F.col(f"{h}.sys_from") <= run) & (F.col(f"{h}.sys_to").isNull() | (F.col(f"{h}.sys_to") > run))


def point_in_time_join(events: DataFrame, history: DataFrame, event_key: str, history_key: str,
                       event_time: str, take: Sequence[str], how: str = "inner",
                       live_only: bool = True, run: str | None = None, prefix: str = "") -> DataFrame:
    """Join each event to the version of its key covering ``event_time``.

    An equi-join on the key with the interval test as a residual condition, so Spark
    plans a hash or sort-merge join (broadcast when the history is small enough for the
    session's threshold). With ``live_only`` tombstones are skipped. With ``run`` (a column
    of ``events``) a bitemporal history is read as it was stored after that run. The
    ``take`` columns of the version are added, renamed with ``prefix``.
    """
    h = history.alias("h")
    if live_only:
        h = h.where(F.col("h.deleted_flg") == "N")
    e = events.alias("e")
    cond = (F.col(f"e.{event_key}") == F.col(f"h.{history_key}")) & covering(F.col(f"e.{event_time}"), "h")
    if run is not None:
        cond = cond & stored_at(F.col(f"e.{run}"), "h")
    return e.join(h, cond, how).select("e.*", *[F.col(f"h.{c}").alias(prefix + c) for c in take])
