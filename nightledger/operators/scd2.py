"""Versioned (SCD2) history with delete markers.

Two ways a history grows:

* from **changes** (:func:`history_from_pulls`): each nightly full read of a source table
  stages the rows changed since the high-water mark; a staged row that differs from the
  key's open version becomes a version starting at its change time, and keys missing from
  the read get a delete marker (tombstone) starting at the read time;
* from **snapshots** (:func:`history_from_snapshots`): each loaded day's full snapshot
  versions what changed since the day before, starting at the day's midnight.

Per key, versions ordered by ``effective_from`` end one second before the next start and
the last ends at 9999-12-31 00:00:00.

The change-based history is kept **bitemporally**: every version row also carries the
read (``sys_from``/``sys_to``) during which it was stored with that ``effective_to``.
The history as it stood after run R is the rows with ``sys_from <= R < sys_to``; the
final history is the rows with ``sys_to IS NULL``. This lets the report of a day be
computed on the tables as they stood when that day was reported, in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger.functions import epoch_seconds, from_epoch_seconds, minus_one_second, null_safe_equal, open_end
from nightledger.functions.frames import small_frame

HISTORY_META = ("effective_from", "effective_to", "deleted_flg")


def _versions(events: Column, values: T.StructType) -> Column:
    """Every version that one key's events insert, in order of insertion.

    Folds the sorted events over the key's open version. A row (``gone`` false) that differs
    from it, or finds none alive, inserts a version from its change time; a read without the
    key inserts a delete marker while a live version is open. The open version is the one that
    starts last, of equal starts the one inserted last."""
    kind = f"array<struct<v:{values.simpleString()},start_s:bigint,deleted:boolean,idx:int>>"
    nothing = F.struct(F.lit(None).cast(values).alias("v"), F.lit(None).cast("bigint").alias("start_s"),
                       F.lit(True).alias("deleted"), F.array().cast(kind).alias("versions"))

    def apply(state: Column, event: Column) -> Column:
        inserts = F.when(event["gone"], ~state["deleted"]).otherwise(state["deleted"] | ~state["v"].eqNullSafe(event["v"]))
        values_now = F.when(event["gone"], state["v"]).otherwise(event["v"])
        version = F.struct(values_now.alias("v"), event["start_s"].alias("start_s"), event["gone"].alias("deleted"),
                           event["idx"].alias("idx"))
        opens = state["start_s"].isNull() | (event["start_s"] >= state["start_s"])
        return F.when(inserts, F.struct(
            F.when(opens, values_now).otherwise(state["v"]).alias("v"),
            F.when(opens, event["start_s"]).otherwise(state["start_s"]).alias("start_s"),
            F.when(opens, event["gone"]).otherwise(state["deleted"]).alias("deleted"),
            F.concat(state["versions"], F.array(version)).alias("versions"))).otherwise(state)

    return F.aggregate(events, nothing, apply, lambda state: state["versions"])


def _segments(version: Column, place: Column, versions: Column) -> Column:
    """The interval ends under which a version was stored, each with the reads from and up to
    which it was: a later read's version closes those that start before it, and replaces one
    that starts with it."""
    kind = "array<struct<end_s:bigint,since:int,until:int>>"
    earlier = F.transform(F.filter(F.slice(versions, F.lit(1), place), lambda x: x["start_s"] > version["start_s"]), lambda x: x["start_s"] - 1)
    first = F.struct(F.array_min(earlier).alias("end_s"), version["idx"].alias("since"), F.lit(True).alias("stored"),
                     F.array().cast(kind).alias("done"))

    def apply(state: Column, later: Column) -> Column:
        replaced = later["start_s"] == version["start_s"]
        closes = (later["start_s"] > version["start_s"]) & F.coalesce(later["start_s"] <= state["end_s"], F.lit(True))
        done = F.struct(state["end_s"], state["since"], later["idx"].alias("until"))
        return F.when(state["stored"] & (replaced | closes), F.struct(
            F.when(replaced, state["end_s"]).otherwise(later["start_s"] - 1).alias("end_s"), later["idx"].alias("since"),
            (~replaced).alias("stored"), F.concat(state["done"], F.array(done)).alias("done"))).otherwise(state)

    def finish(state: Column) -> Column:
        last = F.struct(state["end_s"], state["since"], F.lit(None).cast("int").alias("until"))
        return F.when(state["stored"], F.concat(state["done"], F.array(last))).otherwise(state["done"])

    return F.aggregate(F.slice(versions, place + 2, F.size(versions)), first, apply, finish)


def pull_marks(staged: DataFrame, pull_secs: Sequence[int], full_at_secs: int | None = None) -> DataFrame:
    """Per pull: its ordinal ``idx`` and the high-water mark in force before it.

    The mark starts NULL and becomes the largest change time staged so far; a delta is
    the rows with a change time above the mark (all rows while it is NULL). One row per
    pull, so the result is as small as the number of runs."""
    spark = staged.sparkSession
    pulls = small_frame(spark, [(i, s) for i, s in enumerate(pull_secs)], "idx int, pull_s bigint")
    per_pull = (staged.groupBy(epoch_seconds("pulled_at").alias("pull_s"))
                .agg(F.max(epoch_seconds("change_time")).alias("max_change_s")))
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    return (pulls.join(per_pull, "pull_s", "left")
            .withColumn("mark_before_s", F.max("max_change_s").over(w))
            .withColumn("full_extract", F.lit(full_at_secs).cast("bigint") == F.col("pull_s"))
            .select("idx", "pull_s", "mark_before_s", "max_change_s",
                    F.coalesce("full_extract", F.lit(False)).alias("full_extract")))


def staged_rows(staged: DataFrame, marks: DataFrame) -> DataFrame:
    """Pull rows tagged with their pull ordinal and whether they belong to the delta."""
    cs = epoch_seconds("change_time")
    return (staged.withColumn("pull_s", epoch_seconds("pulled_at"))
            # one row per pull: bounded by the number of runs
            .join(F.broadcast(marks), "pull_s")
            .withColumn("start_s", cs)
            .withColumn("in_delta", F.col("full_extract") | F.col("mark_before_s").isNull()
                        | F.coalesce(cs > F.col("mark_before_s"), F.lit(False))))


def history_from_pulls(staged: DataFrame, key: str, columns: Sequence[str],
                       pull_secs: Sequence[int], full_at_secs: int | None = None) -> DataFrame:
    """Bitemporal history built by applying every pull in order.

    ``staged`` holds conformed rows (``pulled_at``, ``change_time`` and the business
    ``columns``) of the pulls to apply, NULL keys removed; ``pull_secs`` lists those pulls'
    times in epoch seconds, ascending. ``full_at_secs`` names a pull whose delta is every
    row regardless of the mark (a full re-extract).

    Returns the business columns, ``effective_from``, ``effective_to``, ``deleted_flg``,
    ``inserted_at`` (the pull that created the version) and ``sys_from``/``sys_to``.
    """
    n = len(pull_secs)
    rows = staged_rows(staged, pull_marks(staged, pull_secs, full_at_secs))
    by_key = Window.partitionBy(key).orderBy("idx")
    reads = F.expr(f"array({', '.join(f'{s}L' for s in pull_secs)})")
    gone_from = F.col("idx") + 1
    rows = rows.select("*", F.coalesce(F.lead("idx").over(by_key), F.lit(n)).alias("back_at"),
                       F.max("start_s").over(by_key).alias("latest_s"))
    # One delete marker is enough, unless a change is stamped after the read that misses its key.
    ahead = F.size(F.filter(reads, lambda s: s < F.col("latest_s")))
    gone_to = F.when(F.get(reads, gone_from) < F.col("latest_s"), F.least(ahead, F.col("back_at") - 1)).otherwise(gone_from)
    values = T.StructType([staged.schema[c] for c in columns])

    def event(idx: Column, start_s: Column, gone: bool) -> Column:
        return F.struct(idx.cast("int").alias("idx"), F.lit(gone).alias("gone"), start_s.alias("start_s"),
                        (F.lit(None).cast(values) if gone else F.struct(*columns)).alias("v"))

    changed = F.when(F.col("in_delta") & F.col("start_s").isNotNull(), F.array(event(F.col("idx"), F.col("start_s"), False)))
    missed = F.when(F.col("back_at") > gone_from,
                    F.transform(F.sequence(gone_from, gone_to), lambda i: event(i, F.get(reads, i), True)))
    no_event = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("idx", T.IntegerType()), T.StructField("gone", T.BooleanType()), T.StructField("start_s", T.LongType()),
        T.StructField("v", values)])))
    # As many events for each key as there are reads at most, grouped where the window left them.
    events = (rows.select(key, F.concat(F.coalesce(changed, no_event), F.coalesce(missed, no_event)).alias("events"))
              .where(F.size("events") > 0)
              .groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("events")), _in_order).alias("events")))
    versions = events.select(_versions(F.col("events"), values).alias("versions"))
    stored = (versions.select("versions", F.posexplode("versions").alias("place", "version"))
              .select("version", F.explode(_segments(F.col("version"), F.col("place"), F.col("versions"))).alias("stored")))

    def read_at(idx: Column) -> Column:
        return from_epoch_seconds(F.get(reads, idx))

    return stored.select(
        *[F.col(f"version.v.{c}").alias(c) for c in columns],
        from_epoch_seconds("version.start_s").alias("effective_from"),
        F.coalesce(from_epoch_seconds("stored.end_s"), open_end()).alias("effective_to"),
        F.when(F.col("version.deleted"), "Y").otherwise("N").alias("deleted_flg"),
        read_at(F.col("version.idx")).alias("inserted_at"),
        read_at(F.col("stored.since")).alias("sys_from"),
        read_at(F.col("stored.until")).alias("sys_to"))


def _in_order(a: Column, b: Column) -> Column:
    return a["idx"] - b["idx"]


def final_history(bitemporal: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The history after the last applied pull: one row per version."""
    return bitemporal.where(F.col("sys_to").isNull()).select(*columns, *HISTORY_META)


def history_as_of_run(bitemporal: DataFrame, run) -> DataFrame:
    """Version rows as they were stored after the run at ``run`` (a Column or literal)."""
    r = run if not isinstance(run, str) else F.col(run)
    return bitemporal.where((F.col("sys_from") <= r) & (F.col("sys_to").isNull() | (F.col("sys_to") > r)))


def inserted_versions(bitemporal: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every version the sync ever inserted, with the pull that inserted it."""
    return (bitemporal.where(F.col("sys_from") == F.col("inserted_at"))
            .select(*columns, "effective_from", "deleted_flg", "inserted_at"))


def rebuild_timelines(versions: DataFrame, key: str, columns: Sequence[str],
                      order_col: str = "inserted_at") -> DataFrame:
    """Recompute interval ends from a set of versions, whatever order they arrived in.

    Of versions with an equal start only the latest by ``order_col`` stays; each version
    then ends one second before the next start, the last at 9999-12-31 00:00:00."""
    latest = Window.partitionBy(key, "effective_from").orderBy(F.col(order_col).desc())
    timeline = Window.partitionBy(key).orderBy("effective_from")
    return (versions.withColumn("_rank", F.row_number().over(latest))
            .where(F.col("_rank") == 1)
            .withColumn("effective_to",
                        F.coalesce(minus_one_second(F.lead("effective_from").over(timeline)), open_end()))
            .select(*columns, *HISTORY_META))


def history_from_snapshots(snapshots: DataFrame, days: Sequence, key: str,
                           columns: Sequence[str]) -> DataFrame:
    """History from dated full snapshots, applied in date order.

    ``snapshots`` holds (``file_date``, business ``columns``) rows, distinct per day;
    ``days`` lists every applied day (dates), including days whose snapshot is empty,
    which tombstones every key. A snapshot row differing from the key's open version
    starts a version at the day's midnight; a key missing from a day's snapshot gets a
    tombstone then; a returning key always starts a new version. Works with windows over
    each key's present days, so no key-by-day grid is built.
    """
    spark = snapshots.sparkSession
    ordered = sorted(set(days))
    last_idx = len(ordered) - 1
    # One row per applied day: bounded by the calendar, not by the data.
    day_idx = small_frame(spark, [(d, i) for i, d in enumerate(ordered)], "file_date date, day_idx int")
    values = [c for c in columns if c != key]
    # If a snapshot holds two different rows for one key, one of them is kept.
    one_row = (snapshots
               .groupBy("file_date", key)
               .agg(F.max(F.struct(*values)).alias("_v"))
               .select("file_date", key, *[F.col(f"_v.{c}").alias(c) for c in values]))
    rows = one_row.join(F.broadcast(day_idx), "file_date")
    w = Window.partitionBy(key).orderBy("day_idx")
    same_as_prev = F.lit(True)
    for c in values:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    rows = rows.select("*", F.lag("day_idx").over(w).alias("prev_idx"),
                       F.lead("day_idx").over(w).alias("next_idx"), same_as_prev.alias("same_as_prev"))
    starts = rows.where(F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("day_idx") - 1)
                        | ~F.col("same_as_prev"))
    new_versions = starts.select(*columns, F.col("day_idx").alias("start_idx"), F.lit("N").alias("deleted_flg"))
    ends = rows.where((F.col("day_idx") < F.lit(last_idx))
                      & (F.col("next_idx").isNull() | (F.col("next_idx") != F.col("day_idx") + 1)))
    tombstones = ends.select(*columns, (F.col("day_idx") + 1).alias("start_idx"), F.lit("Y").alias("deleted_flg"))
    versions = (new_versions.unionByName(tombstones)
                .join(F.broadcast(day_idx.withColumnRenamed("day_idx", "start_idx")), "start_idx")
                .withColumn("effective_from", F.col("file_date").cast("timestamp_ntz")))
    timeline = Window.partitionBy(key).orderBy("effective_from")
    return versions.select(
        *columns, "effective_from",
        F.coalesce(minus_one_second(F.lead("effective_from").over(timeline)), open_end()).alias("effective_to"),
        "deleted_flg")


def current_versions(history: DataFrame) -> DataFrame:
    """Open, non-deleted versions."""
    return history.where((F.col("effective_to") == open_end()) & (F.col("deleted_flg") == "N"))


def apply_pull(history: DataFrame, pull_rows: DataFrame, key: str, columns: Sequence[str], mark, pulled_at):
    """Apply one pull to a stored history (with ``inserted_at``); the nightly step.

    ``pull_rows`` are the pull's conformed rows (``change_time`` and ``columns``, NULL keys
    removed); ``mark`` the source's mark before the pull (a Column, NULL when nothing was
    staged yet) and ``pulled_at`` the run time (a Column). Returns (history, delta): the
    new history with every key's interval ends rebuilt, and the staged delta rows.
    """
    delta = pull_rows.where(F.col("change_time").isNotNull() & (mark.isNull() | (F.col("change_time") > mark)))
    current = current_versions(history).alias("c")
    d = delta.alias("d")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}"))
    new_versions = (d.join(current, same, "left_anti")
                    .select(*columns, F.col("change_time").alias("effective_from"),
                            F.lit("N").alias("deleted_flg"), pulled_at.alias("inserted_at")))
    keys = pull_rows.select(key).distinct()
    tombstones = (current_versions(history).join(keys, key, "left_anti")
                  .select(*columns, pulled_at.alias("effective_from"), F.lit("Y").alias("deleted_flg"),
                          pulled_at.alias("inserted_at")))
    versions = (history.select(*columns, "effective_from", "deleted_flg", "inserted_at")
                .unionByName(new_versions).unionByName(tombstones))
    return rebuild_timelines(versions, key, [*columns, "inserted_at"]).select(*columns, *HISTORY_META, "inserted_at"), delta


def apply_snapshot(history: DataFrame, snapshot: DataFrame, day, key: str, columns: Sequence[str]) -> DataFrame:
    """Apply the full snapshot of one ``day`` (a date) to the stored history of the days before
    it: the same rules as :func:`history_from_snapshots`, reading one snapshot only.

    Applying a day again replaces what it added before."""
    start = F.lit(day).cast("timestamp_ntz")
    before = history.where(F.col("effective_from") < start).withColumn(
        "effective_to", F.when(F.col("effective_to") < minus_one_second(start), F.col("effective_to")).otherwise(open_end()))
    values = [c for c in columns if c != key]
    rows = snapshot.groupBy(key).agg(F.max(F.struct(*values)).alias("v")).select(key, "v.*")
    current = current_versions(before)
    new = rows.alias("n").join(current.alias("c"), null_safe_equal("n", "c", columns), "left_anti")
    gone = current.alias("c").join(rows.alias("n"), null_safe_equal("c", "n", [key]), "left_anti")
    added = [df.select(*columns, start.alias("effective_from"), F.lit(flag).alias("deleted_flg")) for df, flag in ((new, "N"), (gone, "Y"))]
    versions = before.select(*columns, "effective_from", "deleted_flg").unionByName(added[0]).unionByName(added[1])
    return rebuild_timelines(versions, key, columns, "effective_from")


def stored_after_runs(history: DataFrame, loads: Sequence[tuple], runs: Sequence) -> DataFrame:
    """A snapshot history as it was stored after each run: its columns and ``pulled_at``, the run.

    ``loads`` pairs each applied day with the run that loaded it, ``runs`` lists all runs in
    order. Until the day that ends a version is loaded, the version is open."""
    place = {run: k for k, run in enumerate(runs)}
    # One row per loaded day or run: bounded by the calendar.
    days = small_frame(history.sparkSession, [(day, place[run]) for day, run in loads], "day date, idx int")
    starts = days.select(F.col("day").cast("timestamp_ntz").alias("effective_from"), F.col("idx").alias("opened"))
    ends = days.select(minus_one_second(F.col("day").cast("timestamp_ntz")).alias("effective_to"), F.col("idx").alias("closed"))
    numbered = small_frame(history.sparkSession, list(enumerate(runs)), "idx int, pulled_at timestamp_ntz")
    return (history.join(F.broadcast(starts), "effective_from").join(F.broadcast(ends), "effective_to", "left")
            .withColumn("idx", F.explode(F.sequence("opened", F.lit(len(runs) - 1))))
            .withColumn("effective_to", F.when(F.col("closed") <= F.col("idx"), F.col("effective_to")).otherwise(open_end()))
            .join(F.broadcast(numbered), "idx").select("pulled_at", *history.columns))
