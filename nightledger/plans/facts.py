"""Feed loading: typed transaction facts with a quarantine, blacklist facts, terminal
snapshots and per-file load counts.

Feed rows arrive as text split from the files; this module parses and validates them.
Only lines whose ``trans_id`` comes more than once are shuffled, keyed on it, for the
deduplication and the conflict check; all others are parsed where they are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions import amount_is_blank, parse_amount, parse_event_time
from nightledger.sources.manifest import valid_files
from nightledger.storage import materialize

RAW_TXN = ("trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal")
FACT_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal", "file_date")
TERMINAL_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
# Up to so many hashes of repeated rows are sent to every task (about 30 bytes each); beyond, all rows are shuffled.
HASHES_SENT = 4_000_000


def feed_rows(rows: DataFrame, manifest: DataFrame, feed: str, days: DataFrame | None = None) -> DataFrame:
    """Rows of the validly named files of one feed, tagged with the file's date.

    With ``days`` (a ``file_date`` list), only files of those days are kept. The file
    listing and the day list hold one row per file or day, so they are broadcast."""
    files = valid_files(manifest, feed)
    if days is not None:
        files = files.join(days.select("file_date"), "file_date")
    return rows.join(F.broadcast(files), "file_name")


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Typed columns of raw transaction lines, one row per line, with ``parse_ok``.

    ``trans_date`` parses only as ``yyyy-MM-dd HH:mm:ss``; ``amt`` is NULL when blank and
    otherwise must be digits with an optional comma and one or two decimals."""
    ts = parse_event_time("trans_date")
    amt = parse_amount("amt")
    bad_amount = ~amount_is_blank("amt") & amt.isNull()
    return lines.select(
        "trans_id", ts.alias("trans_date"), amt.alias("amt"), "card_num", "oper_type", "oper_result",
        "terminal", "file_date", (ts.isNotNull() & ~bad_amount).alias("parse_ok"))


def split_repeated(rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """Rows that share their values in ``columns`` with no other row, and the rest, in which a
    few more may be: rows are told apart by a hash, so only hashes are shuffled. With very many
    repeated rows nothing is set apart."""
    code = F.xxhash64(*columns)
    repeated = materialize(rows.select(code.alias("_code")).groupBy("_code").agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("_code"), "repeated")
    if repeated.count() > HASHES_SENT:
        return None, rows
    coded = rows.withColumn("_code", code)
    return tuple(coded.join(F.broadcast(repeated), "_code", how).drop("_code") for how in ("left_anti", "left_semi"))


def classify_transaction_lines(lines: DataFrame) -> DataFrame:
    """Distinct raw lines (all eight columns) with their parsed values, a ``reason`` when
    they cannot be stored (``bad_date``, ``bad_amount`` or ``conflicting_id``), ``first`` when
    the line is of the earliest file day of its ``trans_id``, ``conflict_day``, the first day a
    differing line of that id arrived, ``kept`` when the line is the copy stored as a fact,
    and ``single`` when no other line has its id.

    Lines equal in all columns but the file name are one transaction kept with the
    earliest file day; a ``trans_id`` then left with differing lines is quarantined whole.
    A line with an id of its own is not shuffled for it."""
    alone, repeated = split_repeated(lines, ["trans_id"])
    compared = _compared(parsed_lines(repeated))
    if alone is None:
        return compared
    parsed = F.col("parse_reason").isNull()
    single = (parsed_lines(alone)
              .withColumns({"conflict_day": F.lit(None).cast("date"), "reason": F.col("parse_reason"),
                            "first": parsed, "kept": parsed, "single": F.lit(True)}))
    return single.unionByName(compared)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with their time and amount, and why they do not parse."""
    # As a row of its own: a filter on the reason would otherwise parse every line once more.
    parsed = F.inline(F.array(F.struct(parse_event_time("trans_date").alias("event_time"), parse_amount("amt").alias("amount"))))
    reason = (F.when(F.col("event_time").isNull(), F.lit("bad_date"))
              .when(F.col("amount").isNull() & ~amount_is_blank("amt"), F.lit("bad_amount")))
    return lines.select(*RAW_TXN, "file_name", "file_date", parsed).withColumn("parse_reason", reason)


def _compared(lines: DataFrame) -> DataFrame:
    """Distinct lines compared with the others of their id. Every step is partitioned by
    ``trans_id``, so the lines are shuffled once."""
    by_id = Window.partitionBy("trans_id")
    parsed = F.col("parse_reason").isNull()
    content = F.struct(*[c for c in RAW_TXN if c != "trans_id"])
    earliest = F.min(F.when(parsed, F.struct("file_date", content.alias("content")))).over(by_id)
    same = content.eqNullSafe(F.col("_earliest.content"))
    return (lines.repartition("trans_id").distinct().withColumn("_earliest", earliest)
            .withColumn("conflict_day", F.min(F.when(parsed & ~same, F.col("file_date"))).over(by_id))
            .withColumn("reason", F.coalesce("parse_reason", F.when(F.col("conflict_day").isNotNull(), F.lit("conflicting_id"))))
            .withColumn("first", parsed & same & (F.col("file_date") == F.col("_earliest.file_date")))
            .withColumn("kept", F.col("first") & F.col("reason").isNull())
            .withColumn("single", F.lit(False)).drop("_earliest"))


def line_hash() -> Column:
    """A 64-bit hash of a raw line's text, without its id and file."""
    return F.xxhash64(*(F.coalesce(F.col(c), F.lit("\0")) for c in RAW_TXN if c != "trans_id"))


def transaction_facts(classified: DataFrame, ever: bool = False) -> DataFrame:
    """Stored facts: one row per ``trans_id`` of the lines that parse and do not conflict,
    with the earliest file day among identical copies and ``content``, the raw line's hash.

    With ``ever``, also ids of which a differing line came on a later day; ``conflict_day`` is
    that day, from which on they no longer count."""
    found = classified.where(F.col("first" if ever else "kept"))
    columns = {"trans_id": F.col("trans_id"), "trans_date": F.col("event_time"), "card_num": F.col("card_num"),
               "oper_type": F.col("oper_type"), "amt": F.col("amount"), "oper_result": F.col("oper_result"),
               "terminal": F.col("terminal"), "file_date": F.col("file_date"), "content": line_hash()}
    single = found.where("single").select(*(c.alias(name) for name, c in columns.items()), "conflict_day")
    fact = F.struct(*(c.alias(name) for name, c in columns.items() if name != "trans_id"))
    copies = (found.where("not single").groupBy("trans_id")
              .agg(F.min_by(fact, F.col("file_name")).alias("f"), F.min("conflict_day").alias("conflict_day"))
              .select("trans_id", "f.*", "conflict_day"))
    facts = single.unionByName(copies)
    return facts if ever else facts.drop("conflict_day")


def transaction_quarantine(classified: DataFrame) -> DataFrame:
    """Lines that cannot be stored, one row per distinct raw line, with the reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "trans_id", "trans_date", "amt", "reason", "file_date"))


def facts_beside_stored(classified: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts and quarantine of a newly loaded day, given the facts ``stored`` for other days.

    A transaction that is stored already keeps its earlier day. If the new line differs
    from the stored one, it goes to quarantine as ``conflicting_id``; readers of the facts
    leave out ids that are in quarantine for that reason (:func:`without_conflicts`), so
    from then on neither line counts."""
    facts = transaction_facts(classified)
    differing = (facts.select("trans_id", F.col("content").alias("new")).join(stored.select("trans_id", "content"), "trans_id")
                 .where("new <> content").select("trans_id"))
    conflicts = (classified.where("kept").join(differing, "trans_id", "left_semi")
                 .withColumn("reason", F.lit("conflicting_id")))
    return (facts.join(stored.select("trans_id"), "trans_id", "left_anti"),
            transaction_quarantine(classified).unionByName(transaction_quarantine(conflicts)))


def without_conflicts(facts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Facts whose id never came with differing lines."""
    return facts.join(quarantine.where("reason = 'conflicting_id'").select("trans_id"), "trans_id", "left_anti")


def blacklist_as_of(blacklist: DataFrame, day: dt.date) -> DataFrame:
    """Passports listed by ``day``: first day and number of entries. A listing never ends."""
    return (blacklist.where((F.col("entry_dt") <= F.lit(day)) & F.col("passport_num").isNotNull())
            .groupBy("passport_num").agg(F.min("entry_dt").alias("first_entry"), F.count("*").alias("entries")))


def blacklist_daily_delta(blacklist_rows: DataFrame, manifest: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Entries of each valid blacklist workbook dated on the workbook's own day.
    Re-listed and backdated entries (and NULL dates) are dropped; identical rows stay."""
    rows = feed_rows(blacklist_rows, manifest, "passport_blacklist", days)
    return (rows.where(F.col("entry_dt") == F.col("file_date"))
            .select("file_date", "passport_num", "entry_dt"))


def terminal_snapshots(snapshot_rows: DataFrame, manifest: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Each valid terminal workbook as a dated snapshot of distinct rows (exact text)."""
    rows = feed_rows(snapshot_rows, manifest, "terminals", days)
    return rows.select(*TERMINAL_COLUMNS, "file_date").distinct()


def load_counts(tables, manifest: DataFrame, days: DataFrame, classified: DataFrame) -> DataFrame:
    """Rows read, loaded and skipped per valid feed file of a loaded day.

    Transactions: lines stored as facts from this file (a copy kept with an earlier file
    counts there); blacklist: entries dated on the file's day; terminals: distinct rows."""
    txn_read = (feed_rows(tables.card_txns, manifest, "transactions", days)
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read")))
    txn_kept = (classified.where(F.col("kept")).groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("rows_loaded")))
    txn = txn_read.join(txn_kept, "file_name", "left").withColumn("feed", F.lit("transactions"))

    bl = (feed_rows(tables.blacklist_rows, manifest, "passport_blacklist", days)
          .groupBy("file_name")
          .agg(F.count(F.lit(1)).alias("rows_read"),
               F.count_if(F.col("entry_dt") == F.col("file_date")).alias("rows_loaded"))
          .withColumn("feed", F.lit("passport_blacklist")))

    term_rows = feed_rows(tables.terminal_snapshots, manifest, "terminals", days)
    term = (term_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"))
            .join(term_rows.select("file_name", *TERMINAL_COLUMNS).distinct()
                  .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")), "file_name", "left")
            .withColumn("feed", F.lit("terminals")))

    files = None
    for feed in ("transactions", "passport_blacklist", "terminals"):
        part = valid_files(manifest, feed).withColumn("feed", F.lit(feed))
        files = part if files is None else files.unionByName(part)
    files = files.join(days.select("file_date"), "file_date")
    counts = txn.unionByName(bl).unionByName(term)
    return (files.join(counts, ["file_name", "feed"], "left")
            .select("file_name", "feed", "file_date",
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
            .withColumn("rows_skipped", F.col("rows_read") - F.col("rows_loaded")))
