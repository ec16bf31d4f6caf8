"""Remove passages that already stood earlier in the corpus, byte by byte.

A byte goes if it lies in a string of 100 bytes that also starts earlier: in a document
with a smaller doc_id, or earlier in the same one. Where such strings can be is found from
anchors: of the 64-byte strings inside any 100 bytes, the one with the smallest hash. Equal
strings of 100 bytes hold equal anchors at the same place, so only the surroundings of
anchors that occur twice matter, and those of different anchors do not depend on one
another. Equal surroundings are merged; the suffixes of the others are sorted, and strings
that start alike then stand side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightledger._workers import ship_by_value
from nightledger.llm.suffix_order import suffix_arrays
from nightledger.llm.tables import keep, sent_if_small, table
from nightledger.llm.textbytes import byte_codes, range_hashes, text_blocks, text_bytes, window_hashes

ship_by_value(__name__)

LENGTH = 100
ANCHOR = 64
SHIFTS = LENGTH - ANCHOR
# Bytes of text whose anchors are compared in one task, and bytes of surroundings sorted in one task.
TEXT_A_PART = 4 << 20
SORTED_A_PART = 3 << 19

_ANCHORS = np.dtype([("anchor", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("at", "<u4"), ("left", "u1"), ("right", "u1")])
_RANGES = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
_RANGES_SQL = "anchor bigint, doc_id bigint, start bigint, stop bigint"


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:]) if width > span else keys


def find_anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of every text."""
    hashes = window_hashes(data, ANCHOR)
    bits = np.uint64(len(data).bit_length())
    lowest = _lowest((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), SHIFTS + 1)
    end = np.repeat(starts[1:], np.diff(starts))[:len(lowest)]
    chosen = np.zeros(len(hashes), bool)
    chosen[(lowest[np.arange(len(lowest)) + LENGTH <= end] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    at = np.flatnonzero(chosen)
    return at, hashes[at]


def _packed_anchors(part_bits: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            data, starts = text_bytes(batch.column("text"))
            if len(data) < LENGTH:
                continue
            at, hashes = find_anchors(data, starts)
            doc = np.searchsorted(starts, at, "right") - 1
            rows = np.empty(len(at), _ANCHORS)
            rows["anchor"], rows["doc"], rows["at"] = hashes, batch.column("doc_id").to_numpy()[doc], at - starts[doc]
            rows["left"] = left = np.minimum(at - starts[doc], SHIFTS)
            rows["right"] = right = np.minimum(starts[doc + 1] - at, LENGTH)
            rows["around"] = range_hashes(byte_codes(fold_case=False)[data], at - left, at + right) + left.astype(np.uint64)
            part = (hashes >> np.uint64(64 - part_bits)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            rows, part = rows[order], part[order]
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts]), pa.array([rows[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], None], strict=True)],
                                                pa.binary())], ["part", "anchors"])

    return pack


def _compared_anchors(group: pa.Table) -> pa.Table:
    """Ranges that repeat as a whole what surrounds an equal anchor earlier (without an anchor),
    and for anchors with several surroundings, the first range with each of them."""
    rows = np.frombuffer(b"".join(group.column("anchors").to_pylist()), _ANCHORS)
    order = np.argsort(rows["anchor"], kind="stable")
    same = rows["anchor"][order]
    repeated = np.zeros(len(rows), bool)
    repeated[1:] = same[1:] == same[:-1]
    repeated[:-1] |= repeated[1:].copy()
    rows = rows[order[repeated]]
    rows = rows[np.lexsort((rows["at"], rows["doc"], rows["around"], rows["anchor"]))]
    if not len(rows):
        return _RANGES.empty_table()
    new_anchor = np.diff(rows["anchor"], prepend=rows["anchor"][0] + np.uint64(1)) != 0
    first = new_anchor | (np.diff(rows["around"], prepend=rows["around"][0] + np.uint64(1)) != 0)
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = (rows["doc"] != rows["doc"][head]) | (rows["at"] != rows["at"][head])
    anchor = np.cumsum(new_anchor) - 1
    several = first & (np.bincount(anchor, first)[anchor] > 1)
    start, stop = rows["at"].astype(np.int64) - rows["left"], rows["at"].astype(np.int64) + rows["right"]
    chosen = later | several
    return pa.Table.from_arrays([pa.array(rows["anchor"][chosen].view(np.int64), mask=later[chosen]),
                                 pa.array(rows["doc"][chosen]), pa.array(start[chosen]), pa.array(stop[chosen])], schema=_RANGES)


def _repeated_strings(group: pa.Table) -> pa.Table:
    """Ranges covered by strings that also start earlier, among the surroundings of each anchor."""
    group = group.sort_by([("anchor", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
    anchor, doc, begin = (group.column(c).to_numpy() for c in ("anchor", "doc_id", "start"))
    pieces = group.column("around").to_pylist()
    size = np.array([len(piece) + 1 for piece in pieces])
    # One text for each anchor: its surroundings, each closed by a symbol below all bytes, the last by the lowest.
    data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    closing = np.cumsum(size) - 1
    symbols = data.astype(np.int64) + 2
    symbols[closing] = 1
    last = np.flatnonzero(np.append(anchor[1:] != anchor[:-1], True))
    symbols[closing[last]] = 0
    order = suffix_arrays(symbols, np.concatenate(([0], closing[last] + 1)))

    piece = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(data)) - (closing - size + 1)[piece]
    order = order[(offset + LENGTH < size[piece])[order]]
    owner = piece[order]
    if not len(order):
        return _RANGES.empty_table()
    alike = np.zeros(len(order), bool)
    alike[1:] = True
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each position on
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        ahead = eight[order + k]
        alike[1:] &= ahead[1:] == ahead[:-1]
    alike[1:] &= anchor[owner[1:]] == anchor[owner[:-1]]
    place = (np.unique(doc, return_inverse=True)[1][owner] << 32) + begin[owner] + offset[order]
    heads = np.flatnonzero(~alike)
    earliest = np.repeat(np.minimum.reduceat(place, heads), np.diff(np.append(heads, len(order))))
    found = np.sort(order[place > earliest])
    if not len(found):
        return _RANGES.empty_table()
    cut = np.flatnonzero(np.diff(found) != 1)
    first, final = found[np.append(0, cut + 1)], found[np.append(cut, len(found) - 1)]
    owner = piece[first]
    return pa.Table.from_arrays([pa.nulls(len(first), pa.int64()), pa.array(doc[owner]), pa.array(begin[owner] + offset[first]),
                                 pa.array(begin[owner] + offset[final] + LENGTH)], schema=_RANGES)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop`` of the maximal runs of bytes of ``docs(doc_id, text)`` that repeat
    100 bytes or more from earlier in the corpus. Texts that are NULL or shorter have none.
    Rows that share a doc_id are read as one document, and never repeat one another's bytes
    where they agree."""
    docs = docs.select("doc_id", "text").filter(F.octet_length("text") >= LENGTH)
    # Whole copies of an earlier text repeat all of it; they are set aside before anything is compared.
    named = keep(docs.select("doc_id", F.md5("text").alias("content"), F.octet_length("text").cast("long").alias("size")), "contents")
    first = named.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = keep(named.join(first, "content").filter("doc_id > first").select("doc_id", "size").distinct(), "copies")
    rest = docs.join(sent_if_small(copies.select("doc_id")), "doc_id", "left_anti")

    total = named.agg(F.sum("size")).first()[0] or 0
    part_bits = max(1, math.ceil(math.log2(max(total / TEXT_A_PART, 2))))
    found = keep(rest.mapInArrow(_packed_anchors(part_bits), "part bigint, anchors binary")
                 .groupBy("part").applyInArrow(_compared_anchors, _RANGES_SQL), "anchors")
    several = found.filter("anchor is not null")
    around = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("stop") - F.col("start")).cast("int"))
    several_parts = 1 + several.count() * (LENGTH + SHIFTS) // SORTED_A_PART
    strings = (rest.join(sent_if_small(several, 64, 128 << 20), "doc_id").select("anchor", "doc_id", "start", around.alias("around"))
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(several_parts))).applyInArrow(_repeated_strings, _RANGES_SQL))
    ranges = (found.filter("anchor is null").unionByName(strings).drop("anchor")
              .unionByName(copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("stop"))))
    return _joined(ranges)


def _joined(ranges: DataFrame) -> DataFrame:
    """Ranges of one document that touch or overlap, made one."""
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.distinct().withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    return (opens.withColumn("run", F.sum("opens").over(order)).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``: the text's bytes
    without those that repeat earlier ones. ``kept`` is binary, as a cut can fall inside a
    character."""
    runs = keep(repeated_ranges(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs")),
                "repeated")

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([_cut(t.as_py().encode(), r.as_py()) for t, r in zip(texts, runs, strict=True)], pa.binary())

    text = F.coalesce("text", F.lit(""))
    kept = F.when(F.col("runs").isNull(), text.cast("binary")).otherwise(F.col("cut"))
    whole = docs.select("doc_id", "text").join(sent_if_small(runs, F.size("runs") * 32 + 60, 128 << 20), "doc_id", "left")
    removed = F.aggregate(F.coalesce("runs", F.array().cast("array<struct<start:bigint,stop:bigint>>")), F.lit(0).cast("long"),
                          lambda total, run: total + F.least(run["stop"], F.octet_length(text)) - F.least(run["start"], F.octet_length(text)))
    return (whole.withColumn("cut", cut(F.when(F.col("runs").isNull(), "").otherwise(text), F.coalesce("runs", F.array())))
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                    F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_spans"), kept.alias("kept")))


def _cut(data: bytes, runs: list[dict]) -> bytes:
    kept, done = [], 0
    for run in runs:
        kept.append(data[done:run["start"]])
        done = run["stop"]
    return b"".join([*kept, data[done:]])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages repeated from earlier ones."""
    found = without_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
