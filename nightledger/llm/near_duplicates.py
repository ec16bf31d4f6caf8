"""Near-duplicate documents by minima of universal hashes over word shingles.

A document's set holds its distinct runs of five words. Documents whose sets overlap by
a Jaccard similarity of 0.75 or more are linked; linked documents form groups. The hash
minima only propose pairs: every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.components import connected_components
from nightledger.llm.tables import keep, sent_if_small, table
from nightledger.llm.textbytes import combine, mix, text_blocks, text_bytes, word_hashes

ship_by_value(__name__)

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 32
ROWS = 4
# A sketch holds one bit of each of so many further minima. For sets at the threshold an eighth of the bits
# differ on average, and more than the number below about once in a million pairs.
SKETCH_BITS = 1024
DIFFERING_BITS = 178
# Pairs for each entry of a bucket, on average, from which on centres are tried before all pairs are compared.
PAIRS_AN_ENTRY = 64
# Members of a crowded bucket whose sketches one task compares with all others.
TILE = 256


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every text end to end, and where each set
    starts. A text of fewer than five words has its whole word sequence as one shingle,
    one without words has none."""
    words, first = word_hashes(data, starts)
    runs = words
    for k in range(1, SHINGLE_WORDS):
        runs = combine(runs[:len(words) - k], words[k:]) if len(words) > k else runs[:0]
    sets, sizes = [], np.zeros(len(starts), np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(runs[a:b - SHINGLE_WORDS + 1])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            found = words[a:a + 1]
            for k in range(a + 1, b):
                found = combine(found, words[k:k + 1])
            found = mix(found + np.uint64(b - a))
        else:
            continue
        sets.append(found)
        sizes[i + 1] = len(found)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


def _hash_family(size: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20).integers(0, 1 << 63, (2, size), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, shifts = _hash_family(BANDS * ROWS)
    for batch in text_blocks(batches):
        shingles, starts = shingle_sets(*text_bytes(batch.column("text")))
        sizes = np.diff(starts)
        full = np.flatnonzero(sizes)
        minima = np.zeros((len(sizes), BANDS * ROWS), np.uint64)
        content = np.zeros((len(sizes), 2), np.uint64)
        if len(full):
            at = starts[:-1][full]
            for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
                minima[full, k] = np.minimum.reduceat(shingles * factor + shift, at)
            content[full, 0] = np.add.reduceat(mix(shingles), at)
            content[full, 1] = np.add.reduceat(mix(shingles + factors[0]), at)
        bands = minima[:, ::ROWS] + np.arange(BANDS, dtype=np.uint64)
        for k in range(1, ROWS):
            bands = combine(bands, minima[:, k::ROWS])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array(sizes),
            pa.array([row.tobytes() for row in content], pa.binary()),
            _lists(bands.view(np.int64)),
        ], ["doc_id", "n_shingles", "content", "bands"])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))


def _sketched_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, shifts = (x[BANDS * ROWS:] for x in _hash_family(BANDS * ROWS + SKETCH_BITS))
    for batch in text_blocks(batches):
        shingles, starts = shingle_sets(*text_bytes(batch.column("text")))
        bits = np.zeros((batch.num_rows, SKETCH_BITS), bool)
        full = np.flatnonzero(np.diff(starts))
        for k in range(SKETCH_BITS if len(full) else 0):
            bits[full, k] = np.minimum.reduceat(shingles * factors[k] + shifts[k], starts[:-1][full]) >> np.uint64(20) & np.uint64(1)
        lists = pa.LargeListArray.from_arrays(starts, pa.array(shingles.view(np.int64))).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, _lists(np.packbits(bits, axis=1).view(np.int64))],
                                         ["doc_id", "shingles", "sketch"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks that
    document itself. Documents without words (NULL, empty or white space only) have no
    shingles and stay alone. Repeated rows get the same answer each; a doc_id that occurs
    with several texts joins the groups of all of them. Rows without a doc_id stay alone
    and are kept; their ``component_id`` is NULL. Columns other than ``doc_id`` and
    ``text`` are not read.

    Documents with equal sets are first reduced to one representative. In
    a crowded bucket every member is first compared with one centre, again with new
    centres while that joins many groups; sketches of pairs that are still apart are then all
    compared, in tiles that spread a bucket over many tasks. So no pair that meets in a band
    goes unchecked, and the copies within a group are not paired with one another.
    """
    docs = docs.select("doc_id", "text")
    signed = keep(docs.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, content binary, "
                                               "bands array<bigint>"), "signatures")
    named = signed.filter("n_shingles > 0 and doc_id is not null")
    unique = keep(named.groupBy("content")
                  .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                  .select("content", "first.*"), "representatives")
    links = _links(docs, unique)
    same_set = (named.select("doc_id", "content")
                .join(unique.select("content", F.col("doc_id").alias("first")), "content"))
    links = links.unionByName(same_set.select(F.col("doc_id").alias("src"), F.col("first").alias("dst")))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return (signed.join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def _links(docs: DataFrame, unique: DataFrame) -> DataFrame:
    members = unique.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = keep(members.join(shared, "bucket"), "members")
    sets = keep(docs.join(sent_if_small(members.select("doc_id").distinct(), 24), "doc_id", "left_semi")
                .mapInArrow(_sketched_sets, "doc_id bigint, shingles array<bigint>, sketch array<bigint>"), "sets")
    # A text that others were copied from meets more documents than its copies do.
    meets = members.groupBy("doc_id").agg(F.sum("n").alias("meets"))
    members = keep(members.drop("n").join(meets, "doc_id").join(sets.select("doc_id", "sketch"), "doc_id").withColumn("component", F.col("doc_id")), "buckets")
    size, apart, links = members.count(), _pairs_apart(members), None
    few = apart <= PAIRS_AN_ENTRY * size
    while apart:
        if few:
            # A pair that shares many buckets is taken in the smallest of them only.
            mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                   F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).filter("low < high"))
            dealt = members.join(mixed.select("bucket", "tiles"), "bucket").join(unique.select("doc_id", "bands"), "doc_id")
            left = dealt.withColumn("tile", F.pmod(F.hash("doc_id"), F.col("tiles")))
            right = dealt.select("bucket", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), F.col("doc_id").alias("b"),
                                 F.col("component").alias("other_component"), F.col("sketch").alias("other_sketch"), F.col("bands").alias("other_bands"))
            # Nested, so that the costly comparisons are made for the few pairs that pass the cheap ones.
            open_ = (F.col("doc_id") < F.col("b")) & (F.col("component") != F.col("other_component"))
            alike = F.when(open_, _alike(F.col("sketch"), F.col("other_sketch")))
            taken_in = F.when(alike, F.array_min(F.array_intersect("bands", "other_bands")))
            pairs = (left.join(right, ["bucket", "tile"]).filter(taken_in.eqNullSafe(F.col("bucket")))
                     .select(F.col("doc_id").alias("a"), "b"))
        else:
            centres = members.groupBy("bucket").agg(F.max(F.struct("meets", "doc_id", "component", "sketch")).alias("centre"))
            pairs = (members.join(centres, "bucket").filter("component <> centre.component")
                     .filter(_alike(F.col("sketch"), F.col("centre.sketch")))
                     .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")))
        found = _confirmed(sets, keep(pairs.distinct(), "pairs"))
        links = found if links is None else links.unionByName(found)
        if few:
            break
        groups = keep(_neighbourhoods(links), "groups")
        members = keep(members.select("doc_id", "sketch", "bucket").join(groups, F.col("doc_id") == F.col("node"), "left")
                       .select("doc_id", "sketch", "bucket", F.xxhash64("doc_id", F.lit(apart)).alias("meets"),
                               F.coalesce("component", "doc_id").alias("component")), "buckets")
        before, apart = apart, _pairs_apart(members)
        few = apart <= PAIRS_AN_ENTRY * size or 2 * apart > before
    return links if links is not None else unique.sparkSession.createDataFrame([], "src bigint, dst bigint")


def _neighbourhoods(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest document at most two links away. Documents of one
    centre share it, and those that share one are connected."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    near = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("least"))
    return (both.join(near.toDF("dst", "least"), "dst").groupBy(F.col("src").alias("node"))
            .agg(F.min("least").alias("component")))


def _pairs_apart(members: DataFrame) -> int:
    """How many pairs share a bucket but not yet a group."""
    groups = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    pairs = groups.groupBy("bucket").agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("twice"))
    return (pairs.agg(F.sum("twice")).first()[0] or 0) // 2


def _alike(sketch: Column, other: Column) -> Column:
    """Whether two sketches are close enough for sets that reach the threshold."""
    return sum(F.bit_count(sketch[k].bitwiseXOR(other[k])) for k in range(SKETCH_BITS // 64)) <= DIFFERING_BITS


def _confirmed(sets: DataFrame, alike: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the threshold, as links."""
    sets = sets.select("doc_id", "shingles")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return keep(alike.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
                .filter(100 * both >= PERCENT * (F.size("shingles_a") + F.size("shingles_b") - both))
                .select(F.col("a").alias("src"), F.col("b").alias("dst")), "confirmed")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the whole ``documents`` table."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))
