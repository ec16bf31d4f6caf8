"""A two-word language model held in a log-frequency Bloom filter.

Counts of word pairs are gathered from the whole training part of a corpus, rounded to
powers of two, and stored without their keys: a pair seen 2**(n-1) to 2**n - 1 times is
entered at levels 1 to n of a Bloom filter. Asking for one level after the other until a
probe misses gives the rounded count back. The filter never forgets a pair; with 8 bits an
entry about one unseen pair in forty seems to have been seen once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.tables import keep, table
from nightledger.llm.textbytes import combine, mix, text_blocks, text_bytes, word_hashes

ship_by_value(__name__)

PROBES = 4
BITS_AN_ENTRY = 8
# Pseudo-count with which a word's own frequency enters the probability after a given word.
SMOOTHING = 200.0
# A pass over the corpus holds the counts of words that make up this many tokens: about as many bytes are broadcast.
TOKENS_A_PASS = 400_000_000
TOKENS_A_PART = 1_000_000
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash, the hash of the token before it (the end mark at the start of a
    text), and where each text's tokens start. Every text ends with an end mark."""
    words, first = word_hashes(*text_bytes(batch.column("text")))
    tokens = np.insert(words, first[1:], END)
    before = np.empty_like(tokens)
    before[:1] = END
    before[1:] = tokens[:-1]
    return tokens, before, first + np.arange(len(first))


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _counter(parts_bits: int, passes: int, turn: int) -> Callable:
    """Counts of words and word pairs of each block of texts, packed by part of the hash range."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=1 << 22):
            tokens, before, _ = _tokens(batch)
            mine = tokens % np.uint64(passes) == turn if passes > 1 else slice(None)
            rows = []
            for pairs, values in ((False, tokens[mine]), (True, combine(before[mine], tokens[mine]))):
                values, counts = _tally(values)
                part = (values >> np.uint64(64 - parts_bits)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                keys = (values >> np.uint64(32 - parts_bits)).astype(np.uint32) if pairs else values
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)], strict=True):
                    rows.append((pairs, int(part[a]), keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(("pairs", "part", "keys", "counts"), r, strict=True)) for r in rows],
                                             _COUNTS)

    return count


_COUNTS = pa.schema([("pairs", pa.bool_()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _positions(keys: np.ndarray, level: int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits that an entry sets in a filter of the given size."""
    seed = mix(keys.astype(np.uint64) + np.uint64(level * int(END) % (1 << 64)))
    step = (seed >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield (((seed + np.uint64(k) * step) & np.uint64(0xFFFFFFFF)) * bits >> np.uint64(32)).astype(np.int64)


def _merge(group: pa.Table) -> pa.Table:
    """Sum a part's counts. Words keep exact counts; word pairs become a piece of the filter."""
    pairs = group.column("pairs")[0].as_py()
    keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), np.uint32 if pairs else np.uint64)
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    keys, counts = keys[first], np.add.reduceat(counts, first)
    if pairs:
        levels = np.frexp(counts.astype(float))[1]
        size = -(-int(levels.sum()) * BITS_AN_ENTRY // 8)
        bits = np.zeros(size * 8, bool)
        for level in range(1, int(levels.max()) + 1):
            for at in _positions(keys[levels >= level], level, np.uint64(size * 8)):
                bits[at] = True
        found = (np.packbits(bits).tobytes(), b"")
    else:
        found = (keys.tobytes(), counts.astype(np.uint32).tobytes())
    return pa.Table.from_pylist([{"pairs": pairs, "part": group.column("part")[0].as_py(), "keys": found[0],
                                  "counts": found[1]}], _COUNTS)


def _scorer(model: Callable, total: int, vocabulary: int, parts_bits: int, passes: int, turn: int) -> Callable:
    """Add what the words of this pass contribute to each text's scores."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, filled, starts, sizes = model()
        names = ("n_tokens", "n_known", "base_score", "score")
        for batch in text_blocks(batches):
            tokens, before, first = _tokens(batch)
            at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
            known = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
            count = np.where(known, counts[at] if len(words) else 0, 0).astype(np.int64)
            alone = (count + 1) / (total + vocabulary + 1)
            pair = combine(before, tokens)
            part = (pair >> np.uint64(64 - parts_bits)).astype(np.int64)
            key = (pair >> np.uint64(32 - parts_bits)).astype(np.uint32)
            level, left, step = np.zeros(len(tokens), np.int64), np.flatnonzero(sizes[part]), 1
            while len(left):
                hit = np.ones(len(left), bool)
                for bit in _positions(key[left], step, sizes[part[left]]):
                    hit &= (filled[starts[part[left]] + (bit >> 3)] >> (7 - (bit & 7)).astype(np.uint8)) & 1 != 0
                left = left[hit]
                level[left] = step
                step += 1
            # A pair cannot have been seen more often than the word before it. Where another pass holds that
            # word's count, the lower end of the level stands for the pair.
            most = np.concatenate([count[-1:], count[:-1]])
            held = before % np.uint64(passes) == turn
            seen = np.where(level > 1, 1.5 * 2.0 ** (level - 1), level)
            seen = np.where(held, np.minimum(seen, most), np.where(level > 0, 2.0 ** (level - 1), 0))
            # The count of the word before is added where that word itself stands: the sums agree for whole texts.
            logs = np.log10(seen + SMOOTHING * alone) - np.log10(count + SMOOTHING)
            mine = tokens % np.uint64(passes) == turn
            values = (mine, mine & known, np.where(mine, np.log10(alone), 0), np.where(mine, logs, 0))
            sums = [np.add.reduceat(v.astype(t), first[:-1]) for v, t in zip(values, (int, int, float, float), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums[names.index(n)]) if n in names and turn == 0
                 else pa.array(sums[names.index(n)] + batch.column(n).to_numpy()) if n in names
                 else batch.column(n) for n in batch.schema.names], names=batch.schema.names)

    return score


def language_model_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every row of ``docs(doc_id, text)`` under a model learnt from
    those rows for which ``training`` is true.

    ``base_score`` adds up single words with one added to each count; ``score`` takes the
    word before into account. A text that is NULL or empty has one token, the end mark.
    Repeated rows count and are scored each. Without training rows every word is unknown.

    Both scores are sums over words, so words can be dealt to several passes, each with its
    own filter: what is broadcast stays within a fixed size however large the corpus is.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    spaced = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1
    total = docs.filter("training").agg(F.sum(spaced)).first()[0] or 0
    passes = max(1, -(-total // TOKENS_A_PASS))
    parts_bits = max(1, math.ceil(math.log2(max(total / passes / TOKENS_A_PART, 2))))
    counts = [keep(docs.filter("training").select("text")
                   .mapInArrow(_counter(parts_bits, passes, turn), "pairs boolean, part bigint, keys binary, counts binary")
                   .groupBy("pairs", "part").applyInArrow(_merge, "pairs boolean, part bigint, keys binary, counts binary"),
                   "word-counts") for turn in range(passes)]
    vocabulary = sum(c.filter("not pairs").agg(F.sum(F.octet_length("keys"))).first()[0] or 0 for c in counts) // 8
    scored = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                         F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    for turn, counted in enumerate(counts):
        held = spark.sparkContext.broadcast(_model_arrays(counted, parts_bits))
        scored = scored.mapInArrow(_scorer(lambda held=held: held.value, total, vocabulary, parts_bits, passes, turn), scored.schema)
        if turn < passes - 1:
            scored = keep(scored, "partly-scored")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _model_arrays(counted: DataFrame, parts_bits: int) -> tuple[np.ndarray, ...]:
    """Sorted word hashes and their counts; the filter, and where each of its pieces starts
    and how many bits it has."""
    # One stored part after the other, so that the JVM never holds the whole model.
    held: dict[bool, list] = {False: [], True: []}
    for row in counted.orderBy("pairs", "part").toLocalIterator():
        held[row.pairs].append((row.part, bytes(row["keys"]), bytes(row["counts"])))
    sizes = np.zeros(1 << parts_bits, np.int64)
    for part, piece, _ in held[True]:
        sizes[part] = len(piece)
    words, counts, pieces = (b"".join(x[k] for x in held[pairs]) for pairs, k in ((False, 1), (False, 2), (True, 1)))
    return (np.frombuffer(words, np.uint64), np.frombuffer(counts, np.uint32), np.frombuffer(pieces, np.uint8),
            np.cumsum(sizes) - sizes, (sizes * 8).astype(np.uint64))


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that leaves out a held-out seventh of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = language_model_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
