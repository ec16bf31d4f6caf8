"""The best documents of a corpus for each of many queries, ranked by the terms they share.

Postings of the queries' terms are searched shard by shard. In each posting list a sparse
table gives the largest impact in any range of documents at once, so the sum over a query's
terms bounds the score of every document in an interval. Intervals are taken best first and
split at the document of greatest impact, which is scored; an interval whose bound cannot reach
the best results found so far is never opened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.tables import keep, table
from nightledger.llm.textbytes import text_blocks, text_bytes, word_hashes

ship_by_value(__name__)

RESULTS = 20
# Bytes of query texts that are searched for at once; more take several turns.
QUERY_BYTES = 32 << 20
SHARD_DOCUMENTS = 1 << 14
SHARD_POSTINGS = 1 << 21
# Intervals opened together.
WIDTH = 192

# Bytes that separate terms: ASCII characters other than digits and letters.
_GAPS = np.ones(256, bool)
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _query_terms(items: pa.Table) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The sorted term hashes of all queries, and each query's terms (as places among them) with
    how often it repeats them."""
    hashes, first = word_hashes(*text_bytes(items.column("text").combine_chunks()), _GAPS)
    terms, place = np.unique(hashes, return_inverse=True)
    return terms, [np.unique(place[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]


def _postings(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of terms, and which query terms it has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            hashes, first = word_hashes(*text_bytes(batch.column("text")), _GAPS)
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = np.flatnonzero(terms[place] == hashes)
            document = np.searchsorted(first, hit, "right") - 1
            found, times = np.unique(document * len(terms) + place[hit], return_counts=True)
            edges = pa.array(np.searchsorted(found, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(edges, pa.array((found % len(terms)).astype(np.int32))),
                 pa.ListArray.from_arrays(edges, pa.array(times.astype(np.int32)))], ["doc_id", "n_terms", "terms", "times"])

    return count


class Shard:
    """The posting lists of some documents, in ascending order of doc_id, with a sparse table of
    the largest impacts in each list."""

    def __init__(self, docs: np.ndarray, counts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        order = np.argsort(docs, kind="stable")
        self.docs, rank = docs[order], np.argsort(order, kind="stable")
        place = np.repeat(rank, counts)
        by_term = np.lexsort((place, terms))
        self.place = place[by_term]
        self.begins = np.searchsorted(terms[by_term], np.arange(vocabulary + 1))
        # Of equal impacts the first document's is the greatest.
        self.bits = np.int64(max(len(docs), 2).bit_length())
        self.last = (1 << int(self.bits)) - 1
        level = impacts[by_term] << self.bits | self.last - self.place
        self.table, span, longest = [level], 1, int(np.diff(self.begins).max(initial=0))
        while 2 * span <= longest:
            level = level.copy()
            np.maximum(level[:-span], level[span:], out=level[:-span])
            self.table.append(level)
            span *= 2
        self.table = np.array(self.table)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The best results, as (score, -doc_id), of those in ``best`` and this shard's."""
        held = self.begins[terms + 1] > self.begins[terms]
        terms, weights = terms[held], weights[held][:, None]
        if not len(terms) or not len(self.docs):
            return best
        # How many postings of each list stand before each document.
        sizes = self.begins[terms + 1] - self.begins[terms]
        row = np.repeat(np.arange(len(terms)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - self.begins[terms], sizes)
        before = np.zeros((len(terms), len(self.docs) + 1), np.int32)
        before[row, self.place[at] + 1] = 1
        np.cumsum(before, axis=1, out=before)
        before += self.begins[terms][:, None].astype(np.int32)

        def bounds(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The most that a document of each interval can score, and where to split it."""
            a, b = before[:, low], before[:, high]
            some = b > a
            level = np.frexp(np.maximum(b - a, 1).astype(np.float32))[1] - 1
            a = np.minimum(a, self.table.shape[1] - 1)
            top = np.where(some, np.maximum(self.table[level, a], self.table[level, np.maximum(b - (1 << level), 0)]), 0)
            share = (top >> self.bits) * weights
            split = top[np.argmax(share, axis=0), np.arange(len(low))]
            return share.sum(axis=0), self.last - (split & self.last)

        low, high = np.array([0]), np.array([len(self.docs)])
        bound, split = bounds(low, high)
        while len(low):
            if len(best) == RESULTS:
                score, doc = best[-1]
                open_ = (bound > score) | (bound == score) & (self.docs[low] < -doc)
            else:
                open_ = bound > 0
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if len(low) > WIDTH:
                order = np.argpartition(-bound, WIDTH)
                now, later = order[:WIDTH], order[WIDTH:]
            else:
                now, later = np.arange(len(low)), np.arange(0)
            middle = split[now]
            scores, _ = bounds(middle, middle + 1)
            found = zip(scores.tolist(), (-self.docs[middle]).tolist(), strict=True)
            best = sorted([*best, *(f for f in found if f[0] > 0 and (len(best) < RESULTS or f > best[-1]))], reverse=True)[:RESULTS]
            left, right = np.concatenate([low[now], middle + 1]), np.concatenate([middle, high[now]])
            kept = left < right
            left, right = left[kept], right[kept]
            more = bounds(left, right)
            low, high = np.concatenate([low[later], left]), np.concatenate([high[later], right])
            bound, split = np.concatenate([bound[later], more[0]]), np.concatenate([split[later], more[1]])
        return best


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]
        held: list[tuple] = []

        def close() -> None:
            shard = Shard(*map(np.concatenate, zip(*held, strict=True)), len(weights))
            for k, (terms, repeats) in enumerate(queries):
                best[k] = shard.search(terms, weights[terms] * repeats, best[k])
            held.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, 1 << 12):
                piece = batch.slice(start, 1 << 12)
                counts = np.diff(piece.column("terms").offsets.to_numpy())
                terms, times = (piece.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                spread = 75 + 25 * piece.column("n_terms").to_numpy() * documents // length
                impacts = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(spread, counts))
                held.append((piece.column("doc_id").to_numpy(), counts, terms, impacts))
                if sum(len(h[0]) for h in held) >= SHARD_DOCUMENTS or sum(len(h[2]) for h in held) >= SHARD_POSTINGS:
                    close()
        if held:
            close()
        rows = [(k, -doc, score) for k, found in enumerate(best) for score, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["query", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``queries(item_id, text)`` the 20 rows of
    ``docs(doc_id, text)`` that score highest, best first, equal ones by ascending doc_id.

    Terms are runs of digits, letters and characters beyond ASCII, A-Z taken as a-z. A
    document scores more for terms that are rare in the corpus, that it repeats, and if it is
    short. Documents without a common term are no results, so a query has fewer than 20 or
    none; a NULL text has no terms. Rows without a doc_id are not searched. Rows of ``queries`` that share an item_id
    are one query with the terms of their different texts. Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    queries = queries.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    turns = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    out = None
    for turn in range(turns):
        items = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).orderBy("item_id").toArrow()
        terms, asked = _query_terms(items)
        if not len(terms):
            continue
        postings = keep(docs.mapInArrow(_postings(terms), "doc_id bigint, n_terms bigint, terms array<int>, times array<int>"), "postings")
        documents, length = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not length:
            continue
        spread = np.zeros(len(terms), np.int64)
        for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            spread[r.term] = r["count"]
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * spread + 1))).astype(np.int64)
        found = postings.mapInArrow(_searcher(asked, weights, documents, length), "query bigint, doc_id bigint, score bigint")
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(items))), "item_id": items.column("item_id")}))
        # As many rows as there are queries in this turn.
        found = found.join(F.broadcast(names), "query").select("item_id", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return queries.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return out.withColumn("rank", rank).filter(F.col("rank") <= RESULTS).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each item of the ``benchmark`` table."""
    return ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
