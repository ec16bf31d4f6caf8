"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from nightledger.llm import ranked_search
from nightledger.llm.ranked_search import ranked_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(FOLD))


def _scored_one_by_one(docs, items):
    counts = [(d, Counter(_terms(t))) for d, t in docs]
    spread = Counter(w for _, c in counts for w in c)
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            norm = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm))
                        for w in _terms(text) if w in c)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:20])]
    return sorted(rows)


def _corpus():
    draw = random.Random(3)
    words = ["the", "The", "of", "naïve", "x1", *(f"w{k}" for k in range(60))]
    docs = [(k, " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randrange(40)))) for k in range(400)]
    # Many equal texts, texts without terms and a very long one.
    docs += [(k, "the same copied words w1, w2; w3") for k in range(1000, 1100)] + [(-5, None), (-4, ""), (-3, "?!"), (2000, "w5 " * 20000)]
    items = [(1, "the copied words"), (2, "w59 w58 w59"), (3, "NAÏVE of w7"), (4, "absent"), (5, None), (6, "w1-w2 x1 the THE"), (7, "w5")]
    return docs, items


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    docs, items = _corpus()
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    want = _scored_one_by_one(docs, items)
    assert len(want) > 80
    assert sorted(tuple(r) for r in ranked_documents(frame, asked).collect()) == want
    # queries dealt to several turns give the same
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20)
    assert sorted(tuple(r) for r in ranked_documents(frame, asked).collect()) == want


def test_small_shards_give_the_same(monkeypatch):
    import numpy as np
    import pyarrow as pa

    docs, items = _corpus()
    monkeypatch.setattr(ranked_search, "WIDTH", 3)
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 50)
    terms, asked = ranked_search._query_terms(pa.table({"text": pa.array([t for _, t in items], pa.string())}))
    table = pa.table({"doc_id": [d for d, _ in docs], "text": pa.array([t for _, t in docs], pa.string())})
    batches = [b for start in range(0, len(docs), 60) for b in table.slice(start, 60).to_batches()]
    posted = list(ranked_search._postings(terms)(iter(batches)))
    spread = sum(np.bincount(b.column("terms").flatten().to_numpy(), minlength=len(terms)) for b in posted)
    n = sum(int((b.column("n_terms").to_numpy() > 0).sum()) for b in posted)
    total = sum(int(b.column("n_terms").to_numpy().sum()) for b in posted)
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * spread + 1))).astype(np.int64)
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 100)
    found = [r for b in ranked_search._searcher(asked, weights, n, total)(iter(posted)) for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
    assert sorted((items[q][0], doc, score) for q, doc, score in found) == sorted((i, d, s) for i, _, d, s in _scored_one_by_one(docs, items))


def test_empty_tables_and_other_columns(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, "a", 0)], "item_id bigint, text string, score int")
    assert ranked_documents(none, asked).count() == 0
    some = spark.createDataFrame([(1, "a", "x"), (None, "a b", "y"), (2, "b b", "z"), (3, "c", "")], "doc_id bigint, text string, rank string")
    assert ranked_documents(some, asked.limit(0)).count() == 0
    found = sorted(((r.item_id or 0), r.rank, r.doc_id) for r in ranked_documents(some, asked).collect())
    assert found == [(0, 1, 1), (1, 1, 2), (1, 2, 1)]
