"""Scores of texts against exact counts of word pairs. All texts are made up for the tests."""

import math
from collections import Counter

from pyspark.sql import functions as F

from nightledger.llm.language_model import SMOOTHING, language_model_scores


def test_scores_are_log_probabilities_near_those_of_exact_counts(spark):
    chain = " ".join(f"w{k}" for k in range(140))
    texts = [chain] * 900 + [f"one two three {k}" for k in range(50)] + ["", None, "w5 w4 unseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in language_model_scores(docs, F.lit(True)).collect()}
    assert max(found.values()) <= 0
    tokens = [[*(t or "").split(), None] for t in texts]
    words, pairs = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip([None, *t], t))
    total, known = sum(words.values()), len(words)
    for k in (0, 900, 949, 950, 951, 952):
        exact = sum(math.log10((pairs[p] + SMOOTHING * (words[p[1]] + 1) / (total + known + 1)) / (words[p[0]] + SMOOTHING))
                    for p in zip([None, *tokens[k]], tokens[k]))
        # A count is held to within its power of two.
        assert abs(found[k] - exact) < 0.31 * len(tokens[k])
