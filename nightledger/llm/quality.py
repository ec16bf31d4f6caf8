"""Text quality from how well good and bad example texts help to compress it.

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. A text is compressed with each, and the difference of the two sizes,
divided by their sum, says which examples it resembles. A logistic curve turns that
difference into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.tables import keep, table

ship_by_value(__name__)

KEEP_FROM = 0.7
LEVEL = 3
# Texts are compressed in pieces of this many bytes, so that a dictionary helps as much at the end of a long text.
PIECE = 2048


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float


def _curve_inputs(difference: np.ndarray, density: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What the logistic curve reads: the normalised size difference, how compressible the
    text is at all (a text of endless repeats shrinks to nothing with either dictionary,
    which leaves no difference), and how short it is."""
    short = 1 / np.sqrt(size + 1)
    return np.column_stack([np.ones_like(size), difference, density, difference * density, density**2,
                            1 / (density + 0.05), short, difference * short, density * short])


def _measure(good: bytes, bad: bytes):
    """A function of one text's bytes: compressed size with the good and with the bad dictionary."""
    tools = []
    for content in (good, bad):
        held = zstandard.ZstdCompressionDict(content)
        held.precompute_compress(level=LEVEL)
        tools.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))

    def sizes(text: bytes) -> tuple[int, int]:
        pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
        return tuple(sum(len(tool.compress(piece)) for piece in pieces) for tool in tools)

    return sizes


def _inputs(texts: pa.Array, good: bytes, bad: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The curve's inputs for each text and the texts' sizes in bytes."""
    measure = _measure(good, bad)
    texts = pc.fill_null(texts, "").cast(pa.binary())
    rows = np.array([(len(text), *measure(text)) for text in (value.as_py() for value in texts)], float).reshape(-1, 3)
    size, with_good, with_bad = rows.T
    difference = (with_bad - with_good) / np.maximum(with_bad + with_good, 1)
    return _curve_inputs(difference, with_good / np.maximum(size, 1), size), size


def _fit_curve(inputs: np.ndarray, good: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps, each halved until it lowers the loss."""
    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return np.logaddexp(0, logits).sum() - good @ logits + penalty / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (good - chance) - penalty * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while np.abs(step).max() > 1e-8 and loss(weights + step) > loss(weights):
            step = step / 2
        if np.abs(step).max() <= 1e-8:
            break
        weights = weights + step
    return weights


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000,
                      dictionary_bytes: int = 1 << 17) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` with ``labels(doc_id, quality)``, 1 for good and 0 for bad.

    ``sample_rows`` bounds what is learnt from: each dictionary sees one piece of that many
    texts at most, and the curve is fitted on that many other texts. The rows are drawn by
    a hash of doc_id. Rows without a text or label are left out. Without rows of both
    labels there is nothing to compare, and every text gets the share of good rows.
    """
    drawn = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id").alias("draw"))
             .filter("quality in (0, 1)").distinct())
    examples, others = drawn.filter("pmod(draw, 2) = 0"), drawn.filter("pmod(draw, 2) = 1")

    def first(rows: DataFrame, use: str) -> DataFrame:
        return rows.orderBy("draw", "doc_id", "quality").limit(sample_rows).withColumn("use", F.lit(use))

    chosen = first(examples.filter("quality = 1"), "good").unionByName(first(examples.filter("quality = 0"), "bad")).unionByName(
        first(others, "curve"))
    pieces = F.ceil(F.length("text") / PIECE)
    piece = F.substring("text", (F.pmod(F.shiftright("draw", 8), pieces) * PIECE + 1).cast("int"), F.lit(PIECE))
    texts = keep(docs.select("doc_id", "text").filter("text <> ''").join(F.broadcast(chosen), "doc_id")
                 .select("use", "quality", "draw", F.when(F.col("use") == "curve", F.col("text")).otherwise(piece).alias("text")), "examples")
    good, bad = ([row.text.encode() for row in texts.filter(F.col("use") == use).orderBy("draw", "text").collect()]
                 for use in ("good", "bad"))
    curve = texts.filter("use = 'curve'")
    prior = curve.agg(F.avg("quality")).first()[0]
    prior = float(prior) if prior is not None else float(len(good) >= len(bad))
    if not good or not bad or prior in (0.0, 1.0):
        return QualityModel(b"", b"", (), prior)
    dictionaries = [_dictionary(pieces, dictionary_bytes) for pieces in (good, bad)]

    @F.arrow_udf("array<double>")
    def inputs(texts: pa.Array) -> pa.Array:
        return pa.array(list(_inputs(texts, *dictionaries)[0]), pa.list_(pa.float64()))

    rows = curve.select("draw", inputs("text").alias("inputs"), "quality").orderBy("draw").collect()
    weights = _fit_curve(np.array([row.inputs for row in rows]), np.array([row.quality for row in rows], float))
    return QualityModel(*dictionaries, tuple(weights.tolist()), prior)


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the pieces themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Probability from 0 to 1 that a text is good. Every byte of the text counts. A text
    that is NULL or empty shows nothing and gets the share of good texts in the sample."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not model.weights:
            return pa.array(np.full(len(texts), model.prior))
        inputs, size = _inputs(texts, model.good, model.bad)
        chance = 1 / (1 + np.exp(-np.clip(inputs @ np.array(model.weights), -30, 30)))
        return pa.array(np.where(size > 0, chance, model.prior))

    return score(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out quarter of the
    labels. ``predicted`` is 1 from a score of 0.7."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_quality_model(docs, table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
