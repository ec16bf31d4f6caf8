"""Whitening of vectors: their leading components, each scaled to unit variance.

Entries are first turned into whole numbers, so sums and cross products are exact and do not
depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.spectrum import leading_components
from nightledger.llm.tables import keep, table

ship_by_value(__name__)

STEPS_A_UNIT = 1024
OFFSET = 100_000
COMPONENTS = 8
# Entries of this size or more would leave no room for exact sums.
LARGEST = 1 << 30
ROWS = 2048


def _steps(column: pa.Array) -> np.ndarray:
    """The whole numbers that stand for the entries, one row for each vector."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return np.floor(STEPS_A_UNIT * entries).astype(np.int64) + OFFSET


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, None
    for batch in _pieces(batches):
        steps = _steps(batch.column("embedding"))
        n, sums = n + len(steps), steps.sum(axis=0) + (0 if sums is None else sums)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array([n] * len(sums)), pa.array(sums)], ["axis", "n", "total"])


def _crossed(centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cross products of the distances from a whole-numbered centre, one row for each dimension."""
    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = None
        for batch in _pieces(batches):
            away = _steps(batch.column("embedding")) - centre
            # Doubles multiply faster than whole numbers, and are exact while the sums stay below 2**53.
            exact = len(away) * float(np.abs(away).max()) ** 2 < 2**53
            found = (away.T.astype(float) @ away.astype(float)).astype(np.int64).astype(object) if exact else away.T.astype(object) @ away.astype(object)
            products = found if products is None else products + found
        if products is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(products))), pa.array([[str(v) for v in row] for row in products])],
                                             ["axis", "products"])

    return cross


def _covariance_row(n: int, rest: list[int]) -> Callable[[pa.Table], pa.Table]:
    """Add up one dimension's cross products and correct them for the true mean."""
    def merge(group: pa.Table) -> pa.Table:
        axis = group.column("axis")[0].as_py()
        rows = np.array([[int(v) for v in row] for row in group.column("products").to_pylist()], object).sum(axis=0)
        found = [float(Fraction(n * int(p) - rest[axis] * r, n * n)) for p, r in zip(rows, rest, strict=True)]
        return pa.table({"axis": [axis], "row": [found]})

    return merge


def _projector(n: int, centre: np.ndarray, rest: np.ndarray, directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            away = _steps(batch.column("embedding")) - centre
            fits = ((np.abs(away).astype(float) * n + np.abs(rest)) ** 2).sum(axis=1) < 2**62
            spread = np.where(fits[:, None], n * away - rest, 0)
            scores = (away - rest / n) @ directions.T
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((spread * spread).sum(axis=1), mask=~fits),
                 pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), scores.shape[1]).cast(pa.list_(pa.float64()))],
                ["vec_id", "deviation", "scores"])

    return project


def _score_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the scores and of their products, as one long row."""
    total = None
    for batch in batches:
        scores = batch.column("scores").flatten().to_numpy().reshape(batch.num_rows, -1)
        found = np.concatenate([scores.sum(axis=0), (scores.T @ scores).ravel()])
        total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["place", "total"])


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of each row of ``vectors(vec_id, embedding)``.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``, one row
    for each vector and component, numbered from 1 by falling variance: the number of vectors
    that were fitted; ``n`` squared times the vector's squared distance from their mean (NULL if it does not fit
    64 bits); its score, of unit variance over all vectors; the component's share of the whole
    variance; and how far the scores' covariance is from the identity at most.

    Left out are vectors that are NULL or empty, hold a NULL, a non-finite entry or one of a
    million or more, or have another length than most. Directions without variance are no
    components, so equal vectors give no rows. Repeated rows count and are returned each.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // STEPS_A_UNIT)) & (F.size("embedding") > 0)
    vectors = vectors.select("vec_id", "embedding").filter(usable)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], empty)
    vectors = vectors.filter(F.size("embedding") == lengths.length)

    sums = (vectors.mapInArrow(_summed, "axis bigint, n bigint, total bigint").groupBy("axis")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("axis").collect())
    n, totals = sums[0].n, [int(r.total) for r in sums]
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    rest = [t - n * int(c) for t, c in zip(totals, centre, strict=True)]
    rows = (vectors.mapInArrow(_crossed(centre), "axis bigint, products array<string>").groupBy("axis")
            .applyInArrow(_covariance_row(n, rest), "axis bigint, row array<double>").orderBy("axis").collect())
    covariance = np.array([r.row for r in rows])
    values, directions = leading_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], empty)

    scores = keep(vectors.mapInArrow(_projector(n, centre, np.array(rest), directions / np.sqrt(values)[:, None]),
                                     "vec_id bigint, deviation bigint, scores array<double>"), "whitened")
    products = np.array([r.total for r in scores.select("scores").mapInArrow(_score_products, "place bigint, total double")
                         .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]) / n
    means, products = products[:len(values)], products[len(values):].reshape(len(values), -1)
    error = float(np.abs(products - np.outer(means, means) - np.eye(len(values))).max())
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(covariance)))
    return (scores.select("vec_id", "deviation", F.posexplode("scores").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of the whole ``embeddings`` table."""
    return whitened_vectors(table(spark, tables_dir, "embeddings"))
