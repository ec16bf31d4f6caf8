"""Link vectors of nearly the same direction, comparing all pairs in tiles.

Vectors are rotated so that the directions in which they differ most come first. Products
of two tiles are built up from these leading dimensions; what the remaining ones can still
add is at most the product of the two remainders' lengths, so most pairs are settled after
a quarter of the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.components import connected_components
from nightledger.llm.tables import keep, table

ship_by_value(__name__)

COSINE = 0.95
BLOCK = 8192
TILE = 1024
STEP = 16
# Vectors from which the rotation is learnt. It only decides how soon a pair is settled, never the result.
SAMPLE = 5000
_LINKS_SQL = "node bigint, links bigint, other bigint"


def _rotation(vectors: DataFrame) -> np.ndarray:
    """Principal directions, in descending order of spread, of vectors of the usual length."""
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return np.eye(0)
    rows = (vectors.filter(F.size("embedding") == usual.n).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
            .select("embedding").toArrow().column("embedding"))
    sample = np.array(rows.to_pylist(), float)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def _near_pairs(a: np.ndarray, b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two tiles of unit vectors whose product reaches the threshold.
    ``rest[:, k]`` is the length of what follows the first ``k`` steps of dimensions."""
    margin = 1e-9
    products = a[:, :STEP] @ b[:, :STEP].T
    rows, columns = np.nonzero(products + np.outer(rest_a[:, 1], rest_b[:, 1]) >= COSINE - margin)
    for start in range(0, len(rows), 1 << 17):
        i, j = rows[start:start + (1 << 17)], columns[start:start + (1 << 17)]
        product = products[i, j]
        for k in range(1, rest_a.shape[1] - 1):
            part = slice(k * STEP, (k + 1) * STEP)
            product = product + np.einsum("ij,ij->i", a[i, part], b[j, part])
            open_ = product + rest_a[i, k + 1] * rest_b[j, k + 1] >= COSINE - margin
            i, j, product = i[open_], j[open_], product[open_]
        yield i, j


def _comparer(rotation: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        """Links between the two blocks of a group: how many each vector has, and for each the
        smallest vector it reaches within the group."""
        node, copies, side = (group.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
        raw = group.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        raw = raw.reshape(len(node), -1)
        # Dividing by the largest component first keeps the squares of very large or small ones finite.
        raw = raw / np.abs(raw).max(axis=1, keepdims=True)
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        turned = unit @ rotation if len(rotation) == unit.shape[1] else unit
        squares = np.add.reduceat(turned**2, np.arange(0, unit.shape[1], STEP), axis=1)
        rest = np.sqrt(np.column_stack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros(len(node))]))

        links, reached = np.zeros(len(node), np.int64), np.arange(len(node))
        by_id = np.argsort(node, kind="stable")
        rank = np.empty(len(node), np.int64)
        rank[by_id] = np.arange(len(node))
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1)
        within = not len(right)
        right = left if within else right
        reached = rank.copy()
        for x in range(0, len(left), TILE):
            for y in range(x if within else 0, len(right), TILE):
                a, b = left[x:x + TILE], right[y:y + TILE]
                for i, j in _near_pairs(turned[a], turned[b], rest[a], rest[b]):
                    i, j = a[i], b[j]
                    if within and x == y:
                        i, j = i[i < j], j[i < j]
                    sure = np.einsum("ij,ij->i", unit[i], unit[j]) >= COSINE
                    i, j = i[sure], j[sure]
                    links += np.bincount(i, copies[j], len(node)).astype(np.int64)
                    links += np.bincount(j, copies[i], len(node)).astype(np.int64)
                    _join(reached, rank, by_id, i, j)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "other": node[by_id[_root(reached, rank, by_id, found)]]})

    return compare


def _root(reached: np.ndarray, rank: np.ndarray, by_id: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The rank of the smallest vector that each node is known to reach."""
    now = reached[nodes]
    while True:
        further = reached[by_id[now]]
        if (further == now).all():
            return now
        now = further


def _join(reached: np.ndarray, rank: np.ndarray, by_id: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Let both ends of each link reach the smaller of what they reached before."""
    while len(i):
        a, b = _root(reached, rank, by_id, i), _root(reached, rank, by_id, j)
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(reached, by_id[np.maximum(a, b)], np.minimum(a, b))


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is 0.95 or more.
    ``component_id`` is the smallest vec_id reachable over links, ``kept`` marks that vector.
    Vectors that are NULL, empty or zero, or hold a NULL or non-finite component, have no
    links, nor have vectors of different lengths with each other. Equal vectors are
    compared once and counted as many. Every vector is compared with every other, in
    blocks: the work grows with the square of the number of distinct vectors.
    """
    vectors = vectors.select("vec_id", "embedding")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    unique = keep(vectors.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                  "distinct-vectors")
    blocks = 1 + unique.count() // BLOCK
    block, other = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.col("other_block")
    dealt = (unique.withColumn("block", block).withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("vec_id", "embedding", "copies", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"),
                     (F.col("block") > other).cast("int").alias("side")))
    found = keep(dealt.groupBy("low", "high", F.size("embedding")).applyInArrow(_comparer(_rotation(unique)), _LINKS_SQL), "links")
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    merged = (unique.join(links, F.col("vec_id") == links.node, "left").drop("node")
              .join(groups, F.col("vec_id") == groups.node, "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "vec_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (vectors.join(merged, "embedding", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal vectors in the whole ``embeddings`` table."""
    return near_vector_groups(table(spark, tables_dir, "embeddings"))
