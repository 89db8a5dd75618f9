"""Approximate nearest neighbours by multi-index hashing of binary codes.

Learned rotations turn each vector into a code of several signs for each dimension.  A block of
vectors keeps an index for every eight bits of its codes.  Two codes that differ in
fewer bits than there are such pieces must agree in one of them, so looking up a query's
pieces finds every code within that radius.  If these are too few, the radius grows until
enough codes lie in it; the pieces then match nearly everything and the codes are compared
directly.  All vectors within the radius are ranked by their exact inner product.

Vectors of different lengths get one more dimension that evens them out, so that the largest
inner product is the smallest angle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.tables import stored
from staffwise.llm.vectors import matrix, usable

NEIGHBOURS = 20
ROTATIONS = 4
LEARNING_VECTORS = 10_000
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
RANKED_SHARE = 16


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, passes: int = 20, seed: int = 3) -> np.ndarray:
    """Rotations whose signs lose little of the sample's directions, side by side."""
    rng, size = np.random.default_rng(seed), sample.shape[1]
    found = []
    for _ in range(rotations):
        rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(passes):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        found.append(rotation)
    width = size * rotations // 64 * 64 or size * rotations
    return np.concatenate(found, axis=1)[:, :width]


class CodeIndex:
    """The codes of a block of vectors, with an index for each byte of them."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.starts = np.stack([np.searchsorted(np.sort(x), np.arange(257)) for x in codes.T])

    def within(self, code: np.ndarray, enough: int) -> np.ndarray:
        """Every vector within the smallest radius tried that holds ``enough`` of them."""
        parts = [order[starts[v]:starts[v + 1]] for order, starts, v in zip(self.order, self.starts, code.tolist())]
        found = np.unique(np.concatenate(parts))
        near = found[self._distances(found, code) < len(code)]
        if len(near) >= enough:
            return near
        distances = self._distances(slice(None), code)
        if len(distances) <= enough:
            return np.arange(len(distances))
        return np.flatnonzero(distances <= np.partition(distances, enough - 1)[enough - 1])

    def _distances(self, which, code: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.codes[which] ^ code).sum(axis=1, dtype=np.int64)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the rows of ``embeddings`` nearest to each query.

    Both have columns (vec_id, embedding).  ``score`` is the inner product of the original
    vectors in double precision; ties go to the smaller vec_id, and a query never finds its own
    vec_id.  Vectors without a direction take no part.  Queries and vectors meet in blocks of
    fixed size, each pair of blocks once.
    """
    base = stored(usable(embeddings), "vectors")
    asked = usable(queries)
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    size, longest = base.agg(F.count("*"), F.max(squares)).first()
    n_queries = asked.count()
    if not size or not n_queries:
        return base.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, LEARNING_VECTORS / size)
    sample = base.where(share).select("embedding").limit(2 * LEARNING_VECTORS).toArrow()["embedding"]

    def evened(vectors: np.ndarray, of_query: bool) -> np.ndarray:
        rest = np.zeros(len(vectors)) if of_query else np.sqrt(np.maximum(0, longest - (vectors ** 2).sum(axis=1)))
        return np.column_stack((vectors, rest))

    rotations = learn_rotations(evened(matrix(sample), False)) if len(sample) else None
    blocks, query_blocks = -(-size // BLOCK_VECTORS), -(-n_queries // BLOCK_QUERIES)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            ids, vectors, queries_ = left["vec_id"].to_numpy(), matrix(left["embedding"]), matrix(right["embedding"])
            code = lambda x: np.packbits(x @ rotations > 0, axis=1)
            index = CodeIndex(code(evened(vectors, False)))
            enough = max(4 * count, len(ids) // RANKED_SHARE)
            for query_id, vector, own in zip(right["vec_id"].to_pylist(), queries_, code(evened(queries_, True))):
                near = index.within(own, enough)
                near = near[ids[near] != query_id]
                scores = (vectors[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:count]
                rows.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*rows)] if rows else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])

    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = base.select("vec_id", "embedding", block(blocks).cast("int").alias("b"), every(query_blocks).alias("q"))
    right = asked.select("vec_id", "embedding", block(query_blocks).cast("int").alias("q"), every(blocks).alias("b"))
    found = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every vec_id divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
