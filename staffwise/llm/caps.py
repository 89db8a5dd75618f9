"""Link near-duplicate embeddings through filters on the sphere.

A filter is a direction, and a vector passes it if it lies in the cap around it.  Vectors at
a small angle share many caps, others hardly any, so only vectors of one cap are
compared.  Directions form a random product code: each joins one of many random vectors for
the first half of the dimensions with one for the second.  The scores of the halves, sorted,
give all caps of a vector without trying every direction.
Directions of one code hang together, so several codes with turns of their own are used.
The number of directions grows with the number of vectors, which keeps caps small.

Equal vectors are compared once, and count as often as they occur.  A cap with very many
vectors is cut into blocks, whose pairs are compared apart.  Each link is counted only in
the first cap that its ends share, and nothing but counts and a spanning tree leaves a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.tables import connected_components, stored
from staffwise.llm.vectors import matrix, usable

SIMILARITY = 0.9
CODES = 12
SHARED_CAPS = 24.0
VECTORS_PER_DIRECTION = 8
BLOCK_VECTORS = 1_024
LEAST_DIMENSIONS = 16


class ProductCodes:
    """Random directions for vectors of ``size`` dimensions, numbered through all codes."""

    def __init__(self, size: int, vectors: int, similarity: float = SIMILARITY) -> None:
        self.codes = [ProductCode(size, vectors, similarity, seed) for seed in range(CODES)]

    def caps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all caps that hold each of the unit ``vectors``, sorted."""
        found = [code.caps(vectors) for code in self.codes]
        return [np.concatenate([x + i * code.side ** 2 for i, (code, x) in enumerate(zip(self.codes, own))]) for own in zip(*found)]


class ProductCode:
    """One random product code, and the height of its caps."""

    def __init__(self, size: int, vectors: int, similarity: float, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.side = max(16, math.isqrt(vectors // VECTORS_PER_DIRECTION // CODES) + 1)
        vector_size, size = size, max(size, LEAST_DIMENSIONS)  # halves of few dimensions have too few directions
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0][:vector_size]
        self.half = size // 2
        self.codes = [rng.standard_normal((self.side, n)) for n in (self.half, size - self.half)]
        for code in self.codes:
            code /= np.linalg.norm(code, axis=1, keepdims=True) * math.sqrt(2)
        self.height = self._height(size, similarity)

    def _height(self, size: int, similarity: float) -> float:
        """The height at which vectors just similar enough share ``SHARED_CAPS`` caps of all codes on average.

        Seen from a random direction, a unit vector lies at angle t with a density of
        sin(t) ** (size - 2), and so does, one dimension lower, what the second vector of a
        pair adds to the first.
        """
        angles = np.linspace(0, math.pi, 20_001)
        first, second = (np.sin(angles) ** (n - 2) for n in (size, size - 1))
        first, second = first / first.sum(), np.cumsum(second) / second.sum()
        scores, spread = np.cos(angles), math.sqrt(max(1e-12, 1 - similarity ** 2))
        low, high = -1.0, 1.0
        for _ in range(40):
            middle = (low + high) / 2
            above = scores >= middle
            needed = (middle - similarity * scores[above]) / np.maximum(1e-12, spread * np.sin(angles[above]))
            shared = (first[above] * np.where(needed > 1, 0, np.interp(np.arccos(np.clip(needed, -1, 1)), angles, second))).sum()
            low, high = (middle, high) if CODES * self.side ** 2 * shared > SHARED_CAPS else (low, middle)
        return low

    def caps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all caps that hold each of the unit ``vectors``, sorted."""
        turned = vectors @ self.rotation
        first, second = turned[:, :self.half] @ self.codes[0].T, turned[:, self.half:] @ self.codes[1].T
        order = np.argsort(-second, axis=1)
        found = []
        for a, b, by_score in zip(first, second, order):
            counts = np.searchsorted(-b[by_score], a - self.height, side="right")
            rows = np.flatnonzero(counts)
            own = [r * self.side + by_score[:counts[r]] for r in rows]
            found.append(np.sort(np.concatenate(own)) if own else np.zeros(0, dtype=np.int64))
        return found


def _links(similarity: float):
    """Compare the vectors of a block, or of two blocks, of one cap."""
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cap, a, b = (x.as_py() for x in key)
        ids, weights, blocks = (table[x].to_numpy() for x in ("id", "weight", "block"))
        unit = matrix(table["unit"])
        linked = unit @ unit.T >= similarity
        np.fill_diagonal(linked, False)
        if a != b:
            linked &= blocks[:, None] != blocks[None]
        own = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(own, own)]
        counted = linked
        caps = [x[:np.searchsorted(x, cap)] for x in (table["caps"][i].values.to_numpy() for i in own.tolist())]
        if any(map(len, caps)):
            names, places = np.unique(np.concatenate(caps), return_inverse=True)
            earlier = np.zeros((len(own), len(names)), dtype=np.float32)
            earlier[np.repeat(np.arange(len(own)), [len(x) for x in caps]), places] = 1
            counted = linked & (earlier @ earlier.T == 0)
        roots, last = np.arange(len(own)), None
        while last is None or (roots != last).any():
            last = roots
            roots = np.minimum(roots, np.where(linked, roots[None], len(own)).min(axis=1, initial=len(own)))
            roots = roots[roots]
        return pa.table([pa.array(ids[own]), pa.array((counted @ weights[own]).astype(np.int64)), pa.array(ids[own][roots])], names=["id", "links", "root"])
    return compare


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``embeddings`` (vec_id, embedding).

    Vectors link when their cosine is at least ``similarity``; the search misses a link with a
    small probability, mostly just above that bound.  n_links counts the other vectors
    linked directly, component_id is the smallest vec_id reachable, and kept marks the vector
    with that id.  Vectors without a direction link with nothing.
    """
    everything = embeddings.select(F.col("vec_id").cast("long")).where("vec_id is not null")
    hashes = [F.xxhash64(F.lit(i), "embedding").alias(f"h{i}") for i in range(2)]
    vectors = stored(usable(embeddings).select("vec_id", "embedding", *hashes), "vectors")
    groups = stored(vectors.groupBy("h0", "h1").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "equal-vectors")
    members = vectors.select("vec_id", "h0", "h1").join(groups, ["h0", "h1"]).select("vec_id", "id", "weight")
    distinct = vectors.select(F.col("vec_id").alias("id"), "embedding").join(groups.select("id", "weight"), "id")
    first = vectors.select("embedding").first()
    code = ProductCodes(len(first["embedding"]) if first else 2, groups.count(), similarity)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                unit = matrix(part.column(1))
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(list(unit), pa.list_(pa.float64())),
                                                  pa.array(code.caps(unit), pa.list_(pa.int64()))], names=["id", "weight", "unit", "caps"])

    found = stored(distinct.mapInArrow(find, "id long, weight long, unit array<double>, caps array<long>"), "caps")
    large = found.select(F.explode("caps").alias("cap")).groupBy("cap").count().where(F.col("count") > BLOCK_VECTORS)
    large = stored(large.select("cap", F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks")), "large-caps")
    rows = found.select("*", F.explode("caps").alias("cap")).join(large, "cap", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = stored(rows.select("id", "weight", "unit", "caps", "cap", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
                   .groupBy("cap", "a", "b").applyInArrow(_links(similarity), "id long, links long, root long"), "cap-links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_group = stored(groups.select("id").join(counts, "id", "left").join(components, "id", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component")), "vector-groups")
    known = members.join(per_group, "id").select("vec_id", (F.col("links") + F.col("weight") - 1).alias("n_links"), F.col("component").alias("component_id"))
    result = everything.join(known, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def link_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
