"""Rank all documents for a set of short texts by the terms that they share.

Each document is reduced to the terms that some item asks for.  With the most frequent terms
first, documents that begin alike share a path of a prefix tree.  Every kept node of the tree
knows the most occurrences of each term below it and the smallest length measure ``m``; as a score
grows with the one and falls with the other, they bound every score below the node.
An item is searched depth first, the most promising branch first, and leaves out branches
whose bound is under its last place so far.

A tree covers one block of documents.  A task searches block after block with the places found
so far, and only those places leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.hashing import text_slices, words
from staffwise.llm.tables import column, stored

PLACES = 20
ITEMS_TOGETHER = 2_000
BLOCK_TERMS = 1_000_000
NODE_DOCUMENTS = 32
COUNTED, ALL_TERMS = -1, -2  # what a row of counts is about, if not a term

# Letters, digits and all beyond ASCII stay; anything else divides terms.
_DIVIDED = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], dtype=np.uint8)


def terms(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each term; A-Z count as a-z."""
    rows, _, _, hashes = words(offsets, _DIVIDED[data])
    return rows, hashes


class Tree:
    """A prefix tree over documents given as (row, term rank, occurrences), with rows and ranks ascending."""

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, ends: np.ndarray, ranks: np.ndarray, tf: np.ndarray, weights: np.ndarray) -> None:
        data = ranks.astype(">u4").tobytes()
        keys = [data[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=np.int64)
        common = self._common(ends, ranks, order)

        # (first, last) of each node in that order, siblings side by side, and the node that holds each document
        self.children, spans, owner = [], [(0, len(order))], np.zeros(len(order), dtype=np.int64)
        for node, (first, last) in enumerate(spans):
            below = self._branches(common, first, last)
            self.children.append((len(spans), len(spans) + len(below)))
            owner[first:last] = node
            spans += below
        by_node = np.argsort(owner, kind="stable")
        self.held = np.searchsorted(owner[by_node], np.arange(len(spans) + 1))

        sizes = np.diff(ends)
        self.doc_ids, place = doc_ids[order[by_node]], self._gathered(ends, order[by_node])
        self.doc_ends = np.concatenate(([0], np.cumsum(sizes[order[by_node]])))
        score = lambda term, count, least_m: weights[term] * (1_000_000_000 * count // (1000 * count + 12 * least_m))
        self.doc_terms = ranks[place]
        self.doc_scores = score(self.doc_terms, tf[place], np.repeat(m[order[by_node]], sizes[order[by_node]]))

        place, at = self._gathered(ends, order), np.concatenate(([0], np.cumsum(sizes[order])))
        ranks, tf, m = ranks[place], tf[place], m[order]
        most, bounds, found = np.zeros(len(weights), dtype=np.int64), [], []
        for first, last in spans:
            np.maximum.at(most, ranks[at[first]:at[last]], tf[at[first]:at[last]])
            own = np.flatnonzero(most)
            bounds.append(score(own, most[own], m[first:last].min()))
            found.append(own)
            most[own] = 0
        self.node_terms, self.node_bounds = np.concatenate(found), np.concatenate(bounds)
        self.node_ends = np.concatenate(([0], np.cumsum([len(x) for x in found])))

    @staticmethod
    def _gathered(ends: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Where the terms of the documents lie, taken in ``order``."""
        sizes = ends[order + 1] - ends[order]
        return np.arange(sizes.sum()) + np.repeat(ends[order] - np.cumsum(sizes) + sizes, sizes)

    @staticmethod
    def _common(ends: np.ndarray, ranks: np.ndarray, order: np.ndarray) -> np.ndarray:
        """How many first terms each document but the first shares with the one before it."""
        a, b = order[:-1], order[1:]
        sizes = np.minimum(ends[a + 1] - ends[a], ends[b + 1] - ends[b])
        before = np.cumsum(sizes) - sizes
        step = np.arange(sizes.sum()) - np.repeat(before, sizes)
        differ = ranks[np.repeat(ends[a], sizes) + step] != ranks[np.repeat(ends[b], sizes) + step]
        return np.minimum.reduceat(np.where(differ, step, np.repeat(sizes, sizes)), before) if len(sizes) else sizes

    @staticmethod
    def _branches(common: np.ndarray, first: int, last: int) -> list[tuple[int, int]]:
        """The branches of a node that are worth a node of their own.

        A branch with most of the documents is followed further, so that long paths with few
        turns stay short; branches with few documents are left to the node itself.
        """
        found, size = [], last - first
        while last - first > NODE_DOCUMENTS:
            inside = common[first:last - 1]
            cuts = np.flatnonzero(inside == inside.min()) + first + 1
            parts = list(zip([first, *cuts.tolist()], [*cuts.tolist(), last]))
            large = max(parts, key=lambda x: x[1] - x[0])
            follow = 4 * (large[1] - large[0]) > 3 * size
            found += [x for x in parts if x[1] - x[0] > NODE_DOCUMENTS and not (follow and x == large)]
            if not follow:
                break
            first, last = large
        return found

    def search(self, asked: np.ndarray, ids: np.ndarray, scores: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents for an item that asks for each term ``asked`` times, given the best before."""
        open_ = [(np.iinfo(np.int64).max, 0)]
        while open_:
            bound, node = open_.pop()
            least = max(1, int(scores[-1])) if len(scores) == places else 1
            if bound < least:
                continue
            first, last = self.held[node:node + 2]
            if first < last:
                found = self._sums(self.doc_terms, self.doc_scores, self.doc_ends, first, last, asked)
                own = np.flatnonzero(found >= least)
                if len(own):
                    ids, scores = np.concatenate((ids, self.doc_ids[first + own])), np.concatenate((scores, found[own]))
                    best = np.lexsort((ids, -scores))[:places]
                    ids, scores = ids[best], scores[best]
            first, last = self.children[node]
            if first < last:
                bounds = self._sums(self.node_terms, self.node_bounds, self.node_ends, first, last, asked)
                order = np.argsort(bounds, kind="stable")
                open_ += zip(bounds[order].tolist(), (first + order).tolist())
        return ids, scores

    @staticmethod
    def _sums(terms_: np.ndarray, values: np.ndarray, ends: np.ndarray, first: int, last: int, asked: np.ndarray) -> np.ndarray:
        a, b = ends[first], ends[last]
        return np.add.reduceat(asked[terms_[a:b]] * values[a:b], ends[first:last] - a)


def _vectors(vocabulary: np.ndarray):
    """(doc_id, n_terms, terms, tf) of texts with a term; terms are numbered as in the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                rows, hashes = terms(offsets, data)
                size = np.bincount(rows, minlength=len(offsets) - 1)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, tf = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
                kept = np.flatnonzero(size)
                ends = np.append(np.searchsorted(pairs, kept * len(vocabulary)), len(pairs)).astype(np.int32)
                as_lists = lambda x: pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(size)).take(pa.array(kept)), pa.array(size[kept]),
                                                  as_lists(pairs % len(vocabulary)), as_lists(tf)], names=["doc_id", "n_terms", "terms", "tf"])
    return count


def _counts(size: int):
    """(term, n): the documents with each term, all documents and all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, held = 0, 0, np.zeros(size, dtype=np.int64)
        for batch in batches:
            documents += batch.num_rows
            total += int(column(batch, 0).sum())
            held += np.bincount(batch.column(1).flatten().to_numpy(), minlength=size)
        own = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([COUNTED, ALL_TERMS, *own.tolist()], pa.int64()), pa.array([documents, total, *held[own].tolist()], pa.int64())],
                                         names=["term", "n"])
    return count


def _search(asked: list[tuple[int, np.ndarray, np.ndarray]], held: np.ndarray, documents: int, total: int, places: int):
    """Search all items in the documents of a partition."""
    rank = np.empty(len(held), dtype=np.int64)
    by_frequency = np.argsort(-held, kind="stable")
    rank[by_frequency] = np.arange(len(held))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held[by_frequency].tolist()], dtype=np.int64)

    def tree(batches: list[pa.RecordBatch]) -> Tree:
        doc_ids, n = (np.concatenate([column(b, i) for b in batches]) for i in (0, 1))
        ranks, tf = (np.concatenate([b.column(i).flatten().to_numpy() for b in batches]) for i in (2, 3))
        sizes = np.concatenate([b.column(2).value_lengths().to_numpy() for b in batches])
        rows, ranks = np.repeat(np.arange(len(sizes)), sizes), rank[ranks]
        order = np.lexsort((ranks, rows))
        return Tree(doc_ids, 100 - 25 + 25 * n * documents // total, np.concatenate(([0], np.cumsum(sizes))), ranks[order], tf[order].astype(np.int64), weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        block, size = [], 0

        def searched() -> None:
            own, wanted = tree(block), np.zeros(len(held), dtype=np.int64)
            for i, (_, numbers, times) in enumerate(asked):
                wanted[rank[numbers]] = times
                best[i] = own.search(wanted, *best[i], places)
                wanted[rank[numbers]] = 0
            block.clear()

        for batch in batches:
            batch = batch.filter(pa.array(batch.column(2).value_lengths().to_numpy() > 0))
            if not batch.num_rows:
                continue
            block.append(batch)
            size += len(batch.column(2).flatten())
            if size >= BLOCK_TERMS:
                searched()
                size = 0
        if block:
            searched()
        for (item, _, _), (ids, scores) in zip(asked, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])
    return search


def _asked_terms(items: DataFrame) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """All terms of the items as sorted hashes, and for each item the numbers of its terms and how often it has them."""
    ids, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch in items.toArrow().to_batches():
        for row, offsets, data in text_slices(batch.column("text")):
            rows, found = terms(offsets, data)
            ids.append(column(batch, 0)[row + rows])
            hashes.append(found)
    ids = np.concatenate(ids)
    vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    return vocabulary, [(int(i), *np.unique(numbers[ids == i], return_counts=True)) for i in np.unique(ids)]


def best_documents(documents: DataFrame, items: DataFrame, places: int = PLACES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``places`` best rows of ``documents`` (doc_id, text) for each item.

    ``items`` has columns (item_id, text).  Terms are runs of ASCII letters, digits and
    characters beyond ASCII; A-Z count as a-z.  A document's score adds, for each term of the item
    with its repeats, a weight that falls with the number of documents holding the term, times a share that
    grows with its occurrences and falls with the document's length.  Equal scores go by doc_id,
    and documents without a shared term have no place.

    Null or empty texts have no terms.  Rows of one item_id are one item with the terms of
    all; rows with a null id are left out; rows with a repeated doc_id are documents of their own.
    Terms are compared by 64-bit hashes.  Items are asked ``ITEMS_TOGETHER`` at a time, and
    documents are read once for each such group.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    result = spark.createDataFrame([], "item_id long, doc_id long, score long")
    groups = -(-items.count() // ITEMS_TOGETHER)
    for group in range(groups):
        vocabulary, asked = _asked_terms(items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group))
        if not asked:
            continue
        vectors = stored(documents.mapInArrow(_vectors(vocabulary), "doc_id long, n_terms long, terms array<int>, tf array<int>"), "term-vectors")
        counts = vectors.select("n_terms", "terms").mapInArrow(_counts(len(vocabulary)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = {r["term"]: r["n"] for r in counts.collect()}  # one for each term of this group of items
        if not counts.get(ALL_TERMS):
            continue
        held = np.array([counts.get(i, 0) for i in range(len(vocabulary))], dtype=np.int64)
        result = result.union(vectors.mapInArrow(_search(asked, held, counts[COUNTED], counts[ALL_TERMS], places), result.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places).select("item_id", "rank", "doc_id", "score")


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of all documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
