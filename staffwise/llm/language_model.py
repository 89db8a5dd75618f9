"""Score texts with a log-bilinear neural language model over words.

Every word that occurs ``OWN_VECTOR_COUNT`` times or more has vectors of its own; rarer ones
share those of their last byte, and count by their frequency among the words that share them.
The model predicts a vector as a linear map of the vectors of the two words before.  It learns
by noise-contrastive estimation: telling the word that followed from words drawn by chance.

So that probabilities are normalised at any number of words, a word is predicted in two steps:
its group, then the word in it.  Groups hold words of similar frequency, and both the number of
groups and the size of the largest grow with the square root of the number of words.

Each Spark task trains a copy of the model on its share of the texts, and the copies are
averaged after each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.hashing import text_slices, words
from staffwise.llm.language import in_fold
from staffwise.llm.tables import stored

OWN_VECTOR_COUNT = 50
ENDINGS = 32
SHARED = 1 + ENDINGS  # ids below are the end of a text and the endings of rare words
FREQUENT_WORDS = 1 << 18
DIMENSIONS = 24
GROUP_NOISE, WORD_NOISE = 32, 2
BATCH = 4096
SCORED_AT_ONCE = 512  # so that their scores stay in the processor's cache
RATE = 0.15
ROUNDS = 4
LEAST_TRAINED = 4_000_000  # words; smaller corpora are gone through several times
MOST_PASSES = 200
BLOCK = 4096
HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2


def group_of(ids: np.ndarray) -> np.ndarray:
    """The group of each id: shared ids are alone, own ones of rank k*k to (k+1)*(k+1)-1 together."""
    return np.where(ids < SHARED, ids, SHARED + np.sqrt(np.maximum(ids - SHARED, 0)).astype(np.int64))


def _summed(ids: np.ndarray, rows: np.ndarray, of: np.ndarray | None = None, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and the sum of the rows of each; rows have an even number of 32-bit floats.

    With ``of`` and ``times``, the row of the i-th id is ``times[i] * rows[of[i]]``.
    Most ids have a single row, which needs no sum.  For the others, complex numbers hold two
    floats each, which halves the number of sums.
    """
    def chosen(at: np.ndarray) -> np.ndarray:
        return rows.take(at, axis=0) if of is None else rows.take(of[at], axis=0) * times[at, None]

    order = np.argsort(ids)
    ids = ids[order]
    starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    counts = np.diff(np.append(starts, len(ids)))
    sums, several = chosen(order[starts]), counts > 1
    if several.any():
        repeated = chosen(order[np.repeat(several, counts)]).view(np.complex64)
        sums[several] = np.add.reduceat(repeated, np.cumsum(counts[several]) - counts[several], axis=0).view(np.float32)
    return ids[starts], sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -30, 30)
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class WordVectors:
    """All weights as rows of one table, so that copies can be averaged row by row.

    The rows are the context vectors of all ids, the targets of groups, the targets of ids, and
    the two maps of the words before.  After the vector come a target's bias and the sum of
    squared slopes, by which a row's steps shrink.
    """

    def __init__(self, counts: np.ndarray, seed: int = 7):
        """``counts``: how often each id occurs, own words by falling frequency."""
        self.size = len(counts)
        groups = group_of(np.arange(self.size))
        counts = counts + 1.0
        totals = np.bincount(groups, counts)
        self.group_share = (totals / totals.sum()).astype(np.float32)
        self.groups, self.words = self.size, self.size + len(totals)
        self.maps = self.words + self.size
        self.table = np.zeros((self.maps + 2 * DIMENSIONS, DIMENSIONS + 2), dtype=np.float32)
        rng = np.random.default_rng(seed)
        self.table[:self.maps, :DIMENSIONS] = rng.standard_normal((self.maps, DIMENSIONS), dtype=np.float32) * 0.1
        for first in (0, DIMENSIONS):
            self.table[self.maps + first:, :DIMENSIONS][:DIMENSIONS] = np.eye(DIMENSIONS)[:, np.roll(np.arange(DIMENSIONS), first // 2)]
        self.table[self.groups:self.words, DIMENSIONS] = np.log(self.group_share)
        self.table[self.words:self.maps, DIMENSIONS] = np.log(counts / totals[groups])
        self.table[:, -1] = 1

    def _context(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The vectors of two ids side by side."""
        return np.concatenate([self.table.take(x, axis=0)[:, :DIMENSIONS] for x in (far, near)], axis=1)

    def _ahead(self, context: np.ndarray) -> np.ndarray:
        """The vectors predicted after two ids, with a one for the bias and a zero for the squared slopes."""
        ahead = np.zeros((len(context), DIMENSIONS + 2), dtype=np.float32)
        ahead[:, :DIMENSIONS] = context @ self.table[self.maps:, :DIMENSIONS]
        ahead[:, DIMENSIONS] = 1
        return ahead

    def _step(self, ids: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """``slopes`` of the vectors, or of whole rows with a zero for the squared slopes."""
        own, width = self.table.take(ids, axis=0), slopes.shape[1]
        own[:, -1] += np.einsum("ij,ij->i", slopes, slopes) / min(width, DIMENSIONS + 1)
        own[:, :width] -= slopes * (rate / np.sqrt(own[:, -1:]))
        self.table[ids] = own

    def learn(self, far: np.ndarray, near: np.ndarray, ids: np.ndarray, rate: float, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation on ids that followed two others."""
        table, groups = self.table, group_of(ids)
        context = self._context(far, near)
        ahead = self._ahead(context)
        # the group, against groups drawn by frequency for the whole batch
        drawn = np.minimum(np.searchsorted(np.cumsum(self.group_share), rng.random(GROUP_NOISE)), len(self.group_share) - 1)
        shift = np.log(GROUP_NOISE * self.group_share)
        noise = table[self.groups + drawn]
        true = table.take(self.groups + groups, axis=0)
        off = _sigmoid(np.einsum("ij,ij->i", ahead, true) - shift[groups]) - 1
        noise_off = _sigmoid(ahead @ noise.T - shift[drawn])
        back = off[:, None] * true + noise_off @ noise
        rows = np.concatenate([ahead, noise_off.T @ ahead])  # slopes are multiples of these
        targets, of, times = [self.groups + groups, self.groups + drawn], [np.arange(len(rows))], [off, np.ones(GROUP_NOISE, dtype=np.float32)]
        # the word in its group, against others of the group drawn evenly
        own = np.flatnonzero(ids > SHARED)  # the first own word is alone in its group
        if len(own):
            root = groups[own] - SHARED
            first = root * root
            count = np.minimum(2 * root + 1, self.size - SHARED - first)
            others = (first + SHARED)[:, None] + (rng.random((len(own), WORD_NOISE)) * count[:, None]).astype(np.int64)
            asked = self.words + np.concatenate([ids[own][:, None], others], axis=1)
            vectors, own_ahead = table.take(asked, axis=0), ahead.take(own, axis=0)
            off = _sigmoid(np.einsum("ijk,ik->ij", vectors, own_ahead) - np.log(WORD_NOISE / count)[:, None].astype(np.float32))
            off[:, 0] -= 1
            back[own] += np.einsum("ij,ijk->ik", off, vectors)
            targets.append(asked.ravel())
            of.append(np.repeat(own, 1 + WORD_NOISE))
            times.append(off.ravel())
        back = back[:, :DIMENSIONS]
        maps = table[self.maps:, :DIMENSIONS]
        before = context.T @ back
        seen = _summed(np.concatenate([far, near]), np.concatenate([back @ maps[:DIMENSIONS].T, back @ maps[DIMENSIONS:].T]))
        self._step(*_summed(np.concatenate(targets), rows, np.concatenate(of), np.concatenate(times)), rate)
        self._step(*seen, rate)
        self._step(np.arange(self.maps, len(table)), before, rate)

    def log_probabilities(self, far: np.ndarray, near: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """log10 P(id | the two before)."""
        groups, ahead = group_of(ids), self._ahead(self._context(far, near))
        logs = np.zeros(len(ids))

        def add(rows: np.ndarray | slice, targets: np.ndarray, chosen: np.ndarray) -> None:
            scores = ahead[rows] @ targets.T
            own = scores[np.arange(len(chosen)), chosen]
            sums = np.exp(scores, out=scores) @ np.ones(len(targets), dtype=np.float32)
            if 1e-30 < sums.min() and sums.max() < np.inf:
                logs[rows] += own - np.log(sums)
            else:  # scores this far from zero have to be shifted first
                scores = ahead[rows] @ targets.T
                top = scores.max(axis=1)
                logs[rows] += own - top - np.log(np.exp(scores - top[:, None]).sum(axis=1))

        for i in range(0, len(ids), SCORED_AT_ONCE):
            add(slice(i, i + SCORED_AT_ONCE), self.table[self.groups:self.words], groups[i:i + SCORED_AT_ONCE])
        order = np.argsort(groups, kind="stable")
        bounds = np.searchsorted(groups[order], np.arange(SHARED, self.words - self.groups + 1))
        for root in np.flatnonzero(np.diff(bounds)).tolist():
            first = SHARED + root * root
            targets = self.table[self.words + first:min(self.words + first + 2 * root + 1, self.maps)]
            for i in range(bounds[root], bounds[root + 1], SCORED_AT_ONCE):
                rows = order[i:min(i + SCORED_AT_ONCE, bounds[root + 1])]
                add(rows, targets, ids[rows] - first)
        return logs / math.log(10)


@dataclass
class Vocabulary:
    """Counts of the most frequent words, sorted by hash, and the id of each."""

    hashes: np.ndarray
    counts: np.ndarray
    own_id: np.ndarray  # 0 if a word shares the id of its ending

    def __post_init__(self):
        """Hashes are spread evenly, so their first bits nearly tell their places."""
        self.shift = 64 - max(1, 2 * len(self.hashes)).bit_length()
        buckets = self._bucket(self.hashes)
        self.starts = np.searchsorted(buckets, np.arange(1 << 64 - self.shift)).astype(np.int32)
        self.longest = int(np.bincount(buckets).max()) if len(buckets) else 0

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift) + (1 << 63 - self.shift)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, own id) of each word; -1 and 0 if it is not among the frequent ones."""
        if not len(self.hashes):
            return np.full(len(hashes), -1), np.zeros(len(hashes), dtype=np.int64)
        last = len(self.hashes) - 1
        at = np.minimum(self.starts.take(self._bucket(hashes)), last)
        before = np.flatnonzero(self.hashes.take(at) < hashes)
        for _ in range(self.longest):
            at[before] = np.minimum(at[before] + 1, last)
            before = before[self.hashes.take(at[before]) < hashes[before]]
        hit = self.hashes.take(at) == hashes
        return np.where(hit, self.counts[at], -1), np.where(hit, self.own_id[at], 0)


def _tokens(batch: pa.RecordBatch):
    """For runs of rows: their slice, the row, hash and ending of each word in them."""
    for row, offsets, data in text_slices(batch.column(1)):
        rows, _, ends, hashes = words(offsets, data)
        endings = data[ends - 1].astype(np.int64) % ENDINGS if len(ends) else np.zeros(0, dtype=np.int64)
        yield slice(row, row + len(offsets) - 1), rows, hashes.view(np.int64), endings


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [(h, e) for _, _, h, e in _tokens(batch)]
        if not parts:
            continue
        hashes, endings = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))[:len(hashes)])
        n = np.diff(np.append(first, len(hashes)))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), pa.array(endings[order[first]]), pa.array(n)], names=["word", "ending", "n"])


def _ids(vocabulary: Vocabulary, rows: np.ndarray, hashes: np.ndarray, endings: np.ndarray, count: int):
    """Ids of all tokens, with 0 as the end of each text, and each end's place."""
    n, own = vocabulary.look_up(hashes)
    ends = np.searchsorted(rows, np.arange(count), side="right") + np.arange(count)
    line = np.zeros(len(hashes) + count, dtype=np.int64)
    line[np.arange(len(rows)) + rows] = np.where(own > 0, own, 1 + endings)
    return line, ends, n, own


def _before(line: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first id before each token; both are 0 at the start of a text."""
    near, far = np.zeros_like(line), np.zeros_like(line)
    near[1:] = line[:-1]
    far[2:] = line[:-2]
    starts = np.append(0, ends[:-1] + 1)
    far[starts] = 0
    return far, near


@dataclass
class WordModel:
    vocabulary: Vocabulary
    vectors: WordVectors
    shared_total: np.ndarray  # log10 of the words and types that share each id, plus one
    train_tokens: int
    train_types: int
    train_texts: int


def _trained(documents: DataFrame, vocabulary: Vocabulary, vectors: WordVectors, tokens: int) -> WordVectors:
    """``vectors`` after several rounds in which copies learn from shares of the texts."""
    context = documents.sparkSession.sparkContext
    passes = min(MOST_PASSES, -(-LEAST_TRAINED // max(1, tokens)))
    repeats = -(-passes // ROUNDS)
    copies = max(1, min(context.defaultParallelism, tokens * passes // LEAST_TRAINED))
    for turn in range(ROUNDS):
        shared = context.broadcast((vocabulary, vectors))
        rate = RATE * (1 - turn / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, own = shared.value
            before, rng = own.table[:, -1].copy(), np.random.default_rng(turn)
            for batch in batches:
                for part, rows, hashes, endings in _tokens(batch):
                    line, ends, _, _ = _ids(known, rows, hashes, endings, part.stop - part.start)
                    far, near = _before(line, ends)
                    for _ in range(repeats):
                        order = rng.permutation(len(line))
                        for i in range(0, len(line), BATCH):
                            at = order[i:i + BATCH]
                            own.learn(far[at], near[at], line[at], rate, rng)
            changed = np.flatnonzero(own.table[:, -1] != before)
            cuts = np.flatnonzero(np.diff(changed // BLOCK, prepend=-1))
            for ids in np.split(changed, cuts[1:]) if len(changed) else ():
                yield pa.RecordBatch.from_arrays([pa.array([int(ids[0]) // BLOCK]), pa.array([ids.tobytes()]), pa.array([own.table[ids].tobytes()])],
                                                 names=["block", "ids", "weights"])

        def average(blocks: pa.Table) -> pa.Table:
            ids = np.concatenate([np.frombuffer(x.as_py(), dtype=np.int64) for x in blocks["ids"]])
            weights = np.concatenate([np.frombuffer(x.as_py(), dtype=np.float32) for x in blocks["weights"]]).reshape(len(ids), -1)
            found, sums = _summed(ids, weights)
            sums /= np.unique(ids, return_counts=True)[1][:, None]
            return pa.table({"block": blocks["block"][:1], "ids": [found.tobytes()], "weights": [sums.tobytes()]})

        share = documents if passes > 1 else documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn)
        schema = "block long, ids binary, weights binary"
        for row in share.coalesce(copies).mapInArrow(learn, schema).groupBy("block").applyInArrow(average, schema).toLocalIterator():
            ids = np.frombuffer(row["ids"], dtype=np.int64)
            vectors.table[ids] = np.frombuffer(row["weights"], dtype=np.float32).reshape(len(ids), -1)
        shared.unpersist()
    return vectors


def learn_words(documents: DataFrame) -> tuple[WordModel, DataFrame]:
    """The model of rows (doc_id, text), and the counts (word, ending, n) of all their words."""
    documents = documents.select("doc_id", F.col("text").cast("string"))
    counts = documents.mapInArrow(_word_counts, "word long, ending long, n long")
    counts = stored(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    texts = documents.count()
    single = counts.where(F.col("n") >= OWN_VECTOR_COUNT).count()
    top = counts.orderBy(F.desc("n"), "word").limit(max(single, FREQUENT_WORDS)).toPandas()
    own = np.zeros(len(top), dtype=np.int64)
    own[:single] = np.arange(SHARED, SHARED + single)
    order = np.argsort(top["word"].to_numpy())
    vocabulary = Vocabulary(*(np.asarray(x, dtype=np.int64)[order] for x in (top["word"], top["n"], own)))

    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    size, seen = np.zeros(SHARED), np.zeros(SHARED + single)
    endings, n = 1 + top["ending"].to_numpy(dtype=int)[:single], top["n"].to_numpy(dtype=float)[:single]
    size[1 + totals["ending"].to_numpy(dtype=int)] = totals["n"] + totals["types"] + 1
    np.subtract.at(size, endings, n + 1)
    seen[0], seen[1:SHARED], seen[SHARED:] = texts, size[1:], n
    tokens = int(totals["n"].sum()) + texts
    vectors = WordVectors(seen)
    if texts:
        vectors = _trained(documents, vocabulary, vectors, tokens)
    types = int(totals["types"].sum()) + (texts > 0)
    return WordModel(vocabulary, vectors, np.log10(np.maximum(size, 1)), tokens, types, texts), counts


def scored(documents: DataFrame, model: WordModel, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each row (doc_id, text).

    Scores are log10 probabilities of the whole text and its end: base_score by word
    frequencies alone, with one added to each count, and score by the model.  A null or
    empty text has one token, its end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # grows with the words that have vectors, not with the texts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part, rows, hashes, endings in _tokens(batch):
                count = part.stop - part.start
                line, ends, n, single = _ids(own.vocabulary, rows, hashes, endings, count)
                steps = own.vectors.log_probabilities(*_before(line, ends), line) - np.where(line < SHARED, own.shared_total[np.minimum(line, ENDINGS)], 0)
                by_id = np.add.reduceat(steps, np.append(0, ends[:-1] + 1))
                log_n = np.log10(np.maximum(n, 0) + 1)
                sums = [np.bincount(rows, x, minlength=count) for x in (np.ones(len(rows)), n > 0, log_n, np.where(single > 0, 0, log_n))]
                rare = n < 0
                cuts = np.concatenate(([0], np.cumsum(np.bincount(rows[rare], minlength=count)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, count), *(pa.array(x.astype(np.int64)) for x in sums[:2]), *(pa.array(x) for x in (*sums[2:], by_id)),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare]))],
                    names=["doc_id", "n_words", "n_known", "log_counts", "log_shares", "by_id", "rare"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {kind}, n_words long, n_known long, log_counts double, log_shares double, by_id double, rare array<long>"), "scores")
    rare = rows.select("doc_id", F.explode("rare").alias("word")).join(counts, "word").groupBy("doc_id").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    end = math.log10(model.train_texts + 1)
    more, logs = (F.coalesce(x, F.lit(0)) for x in ("more", "logs"))
    n_tokens = F.col("n_words") + 1
    return rows.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("n_known") + more + int(model.train_texts > 0)).alias("n_known"),
        (F.col("log_counts") + logs + end - n_tokens * math.log10(model.train_tokens + model.train_types + 1)).alias("base_score"),
        (F.col("by_id") + F.col("log_shares") + logs).alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = in_fold("doc_id", HELD_OUT_FOLDS, HELD_OUT_FOLD)
    model, counts = learn_words(documents.where(~held_out))
    return scored(documents, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
