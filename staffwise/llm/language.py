"""Tell the language of texts by word frequencies, with character n-grams for unseen words.

Each word that the training texts have adds its logarithmic frequency in each language.
A word that they lack is read in character n-grams instead: at each place the longest
known one counts, from four characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.tables import stored

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 2_000
LONGEST_GRAM = 4
MOST_SURPRISE, SHORT_SURPRISE = 3.0, 8.0
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1

_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Rows of ``weights`` are log frequencies by language, for words and for n-grams."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray

    def _of_unseen(self, word: str) -> list[int]:
        marked, rows = f" {word} ", []
        for i in range(len(word) + 1):
            for size in range(LONGEST_GRAM, 0, -1):
                row = self.grams.get(marked[i:i + size])
                if row is not None:
                    rows.append(row)
                    break
        return rows

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 if no letter tells any."""
        if not text or not self.languages or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0
        found = _WORDS.findall(text.lower())
        rows = [self.words.get(w, -1) for w in found]
        total = self.weights[rows].sum(axis=0)  # the last row is zero
        if -1 in rows:
            unseen = [r for w, row in zip(found, rows) if row < 0 for r in self._of_unseen(w)]
            total = total + self.weights[unseen].sum(axis=0)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())

    @cached_property
    def _pairs(self) -> tuple[dict[str, int], np.ndarray]:
        """How much rarer each pair of letters is in each language than its usual pair; the last row is for unknown pairs."""
        pairs = [g for g in self.grams if len(g) == 2]
        if not pairs:
            return {}, self.weights[-1:]
        logs = self.weights[[self.grams[g] for g in pairs]]
        usual = (np.exp(logs) * logs).sum(axis=0) / np.exp(logs).sum(axis=0)
        return {g: i for i, g in enumerate(pairs)}, usual - np.concatenate([logs, logs.min(axis=0, keepdims=True)])

    def surprise(self, text: str, language: str) -> tuple[float, int]:
        """How much rarer the text's pairs of letters are than usual in the language, as a mean logarithm, and their number."""
        rows, rarer = self._pairs
        found = [rows.get(marked[i:i + 2], -1) for w in _WORDS.findall(text.lower()) for marked in (f" {w} ",) for i in range(len(w) + 1)]
        return (float(rarer[found, self.languages.index(language)].mean()) if found else 0.0), len(found)

    def recognises(self, text: str | None) -> bool:
        """Whether a text has letters and fits its likeliest language; any language will do if none was learned.

        A short text may differ more from the usual, as its mean varies more.
        """
        if not text or not any(c.isalpha() for c in text):
            return False
        if not self.languages or not self._pairs[0]:
            return True
        surprise, pairs = self.surprise(text, self.predict(text)[0])
        return surprise <= MOST_SURPRISE + SHORT_SURPRISE / max(1, pairs) ** 0.5


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): counts of words, written with a bar before them, and of n-grams."""
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[lang].update(_WORDS.findall(text.as_py().lower()))
        rows = []
        for lang, words in counts.items():
            grams: Counter = Counter()
            for word, n in words.items():
                marked = f" {word} "
                for size in range(1, LONGEST_GRAM + 1):
                    for i in range(len(marked) - size + 1):
                        grams[marked[i:i + size]] += n
            rows += [(lang, f"|{w}", n) for w, n in words.items()] + [(lang, g, n) for g, n in grams.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows (doc_id, text, lang); those without text or lang are left out.

    The model is a classifier fitted on a bounded sample: about ``texts_per_language`` texts
    of each language, chosen by the hash of doc_id, or all if there are fewer.  It keeps every
    word and n-gram of that sample, whose size bounds the model.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0)))
    # looked up in the scan, so that no text moves for a join on the language
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = chosen.select("lang", "text").mapInArrow(_counts, "lang string, gram string, n long")
    columns = [f"n{i}" for i in range(len(languages))]
    totals = stored(counts.groupBy("gram").agg(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(name)
                                                 for lang, name in zip(languages, columns)]), "language-counts")
    is_word = F.col("gram").startswith("|")
    tables = [totals.where(which).orderBy("gram").toPandas() for which in (is_word, ~is_word)]  # bounded by the sample
    weights, maps, first = [], [], 0
    for table in tables:
        names = table["gram"].str.removeprefix("|")
        counts_ = table[columns].to_numpy(dtype=float)
        kinds = names.str.len().to_numpy() if table is tables[1] else np.zeros(len(table))
        logs = np.zeros_like(counts_)
        for kind in np.unique(kinds):
            own = kinds == kind
            logs[own] = np.log((counts_[own] + 0.5) / (counts_[own].sum(axis=0) + 0.5 * own.sum()))
        weights.append(logs)
        maps.append({name: first + i for i, name in enumerate(names)})
        first += len(table)
    return LanguageModel(languages, maps[0], maps[1], np.concatenate([*weights, np.zeros((1, len(languages)))]))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), told from ``text`` alone.

    lang_pred is ``und`` where the text is null or has no letter.  Other columns stay, save for
    former ones of these two names.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was learned from

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.predict(x.as_py()) for x in batch.column("text")]
            yield batch.append_column("lang_pred", pa.array([x for x, _ in found], pa.string())).append_column(
                "score", pa.array([x for _, x in found], pa.float64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def in_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows whose ``text`` the model recognises."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was learned from

    @F.arrow_udf("boolean")
    def recognised(texts: pa.Array) -> pa.Array:  # only texts go to Python, and one bit each comes back
        own = shared.value
        return pa.array([own.recognises(x.as_py()) for x in texts], pa.bool_())

    return documents.where(recognised(F.col("text").cast("string")))


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = in_fold("doc_id", HELD_OUT_FOLDS, HELD_OUT_FOLD)
    model = learn_languages(documents.where(~held_out))
    return with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
