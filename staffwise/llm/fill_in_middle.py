"""Rearrange documents so that a model learns to fill in their middle.

Each text is cut at two line ends into prefix, middle and suffix, which are put in another
order behind marks.  Where the k-th line of a document ends is looked up in a learned index:
straight segments follow the offsets of all line ends in a run of texts, never further off
than a fixed error, and a small stored residual for each line end corrects the prediction
exactly.  The texts themselves are never split into lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.hashing import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
LARGEST_ERROR = 32_000  # residuals take two bytes
FIRST_REACH = 256
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class OffsetIndex:
    """Sorted offsets by rank, as straight segments and residuals."""

    def __init__(self, offsets: np.ndarray, error: int = LARGEST_ERROR) -> None:
        starts, slopes, first = [], [], 0
        while first < len(offsets):
            count, slope = self._reach(offsets[first:], error)
            starts.append(first)
            slopes.append(slope)
            first += count
        self.starts, self.slopes = np.array(starts, dtype=np.int64), np.array(slopes)
        self.bases = offsets[self.starts] if starts else offsets[:0]
        self.residuals = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int16)

    @staticmethod
    def _reach(offsets: np.ndarray, error: int) -> tuple[int, float]:
        """How many offsets one line from the first can follow within the error, and its slope."""
        reach = FIRST_REACH
        while True:
            rise = offsets[1:reach] - offsets[0]
            steps = np.arange(1, len(rise) + 1)
            low = np.maximum.accumulate((rise - error) / steps)
            high = np.minimum.accumulate((rise + error) / steps)
            apart = low > high
            if apart.any() or reach >= len(offsets):
                count = int(apart.argmax()) if apart.any() else len(rise)
                return count + 1, float(low[count - 1] + high[count - 1]) / 2 if count else 0.0
            reach *= 4

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.residuals[ranks]


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _drawn(seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, from a digest of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def with_middle_last(documents: DataFrame, seed: int = 7, rearranged_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of ``documents`` (doc_id, text).

    A text has ``n`` lines, each with its line break.  Prefix and middle end after a number of
    lines drawn from ``seed`` and doc_id.  ``form`` tells how ``output`` is made: ``psm`` is
    ``<P>prefix<S>suffix<M>middle``, ``spm`` is ``<S>suffix<P>prefix<M>middle``, and ``plain``
    is the text itself, for empty or null texts, those that hold one of the marks, and those beyond
    ``rearranged_percent``.  Lengths are in characters, null where the form is plain.  Repeated
    rows give repeated results; a null doc_id draws as an empty one.
    """
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = marks
        for batch in batches:
            drawn = np.stack([batch.column(i).to_numpy() for i in range(2, 6)])
            for row, offsets, data in text_slices(batch.column(1)):
                is_start = np.zeros(len(data) + 1, dtype=bool)
                is_start[1:] = data == 10
                is_start[offsets] = True
                starts = np.flatnonzero(is_start)
                index = OffsetIndex(starts)
                first = np.searchsorted(starts, offsets)  # the rank of each text's start
                lines = np.diff(first)
                h1, h2, h3, h4 = drawn[:, row:row + len(lines)]
                cuts = np.sort(np.stack([h1 % (lines + 1), h2 % (lines + 1)]), axis=0) + first[:-1]
                found = []
                for i, (start, a, b, end) in enumerate(np.stack([offsets[:-1], *index[cuts], offsets[1:]], axis=1).tolist()):
                    text = data[start:end].tobytes()
                    if not text or h3[i] % 100 >= rearranged_percent or any(x in text for x in marks):
                        found.append((PLAIN, None, None, text))
                        continue
                    prefix, middle, suffix = text[:a - start], text[a - start:b - start], text[b - start:]
                    by_suffix = h4[i] % 100 < suffix_first_percent
                    found.append((SUFFIX_FIRST if by_suffix else PREFIX_FIRST, _characters(data[start:a]), _characters(data[a:b]),
                                  b"".join((s, suffix, p, prefix, m, middle) if by_suffix else (p, prefix, s, suffix, m, middle))))
                form, before, inside, output = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(lines)), pa.array(lines, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                     pa.array(inside, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())], names=[x.split()[0] for x in SCHEMA.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *_drawn(seed)).mapInArrow(rearrange, SCHEMA)


def original_text() -> Column:
    """The text from which ``output`` was made, by its ``form``."""
    part = lambda i: F.get(F.split("output", "|".join((PREFIX, SUFFIX, MIDDLE)), -1), F.lit(i))
    return (F.when(F.col("form") == PREFIX_FIRST, F.concat(part(1), part(3), part(2)))
            .when(F.col("form") == SUFFIX_FIRST, F.concat(part(2), part(3), part(1))).otherwise(F.col("output")))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle last, with digests of the output and of the text rebuilt from it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_middle_last(documents).select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                                              F.sha2(original_text(), 256).alias("restored_sha256"))
