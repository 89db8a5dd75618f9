"""Pack the tokens of documents into sequences of one length with little padding.

Each document is cut after every full sequence, which leaves one shorter piece.  How the
pieces share sequences is a cutting-stock problem: a pattern says how many pieces of each
length class go together.  Column generation finds the patterns from the histogram of
lengths alone: a linear program over the patterns so far prices each class, and a knapsack
over the prices gives the next pattern, until none saves space.  The histogram has at most
``CLASSES`` entries at any scale.  Pieces are then ranked in each class and take
the places that the rounded patterns offer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.encoders import encoder, tokenizer_file
from staffwise.llm.tables import column, stored

SEQUENCE_TOKENS = 2048
CLASSES = 256
END_ID = 1
RANKED_TOGETHER = 50_000


def _cheapest_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price; class c takes c + 1 of as many units as there are classes."""
    size = len(prices)
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        worth = best[room - 1::-1][:room] + prices[:room]
        top = int(worth.argmax())
        best[room], choice[room] = (worth[top], top) if worth[top] > best[room - 1] else (best[room - 1], -1)
    pattern, room = np.zeros(size), size
    while room:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= choice[room] + 1
    return float(best[size]), pattern


def cutting_patterns(demand: np.ndarray, tolerance: float = 2e-3) -> list[tuple[int, np.ndarray]]:
    """(times, pattern) for a histogram of classes; together they hold each piece exactly once.

    The linear program is solved to within ``tolerance`` of its optimum, which is at least
    the material needed and its present value over the best price.  Patterns are rounded down, and the few pieces left are placed largest first.
    """
    size = len(demand)
    patterns = np.diag([size // (c + 1) for c in range(size)]).astype(float)
    inverse = np.diag(1 / patterns.diagonal())
    used = inverse @ demand
    material = demand @ np.arange(1, size + 1) / size
    while True:
        price, pattern = _cheapest_pattern(np.maximum(0, inverse.sum(axis=0)))
        if used.sum() <= (1 + tolerance) * max(material, used.sum() / max(1, price)):
            break
        change = inverse @ pattern
        limits = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(limits.argmin())
        used = np.maximum(0, used - limits[leaving] * change)
        used[leaving] = limits[leaving]
        inverse[leaving] /= change[leaving]
        others = np.arange(size) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        patterns[:, leaving] = pattern
    left, chosen = demand.astype(np.int64), []
    for i in np.argsort(-used):
        pattern = patterns[:, i].astype(np.int64)
        held = pattern > 0
        times = min(int(used[i] + 1e-6), int((left[held] // pattern[held]).min()))
        if times:
            chosen.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros(size, dtype=np.int64), size
        for c in np.flatnonzero(left)[::-1]:
            pattern[c] = min(left[c], room // (c + 1))
            room -= pattern[c] * (c + 1)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        chosen.append((times, pattern))
        left -= times * pattern
    return chosen


def _pieces(tokenizer: str, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        own = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(own.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, i, min(length, len(ids) - i), zlib.crc32(ids[i:i + length].tobytes()), len(ids))
                         for i in range(0, len(ids), length)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def packed(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of the ``documents`` (doc_id, text), with its place in a sequence.

    A document's tokens are those of its text, then ``end_id``; a null or empty text has just
    that one.  The piece is tokens ``start`` to ``start + length`` of its document and lies at
    ``offset`` in sequence ``sequence_id``.  Rows with a null doc_id are left out.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    pieces = stored(rows.mapInArrow(_pieces(tokenizer, length, end_id), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    unit = -(-length // CLASSES)
    pieces = pieces.withColumn("class", F.ceil(F.col("length") / unit) - 1)
    histogram = pieces.groupBy("class").count().collect()  # at most CLASSES rows
    demand = np.zeros(-(-length // unit), dtype=np.int64)
    for row in histogram:
        demand[row["class"]] = row["count"]

    chunks = int(demand.sum()) // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    sizes = pieces.groupBy("class", "chunk").count()
    earlier = Window.partitionBy("class").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("class", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("class", "chunk").orderBy("doc_id", "start")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(sizes, ["class", "chunk"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", (F.col("rank") + F.col("before")).alias("rank"))

    placed = ranked.mapInArrow(_places(cutting_patterns(demand)), ranked.drop("class", "rank").schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id long, slot long")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot")


def _places(patterns: list[tuple[int, np.ndarray]]):
    """Give the pieces of each class, by rank, the places that the patterns offer."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    first = 0
    for times, pattern in patterns:
        for c in np.flatnonzero(pattern).tolist():
            start = taken.get(c, 0)
            places.setdefault(c, []).append((start, int(pattern[c]), first, c * (len(pattern) + 1)))
            taken[c] = start + times * int(pattern[c])
        first += times
    tables = {c: np.array(x) for c, x in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, ranks = column(batch, 5), column(batch, 6)
            sequence, slot = np.zeros((2, len(ranks)), dtype=np.int64)
            for c in np.unique(classes).tolist():
                own = np.flatnonzero(classes == c)
                table = tables[c]
                start, each, base, shift = table[np.searchsorted(table[:, 0], ranks[own], side="right") - 1].T
                sequence[own] = base + (ranks[own] - start) // each
                slot[own] = shift + (ranks[own] - start) % each
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(slot)],
                                             names=[*batch.schema.names[:5], "sequence_id", "slot"])
    return place


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
