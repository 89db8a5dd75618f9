"""Pack whole documents into as few sequences of one length as a best fit can.

Only lengths matter for the packing, so it works on their histogram, which has at most one
entry for each token of a sequence at any scale.  Before anything is placed by rule of
thumb, dominance settles what it can: if one small set of pieces around a piece is
at least as good as every other set that holds that piece, some best packing has it as a
sequence, and it is fixed for good.  What remains goes largest first to the fullest open
sequence that has room.  Pieces of one length are then ranked, and take the places by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.encoders import encoder, tokenizer_file
from staffwise.llm.tables import column, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
RANKED_TOGETHER = 8_192
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

Filling = list[tuple[int, int]]  # (length, pieces of that length), in order of place


def dominating_set(counts: np.ndarray, own: int) -> Counter | None:
    """The lengths of a set with a piece ``own`` that no other set with it can beat, if a small one exists.

    ``counts`` holds the number of pieces of each length up to that of a sequence.  A set
    beats another if the other's pieces, in groups, fit in the places of its own.
    """
    room = len(counts) - 1 - own
    counts = counts.copy()
    counts[own] -= 1
    others = np.flatnonzero(counts)
    others = others[others <= room]
    if not len(others):
        return Counter([own])
    largest = int(others[-1])
    smallest = np.repeat(others[:3], np.minimum(counts[others[:3]], 3))[:3]
    if largest == room or smallest[:2].sum() > room or len(smallest) == 1:
        return Counter([own, largest])  # it fills the sequence, or no two others fit
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # at most two others fit: compare with all pairs of others
    next_up = np.where(counts[others] > 1, others, np.append(others[1:], room + 1))
    lesser = others[others + next_up <= room][-1]  # the best that the smaller one of a pair can be
    at = np.searchsorted(others, room - others, side="right") - 1
    at -= (at >= 0) & (others[at] == others) & (counts[others] < 2)
    if (others + others[at])[at >= 0].max() <= largest:
        return Counter([own, largest])
    counts[largest] -= 1
    third = np.flatnonzero(counts[:room - largest + 1])
    return Counter([own, largest, int(third[-1])]) if len(third) and third[-1] >= lesser else None


def reduced(counts: np.ndarray) -> tuple[list[tuple[int, Filling]], np.ndarray]:
    """(times, filling) of the sequences that dominance fixes, and the counts of what is left.

    A set that dominates still does so when pieces have gone, so it is used as often as it can be.
    """
    counts, fixed, found = counts.copy(), [], True
    while found:
        found = False
        for own in np.flatnonzero(counts)[::-1].tolist():
            while counts[own] and (chosen := dominating_set(counts, own)):
                times = min(int(counts[n]) // k for n, k in chosen.items())
                for n, k in chosen.items():
                    counts[n] -= times * k
                fixed.append((times, sorted(chosen.items(), reverse=True)))
                found = True
    return fixed, counts


def best_fit(counts: np.ndarray) -> list[tuple[int, Filling]]:
    """(times, filling) of sequences, the largest pieces placed first, each where least room is left."""
    full = len(counts) - 1
    by_room: list[list[tuple[int, Filling]]] = [[] for _ in range(full + 1)]
    has_open = np.zeros(full + 1, dtype=bool)

    def put(times: int, filling: Filling, room: int) -> None:
        if times:
            by_room[room].append((times, filling))
            has_open[room] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(has_open[length:].argmax())
            if has_open[room]:
                times, filling = by_room[room].pop()
                has_open[room] = bool(by_room[room])
            else:
                times, filling, room = left, [], full
            each = room // length  # the fullest sequence with room stays so until no more fits
            filled = min(times, left // each)
            put(filled, [*filling, (length, each)], room - each * length)
            left -= filled * each
            times -= filled
            if times and left and left < each:
                put(1, [*filling, (length, left)], room - left * length)
                left, times = 0, times - 1
            if filling:
                put(times, filling, room)
    return [group for groups in by_room for group in groups]


def fewest_sequences(counts: np.ndarray) -> list[tuple[int, Filling]]:
    """(times, filling) of sequences that hold each piece once; ``counts[n]`` pieces have n tokens."""
    fixed, left = reduced(counts)
    return fixed + best_fit(left)


def _pieces(tokenizer: str, length: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        own = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(own.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, i // length, i, min(length, len(ids) - i), zlib.crc32(ids[i:i + length])) for i in range(0, len(ids), length)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if i == 1 else pa.int64()) for i, x in enumerate(zip(*rows))],
                                                 names=[x.split()[0] for x in PIECE_SCHEMA.split(", ")])
    return cut


def _places(sequences: list[tuple[int, Filling]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give the piece of each length and rank its sequence and offset."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: Counter = Counter()
    first = 0
    for times, filling in sequences:
        offset = 0
        for length, each in filling:
            places.setdefault(length, []).append((taken[length], each, first, offset))
            taken[length] += times * each
            offset += length * each
        first += times
    tables = {n: np.array(x, dtype=np.int64) for n, x in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = column(batch, 3), column(batch, 5)
            sequence, offset = np.zeros((2, len(ranks)), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                length = int(lengths[own[0]])
                table = tables[length]
                start, each, base, before = table[np.searchsorted(table[:, 0], ranks[own], side="right") - 1].T
                sequence[own] = base + (ranks[own] - start) // each
                offset[own] = before + (ranks[own] - start) % each * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])
    return place


def tightly_packed(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of the ``documents`` (doc_id, text), with its place in a sequence.

    A document's tokens are those of its text, then ``end_id``; a null or empty text has just
    that one.  Documents of up to ``length`` tokens stay whole, longer ones are cut every
    ``length`` tokens.  Piece number ``piece`` is tokens ``start`` to ``start + length`` of its
    document and lies at ``offset`` in sequence ``sequence_id``.  Rows with a null doc_id are
    left out, rows with the same doc_id are documents of their own, and other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    pieces = stored(rows.mapInArrow(_pieces(tokenizer, length, end_id), PIECE_SCHEMA), "whole-pieces")
    histogram = pieces.groupBy("length").count().collect()  # at most ``length`` rows
    counts = np.zeros(length + 1, dtype=np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]

    # Common lengths are ranked in chunks, so that no task has all pieces of one length.
    chunks = pieces.sparkSession.createDataFrame([(r["length"], r["count"] // RANKED_TOGETHER + 1) for r in histogram], "length long, chunks long")
    pieces = pieces.join(F.broadcast(chunks), "length").withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece"), "chunks"))
    sizes = pieces.groupBy("length", "chunk").count()
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(sizes, ["length", "chunk"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(_places(fewest_sequences(counts)), f"{PIECE_SCHEMA}, sequence_id long, offset long")


def pack_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 4096 tokens as the packing finds."""
    return tightly_packed(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
