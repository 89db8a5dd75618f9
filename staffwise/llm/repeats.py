"""Find and remove long byte strings that occur more than once in a corpus.

A string of 200 bytes counts as repeated if it also starts anywhere else, in the same
text or another.  The work has three steps.

1. Anchors.  Of each 200 bytes, the 100-byte piece with the smallest hash is the anchor;
   equal strings have equal anchors, and neighbouring strings mostly share one.  A
   string whose anchor occurs once in the corpus occurs once itself.  This leaves
   the stretches around repeated anchors.
2. Shards.  Texts with a common anchor are dealt to the same part of the cluster where
   possible, and each block of about two megabytes of stretches gets a suffix array.
3. Merging.  Where an anchor also occurs outside a block, the block hands on one
   fingerprint for each different string with it.  These meet by fingerprint, sorted,
   and binary search tells which occur in several blocks.

A string that is common to very many texts is thus one row for each block, not for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.hashing import BASE_INVERSE, mixed, powers, running_sums, text_slices
from staffwise.llm.suffix_arrays import BLOCK_BYTES, equal_windows
from staffwise.llm.tables import column, repeated_keys, stored

WIDTH = 200
GRAM = 100


def _range_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` bytes from each position that has so many."""
    sums = running_sums(data)
    count = len(data) - width + 1
    return mixed((sums[width:] - sums[:count]) * powers(BASE_INVERSE, len(data) + 1)[:count])


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's position for each string of WIDTH bytes, and the hash of each GRAM bytes."""
    grams = _range_hashes(data, GRAM)
    least = ((grams >> np.uint64(32)) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, size = WIDTH - GRAM + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), grams.view(np.int64)


def _valid_starts(offsets: np.ndarray) -> np.ndarray:
    """Whether the WIDTH bytes from each position lie in one text."""
    valid = np.ones(max(0, int(offsets[-1]) - WIDTH + 1), dtype=bool)
    for end in offsets[1:-1].tolist():
        valid[max(0, end - WIDTH + 1):end] = False
    return valid


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, owner) once for each anchor of a text, twice if it occurs again in that text."""
    for batch in batches:
        ids = column(batch, 0)
        for row, offsets, data in text_slices(batch.column(1)):
            if len(data) < WIDTH:
                continue
            at, grams = _anchors(data)
            at = np.unique(at[_valid_starts(offsets)])
            owner = np.searchsorted(offsets, at, side="right") - 1
            keys = grams[at]
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            same = np.append(False, (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1]))
            third = same & np.append(False, same[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[~third]), pa.array(ids[row + owner[~third]])], names=["key", "owner"])


class _Block:
    """Stretches of texts around repeated anchors, until they fill a suffix array."""

    def __init__(self) -> None:
        self.pieces: list[np.ndarray] = []
        self.places: list[tuple[int, int]] = []
        self.keys: list[np.ndarray] = []
        self.copies: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, start: int, data: np.ndarray) -> None:
        self.places.append((doc_id, start))
        self.pieces.append(data)
        self.size += len(data)

    def repeats(self, complete: bool = True) -> Iterator[pa.RecordBatch]:
        """Repeated stretches (key null), and strings to look for in other blocks.

        A string that is repeated in this block is handed on without its text, only to be
        found by others.  complete: False if the block has only a part of its text.
        """
        if not self.pieces:
            return
        data = np.concatenate(self.pieces)
        offsets = np.cumsum([0] + [len(x) for x in self.pieces])
        ids, starts = (np.array(x, dtype=np.int64) for x in zip(*self.places))
        valid = _valid_starts(offsets)
        classes = equal_windows(data, WIDTH)[:len(valid)]
        members = np.bincount(classes[valid], minlength=int(classes.max()) + 1)
        repeated = valid & (members[classes] > 1)
        owner = np.searchsorted(offsets, np.arange(len(valid)), side="right") - 1

        edges = np.flatnonzero(np.diff(np.concatenate(([-1], np.where(repeated, owner, -1), [-1]))))
        edges = [(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) if repeated[a]]
        first = np.array([a for a, _ in edges], dtype=np.int64)
        last = np.array([b - 1 for _, b in edges], dtype=np.int64)
        shift = starts - offsets[:-1]
        yield _spans(ids[owner[first]], first + shift[owner[first]], last + shift[owner[last]] + WIDTH)

        at, grams = _anchors(data)
        open_ = valid.copy()
        if complete:
            keys, where, here = np.unique(np.concatenate(self.keys), return_inverse=True, return_counts=True)
            total = np.zeros(len(keys), dtype=np.int64)
            total[where] = np.concatenate(self.copies)
            found = np.minimum(np.searchsorted(keys, grams[at]), len(keys) - 1)
            open_ &= (keys[found] == grams[at]) & (here[found] < total[found])
        places = np.flatnonzero(open_)
        _, one = np.unique(classes[places], return_index=True)
        places = places[one]
        known = repeated[places]
        text = np.where(known, np.int64(-1), ids[owner[places]])
        begin = places + shift[owner[places]]
        keys = _range_hashes(data, WIDTH).view(np.int64)[places]
        for i in range(0, len(places), 1 << 17):
            part = slice(i, i + (1 << 17))
            yield _spans(text[part], begin[part], begin[part] + WIDTH, keys[part])


def _spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray | None = None) -> pa.RecordBatch:
    keys = pa.nulls(len(ids), pa.int64()) if keys is None else pa.array(keys)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(starts), pa.array(ends), keys], names=["doc_id", "start", "end", "key"])


def _stretches(data: np.ndarray, keys: np.ndarray) -> list[tuple[int, int]]:
    """The parts of a text that the strings with one of the anchors ``keys`` (sorted) cover."""
    at, grams = _anchors(data)
    found = np.minimum(np.searchsorted(keys, grams[at]), len(keys) - 1)
    hit = np.concatenate(([0], (keys[found] == grams[at]).astype(np.int8), [0]))
    edges = np.flatnonzero(np.diff(hit))
    merged: list[tuple[int, int]] = []
    for a, b in zip(edges[::2].tolist(), (edges[1::2] + WIDTH - 1).tolist()):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], b)
        else:
            merged.append((a, b))
    return merged


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the texts (doc_id, text, keys, copies) of a partition block by block."""
    block = _Block()
    for batch in batches:
        for doc_id, text, keys, copies in zip(*(batch.column(i) for i in range(4))):
            data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
            keys, copies = (x.values.to_numpy() for x in (keys, copies))
            order = np.argsort(keys)
            distinct = keys[order][np.append(True, keys[order][1:] != keys[order][:-1])]
            found = _stretches(data, distinct)
            size = sum(b - a for a, b in found)
            if size > BLOCK_BYTES:
                for a, b in found:
                    for start in range(a, max(a + 1, b - WIDTH + 1), BLOCK_BYTES - WIDTH + 1):
                        part = _Block()
                        part.add(doc_id.as_py(), start, data[start:min(b, start + BLOCK_BYTES)])
                        yield from part.repeats(complete=False)
                continue
            if block.size + size > BLOCK_BYTES:
                yield from block.repeats()
                block = _Block()
            for a, b in found:
                block.add(doc_id.as_py(), a, data[a:b])
            block.keys.append(keys)
            block.copies.append(copies)
    yield from block.repeats()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings (key, doc_id, start, end) from all blocks, those that several blocks have."""
    parts = [[column(b, i) for i in range(4)] for b in batches if b.num_rows]
    if not parts:
        return
    keys, ids, starts, ends = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    ordered = np.sort(keys)
    several = np.searchsorted(ordered, keys, side="right") - np.searchsorted(ordered, keys) > 1
    several &= ids >= 0
    ids, starts, ends = ids[several], starts[several], ends[several]
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    for i in range(0, len(ids), 1 << 17):
        part = slice(i, i + (1 << 17))
        yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (ids, starts, ends)], names=["doc_id", "start", "end"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): the byte ranges of each text that repeated strings cover.

    ``spans`` has structs (start, end) in order, which neither overlap nor touch.  Texts
    without repeats, null and short texts have no row.  Strings of different blocks
    count as equal if their 64-bit hashes and those of their anchors are.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    rows = repeated_keys(documents.mapInArrow(_anchor_rows, "key long, owner long"))
    hits = stored(rows.groupBy(F.col("owner").alias("doc_id")).agg(
        F.collect_list(F.struct("key", "copies")).alias("found"), F.min("key").alias("route")), "anchors")
    texts = stored(documents.join(hits, "doc_id").select("doc_id", "text", "found.key", "found.copies", "route"), "texts-with-anchors")
    dealt = texts.repartitionByRange("route", "doc_id").sortWithinPartitions("route", "doc_id").drop("route")
    found = stored(dealt.mapInArrow(_blocks, "doc_id long, start long, end long, key long"), "block-repeats")
    across = found.where("key is not null").select("key", "doc_id", "start", "end").repartition("key").mapInArrow(
        _merged, "doc_id long, start long, end long")
    spans = found.where("key is null").drop("key").union(across)
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")).select(
        "doc_id", F.aggregate("spans", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"), _extend).alias("spans"))


def _extend(done, span):
    last = F.element_at(done, -1)
    joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
    return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined).otherwise(F.concat(done, F.array(span)))


def _kept(as_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, at, parts = (text.as_py() or "").encode(), 0, []
                for span in spans.as_py() or ():
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                rest = b"".join([*parts, data[at:]])
                kept.append(rest.decode(errors="ignore") if as_text else rest)
            yield batch.append_column("kept", pa.array(kept, pa.string() if as_text else pa.binary()))
    return cut


def without_repeats(documents: DataFrame, as_text: bool = False) -> DataFrame:
    """The documents with ``spans`` removed from their text, as bytes in ``kept``.

    Every copy of a repeated string goes.  A cut may fall inside a character, so the rest
    is not always valid UTF-8; ``as_text`` gives text instead, without the remains of
    characters that a cut has divided.  ``spans`` is null where nothing was removed; a null text
    counts as empty.  Other columns stay, save for former ones of these two names.
    """
    documents = documents.drop("spans", "kept")
    joined = documents.join(repeated_spans(documents), "doc_id", "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields)
    return joined.mapInArrow(_kept(as_text), f"{schema}, kept {'string' if as_text else 'binary'}")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and stretches removed from each document, and the digest of what is left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(documents).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
