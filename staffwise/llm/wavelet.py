"""A compressed store of token ids that can be read, counted and searched in place.

Documents are stored in the order of their ids, in shards of a few million tokens.  Each
shard is a wavelet matrix: one plane of bits for each binary digit of the token ids,
the highest first, where every plane also sorts the tokens by its bit for the next one.
Small running counts of the ones make rank queries fast.
A store is a folder of zstd-compressed Parquet files with one row for each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.encoders import encoder, tokenizer_file
from staffwise.llm.tables import stored
from staffwise.session import scratch_path

SHARD_TOKENS = 1 << 21
BLOCK_BITS = 512
END_ID = 1
SHARD_SCHEMA = "first_doc long, doc_ids array<long>, lengths array<long>, n_tokens long, zeros array<long>, planes array<binary>"


class WaveletMatrix:
    """Rank and select over a sequence of token ids."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes]) -> None:
        self.size, self.zeros, self.planes = size, zeros, planes
        self.counts: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, tokens: np.ndarray, digits: int | None = None) -> WaveletMatrix:
        digits = digits or max(1, int(tokens.max(initial=0)).bit_length())
        tokens = tokens.astype(np.uint16 if digits <= 16 else np.uint32)
        zeros, planes, following = [], [], np.empty_like(tokens)
        for digit in reversed(range(digits)):
            ones = (tokens & tokens.dtype.type(1 << digit)).astype(bool)
            low = len(ones) - int(np.count_nonzero(ones))
            zeros.append(low)
            planes.append(np.packbits(ones).tobytes())
            np.compress(ones, tokens, out=following[low:])
            np.compress(~ones, tokens, out=following[:low])
            tokens, following = following, tokens
        return cls(len(tokens), zeros, planes)

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.planes[plane], dtype=np.uint8), count=self.size).view(bool)

    def _ones(self, plane: int, end: int) -> int:
        """The ones before ``end`` in a plane."""
        data = np.frombuffer(self.planes[plane], dtype=np.uint8)
        if plane not in self.counts:
            whole = np.append(data, np.zeros(-len(data) % (BLOCK_BITS // 8), dtype=np.uint8))
            per_block = np.bitwise_count(whole).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
            self.counts[plane] = np.concatenate(([0], np.cumsum(per_block)))
        block = end // BLOCK_BITS
        rest = np.unpackbits(data[block * (BLOCK_BITS // 8):end // 8 + 1])[:end - block * BLOCK_BITS]
        return int(self.counts[plane][block] + rest.sum())

    def tokens(self) -> np.ndarray:
        """All token ids in order."""
        values = np.zeros(self.size, dtype=np.uint32)
        for plane in reversed(range(len(self.planes))):
            ones = self._bits(plane)
            before = np.empty_like(values)
            before[~ones] = values[:self.zeros[plane]]
            before[ones] = values[self.zeros[plane]:] | np.uint32(1 << (len(self.planes) - 1 - plane))
            values = before
        return values

    def access(self, index: int) -> int:
        """The token at ``index``."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, index)
            bit = self._ones(plane, index + 1) - ones
            index = zeros + ones if bit else index - ones
            value = 2 * value + bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            start, end = (zeros + a, zeros + b) if token >> (len(self.planes) - 1 - plane) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end``, by default all."""
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def occurrences(self, token: int) -> np.ndarray:
        """The places of ``token``, in order."""
        places = np.arange(*self._range(token, self.size))
        for plane in reversed(range(len(self.planes))):
            ones = self._bits(plane)
            if token >> (len(self.planes) - 1 - plane) & 1:
                places = np.flatnonzero(ones)[places - self.zeros[plane]]
            else:
                places = np.flatnonzero(~ones)[places]
        return places


def write_token_store(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of all ``documents`` (doc_id, text) to a new folder ``path``.

    Every document ends with ``end_id``, also one whose text is null or empty.  Rows with
    a null doc_id are left out.
    """
    def shard(ids: list[int], tokens: list[np.ndarray]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(tokens))
        row = [ids[0], ids, [len(x) for x in tokens], matrix.size, matrix.zeros, matrix.planes]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.binary())]
        names = ["first_doc", "doc_ids", "lengths", "n_tokens", "zeros", "planes"]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ids, tokens, size = encoder(tokenizer), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.append(own.encode(text.as_py() or ""), np.uint32(end_id))
                if ids and size + len(found) > SHARD_TOKENS:
                    yield shard(ids, tokens)
                    ids, tokens, size = [], [], 0
                ids.append(doc_id)
                tokens.append(found)
                size += len(found)
        if ids:
            yield shard(ids, tokens)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(build, SHARD_SCHEMA).write.option(
        "compression", "zstd").parquet(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a store with the number of token ids ``before`` each."""
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    order = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    before = store.select("first_doc", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return store.join(stored(before, "shard-starts"), "first_doc")  # stored, so that Spark sees how small it is and leaves the shards in place


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """(doc_ids, ends, before, tokens) of each shard; ``ends`` starts at 0."""
    for batch in batches:
        for row in batch.to_pylist():
            tokens = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"]).tokens()
            yield np.array(row["doc_ids"]), np.cumsum([0, *row["lengths"]]), row["before"], tokens


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) from a store; ``start`` counts the ids of all documents before."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ends, before, tokens in _decoded(batches):
            for i in range(0, len(doc_ids), 256):
                own = ends[i:i + 257]
                ids = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)), pa.array(tokens[own[0]:own[-1]].view(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[i:i + 256]), pa.array(own[:-1] + before), ids], names=["doc_id", "start", "ids"])

    return _shards(spark, path).mapInArrow(read, "doc_id long, start long, ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from a store; the checksum is over little-endian 32-bit ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for doc_ids, ends, before, tokens in _decoded(batches):
            data = memoryview(tokens.astype("<u4")).cast("B")
            checksums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc_ids, ends[:-1] + before, np.diff(ends), checksums)],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return _shards(spark, path).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(token, n): how often a store holds each of the ``tokens``, counted in the compressed shards."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, zeros, planes in zip(*(x.to_pylist() for x in batch.columns)):
                matrix = WaveletMatrix(size, zeros, planes)
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(x) for x in tokens], pa.int64())], names=["token", "n"])

    store = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "zeros", "planes")
    return store.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, position) of each occurrence of ``token`` in a store, looked up in the compressed shards."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, lengths, size, zeros, planes in zip(*(x.to_pylist() for x in batch.columns)):
                places, ends = WaveletMatrix(size, zeros, planes).occurrences(token), np.cumsum([0, *lengths])
                owner = np.searchsorted(ends, places, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(np.array(doc_ids, dtype=np.int64)[owner]), pa.array(places - ends[owner], pa.int64())],
                                                 names=["doc_id", "position"])

    store = spark.read.schema(SHARD_SCHEMA).parquet(path).select("doc_ids", "lengths", "n_tokens", "zeros", "planes")
    return store.mapInArrow(find, "doc_id long, position long")


def store_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and describe each as read back from it."""
    path = scratch_path(spark, "token-store")
    write_token_store(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), path)
    return token_checksums(spark, path)
