"""Encode whole documents to token ids, and decode them again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.encoders import encoder, tokenizer_file


def encoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for each row of ``documents`` (doc_id, text): the ids of the whole text.

    ``ids`` is an array of integers, empty for a null or empty text.  ``tokenizer`` is the
    path of a tokenizer file that every executor can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [own.encode(x.as_py() or "").astype("int32") for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the decoded ``text``; special tokens stay in it."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            text = [own.decode(x.values.to_numpy()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(text, pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and digest of each document's ids, and the digest of their decoded text."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decoded(encoded(documents, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
