"""Turn raw documents into packed training sequences.

Texts without a recognisable language go, one document of each group of near duplicates
stays, passages that still repeat are cut out, and the rest is packed into sequences.
Each stage takes (spark, docs, data_dir) and works on what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.encoders import tokenizer_file
from staffwise.llm.language import in_known_languages, learn_languages
from staffwise.llm.ngram_join import near_duplicate_groups
from staffwise.llm.packing import packed
from staffwise.llm.repeats import without_repeats
from staffwise.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language of the labelled ones.

    Without labels no language can be learned, and every document with a letter stays.
    """
    return in_known_languages(docs, learn_languages(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that repeat across or within documents; every document stays."""
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("kept"))
    cleaned = without_repeats(docs, as_text=True).withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents in ``data_dir``, each on the stored result before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
