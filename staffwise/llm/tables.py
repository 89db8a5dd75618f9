"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.hashing import mixed
from staffwise.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so that a lost executor costs no recomputation of what
    came before, and lets Spark see the real size of the data in later joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(batch: pa.RecordBatch, index: int) -> np.ndarray:
    """A column of numbers without nulls as a numpy array."""
    return batch.column(index).to_numpy(zero_copy_only=False)


def repeated_keys(rows: DataFrame, by_others: bool = False, as_classes: bool = False) -> DataFrame:
    """Of rows (key, owner), those whose key has several rows, with the number as ``copies``.

    by_others: keys whose rows all have the same owner go as well.
    as_classes: each key gives way to a hash of its owners, so that keys with the same
    owners become one.

    Each partition of keys is sorted as a whole in numpy; ``spark.sql.shuffle.partitions``
    bounds its size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(column(b, 0), column(b, 1)) for b in batches if b.num_rows]
        if not parts:
            return
        keys, owners = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        copies = np.diff(np.append(starts, len(keys)))
        kept = copies > 1
        if by_others:
            kept = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts)
        if as_classes:
            keys = np.repeat(np.add.reduceat(mixed(owners.astype(np.uint64) + np.uint64(1)), starts).view(np.int64), copies)
        kept, copies = np.repeat(kept, copies), np.repeat(copies, copies)
        keys, owners, copies = keys[kept], owners[kept], copies[kept]
        for i in range(0, len(keys), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(x[i:i + (1 << 17)]) for x in (keys, owners, copies)],
                                             names=["key", "owner", "copies"])

    return rows.select("key", "owner").repartition("key").mapInArrow(count, "key long, owner long, copies long")


@contextmanager
def filtered_before_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows without a partner before it shuffles them for a join.

    It does so by itself for scans of 10 GB or more, with a Bloom filter of limited size.
    """
    name = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "0")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def is_empty(df: DataFrame) -> bool:
    return not df.take(1)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in the links (a, b); component is the smallest id reachable.

    Each pass points every id at the smallest hash that it reaches over up to two links,
    and replaces the ids in the links by what they point at.  A star ends in one pass, and
    on long chains a constant share of the ids goes with each pass.  Ids with very many
    links only meet partial aggregates and joins that Spark can split.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    pointers = []
    while not is_empty(links):
        seed = F.lit(len(pointers))
        both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))

        def hashed(name: str, seed: Column = seed) -> Column:
            return F.struct(F.xxhash64(name, seed).alias("h"), F.col(name).alias("other"))

        # stored, so that Spark can split the join on an id with very many links
        nearest = both.groupBy("id").agg(F.min(hashed("other")).alias("n"))
        nearest = stored(nearest.select("id", F.least("n", hashed("id")).alias("n")), "nearest")
        reached = both.join(nearest.withColumnRenamed("id", "other"), "other").select("id", "n").union(nearest)
        target = stored(reached.groupBy("id").agg(F.min("n")["other"].alias("target")), "targets")
        pointers.append(target)
        a, b = (target.select(F.col("id").alias(x), F.col("target").alias(f"{x}_target")) for x in "ab")
        links = stored(links.join(a, "a").join(b, "b").where("a_target <> b_target")
                       .select(F.least("a_target", "b_target").alias("a"), F.greatest("a_target", "b_target").alias("b"))
                       .distinct(), "links")
    if not pointers:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = pointers.pop()
    while pointers:
        later = roots.select(F.col("id").alias("target"), F.col("target").alias("root"))
        roots = stored(pointers.pop().join(later, "target", "left").select("id", F.coalesce("root", "target").alias("target")), "roots")
    smallest = stored(roots.groupBy("target").agg(F.min("id").alias("component")), "smallest")
    return roots.join(smallest, "target").select("id", "component")
