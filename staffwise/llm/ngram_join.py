"""Exact near-duplicate groups of texts by the Jaccard similarity of their word shingles.

The join follows the token-group matrix: similar texts form groups, each group
keeps the union of its members' shingles, and a text opens a group only if enough
of its own shingles occur in that union.  Three steps keep the matrix small.

1. The coarsest group is "all other texts".  In the order of their hashes, a text's
   first shingles must hold a known number that also occur elsewhere, or nothing can
   be similar enough.  Most texts end here, at the price of a third of their shingles.
2. The rest is tested with all shingles.  Shingles that occur once are dropped, and those
   that occur in the same texts become one token that weighs as much as they do, so that
   a passage of any length costs as little as a word.
3. Texts with a common drawn token link to one or few of them where they are similar.
   The parts connected so far, and texts with the same most common token, form groups of
   bounded size.  Two groups are compared only if rare tokens of both agree, and then only
   the texts with enough shingles in the other group's union are opened.

Every bound is exact, so that no two similar texts end up in different components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.hashing import shingle_sets, text_slices
from staffwise.llm.tables import column, connected_components, filtered_before_shuffles, repeated_keys, stored

PERCENT = 75
LEADER_SEEDS = 4
GROUP_TEXTS = 256
GROUP_TOKENS = 1 << 15
WEIGHT_BITS = 20


def _needed(size, percent: int):
    """The least overlap with any similar set, of a set of ``size``."""
    return (size * percent + 99) // 100


def _digest(shingles: np.ndarray) -> bytes:
    """Sixteen bytes that tell sets of sorted hashes apart."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = column(batch, 0)
        for row, offsets, data in text_slices(batch.column(1)):
            sets = list(shingle_sets(offsets, data))
            yield pa.RecordBatch.from_arrays([pa.array(ids[row:row + len(sets)]), pa.array([len(x) for x in sets], pa.int64()),
                                              pa.array([_digest(x) for x in sets], pa.binary())], names=["doc_id", "n_shingles", "digest"])


def _first_shingles(percent: int):
    """(key, owner): the first shingles of each set, which the start of its digest stands for."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                sets = list(shingle_sets(offsets, data))
                sizes = np.array([len(x) for x in sets])
                lengths = np.minimum(sizes, sizes - _needed(sizes, percent) + np.maximum(1, sizes // 16))
                keys = np.concatenate([x[:n] for x, n in zip(sets, lengths.tolist())]).view(np.int64)
                owners = np.array([int.from_bytes(_digest(x)[:8], "big", signed=True) for x in sets])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(owners, lengths))], names=["key", "owner"])
    return emit


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = column(batch, 0)
        for row, offsets, data in text_slices(batch.column(1)):
            sets = list(shingle_sets(offsets, data))
            owners = np.repeat(ids[row:row + len(sets)], [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(owners)], names=["key", "owner"])


def _tokens(owners: Column, count: Column) -> Column:
    """Tokens for ``count`` shingles with the same owners: a hash, with the weight in the low bits."""
    most = (1 << WEIGHT_BITS) - 1
    return F.transform(F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / most)), lambda i: F.shiftleft(
        F.xxhash64(owners, i), WEIGHT_BITS).bitwiseOR(F.least(F.lit(most), count - i * most)))


def _weight(token: Column) -> Column:
    return token.bitwiseAND(F.lit((1 << WEIGHT_BITS) - 1).cast("long"))


def _total(tokens: Column) -> Column:
    """The number of shingles that tokens stand for."""
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda total, x: total + _weight(x))


def _similar(percent: int, x: Column, nx: Column, y: Column, ny: Column) -> Column:
    """Whether sets of sizes nx and ny are similar; x and y hold the tokens of what also occurs elsewhere."""
    both = _total(F.array_intersect(x, y))
    return (100 * nx >= percent * ny) & (100 * ny >= percent * nx) & (100 * both >= percent * (nx + ny - both))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of similar sets."""
    x = sets.select(F.col("id").alias("a"), F.col("n").alias("nx"), F.col("tokens").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("n").alias("ny"), F.col("tokens").alias("y"))
    return pairs.join(x, "a").join(y, "b").where(_similar(percent, *map(F.col, ("x", "nx", "y", "ny")))).select("a", "b")


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    Two texts link when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; component_id is the smallest doc_id reachable by links, itself
    included.  Shingles are five words, lower-cased in ASCII; a shorter text is one
    shingle, and a text that is null or has no words has none and links with nothing.
    Rows with a null doc_id are left out; doc_id is otherwise unique.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    profiles = stored(documents.mapInArrow(_profiles, "doc_id long, n_shingles long, digest binary"), "profiles")
    equal = stored(profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n")), "equal-sets")

    first = repeated_keys(documents.select("text").mapInArrow(_first_shingles(percent), "key long, owner long"), by_others=True)
    hits = first.groupBy("owner").agg(F.count("*").alias("hits"))
    start = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    # a similar set has at least this many of its first shingles in common with a set of n
    common = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 16))
    left = stored(equal.select("id", "n", start.alias("owner")).join(hits, "owner").where(F.col("hits") >= common).select("id", "n"), "sets-left")

    with filtered_before_shuffles(documents.sparkSession):
        texts = documents.join(left.where("n > 0").select(F.col("id").alias("doc_id")), "doc_id")
        shared = repeated_keys(texts.select("doc_id", "text").mapInArrow(_all_shingles, "key long, owner long"), as_classes=True)
        classes = shared.groupBy(F.col("owner").alias("id"), "key").agg(F.count("*").alias("shingles"), F.first("copies").alias("copies"))
        tokens = classes.select("id", "copies", "shingles", F.explode(_tokens(F.col("key"), F.col("shingles"))).alias("token"))
        found = tokens.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("copies", "token"))).alias("found"))
        sets = stored(found.join(left, "id").select("id", "n", F.col("found.token").alias("tokens"), F.aggregate(
            "found", F.lit(0).cast("long"), lambda s, x: s + x["copies"] * _weight(x["token"])).alias("copies"))
            .withColumn("shared", _total(F.col("tokens"))).where(100 * F.col("shared") >= percent * F.col("n"))
            .select("id", "n", "tokens", "shared", (F.col("copies") / F.col("shared")).alias("common")), "candidate-sets")

    components = connected_components(_links(sets, percent))
    groups = equal.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return profiles.join(stored(groups, "set-components"), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "doc_id").alias("component_id"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what all links between the sets connect."""
    # the token with the least -log(uniform) / weight, which two sets share as likely as their shingles
    def drawn(seed: int) -> Column:
        return F.array_min(F.transform("tokens", lambda x: F.struct((-F.log(
            (F.shiftrightunsigned(F.xxhash64(x, F.lit(seed)), 11) + 1) / float(1 << 53)) / _weight(x)).alias("h"), x.alias("token"))))["token"]

    least = [F.struct(F.lit(s).alias("seed"), drawn(s).alias("least")) for s in range(LEADER_SEEDS)]
    keys = stored(sets.select("id", "common", F.explode(F.array(*least)).alias("k")).select("id", "common", "k.seed", "k.least"), "drawn-tokens")
    # the text with the most common shingles is the likeliest origin of the others; other leaders are drawn
    rank = F.struct(F.when(F.col("seed") == 0, -F.col("common")).otherwise(F.xxhash64("id", "seed").cast("double")), "id")
    leaders = stored(keys.groupBy("seed", "least").agg(F.min(rank)["id"].alias("b")), "leaders")
    stars = keys.join(leaders, ["seed", "least"]).where("id <> b").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
    star_links = stored(_verified(stars, sets, percent), "leader-links")
    parts = stored(connected_components(star_links), "parts")

    # a part that fills groups is cut into its own; the texts of small parts meet by their most common token
    members = sets.select("id", F.size("tokens").alias("tokens"), F.element_at("tokens", -1).alias("token")).join(parts, "id", "left")
    members = stored(members.select("id", "tokens", "token", F.coalesce("component", "id").alias("part")), "parts-of-sets")
    large = members.groupBy("part").agg(F.count("*").alias("size")).where(F.col("size") >= GROUP_TEXTS).select("part", F.lit(True).alias("large"))
    members = members.join(large, "part", "left").withColumn("own", F.when(F.col("large"), F.col("part")))
    members = members.withColumn("about", F.when(F.col("large"), F.col("part")).otherwise(F.col("token")))
    blocks = members.groupBy("own", "about").agg(F.ceil(F.greatest(F.count("*") / GROUP_TEXTS, F.sum("tokens") / GROUP_TOKENS)).alias("blocks"))
    blocks = blocks.select(F.col("own").alias("o"), F.col("about").alias("t"), "blocks")
    grouped = members.join(blocks, F.col("own").eqNullSafe(F.col("o")) & (F.col("about") == F.col("t"))).select(
        "id", "part", "own", F.xxhash64(F.col("large"), "about", F.pmod(F.xxhash64("id"), "blocks")).alias("group"))
    grouped = stored(grouped, "groups")

    # the rarest tokens come first; those left out weigh too little to make a set similar
    free = F.col("shared") - F.ceil(F.col("n") * percent / 100) + 1
    first = F.aggregate("tokens", F.struct(F.lit(0).cast("long").alias("weight"), F.lit(0).alias("taken")), lambda s, x: F.struct(
        (s["weight"] + _weight(x)).alias("weight"), (s["taken"] + (s["weight"] < free).cast("int")).alias("taken")))["taken"]
    prefixes = sets.select("id", F.explode(F.slice("tokens", F.lit(1), first)).alias("key")).join(grouped, "id")
    matrix = stored(prefixes.groupBy("key", "group", "own").agg(F.min("part").alias("p"), F.max("part").alias("q")), "matrix")
    split = matrix.groupBy("key").agg(F.min("p").alias("p"), F.max("q").alias("q")).where("p <> q").select("key")
    matrix = stored(matrix.join(split, "key"), "shared-matrix")
    a, b = (matrix.select("key", F.col("group").alias(x), F.col("own").alias(f"own_{x}"), F.col("p").alias(f"p_{x}"), F.col("q").alias(f"q_{x}")) for x in "ab")
    asked = stored(a.join(b, "key").where("a < b and (own_a is null or own_b is null or own_a <> own_b) or a = b and p_a <> q_a")
                   .select("a", "b").distinct(), "group-queries")

    groups = stored(grouped.join(sets, "id").groupBy("group").agg(
        F.collect_list("id").alias("ids"), F.collect_list("part").alias("parts"), F.collect_list("n").alias("sizes"),
        F.flatten(F.collect_list("tokens")).alias("tokens"), F.collect_list(F.size("tokens")).alias("lengths")), "group-members")
    a, b = (groups.select(F.col("group").alias(x), F.struct("ids", "parts", "sizes", "tokens", "lengths").alias(f"of_{x}")) for x in "ab")
    return star_links.union(asked.join(a, "a").join(b, "b").select("of_a", "of_b").mapInArrow(_links_between(percent), "a long, b long"))


def _links_between(percent: int):
    """Links (a, b) that connect the texts of two groups as all their similar pairs do."""
    def opened(group: dict, common: np.ndarray) -> tuple[np.ndarray, ...]:
        """The texts with enough shingles in both groups, and (text, column, weight) of their common tokens."""
        at = np.minimum(np.searchsorted(common, group["tokens"]), len(common) - 1)
        hit = common[at] == group["tokens"]
        rows, at = np.repeat(np.arange(len(group["ids"])), group["lengths"])[hit], at[hit]
        weight = (common[at] & ((1 << WEIGHT_BITS) - 1)).astype(np.float64)
        enough = 100 * np.bincount(rows, weight, len(group["ids"])) >= percent * group["sizes"]
        kept = enough[rows]
        return np.flatnonzero(enough), (np.cumsum(enough) - 1)[rows[kept]], at[kept], weight[kept]

    def overlaps(x: tuple, y: tuple, columns: int) -> np.ndarray:
        both = np.zeros((len(x[0]), len(y[0])))
        for start in range(0, columns, 4096):
            sides = []
            for texts, rows, at, weight in (x, y):
                here = (at >= start) & (at < start + 4096)
                side = np.zeros((len(texts), min(4096, columns - start)))
                side[rows[here], at[here] - start] = np.sqrt(weight[here])
                sides.append(side)
            both += sides[0] @ sides[1].T
        return np.rint(both)

    def links(a: dict, b: dict) -> tuple[np.ndarray, np.ndarray]:
        none = np.zeros(0, dtype=np.int64)
        common = np.intersect1d(a["tokens"], b["tokens"])
        if not len(common):
            return none, none
        x, y = opened(a, common), opened(b, common)
        if not len(x[0]) or not len(y[0]):
            return none, none
        both = overlaps(x, y, len(common))
        similar = 100 * both >= percent * (a["sizes"][x[0]][:, None] + b["sizes"][y[0]] - both)
        # each text takes the first text of ``a`` that it reaches inside these two groups
        first, before = np.arange(len(x[0])), None
        while before is None or (first != before).any():
            before = first
            other = np.where(similar, first[:, None], len(first)).min(axis=0)
            first = np.minimum(first, np.where(similar, other, len(first)).min(axis=1))
        found = other < len(first)
        ends = np.concatenate((x[0][first], x[0][other[found]]))
        ids = np.concatenate((a["ids"][x[0]], b["ids"][y[0][found]]))
        new = np.concatenate((a["parts"][x[0]], b["parts"][y[0][found]])) != a["parts"][ends]
        return ids[new], a["ids"][ends[new]]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for side in batch.columns:
                fields = dict(zip([f.name for f in side.type], side.flatten()))
                sides.append([{k: v[i].values.to_numpy() for k, v in fields.items()} for i in range(len(side))])
            pairs = [links(a, b) for a, b in zip(*sides)]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*pairs)], names=["a", "b"])
    return emit


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at five words and a similarity of 0.75."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
