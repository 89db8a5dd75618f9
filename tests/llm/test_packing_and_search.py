"""Whole-document packing, middles moved last and ranked search, against plain Python on small made-up texts."""

import collections
import functools
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from staffwise.llm import best_fit, fill_in_middle, ranked_search
from staffwise.llm.encoders import tokenizer_file

SCHEMA = "doc_id long, text string, piece string, n int, score string, item_id string"  # with names the operators use too


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    names = [a + b for a in ("red", "Blue", "grün", "x9") for b in ("stone", "Wind", "é", "", "42")]
    prose = lambda n: "".join(rng.choice(names) + rng.choice([" ", " ", "\n", ", ", "\n\n", "-"]) for _ in range(n))
    made = [prose(rng.choice([1, 5, 40, 300])) for _ in range(90)]
    odd = [None, "", "\n", "\n\n\n", "no break", "a <S> b\nc", "...", "é\r\n中文\n", prose(20_000), "one long line " * 9_000 + "\nend"]
    return dict(enumerate([*made, *odd, *[made[0]] * 80]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "p", 1, "s", "i") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _fewest(lengths, room):
    @functools.cache
    def place(rest, open_):
        if not rest:
            return len(open_)
        tried = [place(rest[1:], tuple(sorted((*open_[:i], r - rest[0], *open_[i + 1:])))) for i, r in enumerate(open_) if r >= rest[0]]
        return min([*tried, place(rest[1:], tuple(sorted((*open_, room - rest[0]))))])
    return place(tuple(sorted(lengths, reverse=True)), ())


def test_dominating_sets_belong_to_a_best_packing():
    rng = random.Random(3)
    for _ in range(300):
        room = rng.choice([10, 17, 30])
        lengths = [rng.randint(rng.choice([1, room // 4]), room) for _ in range(rng.randint(0, 7))]
        counts = np.bincount(lengths, minlength=room + 1).astype(np.int64)
        fixed, left = best_fit.reduced(counts)
        rest = np.repeat(np.arange(room + 1), left).tolist()
        assert sum(times for times, _ in fixed) + _fewest(rest, room) == _fewest(lengths, room)


def test_whole_documents_are_packed_tightly(documents, texts, nothing):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4") for i, t in texts.items()}
    places, pieces = collections.defaultdict(list), collections.Counter()
    for r in best_fit.tightly_packed(documents, tokenizer_file("word_bpe_49k.json")).collect():
        own = ids[r["doc_id"]]
        assert r["start"] == 4096 * r["piece"] and r["length"] == min(4096, len(own) - r["start"])
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]] += r["length"]
    assert pieces == {i: len(x) for i, x in ids.items()}
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))] and sum(n for _, n in found) <= 4096
    assert len(places) == -(-sum(map(len, ids.values())) // 4096)
    assert best_fit.tightly_packed(nothing, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_offset_index_is_exact():
    rng = np.random.default_rng(0)
    for steps in (rng.integers(0, 90, 5000), rng.pareto(0.4, 5000).clip(max=1e7).astype(int), np.ones(3, int), np.zeros(0, int)):
        offsets = np.cumsum(steps)
        for error in (3, 32_000):
            index = fill_in_middle.OffsetIndex(offsets, error)
            assert (index[np.arange(len(offsets))] == offsets).all() and np.abs(index.residuals).max(initial=0) <= error + 1
    assert len(fill_in_middle.OffsetIndex(np.arange(5000) * 70, 3).starts) == 1


@pytest.mark.parametrize("percents", [(100, 50), (40, 0)])
def test_middle_last(documents, texts, nothing, percents):
    rows = fill_in_middle.with_middle_last(documents, 7, *percents).withColumn("restored", fill_in_middle.original_text()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{r['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        if h4 % 100 < percents[1]:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        if not text or "<S>" in text or h3 % 100 >= percents[0]:
            expected = ("plain", None, None, text)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored"]) == (len(lines), *expected, text)
    assert fill_in_middle.with_middle_last(nothing).count() == 0


def test_ranked_search(spark, documents, texts, nothing, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_TOGETHER", 3)  # several groups of items and nodes in the trees
    monkeypatch.setattr(ranked_search, "NODE_DOCUMENTS", 2)
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    held = {i: collections.Counter(find(t)) for i, t in texts.items() if find(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = collections.Counter(w for c in held.values() for w in c)
    items = [(1, "redstone BLUEWIND é"), (2, "grün42 grün42, grün42 x9"), (3, None), (4, "unheard-of"), (5, texts[3]), (6, texts[7]), (7, "中文 line"), (7, "end"), (None, "x9")]
    expected = []
    for item in {i for i, _ in items if i}:
        asked, scores = [w for i, t in items if i == item for w in find(t)], []
        for i, c in held.items():
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m)) for w in asked)
            scores += [(-score, i)] if score else []
        expected += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:20])]
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranked_search.best_documents(documents, asked).collect())) == sorted(expected)
    assert ranked_search.best_documents(nothing, asked).count() == ranked_search.best_documents(documents, asked.where("false")).count() == 0
