"""Operators on texts, against plain Python over small made-up documents with odd rows."""

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from staffwise.llm import language, language_model, ngram_join, packing, repeats, suffix_arrays, tokens, wavelet
from staffwise.llm.encoders import encoder, tokenizer_file
from staffwise.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, copies int, spans string, score string, id long"  # with names the operators use too


def _prose(rng, n):
    return " ".join(rng.choice(["the", "of", "ration", "Élan", "in", "story", "x1", "über", "and"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    long = _prose(rng, 900)
    shared = _prose(rng, 60)
    edited = long.split()
    edited[100], edited[500] = "changed", "words"
    return {1: long, 2: long, 3: " ".join(edited), 4: None, 5: "", 6: "  \n\t ", 7: "two words", 8: "TWO  words", 9: "12 34 !!",
            10: _prose(rng, 80) + " " + shared + " " + _prose(rng, 50), 11: shared + "\n" + _prose(rng, 90), 12: "a" * 1500,
            13: _prose(rng, 30) + " <|endoftext|> 中文 ½", 14: "é" * 700, 15: _prose(rng, 20_000), 16: long.translate({c: c - 32 for c in range(97, 123)}), -3: "a b c d e f"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if t else None, 1, "s", "t", 5) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(documents, texts, nothing):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r[0]: r[1:] for r in ngram_join.near_duplicate_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[3] == group[16] == 1 and group[8] == 7 and group[5] == 5
    assert ngram_join.near_duplicate_groups(nothing).count() == 0


def test_repeated_passages(documents, texts, nothing):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(x[k:k + 200] for x in data.values() for k in range(len(x) - 199))
    for row in repeats.without_repeats(documents).collect():
        x = data[row["doc_id"]]
        keep = np.ones(len(x), dtype=bool)
        for k in range(len(x) - 199):
            if seen[x[k:k + 200]] > 1:
                keep[k:k + 200] = False
        assert bytes(row["kept"]) == np.frombuffer(x, dtype=np.uint8)[keep].tobytes(), row["doc_id"]
        assert row["copies"] == 1 and row["text"] == texts[row["doc_id"]]
    assert repeats.without_repeats(nothing).count() == 0


def test_suffix_arrays():
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    data[1500:1900] = data[100:500]
    text = data.tobytes()
    classes = suffix_arrays.equal_windows(data, 200)[:2801]
    windows = [text[i:i + 200] for i in range(2801)]
    assert len(set(classes.tolist())) == len(set(windows)) == len(set(zip(classes.tolist(), windows)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(texts, name):
    own, library = encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(2)
    glued = ["中文" * 400 + "。" + "日本語" * 300 + "<|endoftext|>x", "word “" + "é" * 400 + "”", *["".join(rng.choice(["un", "re", "ing", "tion", "'s", "É", "_", "4", "the"]) for _ in range(900)) for _ in range(8)]]
    for text in [*(t or "" for t in texts.values()), *glued, "\0a\0", "x́", "a\x85b\xa0c"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, dtype=np.uint32)) == library.decode(ids, skip_special_tokens=False)


def test_encoded_documents_round_trip(documents, texts, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = tokens.decoded(tokens.encoded(documents, path), path).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t or "" for i, t in texts.items()}
    assert tokens.encoded(nothing, path).count() == 0


def test_token_store(spark, documents, texts, nothing):
    path, library = scratch_path(spark, "store"), Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    wavelet.write_token_store(documents, tokenizer_file("word_bpe_49k.json"), path)
    start, held = 0, {}
    checksums = {r["doc_id"]: r[1:] for r in wavelet.token_checksums(spark, path).collect()}
    for row in sorted(wavelet.read_token_store(spark, path).collect()):
        ids = held[row["doc_id"]] = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["ids"]) == (start, ids)
        assert checksums[row["doc_id"]] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    common = collections.Counter(x for ids in held.values() for x in ids)
    asked = [1, common.most_common(1)[0][0], 49_000]
    assert {r["token"]: r["n"] for r in wavelet.count_tokens(spark, path, asked).collect()} == {x: common[x] for x in asked}
    for token in asked:
        assert sorted(map(tuple, wavelet.find_token(spark, path, token).collect())) == sorted((i, k) for i, ids in held.items() for k, x in enumerate(ids) if x == token)
    values = np.random.default_rng(0).integers(0, 300, 5000)
    matrix = wavelet.WaveletMatrix.build(values)
    assert matrix.tokens().tolist() == values.tolist() and [matrix.access(i) for i in (0, 7, 4999)] == values[[0, 7, 4999]].tolist()
    for token in (0, 17, 299, 300, 70_000):
        assert matrix.count(token) == (values == token).sum() and matrix.count(token, 1234) == (values[:1234] == token).sum()
        assert matrix.occurrences(token).tolist() == np.flatnonzero(values == token).tolist()
    empty = scratch_path(spark, "store")
    wavelet.write_token_store(nothing, tokenizer_file("word_bpe_49k.json"), empty)
    assert wavelet.read_token_store(spark, empty).count() == 0


def test_packing(documents, texts, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    own, places = encoder(path), collections.defaultdict(list)
    ids = {i: np.append(own.encode(t or ""), np.uint32(1)).astype("<u4") for i, t in texts.items()}
    for r in packing.packed(documents, path).collect():
        assert zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
    total = sum(map(len, ids.values()))
    assert sum(n for x in places.values() for _, n in x) == total and len(places) <= total // 2048 + 2
    assert packing.packed(nothing, path).count() == 0


def test_language(spark, nothing):
    rng = random.Random(0)
    own = {"aa": ["kuma", "tolo", "rika", "sano"], "bb": ["strent", "whilth", "grond", "thlem"]}  # made-up languages
    rows = [(i, " ".join(rng.choice(own[lang]) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.learn_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "kuma", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "rikuma solo"), (2, "whilgrond thent"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.with_language(asked, model).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    untaught = language.learn_languages(nothing)
    assert {r["lang_pred"] for r in language.with_language(asked, untaught).collect()} == {"und"}


def test_pipeline_keeps_texts_that_fit_a_language(spark):
    rng = random.Random(1)
    own = {"aa": ["kuma", "tolo", "rika", "sano"], "bb": ["strent", "whilth", "grond", "thlem"]}  # made-up languages
    rows = [(i, " ".join(rng.choice(own[lang]) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(100, "xqzj vvkq jxxw " * 20, None), (101, "это русский текст " * 20, None), (102, "12 !", None), (103, None, None)]  # the first is made-up noise
    schema = "doc_id long, text string, lang string"
    kept = lambda docs: {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(docs, schema), "").collect()}
    assert kept(rows + odd) == set(range(80))
    assert kept([(i, text, None) for i, text, _ in rows + odd]) == {*range(80), 100, 101}


def test_language_model(spark, documents, texts, nothing):
    rng = random.Random(5)
    turns = [(i, " ".join(f"{a} {b}" for a, b in rng.choices([("red", "wine"), ("blue", "sky"), ("old", "dog")], k=30))) for i in range(60)]
    model, counts = language_model.learn_words(spark.createDataFrame(turns[:40], "doc_id long, text string"))
    rows = language_model.scored(spark.createDataFrame([*turns[40:], (99, None)], "doc_id long, text string"), model, counts).collect()
    assert all(r["score"] > 0.6 * r["base_score"] and r["n_known"] == r["n_tokens"] for r in rows if r["doc_id"] != 99)  # held out
    ids = np.arange(model.vectors.size)
    for far in ids:
        for near in ids:
            assert np.isclose((10.0 ** model.vectors.log_probabilities(np.full_like(ids, far), np.full_like(ids, near), ids)).sum(), 1, atol=1e-3)
    model, counts = language_model.learn_words(nothing)
    assert language_model.scored(documents, model, counts).count() == len(texts)


def test_language_model_tells_many_words_apart(spark):
    rng, n = random.Random(6), 150
    pairs = [f"k{i}a m{i}a" for i in range(n)]  # made-up words with the same last letter
    turns = [(i, " ".join(rng.choices(pairs, k=300))) for i in range(80)]
    model, counts = language_model.learn_words(spark.createDataFrame(turns, "doc_id long, text string"))
    asked = [(i, pairs[i]) for i in range(n)] + [(n + i, f"k{i}a m{(i + 7) % n}a") for i in range(n)]
    rows = language_model.scored(spark.createDataFrame(asked, "doc_id long, text string"), model, counts).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert all(score[i] > score[n + i] + 0.5 for i in range(n))
    ids = np.arange(model.vectors.size)
    assert len(ids) == language_model.SHARED + 2 * n
    assert np.isclose((10.0 ** model.vectors.log_probabilities(np.full_like(ids, 40), np.full_like(ids, 90), ids)).sum(), 1, atol=1e-3)


def test_slopes_are_summed_and_words_found():
    rng = np.random.default_rng(3)
    ids, of = rng.integers(0, 40, 90), rng.integers(0, 7, 90)
    rows, times = rng.random((7, 4), dtype=np.float32), rng.random(90, dtype=np.float32)
    found, sums = language_model._summed(ids, rows, of, times)
    assert np.allclose(sums, [(rows[of] * times[:, None])[ids == i].sum(axis=0) for i in found], atol=1e-5)
    hashes = np.sort(rng.integers(-1 << 63, 1 << 63, 500))
    vocabulary = language_model.Vocabulary(hashes[::2], np.arange(250), np.arange(250))
    assert vocabulary.look_up(hashes)[0].tolist() == [x for i in range(250) for x in (i, -1)]
