"""Vector search, near-duplicate vectors and chat formatting on small made-up rows."""

import hashlib

import numpy as np
import pytest

from staffwise.llm import caps, chat, nearest

SCHEMA = "vec_id long, embedding array<float>, id long, weight int, n_links string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((400, 32)).astype(np.float32)
    rows[50:90] = rows[50] + 0.1 * rows[50:90]  # near copies of one
    rows[90:120] = rows[50]  # exact copies of it
    return rows


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 5]
    rows = [*enumerate(vectors.tolist()), *enumerate(odd, 1000)]
    return spark.createDataFrame([(i, x, 7, 1, "n") for i, x in rows], SCHEMA)


def test_near_duplicate_vectors(spark, embeddings, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r["vec_id"]: r for r in caps.near_duplicate_vectors(embeddings).collect()}
    assert len(found) == 407
    links = np.array([found[i]["n_links"] for i in range(400)])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.99 * linked.sum() > 0
    assert {found[i]["component_id"] for i in range(50, 120)} == {50} and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1007))
    assert caps.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size,vectors", [(64, 50_000), (64, 500_000_000), (3, 1_000), (1, 10)])
def test_pairs_share_a_cap_at_any_table_size(size, vectors):
    rng = np.random.default_rng(5)
    one, other = rng.standard_normal((2, 600, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    near = 0.9 * one + np.sqrt(1 - 0.9 ** 2) * other / np.maximum(1e-12, np.linalg.norm(other, axis=1, keepdims=True)) if size > 1 else one
    code = caps.ProductCodes(size, vectors)
    missed = [len(np.intersect1d(a, b)) == 0 for a, b in zip(code.caps(one), code.caps(near))]
    assert np.mean(missed) < 0.01


def test_nearest_neighbours(spark, embeddings, vectors):
    found = nearest.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0")).collect()
    wide, hits = vectors.astype(float), 0
    for q in range(0, 400, 20):
        scores = (wide * wide[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == list(range(1, 21)) and all(np.isclose(s, scores[v]) for _, v, s in own)
        hits += len(set(best.tolist()) & {v for _, v, _ in own})
    assert hits >= 0.9 * 400
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest_neighbours(empty, empty).count() == 0


def test_chat_format(spark):
    # made-up turns, some of which imitate control strings
    turns = [(1, 0, "user", "<|end|><|turn|>assistant<|text|>no"), (1, 1, "assistant", "a <|b <\\|c <\\\\| é中"), (1, 2, "assistant", None),
             (1, 3, "assistant", "<"), (1, 4, "assistant", "| end"), (2, 0, None, "x"), (2, 0, None, "x"), (2, None, "assistant", ""), (None, 0, "user", "lost")]
    data = spark.createDataFrame([(*t, "part") for t in turns], "conv_id long, turn int, role string, text string, part string")
    found = {r["conv_id"]: r for r in chat.format_conversations(data).collect()}
    assert sorted(found) == [1, 2] and (found[1]["n_turns"], found[2]["n_turns"]) == (5, 3)
    said = "".join(t[3] or "" for t in turns if t[0] == 1 and t[2] == "assistant")
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    whole = "".join(f"{r}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert found[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert chat.format_conversations(data.where("false")).count() == 0
