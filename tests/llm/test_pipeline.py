"""The whole pipeline over a small made-up corpus, and each stage's part in it."""

import collections
import random

import corpus_pipeline
from staffwise.llm.encoders import encoder, tokenizer_file
from staffwise.session import scratch_path


def test_pipeline_from_documents_to_sequences(spark):
    rng = random.Random(9)
    own = {"aa": ["kuma", "tolo", "rika", "sano"], "bb": ["strent", "whilth", "grond", "thlem"]}  # made-up languages
    prose = lambda lang, n: " ".join(rng.choice(own[lang]) + rng.choice(own[lang]) for _ in range(n))
    texts = {i: (prose(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 30)}
    shared = prose("aa", 40)
    texts |= {100: (texts[0][0], "aa"), 101: (texts[1][0] + " grond", None), 102: (None, None), 103: ("", None), 104: ("12 !", None),
              105: (f"é {prose('aa', 50)} {shared} rika", "aa"), 106: (f"{prose('aa', 50)} {shared}", "aa")}
    folder = scratch_path(spark, "tables")
    rows = [(i, text, lang, "made up", len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")

    ids, sequences = collections.Counter(), collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        ids[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(ids) == {*range(60), 105, 106}  # copies and texts without a letter are gone
    assert all(sum(n for _, n in x) <= 2048 and min(x)[0] == 0 for x in sequences.values())
    size = lambda text: len(encoder(tokenizer_file("byte_bpe_50k.json")).encode(text)) + 1
    assert all(ids[i] == size(texts[i][0]) for i in range(60))
    assert all(ids[i] < size(texts[i][0]) - size(shared) // 2 for i in (105, 106))  # the shared passage is gone

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id > 104"), folder).collect()
    assert len(cut) == 2 and all(len(r["text"]) == r["n_chars"] < len(texts[r["doc_id"]][0]) and r["source"] == "made up" for r in cut)
