"""The stages from documents to token ids, on invented texts."""

import random
from collections import Counter

import corpus_pipeline
from kerbside.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _texts(count):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(500)]
    return [" ".join(rng.choice(words) for _ in range(120)) for _ in range(count)]


def test_one_document_of_each_group_stays(spark):
    a, b, c, d = _texts(4)
    rows = [(None, a), (None, b), (7, c), (7, c), (7, d), (8, a), (9, None), (None, ""), (10, c)]
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in rows], SCHEMA).repartition(3)
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter(r["text"] or "" for r in left.collect()) == Counter([a, b, c, d, ""])
    assert simhash.one_of_each(docs.where("false")).count() == 0


def test_whole_run(spark, tmp_path):
    texts = _texts(60)
    leaked = texts[0].split()
    item = " ".join(leaked[10:60]) + ". " + " ".join(leaked[60:90]) + "."
    docs = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    docs[0] = (0, f"Before. {item} After.", "en", "s", 0)
    docs[6] = (None, texts[6] + " me@here.org", "en", "s", 0)
    docs += [(None, texts[5], "en", "s", 0), docs[7]]
    folder = str(tmp_path)
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert len(found) == 59 and all(r["n_tokens"] > 100 for r in found)
    assert 0 not in {r["doc_id"] for r in found}
