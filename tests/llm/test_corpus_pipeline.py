"""What each stage of the corpus pipeline keeps, on made-up documents whose extra columns have awkward names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.jobs import word_vocabulary

CLASHES = ["kept", "_row", "_spans", "_doc", "_source", "_key", "doc", "guess", "held", "_held", "_guess", "_text_hash", "_document"]


def _rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, long, item = text(60), text(300), text(30)
    texts = {1: "the thing that they think through " + text(30), 2: "123 !?", 3: None, 4: "", 5: long, 6: long + " end", 7: long,
             8: text(50) + " " + passage, 9: text(50) + " " + passage + " " + text(9), 10: passage, 11: text(80) + " " + item + " " + text(80)}
    return texts, passage, item


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    texts, passage, item = _rows()
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.createDataFrame([(k, v, None if k == 1 else "xx", "s", len(v or "")) for k, v in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in CLASHES})
    docs.write.parquet(f"{root}/documents.parquet")
    return docs, root, passage


def _apply(spark, case, stage):
    docs, root, _ = case
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, root)
    assert out.columns[:len(docs.columns)] == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert all(r[name] == f"{name}{key}" for key, r in rows.items() for name in CLASHES)
    return rows


def test_texts_without_language_go(spark, case):
    rows = _apply(spark, case, "language")
    assert set(rows) == {1, *range(5, 12)} and rows[1].lang is None


def test_one_near_duplicate_stays(spark, case):
    assert set(_apply(spark, case, "near_duplicates")) == {1, 2, 3, 4, 5, 8, 9, 10, 11}


def test_later_passages_are_cut(spark, case):
    passage, texts = case[2], _rows()[0]
    rows = _apply(spark, case, "repeated_passages")
    assert set(rows) == {1, 2, 3, 4, 5, 6, 8, 9, 11} - ({6} if rows.get(6) is None else set())
    assert rows[8].text == texts[8] and rows[3].text is None
    assert rows[9].text == texts[9].replace(passage + " ", "") and rows[9].n_chars == len(rows[9].text)


def test_documents_with_benchmark_items_go(spark, case):
    assert set(_apply(spark, case, "decontamination")) == set(range(1, 11))


def test_tokens_are_added(spark, case):
    rows = _apply(spark, case, "encoding")
    assert len(rows) == 11 and rows[3].n_tokens in (0, -1) and rows[5].n_tokens == len(rows[5].token_ids) > 300


def test_all_stages_in_turn(spark, case):
    docs, root, _ = case
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(rows) == {1, 5, 8, 9} and all(r.n_tokens > 0 for r in rows.values())
    assert word_vocabulary()
