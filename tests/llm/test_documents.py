"""Text operators against plain versions of themselves, on small made-up documents.

The rows hold NULLs, empty and long texts, repeated rows and ids, and columns with clashing names.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from ledgerline.llm.bpe import decode_column, encode_column
from ledgerline.llm.contained_items import ItemIndex, contained_items
from ledgerline.llm.jobs import word_vocabulary
from ledgerline.llm.languages import identify_language, language_profiles
from ledgerline.llm.near_duplicates import keep_one_per_class, near_duplicate_classes
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, lang string, start int, word string, kept string"


def _rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = text(40), text(6000)
    near = passage.split() + text(200).split()
    rows = [(1, text(30) + " " + passage), (2, passage + "\n" + text(10)), (3, long), (4, long[:-3]), (5, long), (6, None), (7, ""),
            (8, " \t "), (9, "one two"), (10, "one two"), (10, "other " + passage), (None, text(25)), (11, " ".join(near)),
            (12, " ".join(near[:-2] + ["x", "y"])), (13, passage + " " + passage), (14, "word " * 50)]
    rows += [rows[0]]
    return [(key, value, "a" if n % 2 else None, 1, "w", "k") for n, (key, value) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


def _words(text):
    return (text or "").encode().split()


def test_repeated_passages_match_a_plain_scan(docs):
    rows = [(-math.inf if r[0] is None else r[0], _words(r[1])) for r in _rows()]
    first = {}
    for key, words in rows:
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            first[window] = min(first.get(window, (math.inf, 0)), (key, i))
    want = []
    for key, words in rows:
        gone = {j for i in range(len(words) - 19) if first[tuple(words[i:i + 20])] < (key, i) for j in range(i, i + 20)}
        want.append((len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    got = remove_repeats(docs).select("kept.n_words", "kept.n_removed", "kept.text").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r[0], _words(r[1])) for r in _rows()]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = near_duplicate_classes(docs).select("doc_id", "links").collect()
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert order(map(tuple, got)) == order((r[0], n) for r, n in zip(rows, links))
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert {3, 9} <= {r.doc_id for r in kept.collect()} and kept.filter("doc_id IN (4, 5)").count() == 0


def test_items_are_found_inside_long_documents(spark, docs):
    passage = " ".join(_rows()[1][1].split()[:40])
    items = spark.createDataFrame([(1, passage.upper()), (2, "too short"), (3, None), (None, passage), (4, "never seen in any of these")],
                                  "item_id long, text string")
    found = docs.select("doc_id", F.explode(contained_items(items)).alias("i")).select("doc_id", "i.item_id", "i.share").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, 1) for k in (1, 2, 10, 11, 12, 13)}
    assert contained_items(items.limit(0)) is not None


@pytest.mark.parametrize("size", [5, 6, 9, 12])
def test_the_shortest_items_are_never_missed(size):
    rng = random.Random(size)
    text = lambda n: " ".join(str(rng.randrange(10 ** 6)) for _ in range(n))
    items = [text(size) for _ in range(400)]
    texts = [f"{text(100 * (n % 2))} {item} {text(100)}".encode() for n, item in enumerate(items)]
    index = ItemIndex(list(range(400)), [item.encode() for item in items], 0.8, 0.9999)
    assert index.find(texts) == [[(n, 1.0)] for n in range(400)]


def test_items_match_a_plain_search():
    rng = random.Random(8)
    words = [str(n) for n in range(30)]
    items = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 5, 8, 30]))) for _ in range(150)] + ["", " - "]
    texts = [" ".join([*rng.choices(words, k=rng.randrange(40)), *rng.choice(items).split(), "end"]) for _ in range(150)] + ["", "7"]
    parts = lambda text, size: {tuple(w) for w in zip(*(text.split()[i:] for i in range(size)))}
    for least in (1, 5):
        want = []
        for text in texts:
            held = []
            for number, item in enumerate(items):
                size = len(item.replace("-", " ").split())
                shingles = parts(item, min(size, 5)) if size else set()
                share = len(shingles & parts(text, min(size, 5))) / len(shingles) if shingles else 0
                if share >= 0.8 and size >= least:
                    held.append((number, share))
            want.append(held)
        index = ItemIndex(list(range(len(items))), [i.encode() for i in items], 0.8, 0.9999, least)
        assert [sorted(found) for found in index.find([t.encode() for t in texts])] == want


def test_languages_by_profile(spark):
    english, german = "the thing that they think through", "die schöne zeit und nicht schlecht"
    rows = [(1, english, "en"), (2, german, "de"), (3, english, None), (4, None, "en"), (5, "123 !?", "de"), (6, "", None), (7, "nicht die Zeit", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    guess = {r.doc_id: r.g for r in docs.select("doc_id", identify_language(language_profiles(docs)).alias("g")).collect()}
    assert {k: g.lang for k, g in guess.items()} == {1: "en", 2: "de", 3: "en", 4: "und", 5: "und", 6: "und", 7: "de"}
    assert all(0 <= g.score <= 1 for g in guess.values())
    assert docs.select(identify_language(language_profiles(docs.limit(0))).alias("g")).first().g.lang == "und"


@pytest.mark.parametrize("lang", ["en", None])
def test_documents_without_labels_stay_in_the_corpus(spark, lang):
    rows = [(1, "the thing that they think through", lang), (2, "всё смешалось в доме", None), (3, "the thing", None),
            (4, "123 !?", lang), (5, "", None), (6, None, lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 2, 3]


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    texts = ["", "Don't STOP!", "aaaaaaa aa", "ΑΣ é é", "a\x1cb\x85c", "x<|endoftext|>y", "字漢 🙂", "abc" * 5000, None]
    texts += ["".join(rng.choice("ab'́ .<|>endoftxΣé1½\n") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    ids = rows.select("i", encode_column("text", word_vocabulary()).alias("ids"))
    for row in ids.select("i", "ids", decode_column("ids", word_vocabulary()).alias("text")).collect():
        want = library.encode(texts[row.i] or "", add_special_tokens=False).ids
        assert row.ids == want and row.text == library.decode(want, skip_special_tokens=False)


def test_texts_are_encoded_once_for_all_uses_of_their_ids(spark, capsys):
    ids = spark.createDataFrame([("a b",)], "text string").select(encode_column("text", word_vocabulary()).alias("ids"))
    ids.select(F.size("ids"), decode_column("ids", word_vocabulary())).explain()
    assert capsys.readouterr().out.count("encode(text") == 1


def test_shards_move_rows_only_to_the_new_one(spark, docs):
    placed = assign_shards(docs, 4).collect()
    assert len(placed) == docs.count()
    slots = Counter((r.shard, r.slot) for r in placed)
    sizes = Counter(r.shard for r in placed)
    assert set(slots) == {(s, i) for s, n in sizes.items() for i in range(n)}
    many = assign_shards(spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text"), 9)
    moved = many.filter("shard != grown_shard")
    assert {r[0] for r in moved.select("grown_shard").distinct().collect()} == {9} and 1600 < moved.count() < 2400
