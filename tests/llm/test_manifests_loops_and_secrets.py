"""Record manifests, repeated phrases and credentials against plain versions, on small made-up rows.

All texts, keys and passwords here are invented for the tests.
"""

import hashlib
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.hash_tree import audit_records, record_digest
from ledgerline.llm.jobs import documents_without_loops
from ledgerline.llm.periodic_runs import block_matches, find_runs, periodic_runs
from ledgerline.llm.secrets import identifier_dictionary, secret_spans


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i:i + 8])) for i in range(0, len(last), 8)])
    return levels


def _fold(levels, at, digest, siblings):
    for level in levels[:-1]:
        first, slot = at // 8 * 8, at % 8
        run = level[first:first + 8]
        siblings += run[:slot] + run[slot + 1:]
        digest, at = _hash("".join(run[:slot] + [digest] + run[slot + 1:])), at // 8
    return digest


@pytest.mark.parametrize("block_levels", [1, 4])
def test_audit_matches_a_plain_tree(spark, block_levels):
    sizes = {None: 1, "": 9, "de": 65, "en": 130, "zü": 8}
    rows = [(None if i == 3 else i // 2 * 2, text, lang) for lang, n in sizes.items() for i in range(n)
            for text in [None if i % 7 == 3 else f"Text {i} é" if i % 5 else ""]]
    rows.append(rows[20])
    docs = spark.createDataFrame(rows, "doc_id long, text string, tree string").repartition(3)
    docs = docs.withColumn("position", F.lit(1)).withColumn("root", F.lit("x"))
    digest = lambda text: record_digest("doc_id", "tree", text)
    got = audit_records(docs, "doc_id", digest("text"), digest(F.lower("text")), F.col("tree"), block_levels).collect()

    def plain(key, text, tree):
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, tree, text)))

    order = lambda value: (value is not None, value or 0)
    groups = {tree: sorted(((key, plain(key, text, tree), plain(key, text and text.lower(), tree))
                            for key, text, own in rows if own == tree), key=lambda r: (order(r[0]), r[1]))
              for tree in sizes}
    trees = {tree: _levels([leaf for _, leaf, _ in leaves]) for tree, leaves in groups.items()}
    top = _levels([trees[tree][-1][0] for tree in sizes])
    want = []
    for number, (tree, leaves) in enumerate(groups.items()):
        for at, (key, leaf, shown) in enumerate(leaves):
            siblings = []
            folded = _fold(top, number, _fold(trees[tree], at, shown, siblings), siblings)
            want.append((key, leaf, trees[tree][-1][0], top[-1][0], _hash("".join(siblings)), folded, folded == top[-1][0]))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert 0 < sum(r.verified for r in got) < len(rows)


def test_records_can_not_be_told_apart_by_joined_values_alone(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), ("abc", ""), ("abc", "-")], "a string, b string")
    assert rows.select(record_digest("a", "b")).distinct().count() == 5


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _looping_words(rng, size):
    kinds, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < size:
        phrase = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 31, 40, 70]))]
        words += (phrase * rng.randint(1, 12))[:rng.randint(1, 300)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.randrange(kinds)
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for trial in range(300):
        words = _looping_words(rng, rng.choice([1, 30, 100, 400]))
        assert find_runs(np.array(words)) == _plain_runs(words), trial


def test_blocks_are_found_at_exactly_the_distances_where_they_return():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 3, 200)
    starts = np.arange(0, 160, 8)
    rows, distances = block_matches(words, starts, 8, 8)
    want = {(r, d) for r, s in enumerate(starts) for d in range(8, 16) if (words[s:s + 8] == words[s + d:s + d + 8]).all()
            and s + d + 8 <= len(words)}
    assert set(zip(rows.tolist(), distances.tolist())) == want


def test_loops_of_whole_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "one two", "la " * 24, "la " * 23, "x " * 30_000 + "end", "a b\n" * 24]
    texts += [" \n".join(f"w{w}" for w in _looping_words(rng, 200)) for _ in range(40)] * 2
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    got = {r.doc_id: r.found for r in docs.select("doc_id", periodic_runs("text").alias("found")).collect()}
    digests = {r.doc_id: r for r in documents_without_loops(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _plain_runs(words) if len(words) < 5000 else [(0, 30_000, 1)]
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        assert (got[i].n_words, [tuple(r) for r in got[i].runs], got[i].text) == (len(words), runs, kept)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        found = digests[i]
        assert (found.n_runs, found.start, found.length, found.period) == (len(runs), *best)
        assert found.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert found.runs_sha256 == _hash("".join("%d,%d,%d\n" % run for run in runs)) and found.collapsed_sha256 == _hash(kept)


def _spans(spark, texts, dictionary=b""):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [[(s.kind, s.start, s.end) for s in r.found]
            for r in rows.select("i", secret_spans("text", dictionary).alias("found")).orderBy("i").collect()]


def test_known_forms_of_secrets(spark):
    key = "AKIA" + "Q7" * 8
    texts = [None, "", "no secrets here", "é Password: 'hunter22'", "token=abcde", "API_KEY==abcdef", "apikey = " + "0123456789abcdef" * 2,
             f"use {key} now", key[:-1], "f" * 23, "f" * 24, "token=token:abcdefg", "toKen=abcdefgh"]
    assert _spans(spark, texts) == [
        [], [], [], [("assign", 2, 21)], [], [("assign", 0, 15)], [("assign", 0, 41), ("hex", 9, 41)],
        [("access", 4, 24)], [], [], [("hex", 0, 24)], [], []]


def test_random_strings_near_sensitive_words_are_novel(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda: " ".join(rng.choices(words, k=40))
    secret = lambda: "".join(rng.choices(string.ascii_letters, k=14)) + "7x9Q2" + "".join(rng.choices(string.digits, k=3))
    held = [f"{prose()} the password is {value} {prose()} {value}" for value in (secret() for _ in range(40))]
    names = ["user_name2_from_session3", "www.example.com/login2/index3.html", "2025-03-04T10:11:12", "123456789012345"]
    plain = [f"{prose()} the password is {name} {prose()} {name}" for name in names]
    elsewhere = [f"{prose()} {secret()} {prose()}" for _ in range(20)]
    docs = spark.createDataFrame([(t,) for t in ["user_name from_session www.example.com/login/index.html"] * 3 + plain], "text string")
    dictionary = identifier_dictionary(docs)
    assert b"session" in dictionary and identifier_dictionary(docs.limit(0)) == b""
    found = _spans(spark, held + plain + elsewhere, dictionary)
    assert sum([k for k, _, _ in spans[:1]] == ["novel"] for spans in found[:40]) >= 38
    assert not any(found[40:])
    start = held[0].index("password is ") + 12
    assert found[0][0] == ("novel", start, start + 22)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    digest = record_digest("doc_id")
    assert audit_records(none, "doc_id", digest, digest, F.lit(None)).collect() == []
    assert documents_without_loops(none).collect() == []
    assert none.select(secret_spans("text", identifier_dictionary(none))).collect() == []
