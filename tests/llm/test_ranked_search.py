"""Ranked search against scoring every document, on rows made up for the tests."""

import collections
import math
import random
import re

import pytest

from casewise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _every_score(docs, items, k):
    counts = [(i, collections.Counter(_terms(t))) for i, t in docs]
    number, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) for t in set(_terms(text))}
        found = []
        for i, c in counts:
            norm = 50 + 50 * sum(c.values()) * number // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weight.items() if t in c)
            found += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    vocabulary = ["the", "of", "é", "漢字", "Straße", *(f"w{i}" for i in range(400))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [draw.choice(" ,-\n").join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 40, 400]))) for _ in range(300)]
    texts += [texts[0]] * 60 + [None, "", "...", "the " * 100_000, " ".join(f"x{i}" for i in range(60_000)) + " W399"]
    return [*enumerate(texts), (5, texts[5])]  # one row twice


@pytest.mark.parametrize("k", [1, 7, 50])
def test_equals_scoring_every_document(spark, docs, k):
    items = [(0, docs[3][1]), (1, "THE w399 W398 w398"), (2, None), (3, "!!"), (4, "nowhere"), (5, docs[0][1]), (5, docs[0][1]), (6, "x59999 é 漢字")]
    table = spark.createDataFrame([(i, t, "en", 1) for i, t in docs], "doc_id long, text string, key string, score int").repartition(4)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id int, text string"), k).collect()
    assert sorted(map(tuple, found)) == _every_score(docs, items, k)


def test_rows_that_all_occur_twice(spark, docs):
    twice = docs[:120] * 2
    items = [(i, docs[i][1]) for i in range(12)]
    found = ranked_search.search(spark.createDataFrame(twice, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id int, text string"), 20).collect()
    assert sorted(map(tuple, found)) == _every_score(twice, items, 20)


def test_queries_in_several_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 2)
    items = [(i, docs[i][1]) for i in range(5)]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id int, text string"), 5).collect()
    assert sorted(map(tuple, found)) == _every_score(docs, items, 5)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, item_id int, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    for documents, items in ((none, some), (some, none), (none, none)):
        assert ranked_search.search(documents, items).count() == 0


def test_seeming_rare_terms_do_not_open_the_search(spark, monkeypatch):
    # Made-up texts: many short ones, whose signatures seem to hold some of the rare terms, and 60 long ones that share three words.
    docs = [(i, f"{'the' if i % 2 else 'of'} a{i} b{i}") for i in range(20_000)]
    docs += [(i, "x y z " + " ".join(f"w{n}" for n in range(40))) for i in range(20_000, 20_060)]
    item = "the of x y z " + " ".join(f"rare{n}" for n in range(20))
    scored, score = [], ranked_search._score
    monkeypatch.setattr(ranked_search, "_score", lambda docs, wanted, queries: scored.append(wanted.count()) or score(docs, wanted, queries))
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame([(1, item)], "item_id int, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [*range(20_000, 20_050)]
    assert scored[1] < 2_000
