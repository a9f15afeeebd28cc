"""Ranked search against scores computed one by one. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from starforge.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked(docs, items, most):
    held = [(key, Counter(terms(text))) for key, text in docs if key is not None]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in items:
        scores = []
        for key, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, key)] if score > 0 else []
        yield from ((item, i, key, -score) for i, (score, key) in enumerate(sorted(scores)[:most], 1))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["One", "two", "THREE", "É", "é", "b2", "日本", "a", "aa"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", ",", "\n", " - ", "\x00"]) for _ in range(rng.randint(0, 30)))) for i in range(150)]
    rows += [(200 + i, "one two two") for i in range(40)] + [(300, None), (301, ""), (302, "... "), (303, "a " * 5000), (7, "one"), (None, "one")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as doc", "'x' as score").repartition(5)


@pytest.mark.parametrize(("size", "together"), [(1 << 20, 1 << 22), (10, 50)])
def test_ranks_match_scores_computed_one_by_one(spark, docs, monkeypatch, size, together):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", size)
    monkeypatch.setattr(lexical_search, "TOGETHER", together)
    items = [(1, "one, Two two"), (2, None), (3, "a É nowhere"), (4, "aa;b2"), (5, "...")]
    df = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = sorted(tuple(r) for r in lexical_search.search(docs[1], df, most=7).collect())
    assert got == sorted(ranked(docs[0], items, 7))


def test_empty_tables_and_named_items(spark, docs):
    items = spark.createDataFrame([("x", "one"), (None, "two")], "item_id string, text string")
    found = lexical_search.search(docs[1], items, most=2)
    assert sorted((str(r.item_id), r["rank"]) for r in found.collect()) == [("None", 1), ("None", 2), ("x", 1), ("x", 2)]
    assert lexical_search.search(docs[1].where("false"), items).count() == 0
    assert lexical_search.search(docs[1], items.where("false")).dtypes == found.dtypes
