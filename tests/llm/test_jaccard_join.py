"""Groups of similar documents, against a comparison of all pairs."""

import re

import numpy as np
import pytest

from starforge.llm import jaccard_join
from starforge.llm.jaccard_join import bitmaps, link_tile, partners, similar_groups


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = [(key, shingles(text, width)) for key, text in rows]
    least = {key: key for key, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= percent * len(x | y) and least[a] < least[b]:
                    least[b], changed = least[a], True
    links = {key: -1 if s else 0 for key, s in sets}
    for a, x in sets:
        links[a] += sum(bool(x and y) and 100 * len(x & y) >= percent * len(x | y) for _, y in sets)
    return {(key, len(s), least[key], links[key]) for key, s in sets}


@pytest.mark.parametrize(("tile", "most"), [(512, 1 << 22), (2, 1 << 22), (512, 300)])
def test_groups_match_all_pairs(spark, monkeypatch, tile, most):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", most)
    rng = np.random.default_rng(3)
    vocabulary = np.array([f"w{i}" for i in range(400)])
    rows = []
    for key in range(40):
        words = list(rng.choice(vocabulary, rng.integers(1, 300)))
        for copy in range(rng.integers(1, 6)):
            changed = [w if rng.random() > 0.01 * copy else "new" for w in words]
            rows.append((100 * key + copy, " ".join(changed)))
    rows += [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "One two"), (9005, "one TWO"), (9006, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_shingles", "'x' as group", "2 as size")
    for width, percent in ((4, 85), (5, 80)):
        assert {tuple(r) for r in similar_groups(docs, width, percent, count_links=True).collect()} == expected(rows, width, percent)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string"), count_links=True).collect() == []


@pytest.mark.parametrize("size", [5, 500, 520, 1100])
def test_bitmaps_never_exclude_a_similar_set(size):
    rng = np.random.default_rng(size)
    base = rng.integers(0, 2**63, size, np.uint64)
    sets = [np.sort(np.append(base[: size - k], rng.integers(0, 2**63, k, np.uint64))) for k in range(0, size // 12 + 1, max(1, size // 60))]
    sizes = np.array([len(s) for s in sets])
    found = {frozenset((i, int(j))) for i, others in partners(sizes, bitmaps(np.concatenate(sets), sizes), np.arange(len(sets)), 80) for j in others}
    for i in range(len(sets)):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            assert 100 * shared < 80 * (2 * size - shared) or frozenset((i, j)) in found
    assert len(link_tile(sets, np.arange(len(sets)), 80)) == len(sets) - 1
