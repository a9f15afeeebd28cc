"""Manifests against a tree that is built node by node. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starforge.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The node left of a run, and the siblings of each of its nodes."""
    siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [slice(i, i + 2) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            group = nodes[pair]
            for k, members in enumerate(owners[pair]):
                for i in members:
                    siblings[i].append(("".join(group[:k]), "".join(group[k + 1 :])))
        nodes, owners = [sha(*nodes[p]) for p in pairs], [sum(owners[p], []) for p in pairs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_proofs_match_a_tree_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, "en", "x" * i) for i in range(21)] + [(i, None, "é") for i in range(30, 34)] + [(40, "de", None), (None, "fr", ""), (50, "fr", ""), (50, "fr", "")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("text")))
    df = df.withColumns({"run": F.lit("clash"), "place": F.lit(7), "siblings_": F.lit(1)})
    got = manifest.manifest(df, "doc_id", "lang")
    assert {"run", "place", "siblings_"} <= set(got.columns)
    got = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("siblings"))).collect()
    show = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    runs = {}
    for lang in (None, "de", "en", "fr"):
        keys = sorted(((r[0] is not None, r[0] or 0, sha(show(r[0]), show(r[2]))) for r in rows if r[1] == lang))
        runs[lang] = climb([leaf for *_, leaf in keys]), keys
    root, above = climb([run[0] for run, _ in runs.values()])
    want = sorted((str(lang), leaf, run[0], root, own + top) for (lang, (run, keys)), top in zip(runs.items(), above) for (*_, leaf), own in zip(keys, run[1]))
    assert sorted((str(r.lang), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got) == want
    assert all(r.folded == r.root and r.run == "clash" for r in got)


def test_changed_rows_do_not_fold_to_the_root(spark):
    df = spark.createDataFrame([(i, "en") for i in range(5)], "doc_id long, lang string").withColumn("leaf", manifest.leaf(F.col("doc_id")))
    got = manifest.manifest(df, "doc_id", "lang").withColumn("folded", manifest.fold(manifest.leaf(F.col("doc_id") + 1), F.col("siblings")))
    assert got.where("folded = root").count() == 0


def test_single_row_and_empty_table(spark):
    df = spark.createDataFrame([(1, "en")], "doc_id long, lang string").withColumn("leaf", manifest.leaf(F.col("doc_id")))
    [row] = manifest.manifest(df, "doc_id", "lang").collect()
    assert row.leaf == row.subroot == row.root and row.siblings == []
    assert manifest.manifest(df.where("false"), "doc_id", "lang").count() == 0
