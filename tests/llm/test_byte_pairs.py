"""Byte-pair encoding against the tiktoken library, and round trips. All texts are made up."""

import os
import random

import numpy as np
import pytest
import tiktoken

from starforge.llm import byte_pairs

PARTS = ["a", "b", "e", "th", " ", "  ", "\n", "\t", "'s", "'ll", "é", "日本", "😀", "՘", "　", "1", "23", "-", "...", "ab" * 30, "\x1c", "\x85", "٣", "z" * 200, "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})


@pytest.mark.parametrize(("block", "few", "remembered"), [(1 << 19, 8, 500_000), (5, 1, 10), (5, 10**9, 0)])
def test_ids_equal_the_library(monkeypatch, ranks, library, block, few, remembered):
    monkeypatch.setattr(byte_pairs, "BLOCK", block)
    monkeypatch.setattr(byte_pairs, "FEW", few)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", remembered)
    rng = random.Random(block)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(2000)] + ["ab" * 5000]
    encoder = byte_pairs.Encoder(ranks, byte_pairs.newer_characters())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == library.encode_ordinary_batch(texts)


def test_documents_round_trip(spark, monkeypatch, ranks, library):
    monkeypatch.setattr(byte_pairs, "OUTPUT", 10)
    rows = [(1, "Some words, and more."), (2, None), (3, ""), (4, "é " * 3000), (4, "é " * 3000), (None, "x\r\n y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "'x' as ids")
    encoded = byte_pairs.encode(docs, ranks)
    counts = sorted(len(library.encode_ordinary(text or "")) for _, text in rows)
    assert sorted(r.n_tokens for r in encoded.collect()) == counts
    decoded = byte_pairs.decode(encoded, ranks).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in decoded) == sorted((str(i), text or "") for i, text in rows)
    assert byte_pairs.decode(byte_pairs.encode(docs.where("false"), ranks), ranks).count() == 0
