"""Training-data operators on small rows, against brute force and round trips. All texts are made up."""

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import decontaminate, jaccard_join, masked_lm, neighbours, packing, rangecoder, repeated_text, suffixes, textarrays, token_files, toxicity, url_filter, warc
from starforge.llm.suffixes import repeated_starts
from starforge.llm.tokens import Encoder

WORDS = [f"word{i}" for i in range(50)]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(99, 60)
    rows = [(1, prose(1, 80) + " " + shared), (2, shared + " " + prose(2, 50)), (3, None), (4, ""), (5, "é ü. <|endoftext|>\n\n x"), (6, "a" * 700), (6, "a" * 700), (None, prose(7, 3000))]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "'x' as spans", "2 as key", "3 as size")


def test_damaged_archive_gives_the_other_records():
    parts = [warc._members(warc.warc_record(f"urn:page:{i}", None, p, hashlib.sha256(p).hexdigest(), None)) for i, p in enumerate((b"one", b"two" * 50, b"three"))]
    hurt = bytearray(parts[1])
    hurt[40] ^= 255
    found = list(warc.salvage(parts[0] + bytes(hurt) + parts[2]))
    assert [r.get("payload") for r in found] == [b"one", None, b"three"]
    assert (found[1]["position"], found[1]["size"]) == (len(parts[0]), len(hurt))


@pytest.mark.parametrize("size", [100_000, 17 << 20])
def test_long_addresses_are_read_back(size):
    uri = "data:text/html," + "x" * size
    record = warc.warc_record("urn:page:1", uri, b"page", hashlib.sha256(b"page").hexdigest(), None)
    for data in (record, warc._members(record)):
        assert [(r.get("target_uri"), r.get("payload")) for r in warc.salvage(data * 2)] == [(uri, b"page")] * 2


def test_archive_round_trip(spark, scratch):
    page = "<p>same</p>" * 20
    pages = spark.createDataFrame([(3, "http://a/ b", page), (2, None, page), (5, "x", None), (6, "y", "é")], "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch}/w")
    rows = {r.record_id: r for r in warc.read_warc(spark, f"{scratch}/w").collect()}
    assert len(rows) == 4 and rows["urn:page:3"].refers_to == "urn:page:2" and rows["urn:page:3"].payload_bytes == len(page)
    assert rows["urn:page:6"].payload.decode() == "é" and rows["urn:page:5"].payload_bytes == 0


def test_blocks_spread_to_aliases_unless_allowed(spark):
    pages = [(1, "http://bad.org/a", None), (2, "https://www.bad.org/a/?utm_source=x", None), (3, "http://other.net/", '<link rel="canonical" href="http://bad.org/a">'), (4, "http://fine.net/", "<p>"), (5, None, None)]
    rules = spark.createDataFrame([("bad.org/a", "block")], "rule string, verdict string")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.judge(df, rules).collect()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}
    more = rules.union(spark.createDataFrame([("other.net/", "allow")], rules.schema))
    assert {r.page_id: r.verdict for r in url_filter.judge(df, more).collect()}[3] == "allow"


def test_benchmark_windows(spark, docs):
    items = spark.createDataFrame([(1, " ".join(prose(99, 60).split()[5:30])), (2, None), (3, "endoftext x")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.contamination(docs, items).where("doc_id < 6").collect()}
    assert [rows[i].n_hit for i in (1, 2, 3, 4, 5)] == [25, 25, 0, 0, 2]
    assert rows[1].n_words == 140 and rows[2]["items"] == ["1"] and rows[5]["items"] == ["3"]


@pytest.mark.parametrize("most", [suffixes.MOST, 10])
def test_repeated_strings_match_counts(monkeypatch, most):
    monkeypatch.setattr(suffixes, "MOST", most)
    rng = np.random.default_rng(0)
    for case in range(60):
        length, texts = int(rng.integers(1, 9)), [bytes(rng.choice([0, 97, 255], rng.integers(0, 40)).astype(np.uint8)) for _ in range(5)]
        seen = [t[i : i + length] for t in texts for i in range(len(t) - length + 1)]
        want = [i + length <= len(t) and seen.count(t[i : i + length]) > 1 for t in texts for i in range(len(t))]
        assert repeated_starts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), length).tolist() == want


def test_repeated_text_is_removed(docs):
    rows = repeated_text.remove_repeated(docs).select("doc_id", F.length("kept").alias("n"), "n_bytes").collect()
    left = {r.doc_id: (r.n, r.n_bytes) for r in rows}
    shared = len(prose(99, 60))
    assert len(rows) == 8 and left[6] == (0, 700) and left[3] == (0, 0) and left[None][0] == left[None][1]
    assert 0 <= left[1][1] - left[1][0] - shared < 12 and 0 <= left[2][1] - left[2][0] - shared < 12


def test_long_monotonous_text_is_removed(spark):
    line = prose(4, 20)[:100] + "\n"
    rows = [(1, "a" * 2_500_000 + prose(5, 100)), (2, prose(6, 100) + line * 25_000)]
    left = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: prose(5, 100), 2: prose(6, 100)}


def test_text_around_a_common_phrase_is_kept(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "TILE", 2048)
    phrase = "".join(map(chr, np.random.default_rng(3).integers(97, 123, 150)))
    rows = [(i, f"{prose(i, 40)} {i} {phrase} {i} {prose(i + 1000, 40)}") for i in range(60)]
    left = repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(1)).collect()
    assert len(left) == 60 and all(bytes(r.kept).decode() == r.text for r in left)


def test_packing_and_token_files_keep_every_id(spark, docs, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(f"{folder}/{name}")
        want = sorted(np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for r in docs.collect())
        packed = packing.pack(docs, f"{folder}/{name}", capacity=128)
        assert packing.sequences(packed).agg(F.max("length")).first()[0] <= 128
        assert packed.agg(F.sum("length")).first()[0] == sum(map(len, want)) // 4
        token_files.write_tokens(docs, f"{scratch}/{name}", f"{folder}/{name}", 2)
        back = token_files.read_tokens(spark, f"{scratch}/{name}").sort("start").collect()
        assert sorted(bytes(r.ids) for r in back) == want
        assert [r.start for r in back] == [sum(r.n_tokens for r in back[:i]) for i in range(len(back))]


def test_damaged_block_is_refused():
    block = bytearray(rangecoder.encode_block(np.arange(1000, dtype=np.uint32), 1000))
    assert rangecoder.decode_block(block)[0].tolist() == list(range(1000))
    block[60] ^= 1
    with pytest.raises(rangecoder.BadBlock):
        rangecoder.decode_block(block)


def test_toxic_words_are_learnt(spark):
    rows = [(i, prose(i, 40) + (" vileword" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.where("doc_id < 300").select("doc_id", "toxic"))
    scores = toxicity.score(df.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scores)


def test_word_order_matters_to_the_language_model(spark):
    line = " ".join(WORDS)
    weights = masked_lm.train(spark.createDataFrame([(line * 1,)] * 3000, "text string").coalesce(1))
    mixed = " ".join(np.random.default_rng(1).permutation(WORDS))
    rows = {r.doc_id: r for r in masked_lm.score(spark.createDataFrame([(1, line), (2, mixed), (3, None)], "doc_id long, text string"), weights).collect()}
    assert rows[1].log_likelihood > rows[2].log_likelihood and rows[3].mean_log_likelihood is None


def test_every_word_is_learnt(spark):
    line = " ".join(WORDS[:16])
    docs = spark.createDataFrame([(1, " ".join([line] * 20))] * 1000, "doc_id long, text string").coalesce(1)
    # A word that is never predicted in training is less likely than one of all classes at random.
    assert masked_lm.score(docs.limit(1), masked_lm.train(docs)).first().mean_log_likelihood > -2


def test_rare_words_are_less_likely_than_common_ones_of_their_class(spark):
    words = [f"w{i}" for i in range(300)]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    found = masked_lm.word_classes(data, np.cumsum([0, *map(len, words)]))
    classes = found[0][masked_lm._positions(found[1])].tolist()
    common, rare = next((a, b) for i, a in enumerate(words) for j, b in enumerate(words[:i]) if classes[i] == classes[j])
    docs = spark.createDataFrame([(1, common), (2, rare), (3, f"{common} " * 29), (4, None)], "doc_id long, text string")
    rows = {r.doc_id: r.log_likelihood for r in masked_lm.score(docs, masked_lm.train(docs)).collect()}
    assert rows[1] - rows[2] == pytest.approx(np.log(30)) and rows[4] == 0


def test_neighbours_match_all_distances(spark):
    points = np.random.default_rng(2).normal(size=(300, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 30 = 0"), 5).collect()
    want = {(q, int(i)) for q in range(0, 300, 30) for i in np.argsort(((points - points[q]) ** 2).sum(1))[1:6]}
    assert len({(r.query_id, r.vec_id) for r in found} & want) >= 0.9 * len(want)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    assert packing.pack(none, path).count() == 0 and repeated_text.remove_repeated(none).count() == 0
    assert toxicity.score(none, toxicity.fit(none, none.selectExpr("doc_id", "1 as toxic"))).count() == 0
    assert masked_lm.score(none, masked_lm.train(none)).count() == 0
    assert decontaminate.contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    token_files.write_tokens(none, f"{scratch}/t", path, 1)
    assert token_files.read_tokens(spark, f"{scratch}/t").count() == 0


def opposite_words(n):
    """Two different words, each the other with its letters swapped, whose sums of powers are equal modulo 2**64."""
    word = "a"
    while len(word) < n:
        word += word.translate({97: 98, 98: 97})
    return word, word.translate({97: 98, 98: 97})


def test_patterned_words_are_told_apart(spark):
    one, other = opposite_words(4096)
    text = np.frombuffer((one + other + one).encode(), np.uint8)
    cuts = np.arange(0, 3 * 4096 + 1, 4096)
    a, b, c = textarrays.span_hashes(text, cuts[:-1], cuts[1:]).tolist()
    assert a == c != b
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, counts = Encoder(path).encode(text, cuts)
    want = [Tokenizer.from_file(path).encode(x, add_special_tokens=False).ids for x in (one, other, one)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    docs = spark.createDataFrame([(1, one), (2, other), (3, one)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_few_labels_are_chosen_alike_at_any_size(spark):
    labels = spark.range(1000).selectExpr("id as key", "1 as label")
    assert toxicity._sample(labels, 2000).count() == 1000
    assert toxicity._sample(labels, 100).count() == 100 == toxicity._sample(labels, 100).distinct().count()


def test_links_to_blocked_pages_elsewhere(spark):
    link = lambda to: f'<link rel="canonical" href="{to}">'
    pages = [(1, "http://a.net/", link("http://bad.org/a")), (2, "http://b.net/x/y", link("../../x/../bad?p=1&amp;q=2")), (3, "http://b.net/z", link("/fine")), (4, "http://b.net/bad?q=2&p=1", None)]
    rules = spark.createDataFrame([("bad.org/", "block"), ("b.net/bad", "block")], "rule string, verdict string")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_filter.judge(df, rules)
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "block"}
    assert url_filter.judge(df.where("false"), rules).count() == 0


def test_records_of_other_writers():
    """Plain records with blank lines in the block and SHA-1 digests, one of them wrong on purpose."""
    block = b"first\r\n\r\nsecond"
    right = base64.b32encode(hashlib.sha1(block).digest()).decode()

    def record(name, header, kind="text/plain", block=block):
        return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Type: {kind}\r\n{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    archive = record("a", f"WARC-Payload-Digest: sha1:{right}") + record("b", f"WARC-Block-Digest: sha1:{right[::-1]}")
    archive += record("c", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}") + record("d", "WARC-Payload-Digest: other:1", "application/http; msgtype=response")
    got = [(r.get("record_id"), r.get("payload"), r.get("problem")) for r in warc.salvage(archive)]
    assert got == [("a", block, None), (None, None, "no sound record"), ("c", block, None), ("d", b"second", None)]
