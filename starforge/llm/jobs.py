"""One runnable job per operator: each takes (spark, folder) and reads the stored tables there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import byte_pairs, decontaminate, jaccard_join, lexical_search, manifest, masked_lm, neighbours, packing, repeated_text, token_files, toxicity, url_filter, warc
from starforge.llm.stages import stored
from starforge.session import fresh_dir

#: Rules of the url filter job: what is judged, and how.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url, its rules and its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge(table(spark, folder, "pages"), rules)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record."""
    path = fresh_dir(spark, "warc")
    warc.write_warc(table(spark, folder, "pages"), path)
    records = warc.read_warc(spark, path).where("problem is null")
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learnt from the labels outside the held-out fold."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is benchmark text, and of which items."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 percent of their four-word shingles, and count each one's links."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"), width=4, percent=85, count_links=True)


def cut_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 200-byte string that occurs more than once and report what is left."""
    cut = repeated_text.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how well a masked language model of all documents predicts it."""
    docs = table(spark, folder, "documents")
    return masked_lm.score(docs, masked_lm.train(docs))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and report where each piece lies."""
    packed = packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and report each document."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by ranks of byte pairs, decode the ids and report digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(table(spark, folder, "documents"), ranks)
    decoded = byte_pairs.decode(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the twenty documents that match each benchmark item best."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document in a manifest and check its proof, a seventh of them with a changed length."""
    docs = table(spark, folder, "documents")
    row = lambda n_chars: manifest.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = F.when(changed, row(F.col("n_chars") + 1))
    leaves = stored(docs.select("doc_id", "lang", row(F.col("n_chars")).alias("leaf"), claimed.alias("claimed")), "leaves")
    proofs = manifest.manifest(leaves, "doc_id", "lang")
    siblings = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    proven = proofs.withColumn("folded_root", manifest.fold(F.coalesce("claimed", "leaf"), F.col("siblings")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
