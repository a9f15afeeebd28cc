"""From raw documents to packed training sequences, one stored stage after the other.

``run`` applies the stages in order. Each takes the documents that the one before it has kept; all but
the last return them with the columns of ``documents``, so stages can be left out or run alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import decontaminate, jaccard_join, packing, repeated_text, toxicity
from starforge.llm.jobs import table, tokenizer_file
from starforge.llm.stages import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, learnt from the labelled ones, finds toxic."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.filter_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar ones."""
    copies = jaccard_join.similar_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte strings from the texts; documents of which nothing is left go."""
    cut = repeated_text.remove_repeated(docs)
    text = repeated_text.whole_characters(F.col("kept"))
    emptied = (F.size("spans") > 0) & (F.trim(text) == "")
    changed = F.size("spans") > 0
    return cut.where(~emptied).withColumns({"text": F.when(changed, text).otherwise(F.col("text")), "n_chars": F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars"))}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    found = decontaminate.contamination(docs, table(spark, sf_dir, "benchmark"))
    bad = found.where(decontaminate.contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 1024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark text", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
