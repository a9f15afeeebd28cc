"""Toxicity scores from a sparse logistic regression over hashed n-grams and skip-grams.

The model is fitted by follow-the-regularised-leader steps with a rate per coordinate. Its L1 term
leaves most weights at zero, so that scoring looks at few features and the weights are small enough
to send to every worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm import textarrays

#: Hashed features, and labelled documents that a fit takes at most.
FEATURES, MOST_LABELLED = 1 << 20, 12_000

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def features(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) of every word, pair of neighbours and pair with one or two words between."""
    begin, end, first = textarrays.words(text, offsets, _SEPARATORS)
    word = textarrays.span_hashes(text, begin, end, textarrays.lower_case())
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, owner = [word], [doc]
    for gap in (1, 2, 3):
        same = doc[gap:] == doc[:-gap]
        pair = word[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) + word[gap:]
        found.append(textarrays.mix(pair[same]))
        owner.append(doc[gap:][same])
    return (np.concatenate(found) & np.uint64(FEATURES - 1)).astype(np.int64), np.concatenate(owner)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 1.0) -> tuple[np.ndarray, float]:
    """(weights, bias) after ``epochs`` passes over documents given by their distinct features."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1, 0.0)
        return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for found, label in zip(rows, labels.tolist(), strict=True):
            at = np.append(found, FEATURES)  # the last coordinate is the bias
            w = weights(at)
            slope = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[at])
            n[at] += slope * slope
            z[at] += slope - (np.sqrt(n[at]) - root) / alpha * w
    w = weights(slice(None))
    return w[:-1].astype(np.float32), float(w[-1])


def _sample(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``labels``, those with the smallest hashes of their key."""
    rows = labels.select("*", F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 40)).alias("order"))
    # Hashes spread evenly: this share holds some four times the rows needed, and only it is sorted.
    share = (4 * most << 40) // max(rows.count(), 1)
    return rows.where(F.col("order") < share).orderBy("order", "key", "label").limit(most)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = MOST_LABELLED) -> tuple[np.ndarray, float]:
    """Fit on at most ``most`` rows of ``labels``, chosen and ordered by a hash of the key.

    The rows are chosen before any text is read, so only the chosen documents' texts are moved. Rows
    without a label or document are left out. The fit runs in one task on this bounded sample; only the
    weights that are not zero come back. Without any rows all scores are one half.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    chosen = _sample(known.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")), most)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    sample = texts.select("order", "text", "label").repartition(1).sortWithinPartitions("order", "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for part, data, offsets in textarrays.byte_slices(batch.column(1)):
                found, owner = features(data, offsets)
                pairs = np.sort(owner * FEATURES + found)
                pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
                cuts = np.searchsorted(pairs, np.arange(1, len(offsets) - 1) * FEATURES)
                rows += [(x % FEATURES).astype(np.int32) for x in np.split(pairs, cuts)]
                labels.append(batch.column(2).slice(part.start, len(offsets) - 1).to_numpy())
        if rows:
            weights, bias = fit_ftrl(rows, np.concatenate(labels))
            at = np.flatnonzero(weights)
            yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(weights[at].astype(float), bias))], ["feature", "weight"])

    weights, bias = np.zeros(FEATURES, np.float32), 0.0
    for feature, weight in sample.mapInArrow(run, "feature long, weight double").collect():
        if feature < 0:
            bias = weight
        else:
            weights[feature] = weight
    return weights, bias


def score(docs: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every document: how likely it is toxic, from 0 to 1.

    Whole texts are scored. A null or empty text gets the model's base rate; repeated rows are scored
    alike; other columns are left out.
    """
    used = np.flatnonzero(model[0])
    sent = docs.sparkSession.sparkContext.broadcast((used, model[0][used], model[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, bias = sent.value
        weights = np.zeros(FEATURES, np.float32)
        weights[at] = values
        for batch in batches:
            total = np.full(len(batch), bias)
            for rows, data, offsets in textarrays.byte_slices(batch.column(1)):
                found, owner = features(data, offsets)
                counts = weights[found] != 0
                pairs = np.sort(owner[counts] * FEATURES + found[counts])
                pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
                total[rows] += np.bincount(pairs // FEATURES, weights[pairs % FEATURES], len(offsets) - 1)
            yield pa.record_batch([batch.column(0), pa.array(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))], ["key", "score"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def filter_toxic(docs: DataFrame, model: tuple[np.ndarray, float], most: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is below ``most``, with all their columns."""
    bad = score(docs, model, key, text).where(F.col("score") >= most).select(key)
    return docs.join(bad, key, "left_anti").select(docs.columns)
