"""Document scores from a small masked language model: each word is predicted from both sides.

Words fall into hashed classes of 64 by 64. A window network reads the two words on either side of a
masked one and predicts its class in two steps; the word's share of its class comes from a table of how
often each word occurs, which stays distributed and is joined to the texts. Training passes over all documents: every task starts
from the shared weights, learns from its own words, and the weights are averaged. Each pass masks the
words that the others leave, so every word of every document is predicted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from starforge.llm import textarrays
from starforge.llm.stages import stored

#: Width of the network, values of each half of a word's class, words in a batch, training passes.
WIDTH, HALF, BATCH, PASSES = 32, 64, 4096, 2
#: Bound on the number of common words, whose counts every worker holds.
COMMON = 200_000

_SIDES = (-2, -1, 1, 2)
_SHAPES = {"words": (HALF * HALF + 1, WIDTH), "sides": (4, WIDTH), "bias": (WIDTH,), "high": (WIDTH + 1, HALF), "given": (HALF, WIDTH), "low": (WIDTH + 1, HALF)}
_SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Model(NamedTuple):
    """The network's weights, (word, n) for every word by its hash, and the sum of n in each class."""

    weights: np.ndarray
    words: DataFrame
    totals: np.ndarray


def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        out[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return out


def first_weights() -> np.ndarray:
    """The weights that training starts from."""
    flat = np.random.default_rng(5).normal(0, 0.1, _SIZE).astype(np.float32)
    _views(flat)["sides"][:] = 1.0
    return flat


def word_classes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(classes, cuts, hashes): text i has the words from cuts[i] to cuts[i + 1]; their classes stand apart by four of none."""
    begin, end, first = textarrays.words(text, offsets, _SEPARATORS)
    hashes = textarrays.span_hashes(text, begin, end, textarrays.lower_case())
    spaced = np.full(len(begin) + 4 * len(offsets), HALF * HALF, np.int64)
    shift = 4 * (np.repeat(np.arange(len(offsets) - 1), np.diff(first)) + 1)
    spaced[np.arange(len(begin)) + shift] = (hashes >> np.uint64(52)).astype(np.int64)
    return spaced, first, hashes


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(1, keepdims=True)
    np.exp(x, out=x)
    x /= x @ np.ones((x.shape[1], 1), x.dtype)
    return x


class Network:
    """The window network; ``flat`` holds all its weights."""

    def __init__(self, flat: np.ndarray):
        self.w = _views(flat)
        self.squares = {name: np.full(shape, 1e-4, np.float32) for name, shape in _SHAPES.items() if name != "words"}
        self.word_squares = np.full(_SHAPES["words"][0], 1e-4, np.float32)

    def forward(self, classes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        around = classes[at[:, None] + np.array(_SIDES)]
        seen = np.take(self.w["words"], around, axis=0)
        hidden = np.tanh(np.einsum("bsw,sw->bw", seen, self.w["sides"]) + self.w["bias"])
        high, low = classes[at] // HALF, classes[at] % HALF
        both = hidden + self.w["given"][high]
        p_high = _softmax(hidden @ self.w["high"][:-1] + self.w["high"][-1])
        p_low = _softmax(both @ self.w["low"][:-1] + self.w["low"][-1])
        return around, seen, hidden, both, high, low, p_high, p_low

    def log_probabilities(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log-probability of each word in ``at``, given the words around it."""
        *_, high, low, p_high, p_low = self.forward(classes, at)
        rows = np.arange(len(at))
        return np.log(np.maximum(p_high[rows, high], 1e-12)) + np.log(np.maximum(p_low[rows, low], 1e-12))

    def learn(self, classes: np.ndarray, at: np.ndarray, rate: float = 0.05) -> None:
        """One step of gradient descent, with a rate per weight, on the words in ``at``."""
        around, seen, hidden, both, high, low, g_high, g_low = self.forward(classes, at)
        rows = np.arange(len(at))
        g_high[rows, high] -= 1
        g_low[rows, low] -= 1
        g_both = g_low @ self.w["low"][:-1].T
        g_sum = (g_both + g_high @ self.w["high"][:-1].T) * (1 - hidden * hidden)
        chosen = np.zeros((HALF, len(at)), np.float32)
        chosen[high, rows] = 1
        steps = {
            "sides": np.einsum("bsw,bw->sw", seen, g_sum), "bias": g_sum.sum(0), "given": chosen @ g_both,
            "high": np.vstack((hidden.T @ g_high, g_high.sum(0))), "low": np.vstack((both.T @ g_low, g_low.sum(0))),
        }
        words = around.ravel()
        order = np.argsort(words.astype(np.uint16), kind="stable")
        used, first = np.unique(words[order], return_index=True)
        # Long rows, one for each value of the network, add up faster than many short ones.
        shares = (np.ascontiguousarray(g_sum.T)[:, :, None] * self.w["sides"].T[:, None, :]).reshape(WIDTH, -1)
        slopes = np.add.reduceat(np.take(shares, order, axis=1), first, axis=1).T
        for name, slope in steps.items():
            slope /= len(at)
            self.squares[name] += slope * slope
            self.w[name] -= rate * slope / np.sqrt(self.squares[name])
        slopes /= len(at)
        self.word_squares[used] += (slopes * slopes).mean(1)
        self.w["words"][used] -= rate * slopes / np.sqrt(self.word_squares[used])[:, None]


def _positions(first: np.ndarray) -> np.ndarray:
    """Where each word stands in the spaced classes."""
    return np.arange(first[-1]) + 4 * (np.repeat(np.arange(len(first) - 1), np.diff(first)) + 1)


def _masked(first: np.ndarray, turn: int) -> np.ndarray:
    """Where the words stand that training pass ``turn`` predicts: one in ``PASSES`` of each text."""
    place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    return _positions(first)[place % PASSES == turn]


def count_words(docs: DataFrame, text: str = "text") -> tuple[DataFrame, np.ndarray]:
    """How often each word occurs in ``docs``, as a stored table, and how often words of each class do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in textarrays.byte_slices(batch.column(0)):
                words, n = np.unique(word_classes(data, offsets)[2], return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    words = stored(docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    totals = np.zeros(HALF * HALF)
    for kind, n in words.groupBy(F.shiftrightunsigned("word", 52)).agg(F.sum("n")).collect():
        totals[kind] = n
    return words, totals


def train(docs: DataFrame, text: str = "text") -> Model:
    """A model learnt from every word of ``docs``. An empty table gives the first weights."""
    flat = first_weights()
    for turn in range(PASSES):
        sent = docs.sparkSession.sparkContext.broadcast(flat)

        def run(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            own, seen = sent.value.copy(), 0
            network = Network(own)
            for batch in batches:
                for _, data, offsets in textarrays.byte_slices(batch.column(0)):
                    classes, first, _ = word_classes(data, offsets)
                    at = _masked(first, turn)
                    for i in range(0, len(at), BATCH):
                        network.learn(classes, at[i : i + BATCH])
                    seen += len(at)
            if seen:
                parts = np.array_split(own, 16)
                yield pa.record_batch([pa.array(range(16), pa.int32()), pa.array([seen] * 16, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "seen", "weights"])

        def mean(table: pa.Table) -> pa.Table:
            seen = table["seen"].to_numpy().astype(float)
            total = sum(n * np.frombuffer(x.as_py(), np.float32) for n, x in zip(seen, table["weights"], strict=True))
            return pa.table({"part": table["part"][:1], "weights": pa.array([(total / seen.sum()).astype(np.float32).tobytes()], pa.binary())})

        learnt = docs.select(text).mapInArrow(run, "part int, seen long, weights binary")
        parts = dict(learnt.groupBy("part").applyInArrow(mean, "part int, weights binary").collect())
        if parts:
            flat = np.concatenate([np.frombuffer(parts[i], np.float32) for i in range(16)])
    return Model(flat, *count_words(docs, text))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, log_likelihood, mean_log_likelihood) for every document.

    ``log_likelihood`` sums the log-probability of every word of the whole text, each given the words
    around it. Within its class a word is as likely as it is frequent; all words that the model has not
    seen count as one that occurred once. Texts without words, null ones too, have 0 and a null mean.
    Repeated rows are scored alike; other columns are left out.
    """
    # Words that make up this share of all words are fewer than COMMON, however large the corpus.
    common = model.words.where(F.col("n") * COMMON > int(model.totals.sum())).select("word", "n").toPandas().sort_values("word")
    frequent = common["word"].to_numpy(np.int64), np.log(common["n"].to_numpy(float))
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, np.log(model.totals + 1), *frequent))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, totals, known, logs = sent.value
        network, piece = Network(weights.copy()), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, data, offsets in textarrays.byte_slices(batch.column(1)):
                classes, first, hashes = word_classes(data, offsets)
                at = _positions(first)
                found = [network.log_probabilities(classes, at[i : i + BATCH]) for i in range(0, len(at), BATCH)]
                words, place = np.unique(hashes.view(np.int64), return_inverse=True)
                near = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                here = known[near] == words if len(known) else np.zeros(len(words), bool)
                counts = np.where(here, logs[near], 0.0) if len(known) else np.zeros(len(words))
                total = np.concatenate(([0.0], np.cumsum(np.concatenate(found) - totals[classes[at]] + counts[place], dtype=float))) if found else np.zeros(1)
                # The counts of all other words are looked up in the table of words.
                rare = ~here[place]
                n_rare = np.diff(np.concatenate(([0], np.cumsum(rare)))[first])
                words, place = words[~here], (np.cumsum(~here) - 1)[place[rare]]
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                columns = [one(batch.column(0).slice(rows.start, len(offsets) - 1)), one(pa.array(np.diff(first))), one(pa.array(n_rare)), one(pa.array(np.diff(total[first]))), one(pa.array(words))]
                yield pa.record_batch([pa.array([piece]), *columns, pa.array([place.astype(np.int32).tobytes()], pa.binary())], ["piece", "keys", "n_words", "n_rare", "likelihoods", "words", "places"])
                piece += 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys, n_words, n_rare, likelihoods, places, counts = (batch[name].slice(i, 1) for name in ("keys", "n_words", "n_rare", "likelihoods", "places", "counts"))
                n, place, seen = n_rare.flatten(), np.frombuffer(places[0].as_py(), np.int32), counts.flatten()
                logs = np.zeros(place.max(initial=-1) + 1)
                logs[seen.field("place").to_numpy()] = np.log(seen.field("n").to_numpy())
                total = np.concatenate(([0.0], np.cumsum(logs[place])))[np.concatenate(([0], np.cumsum(n.to_numpy())))]
                yield pa.record_batch([keys.flatten(), n_words.flatten(), pa.array(likelihoods.flatten().to_numpy() + np.diff(total))], ["key", "n_words", "log_likelihood"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    # Texts are handled in pieces, so that each word is looked up once for many of them.
    pieces = stored(source.mapInArrow(predict, f"piece long, keys array<{kind}>, n_words array<long>, n_rare array<long>, likelihoods array<double>, words array<long>, places binary"), "predicted-words")
    counts = pieces.select("piece", F.posexplode("words").alias("place", "word")).join(model.words, "word").groupBy("piece").agg(F.collect_list(F.struct("place", "n")).alias("counts"))
    scored = pieces.drop("words").join(counts, "piece", "left").mapInArrow(add, f"key {kind}, n_words long, log_likelihood double")
    return scored.select(F.col("key").alias(key), "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
