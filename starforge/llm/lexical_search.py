"""Ranked search by words, without an index: one automaton of all sought terms scans the documents.

The automaton finds every occurrence of every term in one pass over a text. Terms are sought with a
space on both sides, in texts whose separators are spaces, so that only whole terms match. A first scan
counts what the weights need, a second one scores each document and keeps the best for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starforge.llm import textarrays

#: Bytes and rows of items that share an automaton; more items are searched for in further blocks.
BLOCK_BYTES, BLOCK_ITEMS = 1 << 20, 2_000
#: Scores that are computed at once.
TOGETHER = 1 << 22

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_PLAIN = textarrays.lower_case()
_PLAIN[_SEPARATORS] = 0x20
_PLAIN = bytes(_PLAIN)


def _terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class Queries:
    """The terms of a block of items: the automaton that finds them and the items that they belong to."""

    def __init__(self, items: dict[object, Counter]):
        self.items = list(items)
        self.terms = sorted(set().union(*items.values()))
        number = {term: i for i, term in enumerate(self.terms)}
        # The last output marks the end of a document.
        self.automaton = ahocorasick.Automaton()
        self.automaton.add_word("\n", len(self.terms))
        for term, i in number.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()
        uses = sorted((number[term], i, n) for i, terms in enumerate(items.values()) for term, n in terms.items())
        term, self.item, self.repeats = np.array(uses, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def occurrences(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, terms in each text, text, term, tf) for slices of a column of texts.

        The last three arrays have an entry for each sought term in each text that has it.
        """
        for rows, data, offsets in textarrays.byte_slices(column):
            _, _, first = textarrays.words(data, offsets, _SEPARATORS)
            plain = data.tobytes().translate(_PLAIN).decode("latin-1")
            cuts = offsets.tolist()
            marked = "".join(f" {plain[a:b]} \n" for a, b in zip(cuts, cuts[1:]))
            found = np.fromiter(map(itemgetter(1), self.automaton.iter(marked)), np.int64)
            ends = found == len(self.terms)
            text = np.cumsum(ends)[~ends]
            pairs, tf = np.unique(text * len(self.terms) + found[~ends], return_counts=True)
            yield rows, np.diff(first), *np.divmod(pairs, max(len(self.terms), 1)), tf


def _blocks(items: DataFrame, item: str, text: str) -> Iterator[Queries]:
    """The items in blocks of bounded size."""
    rows = items.select(F.col(item).alias("item"), F.col(text).alias("text")).distinct()
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-size // BLOCK_BYTES), -(-count // BLOCK_ITEMS))
    for i in range(blocks):
        found: dict[object, Counter] = {}
        for row in rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).toLocalIterator():
            found.setdefault(row["item"], Counter()).update(_terms(row["text"]))
        if found:
            yield Queries(found)


def _statistics(docs: DataFrame, queries) -> tuple[int, int, np.ndarray]:
    """(documents with terms, their terms, documents that hold each sought term)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        total = np.zeros(len(known.terms) + 2, np.int64)
        for batch in batches:
            for _, n, _, term, _ in known.occurrences(batch.column(1)):
                total[:-2] += np.bincount(term, minlength=len(known.terms))
                total[-2:] += np.count_nonzero(n), n.sum()
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    total = np.zeros(len(queries.value.terms) + 2, np.int64)
    for term, n in docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < most
    return item[kept], score[kept], doc[kept]


def _search_block(docs: DataFrame, block: Queries, most: int) -> DataFrame:
    queries = docs.sparkSession.sparkContext.broadcast(block)
    n_docs, n_terms, df = _statistics(docs, queries)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        width = len(known.items)
        least = np.ones(width, np.int64)
        top = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for rows, n, text, term, tf in known.occurrences(batch.column(1)):
                m = 75 + np.array([25 * x * n_docs // n_terms for x in n.tolist()], np.int64) if n_terms else n
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[text]))
                uses = known.first[term + 1] - known.first[term]
                # As many texts at once as keep both the scores and the terms' items within bounds.
                load = np.cumsum(np.bincount(text, uses, len(n)).astype(np.int64) + width)
                at = 0
                while at < len(n):
                    stop = max(at + 1, int(np.searchsorted(load, TOGETHER + (load[at - 1] if at else 0), side="right")))
                    a, b = np.searchsorted(text, (at, stop))
                    each = uses[a:b]
                    use = np.arange(each.sum()) + np.repeat(known.first[term[a:b]] - np.cumsum(each) + each, each)
                    scores = np.zeros((stop - at) * width, np.int64)
                    np.add.at(scores, np.repeat((text[a:b] - at) * width, each) + known.item[use], np.repeat(value[a:b], each) * known.repeats[use])
                    scores = scores.reshape(-1, width)
                    doc, item = np.nonzero(scores >= least)
                    new = item, scores[doc, item], keys[rows][at:stop][doc]
                    top = _best(*(np.concatenate(pair) for pair in zip(top, new)), most)
                    full = np.flatnonzero(np.bincount(top[0], minlength=width) == most)
                    least[full] = top[1][np.searchsorted(top[0], full, side="right") - 1]
                    at = stop
        ids = pa.array([known.items[i] for i in top[0].tolist()], kind)
        yield pa.record_batch([ids, pa.array(top[2]), pa.array(top[1])], ["item", "doc", "score"])

    sample = [i for i in block.items if i is not None]
    kind = pa.string() if sample and isinstance(sample[0], str) else pa.int64()
    return docs.mapInArrow(run, f"item {'string' if kind == pa.string() else 'long'}, doc long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, key, score): the ``most`` documents that match each item best, best first.

    A term is a run of ASCII letters and digits and of non-ASCII characters; only A to Z are lower-cased.
    A term counts more the fewer documents hold it and the more often it occurs in a document, less so
    in longer ones. Only scores above 0 count; equal ones rank by ascending key. Keys are whole numbers;
    documents without one are left out, and those without terms match nothing. Repeated documents are ranked
    one by one. Repeated rows of ``items`` count once, and different texts of one item together. Empty
    tables give no rows, and other columns are ignored.
    """
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    found = [_search_block(source, block, most) for block in _blocks(items, item, item_text)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"`{item}` {items.schema[item].dataType.simpleString()}, rank int, `{key}` long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = [F.desc("score"), F.asc("doc")]
    # Two steps, so that no task gets a row from every other one.
    part = Window.partitionBy("item", F.pmod(F.col("doc"), F.lit(64))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= most)
    return best.select(F.col("item").cast(items.schema[item].dataType).alias(item), "rank", F.col("doc").alias(key), "score")
