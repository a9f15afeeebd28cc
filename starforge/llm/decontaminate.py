"""Benchmark passages in documents, found by joining on each passage's rarest words.

Every window of benchmark words must occur in a document whole, so also its rarest shingle must. Only
that one is looked up; where it occurs, the window's place in the document is known, and comparing
the words there settles the match. All of it is DataFrame code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm.stages import broadcast_if_small, stored

#: Words in a window, and in the shingles that are ordered by rarity.
WINDOW, SHINGLE = 13, 2

_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The runs of digits, letters and non-ASCII characters, A to Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _OTHER), "")


def _windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(length, words, items): every distinct window and the items that have it."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), text_words(F.col(text)).alias("w")).where("item is not null and size(w) > 0")
    each = words.select("item", F.expr(f"explode(transform(sequence(1, greatest(size(w) - {window - 1}, 1)), i -> slice(w, i, {window})))").alias("words"))
    return each.groupBy("words").agg(F.collect_set("item").alias("items")).select(F.size("words").alias("length"), "words", "items")


def _key(words: str, at: str, width: int) -> str:
    return f"xxhash64({width}, {', '.join(f'{words}[{at} + {k}]' for k in range(width))})"


def _shingled(docs: DataFrame, widths: list[int]) -> DataFrame:
    """The shingles of each document as (row, key, words, at, token), and one row with a null token.

    ``at`` is where the shingle starts; in the last row it is the number of words.
    """
    rows = docs.select("row", "key", F.concat("words", F.array(F.lit(""))).alias("words")).select("row", "key", "words", F.posexplode("words").alias("at", "word"))
    if len(widths) == 1:
        return rows.withColumn("token", F.expr(f"if(word = '', 0L, {_key('words', 'at', widths[0])})"))
    tokens = F.array(*(F.expr(_key("words", "at", k)) for k in widths))
    return rows.withColumn("token", F.explode(F.when(F.col("word") == "", F.array(F.lit(0).cast("long"))).otherwise(tokens)))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """(key, n_words, n_hit, spans, items) for every row of ``docs``.

    A window is ``window`` consecutive words of an item; an item with fewer words, but some, is one
    window. ``n_hit`` counts the document's words inside occurrences of windows, ``spans`` lists where
    these occurrences start and end, and ``items`` the items that they belong to, sorted. Null and
    empty texts have no words. Repeated rows are judged one by one, repeated items count once, items
    with a null id are ignored, and other columns are left out.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), text_words(F.col(text)).alias("words"))
    windows = stored(_windows(benchmark, item, text, window), "windows")
    widths = sorted({min(r[0], SHINGLE) for r in windows.select("length").distinct().toLocalIterator()}) or [SHINGLE]

    shingle = reduce(lambda other, k: F.when(F.col("length") >= k, F.expr(_key("words", "i", k))).otherwise(other), widths, F.lit(None).cast("long"))
    starts = F.expr(f"explode(sequence(0, length - least(length, {SHINGLE})))").alias("i")
    tokens = stored(windows.select("*", starts).select("length", "words", "items", "i", shingle.alias("token")), "window-shingles")
    sought = broadcast_if_small(tokens.select("token").distinct(), 40)
    counts = _shingled(source, widths).join(sought, "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "i")).alias("r")
    chosen = tokens.join(counts, "token", "left").groupBy("words").agg(rarest, F.first("items").alias("items"))
    chosen = chosen.where("r.n > 0").select("r.token", F.col("r.i").alias("i"), F.col("words").alias("sought"), "items")
    # Token 0 stands for the end of a document and keeps a row for each.
    end = docs.sparkSession.createDataFrame([(0, 0, None, None)], chosen.schema)
    chosen = broadcast_if_small(stored(chosen.union(end), "window-prefixes"), 600)

    found = _shingled(source, widths).join(chosen, "token")
    start = F.col("at") - F.col("i")
    same = F.expr("sought is null or (at >= i and at - i + size(sought) < size(words) and slice(words, at - i + 1, size(sought)) = sought)")
    span = F.when(F.col("sought").isNotNull(), F.struct(start.alias("start"), (start + F.size("sought")).alias("end")))
    found = found.where(same).select("row", "key", F.when(F.col("sought").isNull(), F.col("at")).alias("n_words"), span.alias("span"), "items")
    grouped = found.groupBy("row").agg(F.first("key").alias("key"), F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("items"))
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0, 'end', 0), (a, s) -> named_struct("
        "'n', a.n + greatest(s.end - greatest(s.start, a.end), 0), 'end', greatest(s.end, a.end))).n"
    )
    return grouped.select(F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), "spans", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a document counts as contaminated: at least a twentieth of its words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
