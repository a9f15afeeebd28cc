"""A Merkle manifest of a dataset: a digest for every row, one for the whole, and proofs between them.

Rows become leaves, in one run per group. Neighbouring nodes of a run are hashed together, level by
level, until one is left; the groups' last nodes form a run of their own, which gives the root. A level
is a lag and a lead over the run: the first child's row takes up its sibling and goes on as the parent.
Runs are cut into blocks of equal, aligned places, so siblings never lie in different blocks, a window
never holds more than one block, and only one node of each block goes on to the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.llm.stages import broadcast_if_small, stored
from starforge.operators.keys import surrogate_key

#: Levels of the tree within one block; a block has two to that power places.
LEVELS = 10


def digest(*parts: str | Column) -> Column:
    """The SHA-256 of the parts joined together, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _levels(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``top``, the node that is left of its block, and ``siblings`` on the way to it.

    ``nodes`` has ``run``, ``place`` (from 0, without gaps), ``run_length`` and ``node``. The last node
    of an odd level has no sibling and is hashed alone. A level exists while the run has several nodes.
    """
    block = Window.partitionBy("run", "block").orderBy("place")
    now = nodes.withColumn("block", F.shiftright("place", LEVELS)).withColumn("top", F.col("node"))
    found = []
    for level in range(LEVELS):
        step = 1 << level
        slot = F.col("place").bitwiseAND(F.lit(2 * step - 1))
        exists = F.col("run_length") > step
        first, second = exists & (slot == 0), exists & (slot == step)
        beside = now.withColumns({"_next": F.lead("top", step).over(block), "_last": F.lag("top", step).over(block)})
        after = F.coalesce("_next", F.lit(""))
        now = beside.withColumns({
            f"_{level}": F.when(first, F.struct(F.lit("").alias("before"), after.alias("after")))
            .when(second, F.struct(F.col("_last").alias("before"), F.lit("").alias("after"))),
            "top": F.when(first, digest("top", after)).otherwise(F.col("top")),
        }).drop("_next", "_last")
        found.append(f"_{level}")
    # A node's row is the first of its leaves, so the latest sibling seen is the leaf's own.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    own = now.select("*", *(F.last(c, ignorenulls=True).over(so_far).alias(f"{c}s") for c in found))
    siblings = F.array_compact(F.array(*(f"{c}s" for c in found)))
    return own.select(*nodes.columns, "block", "top", siblings.alias("siblings"))


def _proofs(nodes: DataFrame, longest: int, finish) -> DataFrame:
    """``nodes`` with ``siblings`` up to the root, ``root`` and ``subroot``.

    ``longest`` is the greatest run length; ``finish`` adds these columns to the last node of each run.
    """
    if longest <= 1:
        return finish(nodes)
    levels = _levels(nodes)
    size = 1 << LEVELS
    tops = levels.where(F.col("place").bitwiseAND(F.lit(size - 1)) == 0).select(
        "run", F.col("block").alias("place"), F.ceil(F.col("run_length") / size).alias("run_length"), F.col("top").alias("node")
    )
    above = _proofs(tops.checkpoint(), -(-longest // size), finish)
    above = above.select("run", F.col("place").alias("block"), F.col("siblings").alias("higher"), "root", "subroot")
    return levels.join(above, ["run", "block"]).select(*nodes.columns, F.concat("siblings", "higher").alias("siblings"), "root", "subroot")


def fold(node: Column, siblings: Column) -> Column:
    """The root that a leaf leads to, by hashing it with its siblings upwards."""
    return F.aggregate(siblings, node, lambda now, s: digest(s["before"], now, s["after"]))


def manifest(rows: DataFrame, key: str, group: str, node: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``siblings`` of every row's leaf.

    ``rows`` holds the leaves' digests in ``node``. Runs are the rows with equal ``group``, null
    included, ordered by ``key`` (nulls first), then by ``node``. Groups follow each other by value, null
    first. ``siblings`` lists the digests ``before`` and ``after`` the node at each level, empty where
    there is none. Repeated rows are leaves of their own. An empty table gives no rows. All other columns
    are kept, but they should be small: rows are sorted.
    """
    others = [c for c in rows.columns if c not in (group, key, node)]
    inner = [F.col(group).alias("_group"), F.col(key).alias("_key"), F.col(node).alias("node"), F.struct(F.lit(0).alias("_"), *others).alias("_others")]
    numbered = surrogate_key(rows.select(*inner), "_row")
    runs = numbered.groupBy("_group").agg(F.min("_row").alias("_first"), F.count("*").alias("run_length"))
    runs = stored(surrogate_key(runs, "run"), "manifest-runs")
    groups, longest = runs.agg(F.count("*"), F.coalesce(F.max("run_length"), F.lit(0))).first()

    def join_runs(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(F.lit(0).cast("long").alias("run"), F.col("run").alias("place"), F.lit(groups).cast("long").alias("run_length"), "node")
        whole = _proofs(nodes, groups, lambda top: top.withColumns({"siblings": none, "root": F.col("node"), "subroot": F.lit("")}))
        return whole.select(F.col("place").alias("run"), F.lit(0).cast("long").alias("place"), "siblings", "root", F.col("node").alias("subroot"))

    none = F.array().cast("array<struct<before:string,after:string>>")
    named = runs.withColumnRenamed("_group", "_named")
    nodes = numbered.join(broadcast_if_small(named, 100), F.col("_group").eqNullSafe(F.col("_named")))
    nodes = nodes.select("run", (F.col("_row") - F.col("_first")).alias("place"), "run_length", "node", "_group", "_key", "_others")
    # A run of one leaf still goes through a round, so that its other columns are kept.
    proofs = _proofs(nodes, max(longest, 2), join_runs)
    kept = [F.col("_key").alias(key), F.col("_group").alias(group), F.col("node").alias(node), *(F.col(f"_others.{c}").alias(c) for c in others)]
    return proofs.select(*kept, "subroot", "root", "siblings")
