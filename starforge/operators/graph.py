"""Weighted PageRank over a co-occurrence graph, without materialising the pairs.

Nodes are items (artists); an undirected edge joins two items seen in the same group (a listening
session), weighted by the number of groups they share. With the edge weight w(a,b), W(b) the total
weight at b, D the score held by nodes without edges and N nodes:

    score(a) = (1-d)/N + d * ( sum_b score(b) * w(a,b) / W(b)  +  D/N )

Listing the pairs of every group would be quadratic in the group size (a heavy user's session can
hold thousands of artists). Instead, with x(b) = score(b)/W(b) and X(g) = sum of x over group g,

    sum_b score(b) * w(a,b) / W(b) = sum over groups g holding a of (X(g) - x(a))
    W(b)                           = sum over groups g holding b of (|g| - 1)

so each iteration is two aggregations over the (group, item) membership, linear in its size.
Group and item keys may be skewed; aggregations combine map-side and AQE splits skewed joins.
Scores are stored as files each iteration, which keeps the lineage short. A checkpoint would keep the
planner's estimate of their size too, and that multiplies with every join, up to numbers of gigabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import fresh_dir

DAMPING = 0.85


def _stored(scores: DataFrame) -> DataFrame:
    """The same rows, written under the shared folder and read back."""
    where = fresh_dir(scores.sparkSession, "scores")
    scores.write.parquet(where)
    return scores.sparkSession.read.schema(scores.schema).parquet(where)


def weighted_pagerank(
    membership: DataFrame,
    group_cols: list[str],
    item_col: str,
    damping: float = DAMPING,
    precision: float = 1e-3,
    max_iter: int = 200,
) -> DataFrame:
    """(item, score) for the co-occurrence graph of ``membership`` (rows of group keys and item).

    Rows whose group keys are NULL form groups like any other. Iterates until every score is within
    ``precision`` of its limit, relative to the smallest score possible, and fails if ``max_iter``
    steps are not enough.
    """
    spark = membership.sparkSession
    # One key without NULLs, so that joins on it keep every group.
    parts = [part for c in group_cols for part in (F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit("")))]
    members = membership.select(F.to_json(F.array(*(p.cast("string") for p in parts))).alias("_group"), item_col).where(F.col(item_col).isNotNull()).distinct()
    group_cols = ["_group"]
    sizes = members.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_k"))
    members = members.join(sizes, group_cols).checkpoint()
    nodes = members.groupBy(item_col).agg(
        F.sum(F.col("_k") - 1).cast("double").alias("_w"), F.count(F.lit(1)).cast("double").alias("_m")
    ).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], f"{item_col} string, score double")
    scores = nodes.select(item_col, "_w", "_m", F.lit(1.0 / n).alias("score"))
    # A change of c leaves an error of at most c * damping / (1 - damping).
    tol = precision * (1 - damping) ** 2 / damping / n
    for _ in range(max_iter):
        x = scores.select(
            item_col,
            F.when(F.col("_w") > 0, F.col("score") / F.col("_w")).otherwise(0.0).alias("_x"),
        )
        dangling = scores.where(F.col("_w") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        group_mass = members.join(x, item_col).groupBy(*group_cols).agg(F.sum("_x").alias("_X"))
        inflow = members.join(group_mass, group_cols).groupBy(item_col).agg(F.sum("_X").alias("_in"))
        updated = _stored(
            scores.join(inflow, item_col, "left").join(x, item_col)
            .select(
                item_col, "_w", "_m",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) - F.col("_m") * F.col("_x") + dangling / n)
                ).alias("score"),
                F.col("score").alias("_old"),
            )
        )
        change = updated.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
        scores = updated.drop("_old")
        if change < tol:
            return scores.select(item_col, "score")
    raise RuntimeError(f"scores still change by {change} after {max_iter} iterations")
