"""Surrogate keys and not-null rules.

``surrogate_key`` numbers the rows of a DataFrame ``seed .. seed+n-1`` in the order of all their
columns (ascending, NULLs first), i.e. a global ``row_number() - 1``, without a global sort on one
task and without depending on how the input is split:

1. rows are range-partitioned on all their columns and sorted within each partition; since the
   rows are distinct, range bounds split even a key that holds a third of all rows;
2. ``monotonically_increasing_id`` then encodes (partition index, position in partition);
3. a partition's offset is the number of rows in lower partitions. The per-partition counts form
   a table with one row per partition, so broadcasting it is bounded by the partition count, not
   by the data; the running sum over it runs on one task and is cheap.

The numbered rows are checkpointed (reliably, to ``spark.checkpoint.dir``) before the counts are
taken, so the upstream plan (scan, join, de-duplication, range shuffle) runs once and both the
counts and the final ids read the same stored rows; a lost executor cannot renumber anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import shared_dir

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_POSITION_BITS = 33


def surrogate_key(
    df: DataFrame,
    name: str = "songplay_id",
    seed: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Prepend ``name``: ids ``seed .. seed+n-1`` by the rows' full order, each row once.

    Rows should be distinct (as after ``distinct()``); equal rows receive consecutive ids.
    """
    cols = df.columns
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col(c).asc_nulls_first() for c in cols]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    shared_dir(df.sparkSession)
    tagged = ranged.select(
        *cols,
        F.shiftright(mid, _POSITION_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg((F.max("_pos") + 1).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(
        (seed_col.cast("long") + F.col("_offset") + F.col("_pos")).cast("long").alias(name),
        *cols,
    )


def dense_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct non-NULL value of ``col`` to a dense integer 0..k-1 (for ML libraries)."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return surrogate_key(distinct, name=name).withColumn(name, F.col(name).cast("int"))


def enforce_not_null(df: DataFrame, columns: tuple[str, ...] | list[str], table: str) -> DataFrame:
    """Same rows, but evaluating a required column that is NULL raises an error.

    Used inside writes: the check runs as part of the write's projection, so a failing table
    commits nothing.
    """
    required = set(columns)
    return df.select(
        *[
            (
                F.when(
                    F.col(c).isNull(),
                    F.raise_error(F.lit(f"NULL in not-null column {table}.{c}")),
                ).otherwise(F.col(c)).alias(c)
                if c in required
                else F.col(c)
            )
            for c in df.columns
        ]
    )


def not_null_violations(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """One row per rule: (table_name, column_name, violations), in a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long")
    )
