"""Approximate reports with stated error bounds, built on Spark's mergeable sketches.

* distinct listeners per day: one HLL sketch per day (``hll_sketch_agg``) with a standard error of
  about 0.8%. It lists few users exactly, so small days are right too, and its size is bounded;
* length quantiles per level: Greenwald-Khanna style summaries (``percentile_approx``) with rank
  error 1/accuracy; each group's summary has bounded size however many rows the group holds;
* heavy songs: per-song counts are combined map-side before the shuffle, so the work is bounded by
  the number of distinct songs per partition, and the share threshold is applied to exact counts
  (well within the stated 0.1% error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.timeparts import epoch_ms_to_timestamp

# Size of the distinct-count sketches, as a power of two: about 0.8% standard error.
SKETCH_SIZE = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01


def approx_daily_users(events: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """(day, users_estimate) over events with a user id, any page; one sketch for each day."""
    with_user = events.where(F.col("userid").isNotNull()).select(
        F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), "userid"
    )
    sketch = F.hll_sketch_agg("userid", F.lit(sketch_size))
    return with_user.groupBy("day").agg(F.hll_sketch_estimate(sketch).cast("double").alias("users_estimate"))


def approx_length_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(level, p50, p90, p99) of song length over song plays with a length."""
    plays = events.where((F.col("page") == "NextSong") & F.col("length").isNotNull())
    q = F.percentile_approx(F.col("length").cast("double"), list(QUANTILES), accuracy)
    return plays.groupBy("level").agg(q.alias("_q")).select(
        "level",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_songs(songplays: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """(song_id, plays_estimate) for songs holding at least ``share`` of all fact rows."""
    counts = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("_plays"))
    total = songplays.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_plays") >= F.lit(share) * total).select(
        "song_id", F.col("_plays").cast("double").alias("plays_estimate")
    )
