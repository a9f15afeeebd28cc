"""Audits of the raw event log: per-file delivery statistics and re-delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.timeparts import epoch_ms_to_timestamp
from starforge.session import spread
from starforge.sources.json_load import all_sound, delivery_day, is_blank, nonblank_lines, parse_fields, trimmed

def log_file_audit(log_lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, events, min/max ts and events older than the day folder.

    ``late_events`` counts events whose UTC date of ts is before the date of the file's
    year/month/day folders. Non-blank lines must be JSON objects (the job fails otherwise).
    """
    lines = spread(log_lines.select("file_path", "line"))
    # A blank line is read as an object without fields, so one pass serves both counts.
    tagged = lines.withColumn("_blank", is_blank("line")).withColumn("_text", F.when(F.col("_blank"), "{}").otherwise(trimmed("line")))
    events = all_sound(parse_fields(tagged, [("ts", "$.ts", T.LongType())], ["file_path", "_blank"], padded=True), ["file_path", "_blank", "ts"])
    return events.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("_blank").alias("n_blank"),
        F.count_if(~F.col("_blank")).alias("n_events"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.count_if(F.to_date(epoch_ms_to_timestamp("ts")) < delivery_day("file_path")).alias("late_events"),
    )


def repeated_log_lines(log_lines: DataFrame) -> DataFrame:
    """Distinct trimmed non-blank line texts occurring two or more times, with their copy count.

    One grouping by the text itself: copies in one task are combined before the only shuffle.
    """
    lines = nonblank_lines(spread(log_lines.select("line"))).select(F.col("_text").alias("line"))
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).cast("long").alias("copies"))
    return counts.where(F.col("copies") > 1)
