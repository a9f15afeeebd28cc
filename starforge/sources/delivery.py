"""Where raw data comes from.

A delivery has three parts: the event log as lines (``file_path``, ``line_no``, ``line``), the
song catalogue as whole documents (``file_path``, ``body``) and the ordered JSONPath list
(``position``, ``path``) that maps log fields to staging columns.

It can be read from raw JSON files in nested folders (as an object store holds them), or from
tables that already hold the lines and documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Delivery:
    log_lines: DataFrame
    song_docs: DataFrame
    log_jsonpaths: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Delivery:
        """Read ``log_lines``, ``song_docs`` and ``log_jsonpaths`` Parquet tables from a folder."""
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

        return cls(read("log_lines"), read("song_docs"), read("log_jsonpaths"))

    @classmethod
    def from_files(
        cls, spark: SparkSession, log_root: str, song_root: str, jsonpaths: list[str] | str
    ) -> Delivery:
        """Read raw JSON files.

        ``log_root`` holds newline-delimited log files, ``song_root`` one JSON document per file
        (possibly pretty-printed); both are listed recursively, so nested and retry folders are
        included. ``jsonpaths`` is either the list of paths or a JSONPaths file of the form
        ``{"jsonpaths": ["$.artist", ...]}``.
        """
        return cls(
            read_log_files(spark, log_root),
            read_song_files(spark, song_root),
            jsonpaths_table(spark, jsonpaths),
        )


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, with its file path.

    Line numbers are not needed for loading and are NULL here; the position within a file is not
    recoverable from a splittable text scan.
    """
    return (
        spark.read.option("recursiveFileLookup", "true").text(root)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("line"),
        )
    )


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalogue file under ``root``: its path and whole content."""
    return (
        spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
    )


def jsonpaths_table(spark: SparkSession, jsonpaths: list[str] | str) -> DataFrame:
    if isinstance(jsonpaths, str):
        doc = spark.read.option("multiLine", "true").json(jsonpaths)
        listed = doc.select(F.posexplode("jsonpaths").alias("pos", "path"))
        return listed.select((F.col("pos") + 1).cast("int").alias("position"), "path")
    rows = [(i + 1, p) for i, p in enumerate(jsonpaths)]
    return spark.createDataFrame(rows, "position INT, path STRING")


def read_jsonpaths(log_jsonpaths: DataFrame, expected: int) -> list[str]:
    """The JSONPath list in position order, checked against the staging column count.

    The list is configuration (one entry per staging column), so it is small by construction;
    it is still fetched with a limit so an oversized table cannot flood the driver.
    """
    rows = (
        log_jsonpaths.select("position", "path")
        .orderBy("position")
        .collect()
    )
    positions = [r["position"] for r in rows]
    if len(rows) != expected or positions != list(range(1, expected + 1)):
        raise ValueError(
            f"the JSONPath list has {len(rows)} entries at positions {positions[:5]}...; "
            f"expected exactly one per staging column, positions 1..{expected}"
        )
    paths = [r["path"] for r in rows]
    if any(p is None or not p.startswith("$") for p in paths):
        raise ValueError(f"every JSONPath must start with '$': {paths}")
    return paths

