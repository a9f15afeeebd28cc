"""The warehouse: seven tables in one database, and the jobs that fill them.

Tables are created with explicit DDL (``CREATE TABLE ... USING parquet``) as external tables, each
at a fresh folder under the warehouse location. Dropping a table therefore removes only its catalog
entry: a reset or a restarted refresh never sees rows of an earlier run, and no job deletes files.

Jobs, in the order a full refresh runs them:

* ``reset``           drop all seven tables, then create them empty;
* ``load_staging``    append the event log (by JSONPath list) and the catalogue (by key names),
  each table committed on its own;
* ``populate_star``   append songplays, users, songs, artists and time, in that order, each read
  from staging only, checked for NULLs in its required columns, laid out, committed on its own;
* ``row_counts``      one row per table.

Every insert binds by column name, then by position in the table's declared order, like an
``INSERT INTO t (cols) SELECT ...``. Layout never changes results:

* songplays is bucketed by user_id (co-located), written after a ``REBALANCE`` on the bucket
  column so adaptive execution splits a hot user's partition instead of one task writing it;
* songs is bucketed by artist_id; within each bucket song_id ascends across all of its files, so
  a large bucket is written by several tasks, each taking a range of song_id;
* users and artists are range-partitioned and sorted by their key, so files ascend by key;
* time is partitioned into one folder per year (rebalanced, never one task per year);
* users and artists are broadcast whole when joined, below a checked size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.timeparts import epoch_ms_to_timestamp
from starforge.operators.keys import enforce_not_null
from starforge.plans import mart, star
from starforge.session import fresh_dir, shared_dir
from starforge.sources.delivery import Delivery
from starforge.sources.json_load import delivery_day, load_json_auto, load_json_paths, parse_with_problems
from starforge.tables import ALL_TABLES, SPECS, STAGING_TABLES, STAR_TABLES, TableSpec

# Largest size in memory (bytes) at which a dimension is sent whole to every worker.
BROADCAST_LIMIT = 256 * 1024 * 1024
# Ending of the names of tables that hold streamed rows.
STREAMED = "_streamed"


@dataclass
class Warehouse:
    spark: SparkSession
    location: str
    database: str
    buckets: int = 8

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse", buckets: int | None = None) -> Warehouse:
        """A new, empty warehouse in its own database under the session's shared folder."""
        location = fresh_dir(spark, label)
        database = "starforge_" + re.sub(r"[^0-9a-z]", "", location.rsplit("-", 1)[-1])
        wh = cls(spark, location, database, buckets or _default_buckets(spark))
        wh.create_database()
        return wh

    # ---- catalog -----------------------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/_db'"
        )

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create_table(self, name: str, if_not_exists: bool | None = None, called: str | None = None) -> None:
        """Create an empty typed table with its layout; staging uses IF NOT EXISTS, the star not.

        ``called`` gives it another name than that of its spec.
        """
        spec = SPECS[name]
        guard = spec.if_not_exists if if_not_exists is None else if_not_exists
        clauses = []
        if spec.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(f'`{c}`' for c in spec.partition_by)})")
        if spec.bucket_by:
            sort = f" SORTED BY (`{spec.sort_by}`)" if spec.sort_by else ""
            clauses.append(f"CLUSTERED BY (`{spec.bucket_by}`){sort} INTO {self.buckets} BUCKETS")
        where = f"{self.location}/{name}/{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE {'IF NOT EXISTS ' if guard else ''}{self.qualified(called or name)} "
            f"({spec.ddl_columns()}) USING parquet {' '.join(clauses)} LOCATION '{where}'"
        )

    def drop_table(self, name: str) -> None:
        """Drop a table and its streamed part if they exist (catalog entries only: tables are external)."""
        for part in (name, name + STREAMED):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(part)}")

    def streamed_part(self, name: str) -> str:
        """The table that holds the streamed rows of ``name``, created if absent."""
        part = name + STREAMED
        where = f"{self.location}/{part}/{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(part)} "
            f"({SPECS[name].ddl_columns()}) USING parquet LOCATION '{where}'"
        )
        return part

    def reset(self) -> None:
        """Drop all seven tables and the record of nightly loads, then create the seven empty."""
        for name in (*ALL_TABLES, "delivery_loads"):
            self.drop_table(name)
        for name in ALL_TABLES:
            self.create_table(name)

    # ---- reads and writes ----------------------------------------------------------------------

    def using(self, spark: SparkSession) -> Warehouse:
        """The same warehouse seen through another session (e.g. a streaming batch's)."""
        return Warehouse(spark, self.location, self.database, self.buckets)

    def refresh(self, name: str) -> None:
        """Drop this session's cached file listing of ``name`` (after another session wrote it)."""
        for part in (name, name + STREAMED):
            if self.exists(part):
                self.spark.catalog.refreshTable(self.qualified(part))

    def table(self, name: str) -> DataFrame:
        """Read a table by name, columns in declared order (partitioning moves ``year`` last)."""
        return self._and_streamed(name, self.spark.table(self.qualified(name)).select(*SPECS[name].columns))

    def _and_streamed(self, name: str, rows: DataFrame) -> DataFrame:
        streamed = name + STREAMED
        return rows.union(self.spark.table(self.qualified(streamed))) if self.exists(streamed) else rows

    def unbucketed(self, name: str) -> DataFrame:
        """The rows of a filled table read from its files, without regard to their buckets.

        A grouping on the bucket column would otherwise read each bucket in one task, however many
        rows a hot key has. Read this way, files are split and rows combined before they are shuffled.
        """
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        where = details.where("col_name = 'Location'").first()["data_type"]
        return self._and_streamed(name, self.spark.read.schema(SPECS[name].schema).parquet(where))

    def stored_bytes(self, name: str) -> int:
        """Size of a table's files, from catalog statistics computed without scanning rows."""
        self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS NOSCAN")
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}") \
            .where(F.col("col_name") == "Statistics").collect()
        match = re.match(r"\s*(\d+) bytes", rows[0]["data_type"]) if rows else None
        return int(match.group(1)) if match else BROADCAST_LIMIT + 1

    def memory_bytes(self, name: str) -> int:
        """What a table's rows take in memory: eight bytes a value, and the bytes of its texts."""
        fields = SPECS[name].schema.fields
        texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in fields if isinstance(f.dataType, T.StringType)]
        width = sum(texts, F.lit(8 * (len(fields) + 2))).cast("long")
        return self.table(name).agg(F.coalesce(F.sum(width), F.lit(0))).first()[0]

    def fits_in_memory(self, name: str) -> bool:
        """Whether a table may be broadcast. Its rows are only measured if its files are small enough."""
        return self.stored_bytes(name) <= BROADCAST_LIMIT and self.memory_bytes(name) <= BROADCAST_LIMIT

    def replicated(self, name: str) -> DataFrame:
        """A dimension to join against: broadcast whole when it is small enough in memory.

        Above the limit (or for a table not marked replicated) the planner's own strategy applies.
        """
        df = self.table(name)
        return F.broadcast(df) if SPECS[name].replicated and self.fits_in_memory(name) else df

    def _laid_out(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.bucket_by and spec.sort_by:
            bucket = F.pmod(F.hash(spec.bucket_by), F.lit(self.buckets))
            return df.repartitionByRange(self.buckets, bucket, F.col(spec.sort_by)) \
                .sortWithinPartitions(bucket, F.col(spec.sort_by))
        if spec.bucket_by:
            return df.hint("rebalance", self.buckets, spec.bucket_by)
        if spec.partition_by:
            return df.hint("rebalance", *spec.partition_by)
        if spec.sort_by:
            return df.repartitionByRange(self.buckets, F.col(spec.sort_by).asc_nulls_first()) \
                .sortWithinPartitions(F.col(spec.sort_by).asc_nulls_first())
        return df

    def insert(self, name: str, rows: DataFrame, into: str | None = None) -> None:
        """Append rows through the explicit column list of ``name``, checked and laid out.

        ``into`` is the table's present name if it differs from that of its spec.
        """
        spec = SPECS[name]
        missing = [c for c in spec.columns if c not in rows.columns]
        if missing:
            raise ValueError(f"insert into {name}: query lacks columns {missing}")
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        checked = enforce_not_null(typed, spec.required, name)
        ordered = self._laid_out(spec, checked)
        # insertInto binds by position: move a partition column to the end, as the table has it.
        target = self.qualified(into or name)
        stored = self.spark.table(target).columns
        ordered.select(*stored).write.insertInto(target)

    def count(self, name: str) -> int:
        return self.table(name).count()

    # ---- jobs ----------------------------------------------------------------------------------

    def load_staging(self, delivery: Delivery) -> DataFrame:
        """Append the event log, then the catalogue, to staging; report both row counts."""
        for name in STAGING_TABLES:
            if not self.exists(name):
                self.create_table(name)
        self.insert("staging_events", load_json_paths(delivery.log_lines, delivery.log_jsonpaths))
        self.insert("staging_songs", load_json_auto(delivery.song_docs))
        return self.row_counts(STAGING_TABLES)

    def load_with_quarantine(self, log_lines: DataFrame, log_jsonpaths: DataFrame | list[str]) -> DataFrame:
        """Append the sound lines to staging_events and the damaged ones, with a reason, to quarantined_lines.

        Lines are parsed once and stored; both tables are filled from there, so they agree on every line.
        Returns this load's damaged lines. Quarantined lines outlive a reset.
        """
        shared_dir(self.spark)
        parsed = parse_with_problems(log_lines, log_jsonpaths).checkpoint()
        for name in ("staging_events", "quarantined_lines"):
            self.create_table(name, if_not_exists=True)
        damaged = parsed.where("reason is not null").select(*SPECS["quarantined_lines"].columns)
        self.insert("quarantined_lines", damaged)
        self.insert("staging_events", parsed.where("reason is null"))
        return damaged

    def publish_plays_mart(self) -> DataFrame:
        """Write plays_mart anew from the star, stored by year and month, and read it back."""
        def details(name: str) -> DataFrame:
            rows = mart.one_row_per_key(self.table(name), SPECS[name].key)
            return F.broadcast(rows) if self.fits_in_memory(name) else rows

        rows = mart.plays_mart(self.table("songplays"), *(details(n) for n in ("users", "songs", "artists")))
        self.replace("plays_mart", rows)
        return self.table("plays_mart")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Give a table new rows, which may come from its present ones.

        They are written under another name, so the old table stays until the new one is complete.
        """
        new = f"{name}_{uuid.uuid4().hex[:8]}"
        self.create_table(name, called=new)
        self.insert(name, rows, into=new)
        self.drop_table(name)
        self.spark.sql(f"ALTER TABLE {self.qualified(new)} RENAME TO {self.qualified(name)}")

    def archive_events(self, log_lines: DataFrame, log_jsonpaths: DataFrame | list[str]) -> DataFrame:
        """Write every event once to event_archive, stored by its own day; report each day.

        An event delivered several times, equal in all columns, keeps its earliest delivery day. A day's
        report says how many events came late and when the day was complete.
        """
        events = load_json_paths(log_lines, log_jsonpaths, keep=("file_path",))
        columns = SPECS["staging_events"].columns
        once = events.groupBy(*columns).agg(F.min(delivery_day("file_path")).alias("delivered_on"))
        self.replace("event_archive", once.withColumn("event_day", F.to_date(epoch_ms_to_timestamp("ts"))))
        return self.table("event_archive").groupBy("event_day").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("delivered_on") > F.col("event_day")).alias("late"),
            F.max("delivered_on").alias("complete_on"),
        )

    def erase_users(self, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Remove users from every table; ``chosen`` picks their ids (userid) from staging_events.

        The tables then hold what a refresh would write from a log without these users' lines. Returns one
        row per table: its rows before, and how many were taken out. Tables move to fresh folders; the old
        folders still hold the users' rows until they are deleted from storage.
        """
        shared_dir(self.spark)
        before = self.row_counts().checkpoint()
        gone = chosen(self.table("staging_events")).checkpoint()
        self.replace("staging_events", self.table("staging_events").join(gone, "userid", "left_anti"))
        users = gone.select(F.col("userid").alias("user_id"))
        self.replace("users", self.table("users").join(users, "user_id", "left_anti"))
        self.replace("songplays", self.unbucketed("songplays").join(users.select(star.user_id_text("user_id").alias("user_id")), "user_id", "left_anti"))
        seconds = star.event_seconds(self.table("staging_events"))
        self.replace("time", self.table("time").join(seconds, "start_time", "left_semi"))
        after = self.row_counts().withColumnRenamed("row_count", "left")
        return before.join(after, "table_name").select("table_name", "row_count", (F.col("row_count") - F.col("left")).alias("removed"))

    def next_songplay_id(self) -> int:
        """The seed for appended plays: one above the largest id already stored, else 0."""
        if not self.exists("songplays"):
            return 0
        top = self.table("songplays").agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def build(self, name: str) -> DataFrame:
        """One star table as computed from the staging tables (not yet written)."""
        if name == "songplays":
            events, songs = self.table("staging_events"), self.table("staging_songs")
            return star.build_songplays(events, songs, seed=self.next_songplay_id())
        builders = {
            "users": (star.build_users, "staging_events"),
            "songs": (star.build_songs, "staging_songs"),
            "artists": (star.build_artists, "staging_songs"),
            "time": (star.build_time, "staging_events"),
        }
        build, source = builders[name]
        return build(self.table(source))

    def populate_star(self, only: tuple[str, ...] = STAR_TABLES) -> DataFrame:
        """Append the five star tables in order; the first failure stops the run."""
        for name in STAR_TABLES:
            if not self.exists(name):
                self.create_table(name)
        for name in STAR_TABLES:
            if name in only:
                self.insert(name, self.build(name))
        return self.row_counts(only)

    def row_counts(self, names: tuple[str, ...] = ALL_TABLES) -> DataFrame:
        """One row per table: (table_name, row_count); 0 for an empty table."""
        parts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run_etl(self, delivery: Delivery) -> DataFrame:
        """The load entry point: stage the raw files, then populate the star."""
        self.load_staging(delivery)
        self.populate_star()
        return self.row_counts()

    def full_refresh(self, delivery: Delivery) -> DataFrame:
        """Reset, load, populate, then report row counts; reruns leave the same tables."""
        self.reset()
        return self.run_etl(delivery)

    def star_tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in STAR_TABLES}


def _default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
