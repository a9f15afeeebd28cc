"""Runnable jobs: each takes a SparkSession and the folder of a raw delivery.

The folder holds Parquet tables: ``log_lines`` (the event log, one row per line), ``song_docs`` (the
catalogue, one row per file) and ``log_jsonpaths`` (the field mapping). Some jobs read ``held_log_lines``
(deliveries held back because of damaged lines) or ``past_events`` (typed events) instead. Each job
reads them, works in a new warehouse under the session's shared folder (``spark.checkpoint.dir``)
and returns a DataFrame. Jobs over staged rows first load the staging tables, as the load entry
point does, so JSON is parsed once and later filters and projections reach a columnar scan. Jobs
over "the star" run a full refresh and read the stored tables.
"""

from __future__ import annotations

import warnings

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import timeparts as tp
from starforge.operators.graph import weighted_pagerank
from starforge.plans import analytics, approx, audit, behaviour, history, ml, nightly, quality, recovery, star
from starforge.plans.warehouse import Warehouse
from starforge.sources.delivery import Delivery
from starforge.sources import json_load
from starforge.tables import STAR_TABLES


def delivery(spark: SparkSession, source_dir: str) -> Delivery:
    return Delivery.from_tables(spark, source_dir)


def staged_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse with both staging tables loaded from the delivery."""
    wh = Warehouse.fresh(spark, "staging")
    wh.load_staging(delivery(spark, source_dir))
    return wh


def _staged_for(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    """A new warehouse with only the staging tables that star table ``name`` is built from."""
    if name == "songplays":
        return staged_warehouse(spark, source_dir)
    d, wh = delivery(spark, source_dir), Warehouse.fresh(spark, "staging")
    if name in ("songs", "artists"):
        wh.create_table("staging_songs")
        wh.insert("staging_songs", json_load.load_json_auto(d.song_docs))
    else:
        wh.create_table("staging_events")
        wh.insert("staging_events", json_load.load_json_paths(d.log_lines, d.log_jsonpaths))
    return wh


def refreshed_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse after one full refresh from the delivery."""
    wh = Warehouse.fresh(spark, "warehouse")
    wh.full_refresh(delivery(spark, source_dir))
    return wh


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_json_paths(spark, source_dir)


def _songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_json_auto(spark, source_dir)


def _staged_pair(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    wh = staged_warehouse(spark, source_dir)
    return wh.table("staging_events"), wh.table("staging_songs")


def _star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return refreshed_warehouse(spark, source_dir).star_tables()


# ---- loads and conversions ---------------------------------------------------------------------

def load_json_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event log line appended to staging_events by the JSONPath list, read back."""
    d = delivery(spark, source_dir)
    wh = Warehouse.fresh(spark, "staging")
    wh.create_table("staging_events")
    wh.insert("staging_events", json_load.load_json_paths(d.log_lines, d.log_jsonpaths))
    return wh.table("staging_events")


def load_json_auto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue file appended to staging_songs by key names, read back."""
    d = delivery(spark, source_dir)
    wh = Warehouse.fresh(spark, "staging")
    wh.create_table("staging_songs")
    wh.insert("staging_songs", json_load.load_json_auto(d.song_docs))
    return wh.table("staging_songs")


def load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-back deliveries loaded: sound lines staged, damaged ones set aside and listed with a reason."""
    held = spark.read.parquet(f"{source_dir}/held_log_lines.parquet")
    wh = Warehouse.fresh(spark, "staging")
    damaged = wh.load_with_quarantine(held, delivery(spark, source_dir).log_jsonpaths)
    return damaged.select("file_path", "line_no", "reason", "column_name")


def coerce_to_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric event fields of each non-blank log line, converted to staging types."""
    return json_load.coerce_numeric_fields(delivery(spark, source_dir).log_lines)


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """staging_songs read back from the catalog by name after one load."""
    wh = _staged_for(spark, source_dir, "songs")
    return spark.table(wh.qualified("staging_songs"))


def insert_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """build_users appended twice into an existing, empty users table; its content afterwards."""
    wh = staged_warehouse(spark, source_dir)
    wh.create_table("users")
    for _ in range(2):
        users = star.build_users(wh.table("staging_events"))
        # The query's column order differs from the table's; insert binds by name.
        wh.insert("users", users.select("level", "gender", "last_name", "first_name", "user_id"))
    return wh.table("users")


# ---- projections, filters, joins, aggregations over staged rows ----------------------------------

def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.artist_columns(_songs(spark, source_dir))


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.song_plays(_events(spark, source_dir))


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.with_user(_events(spark, source_dir))


def derived_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.event_seconds(_events(spark, source_dir))


def assignment_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = _events(spark, source_dir)
    return ev.where(F.col("userid").isNotNull()).select(
        "userid", star.user_id_text("userid").alias("user_id")
    ).distinct()


def join_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    ev, so = _staged_pair(spark, source_dir)
    return star.match_catalogue(ev, so).select(
        "userid", "sessionid", "ts", "page", "song_id", "artist_id"
    )


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _songs(spark, source_dir).distinct()


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.count_rows(_events(spark, source_dir))


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.group_count(_events(spark, source_dir), "page")


def having_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    users = star.build_users(_events(spark, source_dir))
    return quality.repeated_keys(users, "user_id").select("user_id", F.col("cnt").cast("long"))


def top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    artists = star.build_artists(_songs(spark, source_dir))
    return quality.top_repeated_keys(artists, "artist_id", 5).select(
        "artist_id", F.col("cnt").cast("long")
    )


def epoch_ms_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = _events(spark, source_dir).where(F.col("ts").isNotNull())
    return ev.select("ts").distinct().select("ts", tp.epoch_ms_to_timestamp("ts").alias("start_time"))


def _calendar(spark: SparkSession, source_dir: str, name: str, fn) -> DataFrame:
    seconds = star.event_seconds(_events(spark, source_dir))
    return seconds.select("start_time", fn("start_time").alias(name))


def extract_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calendar(spark, source_dir, "hour", tp.extract_hour)


def extract_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calendar(spark, source_dir, "day", tp.extract_day)


def extract_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calendar(spark, source_dir, "week", tp.extract_week)


def extract_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calendar(spark, source_dir, "month", tp.extract_month)


def extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calendar(spark, source_dir, "year", tp.extract_year)


def extract_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calendar(spark, source_dir, "weekday", tp.extract_weekday)


# ---- star builders (written and read back) -----------------------------------------------------

def _built(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = _staged_for(spark, source_dir, name)
    wh.create_table(name)
    wh.insert(name, wh.build(name))
    return wh.table(name)


def build_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "songplays")


def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "users")


def build_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "songs")


def build_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "artists")


def build_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "time")


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct matched plays with their ids, computed (not stored)."""
    ev, so = _staged_pair(spark, source_dir)
    return star.build_songplays(ev, so)


def enforce_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null violations per rule. Every table's write is tried; one that breaks a rule fails inside
    the write, stores nothing and is named in a warning."""
    wh = staged_warehouse(spark, source_dir)
    built = {name: wh.build(name) for name in STAR_TABLES}
    report = quality.not_null_report(built)
    # Six rows, one per rule: small by construction.
    failing = {r["table_name"] for r in report.where(F.col("violations") > 0).collect()}
    for name in STAR_TABLES:
        wh.create_table(name)
        try:
            wh.insert(name, built[name])
        except PySparkException:
            if name not in failing:
                raise
            warnings.warn(f"{name} was not written: required columns hold NULL", stacklevel=2)
    return report


# ---- warehouse jobs ------------------------------------------------------------------------------

def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "warehouse")
    return wh.load_staging(delivery(spark, source_dir))


def populate_star(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = staged_warehouse(spark, source_dir)
    return wh.populate_star()


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "warehouse")
    wh.reset()
    return wh.run_etl(delivery(spark, source_dir))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "warehouse")
    return wh.full_refresh(delivery(spark, source_dir))


def rerun_etl_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full refresh, then the load entry point again without a reset: everything doubles."""
    d = delivery(spark, source_dir)
    wh = Warehouse.fresh(spark, "warehouse")
    wh.full_refresh(d)
    return wh.run_etl(d)


def restart_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh stopped after two of the five star tables, then rerun from the start."""
    d = delivery(spark, source_dir)
    wh = Warehouse.fresh(spark, "warehouse")
    wh.reset()
    wh.load_staging(d)
    wh.populate_star(only=("songplays", "users"))
    return wh.full_refresh(d)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log loaded into a warehouse that has the catalogue only; what each delivery day added."""
    d = delivery(spark, source_dir)
    wh = Warehouse.fresh(spark, "warehouse")
    wh.reset()
    nightly.load_catalogue(wh, d.song_docs)
    return nightly.incremental_refresh(wh, d)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed_warehouse(spark, source_dir).row_counts()


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_star(spark, source_dir))


def tables_with_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.tables_with_duplicates(_star(spark, source_dir))


def layout_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed_warehouse(spark, source_dir).table("songplays")


def layout_replicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """songplays joined to the broadcast artists dimension on artist_id."""
    wh = refreshed_warehouse(spark, source_dir)
    artists = wh.replicated("artists").select("artist_id", "name", "location")
    return wh.table("songplays").select("songplay_id", "artist_id").join(artists, "artist_id") \
        .select("songplay_id", "artist_id", "name", "location")


def layout_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed_warehouse(spark, source_dir).table("songs")


def publish_plays_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat table of plays with their listener, song and artist details, stored by year and month."""
    return refreshed_warehouse(spark, source_dir).publish_plays_mart()


def users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's attributes over time, with the period in which each version held."""
    return history.users_history(_events(spark, source_dir))


def plays_with_listener_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each play with the listener details that held at the time of the play."""
    wh = refreshed_warehouse(spark, source_dir)
    return history.plays_with_version(wh.unbucketed("songplays"), history.users_history(wh.table("staging_events")))


def recover_unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely catalogue song of each song that was played but has no exact match."""
    return recovery.recover_unmatched_plays(*_staged_pair(spark, source_dir))


# ---- reports and analytics -------------------------------------------------------------------------

def _over_fact(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(refreshed_warehouse(spark, source_dir).unbucketed("songplays"))
    job.__doc__ = fn.__doc__
    return job


session_play_counts = _over_fact(analytics.session_play_counts)
user_play_counts = _over_fact(analytics.user_play_counts)
plays_by_location = _over_fact(analytics.plays_by_location)
plays_by_level = _over_fact(analytics.plays_by_level)
plays_per_hour = _over_fact(analytics.plays_per_hour)
plays_per_weekday = _over_fact(analytics.plays_per_weekday)
daily_active_users = _over_fact(analytics.daily_active_users)
listener_retention = _over_fact(analytics.listener_retention)
top_songs = _over_fact(analytics.top_songs)
top_artists = _over_fact(analytics.top_artists)
approx_top_songs = _over_fact(approx.approx_top_songs)
song_recommendations = _over_fact(ml.song_recommendations)


def weekly_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.weekly_plays(s["songplays"], s["time"])


def users_with_level_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.users_with_level_change(star.build_users(_events(spark, source_dir)))


def songs_never_played(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.songs_never_played(s["songs"], s["songplays"])


def songs_per_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.songs_per_artist(star.build_songs(_songs(spark, source_dir)))


def song_year_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.song_year_distribution(star.build_songs(_songs(spark, source_dir)))


def session_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each session lasted and how many events it had, over all pages."""
    return analytics.session_lengths(_events(spark, source_dir))


def page_activity_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.page_activity_per_day(_events(spark, source_dir))


def star_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = refreshed_warehouse(spark, source_dir)
    return quality.star_integrity_check(
        wh.table("songplays"), wh.table("time"), wh.replicated("users"), wh.table("songs"),
        wh.replicated("artists"),
    )


def match_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    ev, so = _staged_pair(spark, source_dir)
    return quality.match_statistics(ev, so, star.distinct_fact_rows(ev, so))


def multi_match_events(spark: SparkSession, source_dir: str) -> DataFrame:
    ev, so = _staged_pair(spark, source_dir)
    return quality.multi_match_events(ev, so)


def staging_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(_events(spark, source_dir))


def log_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.log_file_audit(delivery(spark, source_dir).log_lines)


def repeated_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.repeated_log_lines(delivery(spark, source_dir).log_lines)


def artist_colisten_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    songplays = _star(spark, source_dir)["songplays"]
    return weighted_pagerank(songplays, ["user_id", "session_id"], "artist_id")


def trouble_before_logout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logouts that follow trouble in the same session, with nothing liked in between."""
    return behaviour.trouble_before_logout(spark.read.parquet(f"{source_dir}/past_events.parquet"))


def frequent_song_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of songs that many listeners play in the same order."""
    return behaviour.frequent_song_sequences(spark.read.parquet(f"{source_dir}/past_events.parquet"))


def archive_events_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log rewritten by day of event, without repeats; events and late arrivals per day."""
    d = delivery(spark, source_dir)
    return Warehouse.fresh(spark, "archive").archive_events(d.log_lines, d.log_jsonpaths)


def erase_cancelled_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who cancelled removed from every table; rows before and removed per table."""
    return refreshed_warehouse(spark, source_dir).erase_users(star.cancelled_users)


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml.churn_prediction(_events(spark, source_dir))


def approx_daily_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_users(_events(spark, source_dir))


def approx_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(_events(spark, source_dir))
