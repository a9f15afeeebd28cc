"""Operator invariants: surrogate keys, calendar fields, graph ranking, sketches and plans."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.streaming.incremental import _in_time_range
from starforge.functions.timeparts import calendar_fields, epoch_ms_to_timestamp
from starforge.operators.graph import weighted_pagerank
from starforge.operators.keys import surrogate_key
from starforge.plans import approx, star
from starforge.session import spread


def test_surrogate_key_is_dense_unique_and_partition_independent(spark):
    rows = [(i % 7, f"v{i % 13}", None if i % 5 == 0 else i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").distinct()
    one = {tuple(r)[1:]: r[0] for r in surrogate_key(df.coalesce(1), "id").collect()}
    many = {tuple(r)[1:]: r[0] for r in surrogate_key(df.repartition(7), "id", partitions=3).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(len(one)))
    # ids follow the rows' order: ascending by all columns, NULLs first
    ordered = sorted(one, key=lambda t: tuple((x is not None, x) for x in t))
    assert [one[t] for t in ordered] == list(range(len(one)))
    seeded = surrogate_key(df, "id", seed=100).agg(F.min("id"), F.max("id")).first()
    assert tuple(seeded) == (100, 100 + len(one) - 1)


def test_surrogate_key_with_skewed_key(spark):
    rows = [(0, i) for i in range(3000)] + [(k, 0) for k in range(1, 50)]
    df = spark.createDataFrame(rows, "hot int, n int")
    ids = [r.id for r in surrogate_key(df, "id", partitions=8).collect()]
    assert sorted(ids) == list(range(len(rows)))


def test_epoch_and_calendar_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1541289600999,), (1546214400000,), (1609459200000,), (-1,)], "ts long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        out = df.select(epoch_ms_to_timestamp("ts").alias("t")).select("t", *calendar_fields("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.t: tuple(r)[1:] for r in out}
    assert got[dt.datetime(2018, 11, 4)] == (0, 4, 44, 11, 2018, 0)
    assert got[dt.datetime(2018, 12, 31)] == (0, 31, 1, 12, 2018, 1)
    assert got[dt.datetime(2021, 1, 1)] == (0, 1, 53, 1, 2021, 5)
    assert dt.datetime(1969, 12, 31, 23, 59, 59) in got


def _brute_pagerank(groups, d=0.85):
    nodes = sorted({a for g in groups.values() for a in g})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for members in groups.values():
        ms = sorted(set(members))
        for a in ms:
            for b in ms:
                if a != b:
                    w[idx[a], idx[b]] += 1
    tot = w.sum(axis=0)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[tot == 0].sum()
        flow = w @ np.where(tot > 0, s / np.where(tot > 0, tot, 1), 0)
        s = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, s))


def test_ranking_keeps_size_estimates_small(spark):
    df = spark.createDataFrame([(g, f"A{(g + i) % 7}") for g in range(6) for i in (0, 1, 3)], "session_id int, artist_id string")
    scores = weighted_pagerank(df, ["session_id"], "artist_id", precision=1e-2)
    assert scores._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6


def test_weighted_pagerank_matches_brute_force(spark):
    rnd = random.Random(3)
    artists = [f"A{i}" for i in range(12)]
    groups = {}
    for g in range(40):
        size = 1 if g % 9 == 0 else rnd.randint(2, 5)
        groups[("u%d" % (g % 6), g)] = [rnd.choice(artists[:10]) for _ in range(size)]
    groups[("solo", 99)] = ["A11"]  # an artist without edges
    rows = [(u, s, a) for (u, s), ms in groups.items() for a in ms]
    df = spark.createDataFrame(rows, "user_id string, session_id int, artist_id string")
    got = {r.artist_id: r.score for r in weighted_pagerank(df, ["user_id", "session_id"], "artist_id").collect()}
    want = _brute_pagerank(groups)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, v in want.items():
        assert abs(got[a] - v) / v < 1e-4


@pytest.fixture(scope="module")
def staged_events(spark, data_dir):
    from starforge.jobs import staged_warehouse

    return staged_warehouse(spark, f"{data_dir}/sf0.01").table("staging_events")


def test_approx_daily_users_within_five_percent(staged_events):
    est = {r.day: r.users_estimate for r in approx.approx_daily_users(staged_events).collect()}
    exact = {r.day: r.n for r in staged_events.where("userid is not null").groupBy(
        F.to_date(epoch_ms_to_timestamp("ts")).alias("day")).agg(F.countDistinct("userid").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_two_percent(staged_events):
    plays = staged_events.where("page = 'NextSong' and length is not null")
    got = {r.level: (r.p50, r.p90, r.p99) for r in approx.approx_length_quantiles(staged_events).collect()}
    for level, (p50, p90, p99) in got.items():
        vals = sorted(float(r.length) for r in plays.where(F.col("level").eqNullSafe(level)).collect())
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            exact = vals[max(0, int(np.ceil(q * len(vals))) - 1)]
            assert abs(v - exact) <= 0.02 * exact


def test_approx_top_songs_bounds(staged_events):
    songs = staged_events.sparkSession.createDataFrame(
        [("S%d" % (i % 300), "A") for i in range(3000)] + [("HOT", "A")] * 200, "song_id string, artist_id string")
    got = {r.song_id: r.plays_estimate for r in approx.approx_top_songs(songs).collect()}
    total = 3200
    counts = {r.song_id: r.n for r in songs.groupBy("song_id").agg(F.count("*").alias("n")).collect()}
    assert all(counts[s] / total >= 0.009 for s in got)
    assert all(s in got for s, c in counts.items() if c / total >= 0.01)
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)


def test_plans_push_filters_and_avoid_python(spark, staged_events):
    plays = star.song_plays(staged_events)
    plan = plays._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    users = star.build_users(staged_events)
    text = users._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<firstName:string,gender:string,lastName:string,level:string,userid:int>" in text
    for df in (plays, users, star.build_time(staged_events)):
        p = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p


def test_rank_keeps_items_of_groups_without_keys(spark):
    df = spark.createDataFrame([(None, None, "A"), (None, None, "B"), ("1", 2, "C")], "user_id string, session_id int, artist_id string")
    scores = dict(weighted_pagerank(df, ["user_id", "session_id"], "artist_id").collect())
    assert set(scores) == {"A", "B", "C"} and scores["A"] == pytest.approx(scores["B"]) and scores["A"] > scores["C"]
    with pytest.raises(RuntimeError):
        weighted_pagerank(df, ["user_id", "session_id"], "artist_id", max_iter=1)


def test_stored_times_are_found_outside_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = spark.sql("select timestamp_ntz'2018-11-05 01:00:00' as start_time")
        assert _in_time_range(times, times).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rows_of_a_large_row_group_are_spread_over_all_cores(spark, scratch):
    spark.range(0, 20_000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("line")).write.parquet(f"{scratch}/one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        scan = spark.read.parquet(f"{scratch}/one")
        cores = spark.sparkContext.defaultParallelism
        assert scan.rdd.getNumPartitions() >= cores
        shares = [r["count"] for r in spread(scan).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == 20_000 and len(shares) >= cores and max(shares) * cores < 1.5 * 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
