"""Versions of users, recovered plays, the mart, patterns and erasure on small rows made up for the tests."""

import itertools
import random
from collections import Counter

import pytest

from golden import EVENT_LINES, JSONPATHS, write_delivery
from starforge.plans import behaviour, history, star
from starforge.plans.recovery import recover_unmatched_plays
from starforge.plans.warehouse import Warehouse
from starforge.sources.delivery import Delivery
from starforge.streaming.sessions import session_ends
from starforge.tables import ALL_TABLES

MINUTE = 60_000


@pytest.fixture()
def warehouse(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", "case_" + scratch.rsplit("-", 1)[-1].lower(), 4)
    wh.create_database()
    return wh


def test_returning_to_old_values_gives_a_new_version(spark):
    hour = 60 * MINUTE
    events = [(1, 0, "free"), (1, 500, "free"), (1, 5 * hour, "free"), (1, 6 * hour, "paid"), (1, 6 * hour + 1, "free"), (1, 9 * hour, None), (1, 10 * hour, None), (2, 7, "paid"), (None, 3, "free"), (2, None, "free")]
    random.Random(1).shuffle(events := events * 2)
    df = spark.createDataFrame([(u, t, "Ada", None, "F", level) for u, t, level in events], "userid int, ts long, firstName string, lastName string, gender string, level string")
    got = history.users_history(df).selectExpr("user_id", "version", "level", "cast(valid_from as string)", "cast(valid_to as string)")
    at = lambda h: f"1970-01-01 {h:02}:00:00"
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, 1, "free", at(0), at(6)), (1, 2, "paid", at(6), at(6)), (1, 3, "free", at(6), at(9)), (1, 4, None, at(9), None), (2, 1, "paid", at(0), None),
    ]


def test_nearest_song_within_the_tolerance(spark):
    songs = [("S1", "Alpha ", "ANN", 100), ("S2", "alpha", "ann", 106), ("S0", "alpha", "ann", 106), ("S3", "Beta", "Bo", 50), (None, "Gamma", "Cy", 10)]
    plays = [("alpha", "Ann", 103)] * 2 + [("alpha", "Ann", 104), ("ALPHA", "ann", 110), ("Beta", "Bo", 50), ("Beta", "Bo", 47), ("Gamma", "Cy", 11), (None, "Cy", 1)]
    catalogue = spark.createDataFrame(songs, "song_id string, title string, artist_name string, duration int").selectExpr("song_id", "title", "artist_name", "cast(duration as decimal(18,0)) duration")
    events = spark.createDataFrame(plays, "song string, artist string, length int").selectExpr("song", "artist", "cast(length as decimal(18,0)) length", "'NextSong' page")
    found = recover_unmatched_plays(events, catalogue)
    got = {(r.song, int(r.length)): (r.plays, r.song_id, r.seconds_off) for r in found.collect()}
    assert got == {("alpha", 103): (2, "S0", 3), ("alpha", 104): (1, "S0", 2), ("ALPHA", 110): (1, None, None), ("Beta", 47): (1, "S3", 3), ("Gamma", 11): (1, None, None)}
    assert "CartesianProduct" not in found._jdf.queryExecution().toString() and "NestedLoop" not in found._jdf.queryExecution().toString()


def test_frequent_sequences_match_counting(spark):
    rng = random.Random(5)
    lists = {u: [rng.choice("ABCD") for _ in range(rng.randint(1, 5))] for u in range(30)}
    rows = [(u * 100 + i, u, 1, 1000 * i, "NextSong", "free", song) for u, songs in lists.items() for i, song in enumerate(songs)]
    rows += [(9000 + r[0], *r[1:]) for r in rows[:20]] + [(1, None, 1, 5, "NextSong", "free", "A"), (2, 1, 1, 5, "Home", "free", None)]
    events = spark.createDataFrame(rows, "event_id long, userid long, sessionid long, ts long, page string, level string, song_id string")
    counts = Counter(s for songs in lists.values() for s in {c for n in range(2, 6) for c in itertools.combinations(songs, n)})
    want = {(" ".join(s), len(s), n) for s, n in counts.items() if 100 * n >= 20 * len(lists)}
    assert {tuple(r) for r in behaviour.frequent_song_sequences(events, percent=20).collect()} == want
    assert behaviour.frequent_song_sequences(events.where("false")).count() == 0


def test_trouble_counts_from_the_last_relief(spark):
    pages = ["Help", "Thumbs Up", "Error", "Home", "Roll Advert", "Logout", "Logout", "Thumbs Down", "Add to Playlist", "Logout"]
    rows = [(i, 1, session, i, page, "free", None) for session in (None, 3) for i, page in enumerate(pages)]
    rows += [(100 + r[0], *r[1:]) for r in rows]
    events = spark.createDataFrame(rows, "event_id long, userid long, sessionid long, ts long, page string, level string, song_id string")
    got = behaviour.trouble_before_logout(events).collect()
    assert sorted((str(r.sessionid), r.logout_ts, r.trouble_ts, r.troubles) for r in got) == [("3", 5, 2, 2), ("None", 5, 2, 2)]


def test_sessions_end_once_over_restarts(spark, scratch):
    gap = 30 * MINUTE
    pieces = [
        [(1, 1, 10), (2, 1, 10), (3, 2, 15)],
        [(4, 1, gap + 9), (5, 1, 2 * gap + 9)],  # the second comes exactly the gap later: a new session
        [(6, None, 3 * gap)], [(7, None, 3 * gap + 9), (8, 1, 3 * gap + 9), (9, 3, 3 * gap + 10)], [(10, None, 4 * gap + 9)],
    ]
    seen = []
    for i, piece in enumerate(pieces):
        rows = spark.createDataFrame(piece, "event_id long, userid long, ts long")
        rows.coalesce(1).write.parquet(f"{scratch}/in/piece={i}")
        stream = session_ends(spark.readStream.schema(rows.schema).parquet(f"{scratch}/in/*"))
        writer = stream.writeStream.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True)
        writer.start(f"{scratch}/out", format="parquet", outputMode="append").awaitTermination()
        seen.append(sorted(tuple(r) for r in spark.read.schema(stream.schema).parquet(f"{scratch}/out").collect()))
    first, second, other, last = (1, 10, gap + 9, 2), (1, 2 * gap + 9, 2 * gap + 9, 1), (2, 15, 15, 1), (1, 3 * gap + 9, 3 * gap + 9, 1)
    assert seen == [sorted(x) for x in ([], [first, other], [first, other], [first, second, other], [first, second, other, last])]


def test_mart_has_every_play_once(spark, scratch, warehouse):
    log_root, song_root = write_delivery(scratch)
    warehouse.full_refresh(Delivery.from_files(spark, log_root, song_root, JSONPATHS))
    for _ in range(2):  # publishing again replaces the mart
        mart = warehouse.publish_plays_mart()
        assert sorted(r.songplay_id for r in mart.collect()) == list(range(warehouse.count("songplays")))
    assert {(r.song_id, r.artist_location) for r in mart.collect()} == {("SO1", "Memphis"), ("SO2", ""), ("SO3", "")}
    stored = spark.sql(f"SHOW PARTITIONS {warehouse.qualified('plays_mart')}").collect()
    assert {r[0] for r in stored} == {"year=2018/month=11", "year=2018/month=12"}


def test_erased_users_leave_what_a_refresh_without_them_gives(spark, scratch, warehouse):
    lines = [*EVENT_LINES, '{"page":"Cancellation Confirmation","userId":"2","ts":1541307600000}']
    log_root, song_root = write_delivery(f"{scratch}/all", lines)
    warehouse.full_refresh(Delivery.from_files(spark, log_root, song_root, JSONPATHS))
    removed = {r.table_name: r.removed for r in warehouse.erase_users(star.cancelled_users).collect()}
    assert removed == {"staging_events": 4, "users": 2, "songplays": 1, "time": 4, "staging_songs": 0, "songs": 0, "artists": 0}
    log_root, song_root = write_delivery(f"{scratch}/rest", [x for x in lines if '"userId":"2"' not in x])
    other = Warehouse(spark, f"{scratch}/other", warehouse.database + "_other", 4)
    other.create_database()
    other.full_refresh(Delivery.from_files(spark, log_root, song_root, JSONPATHS))
    for name in ALL_TABLES:
        left, right = (w.table(name).drop("songplay_id") for w in (warehouse, other))
        assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty(), name
    assert {r.removed for r in warehouse.erase_users(star.cancelled_users).collect()} == {0}


def test_archive_keeps_each_event_once(spark, warehouse):
    line = lambda ts, page: f'{{"ts":{ts},"page":"{page}"}}'
    day = 86_400_000
    rows = [("log/1970/01/02/a.json", line(day, "A")), ("log/1970/01/05/retry/a.json", line(day, "A")), ("log/1970/01/04/b.json", line(day + 1, "B")), ("log/1970/01/04/b.json", '{"page":"C"}')]
    lines = spark.createDataFrame([(p, i, text) for i, (p, text) in enumerate(rows)], "file_path string, line_no int, line string")
    for _ in range(2):
        report = sorted((str(r.event_day), r.events, r.late, str(r.complete_on)) for r in warehouse.archive_events(lines, JSONPATHS).collect())
        assert report == [("1970-01-02", 2, 1, "1970-01-04"), ("None", 1, 0, "1970-01-04")]
        assert warehouse.count("event_archive") == 3
