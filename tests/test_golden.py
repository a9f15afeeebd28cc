import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from golden import JSONPATHS, write_delivery
from starforge.plans import quality
from starforge.plans.warehouse import Warehouse
from starforge.sources.delivery import Delivery


@pytest.fixture(scope="module")
def golden(spark):
    scratch = tempfile.mkdtemp(prefix="starforge-golden-")
    log_root, song_root = write_delivery(scratch)
    wh = Warehouse(spark, f"{scratch}/wh", "golden_" + scratch.rsplit("-", 1)[-1].lower(), 4)
    wh.create_database()
    counts = wh.full_refresh(Delivery.from_files(spark, log_root, song_root, JSONPATHS))
    return wh, {r["table_name"]: r["row_count"] for r in counts.collect()}


def test_row_counts(golden):
    _, counts = golden
    assert counts == {
        "staging_events": 8, "staging_songs": 5, "songplays": 4, "users": 4, "songs": 4,
        "artists": 4, "time": 7,
    }


def test_songplays(golden):
    wh, _ = golden
    rows = sorted(
        (r.songplay_id, r.start_time, r.user_id, r.level, r.song_id, r.artist_id, r.session_id)
        for r in wh.table("songplays").collect()
    )
    assert rows == [
        (0, dt.datetime(2018, 11, 4, 0, 0), "1", "free", "SO1", "AR1", 10),
        (1, dt.datetime(2018, 11, 4, 2, 0), "2", "free", "SO1", "AR1", 13),
        (2, dt.datetime(2018, 12, 31, 0, 0), "1", "paid", "SO2", "AR2", 11),
        (3, dt.datetime(2018, 12, 31, 0, 0), "1", "paid", "SO3", "AR2", 11),
    ]


def test_dimensions(golden):
    wh, _ = golden
    users = sorted((r.user_id, r.first_name, r.level) for r in wh.table("users").collect())
    assert users == [(1, "Ada", "free"), (1, "Ada", "paid"), (2, "Ben", "free"), (3, "Cal", "paid")]
    songs = sorted(tuple(r) for r in wh.table("songs").collect())
    assert songs == [
        ("SO1", "Alpha", "AR1", 2001, Decimal(200)), ("SO2", "Beta", "AR2", 0, Decimal(180)),
        ("SO3", "Beta", "AR2", 1999, Decimal(180)), ("SO4", "Gamma", "AR3", 0, None),
    ]
    artists = sorted(tuple(r) for r in wh.table("artists").collect())
    assert artists == [
        ("AR1", "Ann Trio", "Memphis", Decimal(35), Decimal(-90)),
        ("AR2", "Bo Band", "", None, None),
        ("AR2", "Bo Band", "Leeds", None, None),
        ("AR3", "Cy", None, None, None),
    ]


def test_time(golden):
    wh, _ = golden
    rows = {r.start_time: tuple(r)[1:] for r in wh.table("time").collect()}
    for h in range(5):
        assert rows[dt.datetime(2018, 11, 4, h)] == (h, 4, 44, 11, 2018, 0)
    assert rows[dt.datetime(2018, 12, 31)] == (0, 31, 1, 12, 2018, 1)
    assert rows[dt.datetime(2021, 1, 1)] == (0, 1, 53, 1, 2021, 5)
    assert len(rows) == 7


def test_staged_values(golden):
    wh, _ = golden
    ev = {(r.ts): r for r in wh.table("staging_events").collect()}
    assert ev[1541289600123].registration == Decimal(1540919166796)
    assert ev[1541289600123].length == Decimal(200)
    assert ev[1609459200000].userid is None
    assert ev[1541300400000].userid == 3


def test_duplicate_reports(golden):
    wh, _ = golden
    star = wh.star_tables()
    report = sorted(tuple(r) for r in quality.duplicate_key_report(star).collect())
    assert report == [("artists", "artist_id", "AR2", 2), ("users", "user_id", "1", 2)]
    assert quality.tables_with_duplicates(star).first()["n_tables"] == 2


def test_integrity_and_rerun(golden):
    wh, _ = golden
    checks = {r.check_name: r.orphans for r in quality.star_integrity_check(
        wh.table("songplays"), wh.table("time"), wh.table("users"), wh.table("songs"), wh.table("artists")
    ).collect()}
    assert checks == {"time": 0, "users": 0, "songs": 0, "artists": 0}
