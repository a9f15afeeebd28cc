"""Nightly loads against a full refresh, on a small delivery made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from golden import EVENT_LINES, JSONPATHS, SONG_DOCS
from starforge.plans import nightly
from starforge.plans.warehouse import Warehouse
from starforge.sources.delivery import Delivery, jsonpaths_table
from starforge.tables import ALL_TABLES

FILES = {
    "log/2018/11/04/a.json": EVENT_LINES[:3],
    "log/2018/11/05/a.json": ["  "],
    "log/2018/11/06/a.json": EVENT_LINES[3:6],
    "log/2018/11/06/retry/a.json": EVENT_LINES[1:5],
    "log/2018/11/07/a.json": EVENT_LINES[2:],
}


def warehouse(spark, folder, name):
    wh = Warehouse(spark, f"{folder}/{name}", f"{name}_{folder.rsplit('-', 1)[-1].lower()}", 4)
    wh.create_database()
    wh.reset()
    return wh


@pytest.fixture()
def delivery(spark):
    lines = spark.createDataFrame([(path, i, line) for path, lines in FILES.items() for i, line in enumerate(lines)], "file_path string, line_no int, line string")
    songs = spark.createDataFrame([(path, json.dumps(doc)) for path, doc in SONG_DOCS.items()], "file_path string, body string")
    return Delivery(lines, songs, jsonpaths_table(spark, JSONPATHS))


def until(delivery, day):
    return Delivery(delivery.log_lines.where(F.col("file_path") < f"log/2018/11/{day:02}/~"), delivery.song_docs, delivery.log_jsonpaths)


def report(rows):
    return {r.delivery_day.day: tuple(r)[1:] for r in rows.collect()}


def assert_same_tables(left, right):
    for name in ALL_TABLES:
        a, b = (w.table(name).drop("songplay_id") for w in (left, right))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    ids = [r[0] for r in left.table("songplays").select("songplay_id").collect()]
    assert len(set(ids)) == len(ids)


def test_days_one_by_one_together_and_again(spark, scratch, delivery):
    full, daily, once = (warehouse(spark, scratch, name) for name in ("full", "daily", "once"))
    full.full_refresh(delivery)
    for wh in (daily, once):
        nightly.load_catalogue(wh, delivery.song_docs)
    by_day = {day: report(nightly.incremental_refresh(daily, until(delivery, day)))[day] for day in (4, 5, 6, 7)}
    assert by_day[5] == (0, 0, 0, 0) and by_day[4][0] == 3
    assert report(nightly.incremental_refresh(once, delivery)) == by_day
    for wh in (daily, once):
        assert set(report(nightly.incremental_refresh(wh, delivery)).values()) == {(0, 0, 0, 0)}
        assert_same_tables(wh, full)


@pytest.mark.parametrize("fails_at", [("staging_events", 1), ("delivery_loads", 2)])
def test_interrupted_load_is_settled_by_the_next(spark, scratch, delivery, monkeypatch, fails_at):
    full, wh = (warehouse(spark, scratch, name) for name in ("full", "daily"))
    full.full_refresh(delivery)
    nightly.load_catalogue(wh, delivery.song_docs)
    nightly.incremental_refresh(wh, until(delivery, 4))
    insert, seen = Warehouse.insert, []

    def failing(self, name, rows, into=None):
        seen.append(name)
        if (name, seen.count(name)) == fails_at:
            raise OSError("made up for the test")
        insert(self, name, rows, into)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "insert", failing)
        with pytest.raises(OSError):
            nightly.incremental_refresh(wh, delivery)
    nightly.incremental_refresh(wh, delivery)
    assert_same_tables(wh, full)


def test_tables_filled_otherwise_are_refused(spark, scratch, delivery):
    wh = warehouse(spark, scratch, "full")
    wh.full_refresh(delivery)
    with pytest.raises(ValueError, match="unknown delivery days"):
        nightly.incremental_refresh(wh, delivery)
