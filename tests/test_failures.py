"""Failure and lifecycle cases of the loads and the warehouse jobs (records made up for the tests)."""

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from golden import EVENT_LINES, JSONPATHS, SONG_DOCS, write_delivery
from starforge import jobs
from starforge.functions.coerce import plain_number, whole_number
from starforge.plans import quality
from starforge.plans.warehouse import Warehouse
from starforge.sources.delivery import Delivery
from starforge.sources.json_load import load_json_auto, load_json_paths, parse_with_problems
from starforge.streaming.incremental import stream_new_rows, stream_staging_events


def _wh(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", "case_" + uuid.uuid4().hex[:10], 4)
    wh.create_database()
    return wh


def _lines(spark, lines):
    return spark.createDataFrame([("f.json", i + 1, l) for i, l in enumerate(lines)], "file_path string, line_no int, line string")


def _paths(spark):
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(JSONPATHS)], "position int, path string")


@pytest.mark.parametrize("bad", [
    '{"page":"Home","ts":1',           # truncated object
    '["not", "an", "object"]',         # valid JSON, not an object
    '{"page":"Home","userId":"abc","ts":1}',   # user id that does not convert
    '{"page":"Home","length":"long","ts":1}',  # length that does not convert
    '{"page":"Home","sessionId":1.5,"ts":1}',  # fractional integer
    '{"page":"Home","sessionId":1.0000000000000000000001,"ts":1}',  # a fraction too small for a cast
    '{"page":"Home","ts":1} trailing',  # text after the object
    '{"page":"Home","ts":1}{"page":"Help","ts":2}',  # two objects
    '{"page":"Home","ts":1},{"page":"Help","ts":2}',
])
def test_bad_line_fails_load_and_writes_nothing(spark, scratch, bad):
    wh = _wh(spark, scratch)
    wh.create_table("staging_events")
    staged = load_json_paths(_lines(spark, EVENT_LINES + [bad]), _paths(spark))
    with pytest.raises(Exception):
        wh.insert("staging_events", staged)
    assert wh.count("staging_events") == 0


def test_accepted_spellings(spark):
    lines = ['{"userId":" 7 ","sessionId":"3","itemInSession":2.0,"length":"-90.5","registration":"1.5E3","ts":"1000"}',
             '   ', '', '  {"userId":"","length":""}  ']
    rows = load_json_paths(_lines(spark, lines), _paths(spark)).collect()
    assert len(rows) == 2
    a, b = rows
    assert (a.userid, a.sessionid, a.itemInSession, int(a.length), int(a.registration), a.ts) == (7, 3, 2, -90, 1500, 1000)
    assert b.userid is None and b.length is None


def test_unicode_blank_lines_are_skipped_and_fractions_cut(spark):
    lines = ["\u3000", "\x0b", '{"length":200.9999999999999999999,"registration":"-0.99999999999999999999"}']
    rows = load_json_paths(_lines(spark, lines), _paths(spark)).collect()
    assert [(int(r.length), int(r.registration)) for r in rows] == [(200, 0)]


@pytest.mark.parametrize("blank", ["", " \n"])
def test_blank_catalogue_document_fails_load(spark, scratch, blank):
    wh = _wh(spark, scratch)
    wh.create_table("staging_songs")
    docs = spark.createDataFrame([("a.json", '{"song_id":"S1"}'), ("b.json", blank)], "file_path string, body string")
    with pytest.raises(Exception):
        wh.insert("staging_songs", load_json_auto(docs))
    assert wh.count("staging_songs") == 0


def test_jsonpath_count_mismatch_rejected_before_reading(spark):
    short = spark.createDataFrame([(1, "$.artist")], "position int, path string")
    with pytest.raises(ValueError):
        load_json_paths(_lines(spark, EVENT_LINES), short)


def test_catalogue_value_that_does_not_convert(spark):
    docs = spark.createDataFrame([("a.json", '{"song_id":"S","year":"soon"}')], "file_path string, body string")
    with pytest.raises(Exception):
        load_json_auto(docs).collect()


def test_null_user_on_matched_play_fails_fact_write(spark, scratch):
    anon = '{"page":"NextSong","userId":"","level":"free","song":"Alpha","artist":"Ann Trio","length":200.4,"sessionId":10,"ts":1541289600000}'
    log_root, song_root = write_delivery(scratch, EVENT_LINES + [anon])
    wh = _wh(spark, scratch)
    wh.reset()
    wh.load_staging(Delivery.from_files(spark, log_root, song_root, JSONPATHS))
    with pytest.raises(Exception):
        wh.insert("songplays", wh.build("songplays"))
    assert wh.count("songplays") == 0
    report = {(r.table_name, r.column_name): r.violations for r in quality.not_null_report(
        {n: wh.build(n) for n in ("songplays", "users", "songs", "artists", "time")}).collect()}
    assert report[("songplays", "user_id")] == 1
    assert report[("users", "user_id")] == 0


def test_create_twice_and_drop_missing(spark, scratch):
    wh = _wh(spark, scratch)
    wh.drop_table("songplays")  # absent: no error
    wh.create_table("staging_events")
    wh.create_table("staging_events")  # IF NOT EXISTS
    wh.create_table("users")
    with pytest.raises(Exception):
        wh.create_table("users")


def test_empty_staging_gives_empty_star(spark, scratch):
    wh = _wh(spark, scratch)
    wh.reset()
    wh.populate_star()
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    assert set(counts.values()) == {0}
    assert quality.tables_with_duplicates(wh.star_tables()).first()["n_tables"] == 0


def test_rerun_doubles_and_keeps_ids_unique(spark, scratch):
    log_root, song_root = write_delivery(scratch)
    d = Delivery.from_files(spark, log_root, song_root, JSONPATHS)
    wh = _wh(spark, scratch)
    first = {r.table_name: r.row_count for r in wh.full_refresh(d).collect()}
    second = {r.table_name: r.row_count for r in wh.run_etl(d).collect()}
    assert second == {k: 2 * v for k, v in first.items()}
    ids = [r.songplay_id for r in wh.table("songplays").collect()]
    assert len(ids) == len(set(ids)) == 8 and sorted(ids) == list(range(8))
    # songplay_id stays unique; users, songs, artists and time now repeat every key.
    assert quality.tables_with_duplicates(wh.star_tables()).first()["n_tables"] == 4
    # A full refresh afterwards leaves exactly one run's rows again.
    again = {r.table_name: r.row_count for r in wh.full_refresh(d).collect()}
    assert again == first


def test_restart_after_partial_refresh(spark, scratch):
    log_root, song_root = write_delivery(scratch)
    d = Delivery.from_files(spark, log_root, song_root, JSONPATHS)
    wh = _wh(spark, scratch)
    wh.reset()
    wh.load_staging(d)
    wh.populate_star(only=("songplays",))
    counts = {r.table_name: r.row_count for r in wh.full_refresh(d).collect()}
    assert counts["songplays"] == 4 and counts["staging_events"] == 8 and counts["time"] == 7


def test_top_k_limits_to_five_by_count_then_key(spark):
    rows = [("k%d" % i,) for i in range(8) for _ in range(2)] + [("k9",)] * 3 + [(None,)] * 2
    df = spark.createDataFrame(rows, "k string")
    top = [tuple(r) for r in quality.top_repeated_keys(df, "k").collect()]
    assert top == [("k9", 3), (None, 2), ("k0", 2), ("k1", 2), ("k2", 2)]


def test_insert_binds_by_name(spark, scratch):
    wh = _wh(spark, scratch)
    wh.create_table("users")
    df = spark.createDataFrame([("paid", "F", "L", "Fi", 5)], "level string, gender string, last_name string, first_name string, user_id int")
    wh.insert("users", df)
    wh.insert("users", df)
    assert [tuple(r) for r in wh.table("users").collect()] == [(5, "Fi", "L", "F", "paid")] * 2


def test_streamed_rows_join_batch_rows(spark, scratch):
    log_root, _ = write_delivery(scratch)
    wh = _wh(spark, scratch)
    wh.create_table("staging_events")
    batch = load_json_paths(_lines(spark, EVENT_LINES), _paths(spark))
    wh.insert("staging_events", batch)
    once = wh.count("staging_events")
    for _ in range(2):  # the second run finds no new files
        stream_staging_events(wh, log_root, JSONPATHS, f"{scratch}/progress", files_per_trigger=1).awaitTermination()
        wh.refresh("staging_events")
        assert wh.count("staging_events") == 2 * once
    wh.insert("staging_events", batch)
    assert wh.count("staging_events") == 3 * once
    wh.reset()
    assert wh.count("staging_events") == 0


def test_filters_do_not_parse_lines_again(spark):
    events = load_json_paths(_lines(spark, EVENT_LINES), _paths(spark))
    plays = events.where("page = 'NextSong' and song is not null and length > 0")
    assert plays._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_each_line_is_checked_once(spark):
    events = load_json_paths(_lines(spark, EVENT_LINES), _paths(spark))
    assert events._jdf.queryExecution().optimizedPlan().toString().count("raise_error(") == 1


def test_damaged_lines_give_no_values(spark):
    damaged = ['{"ts":1}{"ts":2}', '{"ts":1},{"ts":2}', '{"ts":1}],[{"ts":2}', '{"ts":1} }']
    rows = parse_with_problems(_lines(spark, [*damaged, '{"ts":3}', "{}"]), _paths(spark)).sort("line_no").collect()
    assert [(r.reason, r.ts) for r in rows] == [("malformed", None)] * 4 + [(None, 3), (None, None)]


def test_exponents_convert_exactly(spark):
    given = ["1.540919166796E12", "-2.9E0", "0E999", "0E19", "999999999999999999E0", "1E18", "1.2345678901234567891E3", "15E-1"]
    want = [1540919166796, -2, 0, 0, 999999999999999999, None, 1234, 1]
    plain = spark.createDataFrame(list(enumerate(given)), "i int, t string").select("i", plain_number(F.col("t")).alias("p"))
    rows = plain.select("i", whole_number(F.col("p"), T.DecimalType(18, 0)).alias("n")).sort("i").collect()
    assert [r.n for r in rows] == want


def test_numbers_of_any_length_keep_their_whole_part(spark):
    shapes = [(whole, fraction) for whole in (1, 3, 4, 5, 13, 14, 17) for fraction in (1, 3, 12, 13, 17, 30)]
    texts = [f"{'7' * w}.{'9' * f}" for w, f in shapes]
    lines = [f'{{"page":"Home","ts":{i},"length":{t},"registration":{t}E0}}' for i, t in enumerate(texts)]
    rows = load_json_paths(_lines(spark, lines), _paths(spark)).sort("ts").collect()
    want = [int("7" * w) for w, _ in shapes]
    assert [r.length for r in rows] == want and [r.registration for r in rows] == want


def test_unusual_spellings_of_numbers_convert_or_fail(spark):
    given = ['"5"', '" 5 "', "5.0", "5E0", '""', '"+5"', '"05"', '"5."', "5.5", '"  "', "2147483648"]
    lines = [f'{{"ts":{i},"sessionId":{g}}}' for i, g in enumerate(given)]
    rows = parse_with_problems(_lines(spark, lines), _paths(spark)).sort("line_no").collect()
    assert [r.sessionid for r in rows] == [5, None, 5, 5, *[None] * 7]
    assert [r.reason is None for r in rows] == [True, False, True, True, True, *[False] * 6]


def test_many_small_files_are_one_batch(spark, scratch):
    # Events made up for the test.
    lines = [(f"{i}.json", f'{{"userId":"{i}","level":"free","ts":{i}}}') for i in range(70)]
    os.makedirs(f"{scratch}/log")
    for name, line in lines:
        with open(f"{scratch}/log/{name}", "w") as f:
            f.write(line)
    wh = _wh(spark, scratch)
    query = stream_new_rows(wh, "users", f"{scratch}/log", JSONPATHS, f"{scratch}/progress")
    query.awaitTermination()
    assert [p.batchId for p in query.recentProgress if p.numInputRows] == [0]
    wh.refresh("users")
    assert wh.count("users") == 70


def test_table_that_breaks_a_rule_is_reported(spark, scratch):
    anon = '{"page":"NextSong","userId":"","song":"Alpha","artist":"Ann Trio","length":200,"ts":1541289600000}'
    song = '{"song_id":"S1","artist_id":"A1","title":"Alpha","artist_name":"Ann Trio","duration":200}'
    docs = spark.createDataFrame([("a.json", song)], "file_path string, body string")
    for table, rows in (("log_lines", _lines(spark, [anon])), ("song_docs", docs), ("log_jsonpaths", _paths(spark))):
        rows.write.parquet(f"{scratch}/{table}.parquet")
    with pytest.warns(UserWarning, match="songplays was not written"):
        report = jobs.enforce_not_null(spark, scratch)
    assert [tuple(r) for r in report.where("violations > 0").collect()] == [("songplays", "user_id", 1)]


def test_hot_user_is_combined_before_the_shuffle(spark, scratch):
    log_root, song_root = write_delivery(scratch)
    wh = _wh(spark, scratch)
    wh.full_refresh(Delivery.from_files(spark, log_root, song_root, JSONPATHS))
    plays = wh.unbucketed("songplays")
    assert plays.exceptAll(wh.table("songplays")).isEmpty() and plays.count() == wh.count("songplays")
    plan = plays.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and "partial_count" in plan


def test_songs_layout_sorted_within_buckets(spark, scratch):
    log_root, song_root = write_delivery(scratch)
    wh = _wh(spark, scratch)
    wh.full_refresh(Delivery.from_files(spark, log_root, song_root, JSONPATHS))

    def in_order(table, key, group):
        """Whether keys ascend over the files of each group, taken by name: Spark may read them in another order."""
        files = {}
        for name, value in wh.table(table).select(F.input_file_name(), key).collect():
            files.setdefault(name, []).append(value)
        groups = {}
        for name in sorted(files):
            groups.setdefault(group(name), []).extend(files[name])
        return all(keys == sorted(keys) for keys in groups.values())

    assert in_order("songs", "song_id", lambda name: re.search(r"_(\d{5})\.", name)[1])
    assert in_order("users", "user_id", lambda name: "all") and in_order("artists", "artist_id", lambda name: "all")


@pytest.mark.parametrize("name", ["scan_table", "distinct_rows", "build_songs", "build_artists"])
def test_catalogue_jobs_do_not_read_the_event_log(spark, scratch, name):
    docs = spark.createDataFrame([("a.json", '{"song_id":"S1","artist_id":"A1"}')], "file_path string, body string")
    for table, rows in (("log_lines", _lines(spark, ["not JSON"])), ("song_docs", docs), ("log_jsonpaths", _paths(spark))):
        rows.write.parquet(f"{scratch}/{table}.parquet")
    assert getattr(jobs, name)(spark, scratch).count() > 0
