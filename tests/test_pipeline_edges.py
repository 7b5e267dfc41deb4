"""Hand-built edge cases: rounding before the lookup, repeated lines, same-second keys, catalogue
fan-out, byte cuts, type failures, NOT NULL guards, replace safety and export rules.

All names, titles and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from starload.functions.columns import truncate_bytes
from starload.operators import quality, reports, star, writers
from starload.plans import jobs, queries
from starload.schemas import RAW_LOG, RAW_SONGS
from starload.sources.raw import DEFAULT_LOG_PATHS, LogSource, SongSource
from starload.sources.staging import stage_events, stage_songs

F1 = "log_data/2018/11/2018-11-01-events.json"
F4 = "log_data/2018/11/2018-11-04-events.json"


def line(src, ts, sid, uid, level, page, song, artist, length, gender="F"):
    return (src, artist, "Logged In", "Ann", gender, 0, "Lee", length, level, "Town, ST", "PUT", page, 1.5e12, sid,
            song, 200, ts, "agent", uid)


EVENTS = [
    line(F1, 1541030400796, 7, "1", "free", "NextSong", "Alpha", "Ann", 199.6),
    line(F1, 1541030400796, 7, "1", "free", "NextSong", "Alpha", "Ann", 199.6),  # exact repeat
    line(F1, 1541030400900, 7, "1", "free", "NextSong", "Alpha", "Bob", 100.5),  # same second, same key
    line(F1, 1541034000000, 7, "1", "paid", "NextSong", "Beta", "Ann", 300.0),  # catalogue fan-out
    line(F1, 1541037600000, 8, "2", "free", "NextSong", "Delta", "Zed", 10.0),  # no match
    line(F1, 1541041200000, 9, "", "free", "Home", None, None, None),  # empty id becomes NULL
    line(F4, 1541289600000, 10, "2", "free", "NextSong", "Alpha", "Ann", 200.4),  # a Sunday
]

SONGS = [
    ("song_data/1.json", 1, "A1", "Ann", None, None, "", "S1", "Alpha", 200.4, 2000),
    ("song_data/2.json", 1, "A2", "Bob", None, None, "", "S2", "Alpha", 100.5, 2001),
    ("song_data/3.json", 1, "A1", "Ann", None, None, "", "S3", "Beta", 300.0, 2002),
    ("song_data/4.json", 1, "A1", "Ann", None, None, "", "S3", "Beta", 300.0, 2002),  # delivered twice
    ("song_data/5.json", 1, "A3", "Cy", None, None, "", "S4", "Gamma", 50.0, 0),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(EVENTS, RAW_LOG), spark.createDataFrame(SONGS, RAW_SONGS)


def test_fact_keeps_fan_out_and_same_second_keys(spark, raw):
    ev, so = stage_events(raw[0]), stage_songs(raw[1])
    fact = star.songplays(ev, so).collect()
    assert len(fact) == 6  # 5 distinct plays, Beta matched twice
    keys = {r.songplay_id for r in fact}
    assert len(keys) == 4
    first = [r for r in fact if r.songid == "S1"]
    assert first and first[0].songplay_id == "afd6fc439e684ff7b9ea606641018f8f"
    assert first[0].start_time == dt.datetime(2018, 11, 1, 0, 0, 0)
    assert sum(1 for r in fact if r.songid is None) == 1


def test_popularity_matches_hand_totals(spark, raw):
    ev, so = stage_events(raw[0]), stage_songs(raw[1])
    day1 = ev.where(F.col("ds") == dt.date(2018, 11, 1))
    top = reports.song_popularity(star.songplays(day1, so), star.songs(so)).collect()
    assert [(r.title, int(r.total_duration)) for r in top] == [("Beta", 600), ("Alpha", 301)]


def test_dimensions_and_time_parts(spark, raw):
    ev, so = stage_events(raw[0]), stage_songs(raw[1])
    assert star.users(ev).count() == 3  # user 1 free and paid, user 2
    assert star.songs(so).count() == 4
    assert star.artists(so).count() == 3
    t = star.time_dimension(star.songplays(ev, so)).collect()
    assert {(r.week, r.weekday) for r in t} == {(44, "4"), (44, "0")}
    assert all(r.month == "11" for r in t)


def test_truncation_cuts_on_character_boundary(spark):
    df = spark.createDataFrame([("a" + "é" * 200,), ("short",), (None,)], "s string")
    out = df.select(truncate_bytes("s").alias("t")).select(F.octet_length("t"), F.char_length("t")).collect()
    assert tuple(out[0]) == (255, 128)
    assert tuple(out[1]) == (5, 5)


def test_bad_userid_fails_the_load(spark):
    bad = [line(F1, 1541030400796, 7, "abc", "free", "NextSong", "A", "B", 1.0)]
    with pytest.raises(Exception, match="userid"):
        stage_events(spark.createDataFrame(bad, RAW_LOG)).collect()


def test_play_without_session_fails_fact(spark):
    bad = [line(F1, 1541030400796, None, "1", "free", "NextSong", "A", "B", 1.0)]
    so = stage_songs(spark.createDataFrame(SONGS, RAW_SONGS))
    with pytest.raises(Exception, match="sessionid"):
        star.songplays(stage_events(spark.createDataFrame(bad, RAW_LOG)), so).collect()


def test_replace_validates_before_removing(spark, raw, scratch):
    ev, so = stage_events(raw[0]), stage_songs(raw[1])
    good = star.songplays(ev, so)
    writers.write_table(good, scratch, "songplays")
    broken = good.withColumn("userid", F.lit(None).cast("int"))
    with pytest.raises(Exception):
        writers.write_table(broken, scratch, "songplays")
    assert writers.read_table(spark, scratch, "songplays").count() == 6
    writers.write_table(good.limit(0), scratch, "songplays")
    assert writers.read_table(spark, scratch, "songplays").count() == 0


def test_export_lines_and_existing_folder(spark, scratch):
    rows = spark.createDataFrame([("b|x", 5), (None, 7), ("a", 5)], "title string, total_duration long")
    folder = os.path.join(scratch, "2018-11-01")
    writers.export_delimited(rows, folder, reports.popularity_order())
    lines = [(r.line_number, r.line) for r in writers.numbered_lines(spark, folder).orderBy("line_number").collect()]
    assert lines == [(1, "|7"), (2, "a|5"), (3, "b|x|5")]
    with pytest.raises(Exception):
        writers.export_delimited(rows, folder, reports.popularity_order())
    writers.export_delimited(rows, folder, reports.popularity_order(), overwrite=True)


def test_quality_rules_count_exactly(spark):
    users = spark.createDataFrame([(1, "a", "b", "X", "trial"), (2, "a", "b", "F", "trial"), (3, "a", "b", "X", None),
                                   (4, "a", "b", "X", "Paid")], "userid int, first_name string, last_name string, "
                                                                "gender string, level string")
    row = quality.count_violations(users, quality.user_domains()()).collect()[0]
    assert (row.observed, row.passed) == (2, False)
    times = spark.createDataFrame([(dt.datetime(2018, 10, 28),), (dt.datetime(2018, 10, 29),),
                                   (dt.datetime(2018, 12, 31),)], "start_time timestamp_ntz")
    t = star.time_dimension(times)
    assert quality.count_violations(t, quality.time_week()()).collect()[0].observed == 2
    songs = spark.createDataFrame([("s", 0.4), ("t", 3000.5), ("u", 0.5), ("v", 3000.4), ("w", None)],
                                  "song_id string, duration double")
    staged = songs.select(F.col("duration").cast("decimal(18,0)").alias("duration"))
    assert quality.count_violations(staged, quality.song_duration()()).collect()[0].observed == 2
    with pytest.raises(quality.QualityError, match="user_domains"):
        quality.enforce(quality.run_checks({"users": users}))


def test_sql_checks_fail_on_empty_and_null(spark):
    report = {r.check_name: (r.observed, r.passed) for r in quality.sql_checks(spark, {
        "zero": "SELECT 0", "one": "SELECT 1", "null": "SELECT CAST(NULL AS INT)", "empty": "SELECT 1 WHERE 1 = 0",
    }).collect()}
    assert report == {"zero": ("0", True), "one": ("1", False), "null": (None, False), "empty": (None, False)}


def test_json_round_trip_with_path_mapping(spark, scratch):
    keys = [p[2:] for p in DEFAULT_LOG_PATHS]
    by_day = {}
    for row in EVENTS:
        src, *values = row
        by_day.setdefault(src, []).append(dict(zip(keys, values)))
    for src, objs in by_day.items():
        path = os.path.join(scratch, src)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            for o in objs:
                o = {k: (str(v) if k == "userId" else v) for k, v in o.items()}
                fh.write(json.dumps(o) + "\n")
    src = LogSource(scratch, format="json", key_paths=DEFAULT_LOG_PATHS)
    got = stage_events(src.read_day(spark, dt.date(2018, 11, 1)))
    want = stage_events(spark.createDataFrame([e for e in EVENTS if e[0] == F1], RAW_LOG))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    with pytest.raises(Exception):
        src.read_day(spark, dt.date(2018, 11, 2)).collect()


def test_daily_run_gate_blocks_export(spark, scratch):
    # made-up log where the only listener has an invalid level and gender, so the users rule fails
    bad = [line(F1, 1541030400796, 7, "1", "trial", "NextSong", "Alpha", "Ann", 200.4, gender="X")]
    logs_dir = os.path.join(scratch, "raw")
    spark.createDataFrame(bad, RAW_LOG).write.parquet(os.path.join(logs_dir, "log_events.parquet"))
    spark.createDataFrame(SONGS, RAW_SONGS).write.parquet(os.path.join(logs_dir, "song_files.parquet"))
    target = os.path.join(scratch, "wh")
    result = jobs.daily_run(spark, LogSource(os.path.join(logs_dir, "log_events.parquet")),
                            SongSource(os.path.join(logs_dir, "song_files.parquet")), target,
                            os.path.join(target, "exports"), dt.date(2018, 11, 1))
    assert not result.passed and result.export_folder is None
    assert not os.path.exists(jobs.export_folder(os.path.join(target, "exports"), dt.date(2018, 11, 1)))


def test_exports_of_other_dates_stay(spark, scratch):
    for day in ("2018-11-01", "2018-11-02", "2018-11-02"):
        jobs.export_reports(spark.sql(f"select date'{day}' ds, 1 rank, 'title' title, 5 total_duration"), f"{scratch}/exports",
                            [dt.date.fromisoformat(day)])
    assert {(r.folder, r.content) for r in jobs.exported_files(spark, f"{scratch}/exports").collect()} == {
        ("songpopularity_2018-11-01", "title|5\n"), ("songpopularity_2018-11-02", "title|5\n")}


def test_create_tables_twice_changes_nothing(spark, scratch):
    from starload.operators import writers

    assert writers.create_tables(spark, f"{scratch}/made") and not writers.create_tables(spark, f"{scratch}/made")


def test_sample_does_not_depend_on_partitions(spark, sf_small):
    from starload.operators import approx

    raw = spark.read.parquet(f"{sf_small}/log_events.parquet")
    first, again = (approx.sample_plays_per_file(df, 0.1).collect() for df in (raw, raw.repartition(7)))
    assert first and sorted(first, key=str) == sorted(again, key=str)


def test_rank_without_edges_is_empty(spark):
    from starload.operators import graph

    assert graph.pagerank(spark.createDataFrame([], "src string, dst string, w double")).count() == 0


def test_an_id_ending_in_a_newline_is_bad(spark):
    from starload.functions.columns import strict_int

    with pytest.raises(Exception, match="cannot convert"):
        spark.createDataFrame([("12\n",)], "id string").select(strict_int("id", "id")).collect()


def test_gate_stores_the_report_and_names_every_failed_check(spark, scratch):
    empty = {"users": spark.createDataFrame([], "userid int, level string, gender string")}
    reports_ = {"suite": quality.run_checks(empty), "rows": quality.has_rows(empty),
                "sql": quality.sql_checks(spark, {"has_rows": "SELECT userid FROM users"}, empty)}
    for name, report in reports_.items():
        with pytest.raises(quality.QualityError, match="has_rows"):
            jobs.gate(spark, report, scratch, name)
        assert spark.read.parquet(f"{scratch}/{name}").where("not passed").count() == 1


def test_sql_checks_leave_the_callers_views(spark):
    spark.range(3).createOrReplaceTempView("users")
    assert quality.sql_checks(spark, {"none": "SELECT count(*) FROM users"}, {"users": spark.range(0)}).first().passed
    assert spark.table("users").count() == 3
    spark.catalog.dropTempView("users")


def test_strict_staging_names_the_file_with_bad_values(spark, scratch):
    bad = [line(F4, 1541289600000, None, "1", "free", "Home", None, None, None)]
    with pytest.raises(ValueError, match="2018-11-04"):
        jobs.stage_log(spark, spark.createDataFrame(bad, RAW_LOG), scratch, strict=True)


def test_a_line_sent_again_does_not_win_over_its_equal(spark):
    """Two plays of one moment: the first file's line comes again in the second file and keeps its first date."""
    from starload.operators import listeners

    a = line(F1, 1541030400796, 7, "1", "free", "NextSong", "Alpha", "Ann", 199.6)
    b = line(F4, 1541030400796, 7, "1", "paid", "NextSong", "Alpha", "Ann", 199.6)
    days = [stage_events(spark.createDataFrame(rows, RAW_LOG)) for rows in ([a], [b, (F4, *a[1:])])]
    lines = listeners.latest_lines(days[0])
    for _ in range(2):
        lines = listeners.merge_latest_lines(lines, days[1])
        assert [r.level for r in listeners.latest_user_rows(lines).collect()] == ["paid"]


@pytest.mark.parametrize("paths", [None, DEFAULT_LOG_PATHS])
def test_malformed_json_keeps_the_staged_table(spark, raw, scratch, paths):
    jobs.stage_log(spark, raw[0], f"{scratch}/tables")
    os.makedirs(f"{scratch}/log_data/2018")
    with open(f"{scratch}/log_data/2018/2018-11-01-events.json", "w") as f:  # deliberately broken
        f.write('{"page": "Home"}\n{"page": \n')
    with pytest.raises(Exception):
        jobs.stage_log(spark, LogSource(scratch, format="json", key_paths=paths).read(spark), f"{scratch}/tables")
    assert writers.read_table(spark, f"{scratch}/tables", "staging_events").count() == len(EVENTS)
