"""Late devices, growing catalogues, damaged files, releases and charts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil

import pandas as pd
import pytest

from starload.operators import listeners, quality, writers
from starload.plans import jobs, releases
from starload.schemas import RAW_LOG, RAW_SONGS
from starload.sources.raw import LogSource, SongSource, read_json_lines, sort_json_lines
from starload.sources.staging import stage_events
from starload.streaming import charts
from tests.test_pipeline_edges import SONGS, line
from tests.test_repeated_runs import DAYS, play


@pytest.fixture
def sources(spark, scratch):
    spark.createDataFrame(SONGS, RAW_SONGS).write.parquet(f"{scratch}/songs")

    def write(rows):
        spark.createDataFrame(rows, RAW_LOG).write.parquet(f"{scratch}/log")
        return LogSource(f"{scratch}/log"), SongSource(f"{scratch}/songs")
    return write


def table(spark, target, name="songplays"):
    return sorted(map(str, writers.read_table(spark, target, name).collect()))


OFFLINE = [play(1, "1", level="free"), play(1, "1", level="free"), play(2, "1", late=1, level="free"),  # sent three times
           play(2, "1", second=9, level="paid"), play(3, "1", second=9, level="free"), play(3, "8", level="trial")]


def test_readers_keep_the_last_release_that_passed(spark, scratch, sources):
    logs, songs = sources([play(1, "1"), play(2, "1", level="trial", gender="X"), play(2, "2"), play(3, "1")])
    seen = releases.release_days(spark, logs, songs, f"{scratch}/wh", DAYS).where("table_name in ('songplays', 'users')").collect()
    assert [(r.run_ds.day, r.table_name, r.release_ds.day, r.rows) for r in seen] == [
        (1, "songplays", 1, 1), (1, "users", 1, 1), (2, "songplays", 1, 1), (2, "users", 1, 1), (3, "songplays", 3, 4), (3, "users", 3, 1)]
    _, tables = releases.released(spark, f"{scratch}/wh")
    jobs.load_day(spark, logs, f"{scratch}/wh", DAYS[1])  # as by a run that stops before its checks
    assert tables["users"].count() == 1 and releases.released(spark, f"{scratch}/wh")[1]["users"].first().userid == 1
    with pytest.raises(quality.QualityError):
        releases.release_day(spark, logs, f"{scratch}/wh", DAYS[1])
    assert releases.released(spark, f"{scratch}/fresh") == (None, {})


def test_chart_changes_do_not_depend_on_batches(spark, scratch):
    titles = {"Alpha": 10, "Beta": 7, "Gamma": 5, "Delta": 5}
    catalogue = [(f"{t}.json", 1, "A", "Ann", None, None, "", t, t, float(n), 2000) for t, n in titles.items()]
    days = {1: "Gamma", 2: "Beta Delta", 3: "", 5: "Alpha Alpha Beta", 6: "Gamma Gamma Gamma"}
    os.makedirs(f"{scratch}/incoming")
    spark.createDataFrame(catalogue, RAW_SONGS).write.parquet(f"{scratch}/raw_songs")
    jobs.load_catalogue(spark, SongSource(f"{scratch}/raw_songs"), scratch)
    want, totals, chart = set(), {}, []
    for day, played in days.items():
        rows = [line(f"2018-11-0{day}-events.json", 1541030400000 + i * 1000, i, "1", "free", "NextSong", t, "Ann", float(titles[t])) for i, t in enumerate(played.split())]
        rows.append(line(f"2018-11-0{day}-events.json", 1541030400000, 0, "1", "free", "Home", None, None, None))
        spark.createDataFrame(rows, RAW_LOG).coalesce(1).write.parquet(f"{scratch}/landed/{day}")
        for t in played.split():
            totals[t] = totals.get(t, 0) + titles[t]
        now = sorted(totals, key=lambda t: (-totals[t], t))[:2]
        place = lambda t, c: c.index(t) + 1 if t in c else None
        want |= {(day, t, place(t, chart), place(t, now), totals[t]) for t in {*chart, *now} if place(t, chart) != place(t, now)}
        chart = now
    for part in ([1, 2], [3, 5, 6]):  # a stop and a restart in between
        for day in part:
            path = f"{scratch}/incoming/{day}.parquet"
            shutil.copy(glob.glob(f"{scratch}/landed/{day}/part-*")[0], path)
            os.utime(path, (10**9 + day, 10**9 + day))
        for size in (1, 2):
            got = charts.chart_changes(spark, f"{scratch}/incoming", scratch, f"{scratch}/out{size}", f"{scratch}/state{size}", k=2, files_per_batch=size)
            assert {(r.ds.day, r.title, r.previous_rank, r.rank, int(r.total_duration)) for r in got.collect()} == {w for w in want if w[0] <= part[-1]}


def test_json_lines_are_parsed_once_however_often_they_are_filtered(spark, scratch):
    spark.createDataFrame([("{}",)], "value string").write.text(f"{scratch}/log_data")
    text = spark.read.text(f"{scratch}/log_data")
    sound = sort_json_lines(text, RAW_LOG, scratch).where("reason is null and page = 'NextSong'")
    loaded = read_json_lines(spark, f"{scratch}/log_data", RAW_LOG, scratch).where("page = 'NextSong'")
    for lines in (sound, loaded):
        assert lines._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_reconciling_keeps_a_line_sent_again_once(spark, scratch):
    rows = [line(f"2018-11-0{day}-events.json", 1541030400000, 1, "1", "free", "Home", None, None, None) for day in (1, 2)]
    found = jobs.reconcile_level_history(spark, stage_events(spark.createDataFrame(rows, RAW_LOG)), scratch).orderBy("ds").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 0, 1, 0, 0), (1, 0, 0, 0, 0)]
    assert spark.read.parquet(f"{scratch}/level_lines/version=*").count() == 1
