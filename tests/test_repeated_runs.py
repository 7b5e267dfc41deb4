"""Jobs that are repeated, fail midway or meet late data. All log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starload.operators import quality, restatements, versions, writers
from starload.plans import jobs
from starload.schemas import RAW_LOG, RAW_SONGS
from starload.sources.raw import DEFAULT_LOG_PATHS, LogSource, SongSource
from starload.sources.staging import stage_events
from tests.test_pipeline_edges import SONGS, line

DAYS = [dt.date(2018, 11, d) for d in (1, 2, 3)]
DAY_MS, FIRST_MS = 86_400_000, 1541030400000


def play(day: int, uid: str, late: int = 0, second: int = 0, level: str = "free", gender: str = "F", page: str = "NextSong"):
    """A line in the file of 2018-11-``day`` about something that happened ``late`` days before."""
    ts = FIRST_MS + (day - 1 - late) * DAY_MS + second * 1000
    return line(f"log_data/2018/11/2018-11-{day:02}-events.json", ts, 7, uid, level, page, "Alpha", "Ann", 200.4, gender)


@pytest.fixture
def sources(spark, scratch):
    """Write a log and the catalogue as tables; returns both sources."""
    def write(name, rows):
        spark.createDataFrame(rows, RAW_LOG).write.parquet(f"{scratch}/{name}")
        if not os.path.exists(songs := f"{scratch}/songs"):
            spark.createDataFrame(SONGS, RAW_SONGS).write.parquet(songs)
        return LogSource(f"{scratch}/{name}"), SongSource(f"{scratch}/songs")
    return write


def test_a_failed_write_leaves_the_table(spark, scratch):
    rows = spark.range(100).withColumn("x", F.lit(1))
    writers.replace_table_as(rows, scratch, "numbers")
    reader = writers.read_table(spark, scratch, "numbers")
    broken = rows.withColumn("x", F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.lit(2)).cast("int")).repartition(4)
    with pytest.raises(Exception, match="stop"):
        writers.replace_table_as(broken, scratch, "numbers")
    left = versions.store(rows.withColumn("x", F.lit(2)), scratch, "numbers")  # as by a job that is killed before it publishes
    assert {r.x for r in writers.read_table(spark, scratch, "numbers").collect()} == {1}
    assert f"{scratch}/numbers/{left[0]}" in versions.unlisted(spark, scratch, "numbers")
    writers.replace_table_as(rows.limit(3), scratch, "numbers")
    assert reader.count() == 100 and writers.read_table(spark, scratch, "numbers").count() == 3  # open readers keep their rows


def test_two_writers_do_not_overwrite_each_other(spark, scratch):
    writers.replace_table_as(spark.range(1), scratch, "numbers")
    versions.publish(spark, scratch, "numbers", versions.store(spark.range(2), scratch, "numbers"), 1)
    with pytest.raises(versions.ConcurrentWriteError):
        versions.publish(spark, scratch, "numbers", versions.store(spark.range(3), scratch, "numbers"), 1)
    assert writers.read_table(spark, scratch, "numbers").count() == 2


@pytest.mark.parametrize("paths", [None, DEFAULT_LOG_PATHS])
@pytest.mark.parametrize("text", ['{"page":"a"}{"page":"b"}', '{"page":"a"},{"page":"b"}', '{"page":"a"} rest', '{"page":"a"}] rest',
                                  '[{"page":"a"}]', "5", "null", '"a"'])
def test_lines_that_are_not_one_object_fail(spark, scratch, paths, text):
    os.makedirs(f"{scratch}/log_data")
    with open(f"{scratch}/log_data/2018-11-01-events.json", "w") as f:  # deliberately broken second line
        f.write('{"page": "Home"}\n\n' + text + "\n")
    with pytest.raises(Exception, match="malformed JSON line in log_data/2018-11-01-events.json"):
        LogSource(scratch, format="json", key_paths=paths).read(spark).count()


def test_a_repeated_backfill_takes_old_rows_back(spark, scratch, sources):
    """The second delivery of 2 November has no plays."""
    first = [play(d, "1") for d in (1, 2, 3)]
    logs, songs = sources("first", first)
    run = lambda source: jobs.backfill(spark, source, songs, f"{scratch}/wh", f"{scratch}/exports", DAYS[0], DAYS[-1])
    assert {r.ds for r in run(logs).collect()} == set(DAYS)
    logs, _ = sources("second", [play(1, "1"), play(2, "1", page="Home"), play(3, "1")])
    assert {r.ds for r in run(logs).collect()} == {DAYS[0], DAYS[2]}
    for table in ("songplays", "time"):
        assert writers.read_table(spark, f"{scratch}/wh", table).count() == 2
    assert sorted(r.folder[-2:] for r in jobs.exported_files(spark, f"{scratch}/exports").collect()) == ["01", "03"]


def test_a_failed_day_publishes_nothing_and_the_next_one_runs(spark, scratch, sources):
    logs, songs = sources("log", [play(1, "1"), play(2, "1", level="trial", gender="X"), play(3, "1")])
    target, exports = f"{scratch}/wh", f"{scratch}/exports"
    jobs.gated_runs(spark, logs, songs, target, exports, DAYS[:1])
    report = writers.read_table(spark, target, "songpopularity").collect()
    with pytest.raises(quality.QualityError, match="users.user_domains"):
        jobs.gated_run(spark, logs, target, exports, DAYS[1])
    assert writers.read_table(spark, target, "songpopularity").collect() == report
    assert list(jobs.gated_runs(spark, logs, songs, target, exports, DAYS[1:])) == DAYS[1:2]
    stored = jobs.check_results(spark, target)
    assert stored.count() == 30 and {r.ds for r in stored.where("published").collect()} == {DAYS[0], DAYS[2]}
    files = {r.folder: r.content for r in jobs.exported_files(spark, exports).collect()}
    assert files == {"songpopularity_2018-11-01": "Alpha|200\n", "songpopularity_2018-11-03": "Alpha|600\n"}


def test_figures_do_not_depend_on_how_dates_are_loaded(spark, scratch):
    rows = [play(1, "1"), play(2, "1"), play(2, "2", late=1), play(2, "1"), play(3, "2", late=1), play(3, "2", late=2), play(3, "2", late=1, second=5), play(3, "", late=2)]
    staged = stage_events(spark.createDataFrame(rows, RAW_LOG))
    for way, loads in {"once": [DAYS], "daily": [[d] for d in DAYS], "again": [DAYS[:2], DAYS[1:], DAYS[2:]]}.items():
        for days in loads:
            restatements.restate(spark, staged, f"{scratch}/{way}", days)
    got = {way: sorted(map(tuple, restatements.figures_with_versions(spark, f"{scratch}/{way}").collect())) for way in ("once", "daily", "again")}
    assert got["once"] == got["daily"] == got["again"]
    assert [(r[0].day, r[1].day, *r[2:5], int(r[5]), r[6]) for r in got["once"]] == [
        (1, 1, 1, 1, 1, 200, False), (1, 2, 2, 2, 2, 400, False), (1, 3, 3, 3, 2, 600, True), (2, 2, 1, 1, 1, 200, False), (2, 3, 2, 3, 2, 600, True)]
