"""How often and how wide rows move between tasks. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.operators import audits, graph, listeners, star
from starload.schemas import RAW_LOG, RAW_SONGS
from starload.sources.staging import stage_events, stage_songs
from tests.test_pipeline_edges import SONGS
from tests.test_repeated_runs import play


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def log(spark):
    return spark.createDataFrame([play(1, "1"), play(2, "1"), play(2, "2")], RAW_LOG)


def test_repeated_lines_are_found_by_digest(spark):
    assert not [x for x in plan(audits.duplicate_lines_per_file(log(spark))).splitlines() if "Exchange" in x and "artist" in x]


def test_plays_move_once_to_be_deduplicated_and_matched(spark):
    text = plan(star.songplays(stage_events(log(spark)), stage_songs(spark.createDataFrame(SONGS, RAW_SONGS)), across_files=True))
    assert text.count("Exchange") == 2 and "SortMergeJoin" not in text  # the plays and the catalogue


def test_missed_plays_move_once(spark):
    text = plan(star.missed_plays(stage_events(log(spark)), stage_songs(spark.createDataFrame(SONGS, RAW_SONGS))))
    assert text.count("Exchange") == 2 and "SortMergeJoin" not in text


def test_level_lines_leave_other_columns_behind(spark):
    assert "artist" not in plan(listeners.level_lines(stage_events(log(spark)))).split("Exchange")[0]


def test_latest_lines_hold_only_what_users_need(spark):
    assert not {"useragent", "song", "location"} & set(listeners.latest_lines(stage_events(log(spark))).columns)


def test_plays_leave_behind_what_their_fact_rows_do_not_need(spark):
    songs = stage_songs(spark.createDataFrame(SONGS, RAW_SONGS))
    moved = lambda df: " ".join(x for x in plan(df).splitlines() if "Exchange" in x or "HashAggregate" in x)
    fact = star.songplays(stage_events(log(spark)), songs, across_files=True)
    assert not [c for c in ("firstname#", "lastname#", "registration#", "artist#") if c in moved(fact)]
    some = star.songplays(stage_events(log(spark)), songs, across_files=True, columns=["sessionid", "songid"])
    assert "useragent" not in moved(some) and "location" not in moved(some)


def test_lines_that_differ_only_in_a_column_left_behind_count_twice(spark):
    lines = stage_events(log(spark).limit(1))
    other = lines.withColumn("iteminsession", F.lit(99))
    songs = stage_songs(spark.createDataFrame(SONGS, RAW_SONGS))
    assert star.songplays(lines.union(lines).union(other), songs, across_files=True, columns=["sessionid", "songid"]).count() == 2


def test_plays_are_built_once_for_all_uses_of_their_pairs(spark):
    built = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(session):
        built.add(1)
        return session

    plays = spark.range(40).select(counted((F.col("id") / 4).cast("int")).alias("sessionid"), (F.col("id") % 4).cast("string").alias("artistid"))
    assert graph.artist_components(plays).where("size = 4").count() == 4 and built.value == 40
