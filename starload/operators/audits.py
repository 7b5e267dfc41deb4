"""Audits of the raw inputs and of the star tables: files, lateness, repeats, collisions, misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import epoch_ms_to_timestamp, epoch_ms_utc_date, file_date
from starload.operators.star import PLAY_PAGE, line_digest, missed_plays
from starload.schemas import RAW_LOG

RAW_LINE_COLUMNS = [f.name for f in RAW_LOG.fields if f.name != "source_file"]


def log_file_manifest(raw_log: DataFrame) -> DataFrame:
    """One row per log file: date in its name, lines, plays, event-time range, late and early lines."""
    per_line = raw_log.select("source_file", "ts", "page", file_date("source_file").alias("ds"),
                              epoch_ms_utc_date("ts").alias("event_date"))
    return per_line.groupBy("source_file", "ds").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.min("ts").alias("first_ms"), F.max("ts").alias("last_ms"),
        F.count_if(F.col("event_date") < F.col("ds")).alias("late_lines"),
        F.count_if(F.col("event_date") > F.col("ds")).alias("early_lines"),
    ).select(
        "source_file", "ds", "lines", "plays",
        epoch_ms_to_timestamp("first_ms", keep_millis=True).alias("first_event"),
        epoch_ms_to_timestamp("last_ms", keep_millis=True).alias("last_event"),
        "late_lines", "early_lines",
    )


def late_lines_by_lag(raw_log: DataFrame) -> DataFrame:
    """Lines and plays per lag in days between the file's date and the event's UTC date."""
    lag = F.datediff(file_date("source_file"), epoch_ms_utc_date("ts")).cast("int")
    return raw_log.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))


def duplicate_lines_per_file(raw_log: DataFrame) -> DataFrame:
    """Per file: lines, distinct lines, and distinct lines already carried by an earlier-dated file.

    Only a digest of each line moves, and only once: lines are counted per (line, file), then compared between files
    where they are. So each window group holds one row per file carrying that line, however often it repeats.
    """
    lines = raw_log.select("source_file", line_digest(*RAW_LINE_COLUMNS).alias("line")).repartition("line")
    per_file = lines.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_file.withColumn("ds", file_date("source_file"))
    first = F.min("ds").over(Window.partitionBy("line"))
    flagged = per_file.withColumn("first_ds", first)
    return flagged.groupBy("source_file").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("first_ds") < F.col("ds")).alias("resent_lines"),
    )


def catalogue_duplicates(raw_songs: DataFrame) -> DataFrame:
    """Songs delivered in two or more files: files, distinct raw durations, whether all copies agree."""
    content = [c for c in raw_songs.columns if c != "source_file"]
    return (raw_songs.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("duration").alias("distinct_durations"),
        (F.count_distinct(F.struct(*content)) == 1).alias("identical"),
    ).where(F.col("files") >= 2))


def artist_variants(artists: DataFrame) -> DataFrame:
    """Artists with several dimension rows; locations counts NULL as a value."""
    return (artists.groupBy("artistid").agg(
        F.count(F.lit(1)).alias("variants"),
        (F.count_distinct("location") + F.max(F.col("location").isNull().cast("int"))).cast("long").alias("locations"),
    ).where(F.col("variants") >= 2))


def title_collisions(staged_songs: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct songs, with their song and artist counts."""
    return (staged_songs.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count_distinct("song_id").alias("songs"), F.count_distinct("artist_id").alias("artists"),
    ).where(F.col("songs") >= 2))


def unmatched_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """(song, artist) of plays that match no catalogue row on title, artist and length, with counts."""
    return missed_plays(staged_events, staged_songs, ["song", "artist", "userid"]).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners"))


def nearest_songs(staged_events: DataFrame, staged_songs: DataFrame, seconds: int = 2) -> DataFrame:
    """The song that each unmatched (song, artist, length) most likely means, NULL if there is none.

    Titles and artists are compared in lower case without outer spaces, lengths may differ by up to ``seconds``. The
    smallest difference wins, then the smallest song and artist id. Lengths are whole seconds, so every catalogue row
    offers itself under each length within reach, and the range becomes a plain join on three equal values.
    """
    missed = missed_plays(staged_events, staged_songs, ["song", "artist", "length"]).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    plain = lambda c: F.lower(F.trim(F.col(c)))
    offers = staged_songs.select(plain("title").alias("_t"), plain("artist_name").alias("_a"), "duration", "song_id", "artist_id",
                                 F.explode(F.sequence(F.lit(-seconds), F.lit(seconds))).alias("off"))
    offers = offers.groupBy("_t", "_a", (F.col("duration") + F.col("off")).cast("decimal(18,0)").alias("_l")).agg(
        F.min(F.struct(F.abs("off").alias("off"), "song_id", "artist_id")).alias("best"))
    cond = (plain("song") == F.col("_t")) & (plain("artist") == F.col("_a")) & (F.col("length") == F.col("_l"))
    return missed.join(offers, cond, "left").select(
        "song", "artist", "length", F.col("best.song_id").alias("songid"), F.col("best.artist_id").alias("artistid"), "plays")


def songplay_key_collisions(songplays: DataFrame) -> DataFrame:
    """Play keys carried by more than one fact row."""
    return (songplays.groupBy("songplay_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("songid").alias("distinct_songs"),
        F.count_distinct("userid").alias("distinct_users"),
    ).where(F.col("rows") > 1))


def fact_partition_counts(songplays: DataFrame) -> DataFrame:
    """Rows, matched rows, distinct keys and listeners per daily partition."""
    return songplays.groupBy("ds").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("songid").alias("matched"),
        F.count_distinct("songplay_id").alias("distinct_keys"),
        F.count_distinct("userid").alias("listeners"),
    )
