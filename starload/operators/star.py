"""Star-schema transforms: the songplays fact and the users, songs, artists and time dimensions.

Inputs are staged rows (``sources.staging``). Semantics kept on purpose:

* plays are de-duplicated on every staged column *before* the catalogue lookup, and the lookup reads
  the raw catalogue, so a song delivered twice repeats the play (fan-out);
* the lookup is a left join on title, artist name and whole-second length with plain equality, so
  NULL never matches and case and spaces matter;
* the play key hashes only session id and second, so plays in the same second share it.

Lines are wide, so they move once, and only with the columns that the result needs: digests stand for the song that
a play is looked up by and for all other columns, which only tell repeated lines. Plays are dealt out by song, which
serves both the de-duplication and the lookup. The plays of one song go to ``SHARES`` places, each with its own copy
of the song's catalogue rows, so that a hot song is no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import calendar_parts, epoch_ms_to_timestamp, guard_not_null, play_key
from starload.schemas import SONGPLAYS, STAGING_EVENTS

EVENT_COLUMNS = [f.name for f in STAGING_EVENTS.fields]  # staged columns, ds last
LINE_COLUMNS = [c for c in EVENT_COLUMNS if c != "ds"]
PLAY_PAGE = "NextSong"
SONG = ["song", "artist", "length"]  # what a play is looked up by
PLAYED = ["userid", "sessionid", "ts"]  # what every play must have
TOLD = {"level": "level", "location": "location", "useragent": "user_agent"}  # text that a fact row takes over, by staged column
SHARES = 8


def song_plays(staged: DataFrame) -> DataFrame:
    """Lines whose page is exactly ``NextSong``."""
    return staged.where(F.col("page") == PLAY_PAGE)


def line_digest(*columns: str) -> Column:
    """128-bit digest of the columns' values; lines with equal digests count as equal."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def distinct_lines(staged: DataFrame, across_files: bool = False) -> DataFrame:
    """Drop repeated lines.

    Per file (default): lines equal in every staged column, ds included, count once. Across files:
    lines equal in every column but ds count once and keep the earliest ds that carried them.
    """
    if not across_files:
        return staged.distinct()
    return staged.groupBy(*LINE_COLUMNS).agg(F.min("ds").alias("ds")).select(*EVENT_COLUMNS)


def _song_digest(song: str, artist: str, length: str) -> Column:
    """128-bit digest of what a play is looked up by; NULL if any part is, because NULL never matches."""
    parts = [F.col(c).alias(name) for c, name in zip((song, artist, length), SONG)]
    known = F.col(song).isNotNull() & F.col(artist).isNotNull() & F.col(length).isNotNull()
    return F.when(known, F.unhex(F.md5(F.to_json(F.struct(*parts)))))


def _dealt_plays(staged: DataFrame, across_files: bool, columns: Sequence[str]) -> DataFrame:
    """Distinct plays with ``columns`` of theirs, placed by song and by the ``_share`` of its plays that they belong to."""
    others = [c for c in LINE_COLUMNS if c not in columns] or ["page"]
    plays = song_plays(staged).select(*columns, "ds", _song_digest(*SONG).alias("_song"), line_digest(*others).alias("_others"))
    plays = plays.withColumn("_share", F.pmod(F.xxhash64("_others", *columns), F.lit(SHARES))).repartition("_song", "_share")
    if not across_files:
        return plays.distinct()
    return plays.groupBy(*[c for c in plays.columns if c != "ds"]).agg(F.min("ds").alias("ds"))


def _look_up(plays: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Plays with the ``song_id`` and ``artist_id`` of each catalogue row that they match; ``_found`` is NULL without one."""
    cat = staged_songs.select(_song_digest("title", "artist_name", "duration").alias("_found"), "song_id", "artist_id").where("_found is not null")
    cond = F.col("_song") == F.col("_found")
    if "_share" in plays.columns:
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("_copy")
        cat, cond = cat.select("*", copies).hint("shuffle_hash"), cond & (F.col("_share") == F.col("_copy"))
    return plays.join(cat, cond, "left")


def missed_plays(staged_events: DataFrame, staged_songs: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """``columns`` and ds of the plays, de-duplicated across files, that match no catalogue row on title, artist and length."""
    return _look_up(_dealt_plays(staged_events, True, columns), staged_songs).where("_found is null").select(*columns, "ds")


def songplays(staged_events: DataFrame, staged_songs: DataFrame, across_files: bool = False, columns: Sequence[str] | None = None,
              by_day: bool = False) -> DataFrame:
    """Songplays fact rows from staged events and the staged catalogue, or only some ``columns`` of them.

    A play with NULL userid, sessionid or ts fails the job. With ``by_day`` the rows of a file date lie together, as
    writing them to the table needs it.
    """
    told = [c for c, name in TOLD.items() if columns is None or name in columns]
    fact = match_plays(_dealt_plays(staged_events, across_files, [*PLAYED, *told]), staged_songs, by_day)
    return fact if columns is None else fact.select(*columns)


def match_plays(plays: DataFrame, staged_songs: DataFrame, by_day: bool = False) -> DataFrame:
    """Fact rows of plays that count as they are: one for each catalogue row that a play matches, or one without a song."""
    for column in PLAYED:  # as filters, so that they also run where no one reads the columns
        plays = plays.where(guard_not_null(column, column, "a play").isNotNull())
    if "_song" not in plays.columns:
        plays = plays.withColumn("_song", _song_digest(*SONG))
    told = [c for c in TOLD if c in plays.columns]
    found = _look_up(plays.select("_song", *PLAYED, *told, "ds", *[c for c in plays.columns if c == "_share"]), staged_songs)
    found = found.select(*PLAYED, *told, "song_id", "artist_id", "ds")
    if by_day:
        found = found.hint("rebalance", "ds")  # before the key is made, which is long and can't be compressed
    start_time = epoch_ms_to_timestamp("ts")
    told = {name: F.col(c).alias(name) for c, name in TOLD.items() if c in told}
    fact = {"songplay_id": play_key("sessionid", start_time).alias("songplay_id"), "start_time": start_time.alias("start_time"),
            "songid": F.col("song_id").alias("songid"), "artistid": F.col("artist_id").alias("artistid")} | told
    return found.select(*[fact.get(f.name, f.name) for f in SONGPLAYS.fields if f.name in fact or f.name in found.columns])


def users(staged_events: DataFrame) -> DataFrame:
    """Distinct (userid, first_name, last_name, gender, level) among song plays."""
    return song_plays(staged_events).select(
        "userid", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender", "level"
    ).distinct()


def songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct (songid, title, artistid, year, duration) of the catalogue."""
    return staged_songs.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"), "year", "duration"
    ).distinct()


def artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct (artistid, name, location, lattitude, longitude) of the catalogue."""
    return staged_songs.select(
        F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_dimension(songplays_df: DataFrame) -> DataFrame:
    """Calendar parts of every fact row's start_time, one row per fact row (no de-duplication)."""
    return songplays_df.select("start_time", *calendar_parts("start_time"))
