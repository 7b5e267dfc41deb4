"""Declared schemas of the raw inputs, the staging tables and the star tables.

Every reader is given one of these ``StructType``s; nothing is inferred. String widths of the
warehouse columns are kept as field metadata (``max_bytes``) and enforced at staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING_WIDTH = 256  # bytes allowed in every staged or star string column
KEY_WIDTH = 32  # bytes of the hex play key

_W = {"max_bytes": STRING_WIDTH}


def _s(name: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, T.StringType(), nullable, _W)


DEC = T.DecimalType(18, 0)

# Raw activity log as delivered: one row per logged line, tagged with the file that carried it.
RAW_LOG = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("iteminsession", T.IntegerType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionid", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("useragent", T.StringType()),
    T.StructField("userid", T.StringType()),
])

# Raw song catalogue: one row per song metadata file.
RAW_SONGS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

RAW_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("bike_id", T.IntegerType()),
    T.StructField("trip_duration", T.DoubleType()),
    T.StructField("from_station_id", T.IntegerType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("to_station_id", T.IntegerType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("online_date", T.DateType()),
])

# Typed staging rows of the activity log, plus the date of the carrying file.
STAGING_EVENTS = T.StructType([
    _s("artist"), _s("auth"), _s("firstname"), _s("gender"),
    T.StructField("iteminsession", T.IntegerType()),
    _s("lastname"),
    T.StructField("length", DEC),
    _s("level"), _s("location"), _s("method"), _s("page"),
    T.StructField("registration", DEC),
    T.StructField("sessionid", T.IntegerType()),
    _s("song"),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    _s("useragent"),
    T.StructField("userid", T.IntegerType()),
    T.StructField("ds", T.DateType()),
])

STAGING_SONGS = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    _s("artist_id"), _s("artist_name"),
    T.StructField("artist_latitude", DEC),
    T.StructField("artist_longitude", DEC),
    _s("artist_location"), _s("song_id"), _s("title"),
    T.StructField("duration", DEC),
    T.StructField("year", T.IntegerType()),
])

# Star schema. NOT NULL columns are enforced by the writers (see operators.writers.conform).
SONGPLAYS = T.StructType([
    T.StructField("songplay_id", T.StringType(), False, {"max_bytes": KEY_WIDTH}),
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("userid", T.IntegerType(), False),
    _s("level"), _s("songid"), _s("artistid"),
    T.StructField("sessionid", T.IntegerType()),
    _s("location"), _s("user_agent"),
    T.StructField("ds", T.DateType()),
])

USERS = T.StructType([
    T.StructField("userid", T.IntegerType(), False),
    _s("first_name"), _s("last_name"), _s("gender"), _s("level"),
])

SONGS = T.StructType([
    _s("songid", False), _s("title"), _s("artistid"),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", DEC),
])

ARTISTS = T.StructType([
    _s("artistid", False), _s("name"), _s("location"),
    T.StructField("lattitude", DEC),  # spelled as in the warehouse DDL
    T.StructField("longitude", DEC),
])

TIME = T.StructType([
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    _s("month"),
    T.StructField("year", T.IntegerType()),
    _s("weekday"),
])

SONGPOPULARITY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("total_duration", T.DecimalType(29, 0)),
])

# Table name -> schema of the seven warehouse tables (the report table is derived from its query).
STAR_TABLES: dict[str, T.StructType] = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}

# Partition column of each table that has one. The files of ``time`` lie by date as well, though it has no such column.
PARTITION_COLUMNS: dict[str, list[str]] = {"offline_lines": ["ds"], "songplays": ["ds"], "time": ["ds"], "check_results": ["ds"]}


def string_widths(schema: T.StructType) -> dict[str, int]:
    """Column -> byte width for the string columns of ``schema`` that declare one."""
    return {f.name: int(f.metadata["max_bytes"]) for f in schema.fields if "max_bytes" in f.metadata}


def not_null_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
