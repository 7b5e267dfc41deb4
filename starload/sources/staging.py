"""Typed staging rows from raw lines.

Staging is the only place values change form:

* ``userid`` text becomes INT ('' or NULL -> NULL; anything but decimal digits fails the load);
* ``length``, ``registration`` and the catalogue's ``duration`` and coordinates are rounded half away
  from zero to DECIMAL(18,0);
* every string longer than 256 UTF-8 bytes is cut to its longest prefix ending on a character boundary;
* ``ds`` is the date in the carrying file's name (not the event's date).

All of it is a single projection, so staging is a map-only stage that Spark fuses with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import file_date, round_whole, strict_int, truncate_bytes
from starload.schemas import STAGING_EVENTS, STAGING_SONGS, string_widths


def _typed(df: DataFrame, schema: T.StructType, special: dict) -> DataFrame:
    widths = string_widths(schema)
    cols = []
    for f in schema.fields:
        if f.name in special:
            c = special[f.name]
        elif isinstance(f.dataType, T.StringType):
            c = truncate_bytes(F.col(f.name), widths.get(f.name, 256))
        elif f.dataType == T.DecimalType(18, 0):
            c = round_whole(F.col(f.name))
        else:
            c = F.col(f.name).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def stage_events(raw: DataFrame) -> DataFrame:
    """Raw log lines -> ``staging_events`` rows (one per line, repeats kept), with ``ds`` from the file name."""
    return _typed(raw, STAGING_EVENTS, {
        "userid": strict_int(F.col("userid"), "userid"),
        "ds": file_date(F.col("source_file")),
    })


def stage_songs(raw: DataFrame) -> DataFrame:
    """Raw catalogue rows -> ``staging_songs`` rows (one per song file, repeats kept)."""
    return _typed(raw, STAGING_SONGS, {})
