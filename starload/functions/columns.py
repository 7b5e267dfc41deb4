"""Scalar column builders.

Everything here returns a ``Column`` made of built-in expressions so that it stays inside
whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schemas import DEC, STRING_WIDTH

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_seconds(ts_ms: str | Column) -> Column:
    """floor(ts / 1000) as BIGINT. The dividend is made an exact multiple of 1000 first, so the
    division never rounds (epoch milliseconds stay far below 2**53)."""
    ts = _c(ts_ms)
    return ((ts - F.pmod(ts, F.lit(1000))) / F.lit(1000)).cast("long")


def epoch_ms_to_timestamp(ts_ms: str | Column, keep_millis: bool = False) -> Column:
    """Epoch milliseconds -> TIMESTAMP_NTZ of that UTC instant.

    By default the value is cut to the whole second below (the fact table's ``start_time``);
    ``keep_millis=True`` keeps the milliseconds. The result is independent of the session zone.
    """
    ts = _c(ts_ms)
    if keep_millis:
        return F.timestamp_add("MILLISECOND", ts, F.expr(EPOCH))
    return F.timestamp_add("SECOND", floor_seconds(ts), F.expr(EPOCH))


def epoch_ms_utc_date(ts_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(epoch_ms_to_timestamp(ts_ms))


def play_key(sessionid: str | Column, start_time: str | Column) -> Column:
    """Hex MD5 of the session id's text followed directly by ``yyyy-MM-dd HH:mm:ss``.

    ``concat`` (not ``concat_ws``) so that a NULL session id gives a NULL key. The timestamp is cast,
    not formatted, so no time zone is involved.
    """
    return F.md5(F.concat(_c(sessionid).cast("string"), _c(start_time).cast("string")))


def truncate_bytes(col: str | Column, width: int = STRING_WIDTH) -> Column:
    """Longest prefix of at most ``width`` UTF-8 bytes that ends on a character boundary.

    A character is at most four bytes long, so the answer is the longest of the byte prefixes of
    length width, width-1, width-2 and width-3 that is valid UTF-8. Only over-long values are touched.
    The lengths are tried by ``transform``: written out for each column of a wide table, they make the generated
    code of the projection too long for the JVM to compile.
    """
    c = _c(col)
    raw = c.cast("binary")
    cuts = F.transform(F.array(*[F.lit(n) for n in range(width, width - 4, -1)]),
                       lambda n: F.try_validate_utf8(F.substring(raw, F.lit(1), n).cast("string")))
    return F.when(F.octet_length(c) > width, F.get(F.array_compact(cuts), F.lit(0))).otherwise(c)


def is_int_text(col: str | Column) -> Column:
    """Whether text is decimal digits only and fits an INT."""
    c = _c(col)
    return c.rlike(r"^[0-9]+\z") & c.try_cast("int").isNotNull()


def strict_int(col: str | Column, name: str) -> Column:
    """Text of decimal digits -> INT; NULL or '' -> NULL; anything else fails the job."""
    c = _c(col)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("int"))
        .when(is_int_text(c), c.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"cannot convert {name} value '"), c, F.lit("' to INT"))).cast("int"))
    )


def round_whole(col: str | Column) -> Column:
    """Round half away from zero to a whole number, as DECIMAL(18,0)."""
    return _c(col).cast(DEC)


def file_date(source_file: str | Column) -> Column:
    """The ``YYYY-MM-DD`` date written in a daily log file's name; a name without one fails the job."""
    c = _c(source_file)
    d = F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date")
    return F.coalesce(d, F.raise_error(F.concat(F.lit("no date in log file name: "), F.coalesce(c, F.lit("NULL")))).cast("date"))


def guard_not_null(col: str | Column, name: str, what: str = "") -> Column:
    """Pass the value through, failing the job when it is NULL."""
    c = _c(col)
    msg = f"NULL in NOT NULL column {name}" + (f" of {what}" if what else "")
    return F.when(c.isNotNull(), c).otherwise(F.raise_error(F.lit(msg)))


def calendar_parts(start_time: str | Column) -> list[Column]:
    """hour, day, ISO week, month (text), year and weekday ('0' Sunday .. '6' Saturday)."""
    t = _c(start_time)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).cast("string").alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).cast("string").alias("weekday"),
    ]
