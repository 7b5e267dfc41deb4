"""Readers for the raw inputs, always with a declared schema.

The activity log arrives as one file per day, ``log_data/YYYY/M/YYYY-MM-DD-events.json`` (the month in
the folder is not zero-padded). It can be read either

* as the JSON files themselves (one object per line; keys bound by name or by a list of JSON paths), or
* as a table that already holds the raw lines with a ``source_file`` column naming the carrying file.

Both give the same raw-row schema (``schemas.RAW_LOG``) so everything downstream is shared. Reading
one day renders that day's file name, so only that file is read (a missing day is an error).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import file_date
from starload.schemas import RAW_LOG, RAW_SONGS, RAW_TRIPS, STATIONS

# File name of one day's log, relative to the log root.
DAY_TEMPLATE = "log_data/{year}/{month}/{ds}-events.json"

# JSON keys of the raw log in column order, used by path-list mapping (camelCase as in the app's logs).
DEFAULT_LOG_PATHS = [
    "$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession", "$.lastName", "$.length",
    "$.level", "$.location", "$.method", "$.page", "$.registration", "$.sessionId", "$.song",
    "$.status", "$.ts", "$.userAgent", "$.userId",
]


MARK = "end of line"  # key of the object that is put behind each JSON line to see where the line's own value ends


def render_day(template: str, ds: dt.date) -> str:
    """Render a run date into a file name: ``{year}``, ``{month}`` (no padding), ``{day}``, ``{ds}`` (ISO)."""
    return template.format(year=ds.year, month=ds.month, day=ds.day, ds=ds.isoformat())


@dataclass(frozen=True)
class LogSource:
    """Where the raw activity log lives.

    ``format="table"``: ``path`` is a Parquet table of raw lines carrying ``source_file``.
    ``format="json"``: ``path`` is the root folder holding ``log_data/...`` files. ``key_paths`` maps
    JSON paths to the columns in order; ``None`` binds keys by column name.
    """

    path: str
    format: str = "table"
    day_template: str = DAY_TEMPLATE
    key_paths: Sequence[str] | None = None
    extra_options: dict = field(default_factory=dict)
    casts: dict = field(default_factory=dict)  # columns that a Parquet table holds in another type, by type

    def read(self, spark: SparkSession, files: Sequence[str] | None = None) -> DataFrame:
        """All raw lines, or only those of the given relative file names."""
        if self.format == "table":
            stored = T.StructType([T.StructField(f.name, T.DataType.fromDDL(self.casts[f.name]) if f.name in self.casts else f.dataType) for f in RAW_LOG])
            df = spark.read.schema(stored).parquet(self.path).select(*[F.col(f.name).cast(f.dataType) for f in RAW_LOG])
            if files is not None:
                df = df.where(F.col("source_file").isin(list(files)))
            return df
        if self.format == "json":
            root = self.path.rstrip("/")
            paths = [f"{root}/{f}" for f in files] if files is not None else [f"{root}/log_data"]
            options = {"recursiveFileLookup": "true", **self.extra_options}
            return read_json_lines(spark, paths, RAW_LOG, root, self.key_paths, options)
        raise ValueError(f"unknown log format {self.format!r}")

    def days(self, spark: SparkSession) -> list[dt.date]:
        """The dates that have a log file with lines, in order."""
        found = self.read(spark).select(file_date("source_file").alias("ds")).distinct().collect()
        return sorted(r.ds for r in found)

    def read_day(self, spark: SparkSession, ds: dt.date) -> DataFrame:
        """Lines of the file named for ``ds`` only; fails when that file does not exist."""
        name = render_day(self.day_template, ds)
        df = self.read(spark, [name])
        if self.format == "table" and not df.select("source_file").limit(1).collect():
            raise FileNotFoundError(f"no log file {name} in {self.path}")
        return df

    def read_days(self, spark: SparkSession, days: Sequence[dt.date]) -> DataFrame:
        names = [render_day(self.day_template, d) for d in days]
        df = self.read(spark, names)
        if self.format == "table":
            present = {r[0] for r in df.select("source_file").distinct().collect()}
            missing = [n for n in names if n not in present]
            if missing:
                raise FileNotFoundError(f"no log files {missing} in {self.path}")
        return df


@dataclass(frozen=True)
class SongSource:
    """Where the raw song catalogue lives: a Parquet table of raw rows, or a folder of JSON files
    (read recursively, keys bound by column name)."""

    path: str
    format: str = "table"

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format == "table":
            return spark.read.schema(RAW_SONGS).parquet(self.path)
        if self.format == "json":
            root = self.path.rstrip("/")
            return read_json_lines(spark, [root], RAW_SONGS, root, None, {"recursiveFileLookup": "true"})
        raise ValueError(f"unknown catalogue format {self.format!r}")


def read_json_lines(
    spark: SparkSession,
    paths: Sequence[str] | str,
    schema: T.StructType,
    root: str,
    key_paths: Sequence[str] | None = None,
    options: dict | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read JSON objects, one per line, into ``schema``'s columns, with ``source_file`` relative to ``root``.

    Every line that is not blank must hold exactly one object; a second one, other text beside it, an array or a
    plain value fails the read. Values are taken as text and converted with the column's type, so quoted numbers
    load and an empty string becomes NULL. With ``key_paths`` the nth JSON path fills the nth data column; otherwise
    keys bind by name. With ``stream`` the rows come from files as they arrive in one folder.
    """
    reader = spark.readStream if stream else spark.read
    values = _values(schema, key_paths)
    parsed = _parsed_lines(reader.options(**(options or {})).text(paths), root, schema, key_paths).where("line <> ''")
    parsed = _computed_once(parsed.select("source_file", "line", "whole", *[text.alias(f.name) for text, f in values]))
    failed = F.raise_error(F.concat(F.lit("malformed JSON line in "), "source_file", F.lit(": "), F.substring("line", 1, 200))).cast("boolean")
    sound = parsed.where(F.when(F.col("whole"), F.lit(True)).otherwise(failed))
    return sound.select("source_file", *[_from_text(F.col(f.name), f) for _, f in values])


def sort_json_lines(lines: DataFrame, schema: T.StructType, root: str, key_paths: Sequence[str] | None = None,
                    convertible: Callable[[str, Column], Column] = lambda column, text: F.lit(True)) -> DataFrame:
    """Text lines of JSON files, each with its values in ``schema``'s columns, its ``text`` unchanged and a ``reason``.

    The reason is 'malformed' unless the line is exactly one object (a blank line isn't), 'unconvertible' if a value
    does not fit its column or ``convertible(column, value)`` is not true for it, and NULL for a sound line.
    """
    values, fits, columns = _values(schema, key_paths), F.lit(True), []
    parsed = _parsed_lines(lines, root, schema, key_paths).select("source_file", F.col("value").alias("text"), "whole", *[text.alias(f.name) for text, f in values])
    for text, f in ((F.col(f.name), f) for _, f in values):
        value = text if isinstance(f.dataType, T.StringType) else F.nullif(text, F.lit("")).try_cast(f.dataType)
        fits &= F.coalesce(text, F.lit("")).isin("") | F.coalesce(value.isNotNull() & convertible(f.name, value), F.lit(False))
        columns.append(value.alias(f.name))
    reason = F.when(~F.col("whole"), "malformed").when(~fits, "unconvertible")
    return _computed_once(parsed.select("source_file", *columns, "text", reason.alias("reason")))


def _computed_once(rows: DataFrame) -> DataFrame:
    """The same rows. Filters on them use the finished columns; Spark would otherwise repeat, in each filter and for every
    column that it names, the parsing of the line."""
    return rows.select(F.explode(F.array(F.struct(*rows.columns))).alias("row")).select("row.*")


def _paths(schema: T.StructType, key_paths: Sequence[str] | None) -> Sequence[str]:
    return key_paths if key_paths is not None else [f"$['{f.name}']" for f in schema.fields if f.name != "source_file"]


def _values(schema: T.StructType, key_paths: Sequence[str] | None) -> list[tuple[Column, T.StructField]]:
    """Each data column with its value, as text, in a parsed line."""
    data_fields = [f for f in schema.fields if f.name != "source_file"]
    key_paths = _paths(schema, key_paths)
    if len(key_paths) != len(data_fields):
        raise ValueError(f"{len(key_paths)} JSON paths for {len(data_fields)} columns")
    return [(_at(path), f) for path, f in zip(key_paths, data_fields)]


def _key(path: str) -> tuple[str, str]:
    """The object's own key that a JSON path starts with, and the rest of the path."""
    found = re.match(r"""\$(?:\.([^.\[]+)|\['([^']*)'\]|\["([^"]*)"\])""", path)
    if not found:
        raise ValueError(f"JSON path {path!r} does not start with a key")
    return next(k for k in found.groups() if k is not None), path[found.end():]


def _at(path: str) -> Column:
    key, rest = _key(path)
    value = F.element_at("json", 1).getField(key)
    return F.get_json_object(value, f"${rest}") if rest else value


def _parsed_lines(text: DataFrame, root: str, schema: T.StructType, key_paths: Sequence[str] | None) -> DataFrame:
    """Lines with the file they stand in, below ``root``, their parsed ``json`` and whether they are one ``whole`` object."""
    bare_root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root.rstrip("/")).lstrip("/")
    path, start = F.col("_metadata.file_path"), F.instr(F.col("_metadata.file_path"), f"{bare_root}/")
    rel = F.when(start > 0, F.substring(path, start + len(bare_root) + 1, F.length(path))).otherwise(path)
    lines = text.select(rel.alias("source_file"), "value", F.trim("value", F.lit(" \t\r")).alias("line"))
    # The parser stops after the first value and ignores the rest. So each line is parsed as the first element of an
    # array that ends in an object with the line's own hash: only if nothing follows the line's one value is it the second.
    mark = F.xxhash64("line").cast("string")
    keys = dict.fromkeys([_key(path)[0] for path in _paths(schema, key_paths)] + [MARK])
    kind = T.ArrayType(T.StructType([T.StructField(key, T.StringType()) for key in keys]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = lines.withColumn("json", F.from_json(F.concat(F.lit("["), "line", F.lit(f',{{"{MARK}":'), mark, F.lit("}]")), kind, strict))
    whole = F.col("line").startswith("{") & F.coalesce(F.get("json", F.lit(1)).getField(MARK) == mark, F.lit(False))
    return parsed.withColumn("whole", whole)


def _from_text(c: Column, f: T.StructField) -> Column:
    """Text -> column type: '' is NULL for non-text columns, and a value that does not convert fails."""
    if isinstance(f.dataType, T.StringType):
        return c.alias(f.name)
    v = F.nullif(c, F.lit(""))
    converted = v.try_cast(f.dataType)
    return (
        F.when(v.isNull(), F.lit(None).cast(f.dataType))
        .when(converted.isNotNull(), converted)
        .otherwise(F.raise_error(F.concat(F.lit(f"cannot convert {f.name} value '"), v, F.lit("'"))).cast(f.dataType))
        .alias(f.name)
    )


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_TRIPS).parquet(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATIONS).parquet(path)
