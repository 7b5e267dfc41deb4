"""Loading DataFrames into tables, and exporting reports as delimited text.

A table is kept as ``versions`` describes; ``songplays`` is partitioned by ``ds``. ``conform`` binds a query's columns
to a table by position, casts them and guards NOT NULL and string widths. The guards run within the one write of the
rows: a bad row fails it, and the table stays as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators import versions
from starload.schemas import PARTITION_COLUMNS, STAR_TABLES, not_null_columns, string_widths


def conform(df: DataFrame, schema: T.StructType, columns: Sequence[str] | None = None, table: str = "") -> DataFrame:
    """Bind ``df``'s columns by position to ``columns`` (default: all of ``schema``), cast each to the
    table type, fill unlisted columns with NULL and fail on NULL in a NOT NULL column or a string
    wider than its declared bytes."""
    names = list(columns) if columns is not None else [f.name for f in schema.fields]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} query columns for {len(names)} table columns")
    bound = df.toDF(*names)
    widths = string_widths(schema)
    required = set(not_null_columns(schema))
    out = []
    for f in schema.fields:
        c = bound[f.name].cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType)
        checks: list[tuple[Column, str]] = []
        if f.name in required:
            checks.append((c.isNull(), f"NULL in NOT NULL column {table}.{f.name}"))
        if f.name in widths:
            checks.append((F.octet_length(c) > widths[f.name], f"value too long for {table}.{f.name}"))
        for bad, msg in checks:
            c = F.when(bad, F.raise_error(F.lit(msg))).otherwise(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return bound.select(*out)


def read_table(spark: SparkSession, target: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    schema = schema if schema is not None else STAR_TABLES.get(name)
    return versions.read(spark, target, name, _nullable(schema) if schema is not None else None)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def write_table(
    df: DataFrame,
    target: str,
    name: str,
    append: bool = False,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    placed: bool = False,
) -> None:
    """Insert ``df`` into table ``name``: append, or replace all rows (the default, as a truncate-and-insert).

    Rows are conformed to the table's schema first. ``placed`` says that rows of a partition lie together already.
    """
    schema = schema if schema is not None else STAR_TABLES.get(name)
    if schema is not None:
        df = conform(df, schema, columns, name)
    parts = PARTITION_COLUMNS.get(name, [])
    if parts and not placed:
        df = df.hint("rebalance", *parts)  # else every task writes a file for every day
    versions.change(df.sparkSession, target, name, versions.store(df, target, name, parts), lambda entry: append)


def replace_partition(df: DataFrame, target: str, name: str, ds: dt.date, schema: T.StructType | None = None) -> None:
    """Replace the single ``ds`` partition of a partitioned table with ``df``'s rows of that date, if any."""
    replace_partitions(df.where(F.col("ds") == F.lit(ds)), target, name, schema, [ds])


def replace_partitions(df: DataFrame, target: str, name: str, schema: T.StructType | None = None, days: Sequence[dt.date] = (),
                       kind: str = "", placed: bool = False) -> None:
    """Replace the ``ds`` partitions that ``df`` has rows of, and those of ``days`` also without any; other dates stay.

    Only data of the same ``kind`` is replaced. ``placed`` says that rows of a date lie together already.
    """
    schema = schema if schema is not None else STAR_TABLES[name]
    rows = conform(df, schema, None, name)
    rows = rows if placed else rows.hint("rebalance", "ds")
    added = versions.store(rows, target, name, ["ds"], kind)
    gone = {versions.partition_of(e) for e in added} | {f"ds={d.isoformat()}" for d in days}
    versions.change(df.sparkSession, target, name, added, lambda entry: versions.kind_of(entry) != kind or versions.partition_of(entry) not in gone)


def replace_table_as(df: DataFrame, target: str, name: str) -> None:
    """Drop a table and recreate it from a query (schema taken from the query)."""
    versions.publish(df.sparkSession, target, name, versions.store(df, target, name))


def _line(columns: Sequence[str], sep: str) -> Column:
    """Values as text, NULL as empty, joined by ``sep``; no quoting or escaping."""
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
    return F.concat(*parts) if parts else F.lit("")


def export_delimited(
    df: DataFrame,
    folder: str,
    order: Sequence[Column],
    sep: str = "|",
    overwrite: bool = False,
    single_file: bool = True,
) -> None:
    """Write ``df`` as ``sep``-delimited text lines into ``folder`` in the given row order.

    ``single_file=True`` writes one file from one task, for reports of bounded size. Otherwise rows are
    range-partitioned by ``order`` and written in parallel, the part files following the order.
    The folder must not exist unless ``overwrite`` (used when a run date is re-run).
    """
    mode = "overwrite" if overwrite else "errorifexists"
    with_line = df.withColumn("__line", _line(df.columns, sep))
    if single_file:
        ordered = with_line.coalesce(1).sortWithinPartitions(*order)
    else:
        ordered = with_line.orderBy(*order)
    ordered.select(F.col("__line").alias("value")).write.mode(mode).text(folder)


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files back as (line_number, line), numbered from 1 in file order (files by path).

    Distributed: rows are counted per file split, the small table of split counts gives each split's
    offset, and rows are numbered inside their split.
    """
    text = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    )
    keys = ["__path", "__start", "__pid"]
    splits = text.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    before = Window.orderBy("__path", "__start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = text.join(splits, keys)
    return numbered.select(
        (F.col("__offset") + F.col("__id") - F.col("__first") + 1).cast("int").alias("line_number"), "line"
    )


def put_folder(spark: SparkSession, source: str | None, folder: str) -> None:
    """Put a finished folder in the place of ``folder``, or nothing if there is none; what was there is set aside.

    Replaced folders move to ``_replaced`` beside it, which readers skip.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    root, _, name = folder.rpartition("/")
    if system.exists(path(folder)):
        system.mkdirs(path(f"{root}/_replaced"))
        if not system.rename(path(folder), path(f"{root}/_replaced/{name}-{uuid.uuid4().hex[:12]}")):
            raise OSError(f"cannot replace {folder}")
    if source is not None and not system.rename(path(source), path(folder)):
        raise OSError(f"cannot move {source} to {folder}")


def export_by_date(lines: DataFrame, folders: dict[dt.date, str], gone: Sequence[str] = ()) -> None:
    """Write ``lines(ds, rank, value)`` as one folder with one text file per date of ``folders``, in rank order.

    All files are written first, then put in place date by date. A date without lines gets an empty file. Folders
    in ``gone``, which earlier runs may have left, are set aside; all others stay.
    """
    spark = lines.sparkSession
    if folders:
        staged = f"{next(iter(folders.values())).rpartition('/')[0]}/_staged-{uuid.uuid4().hex[:12]}"
        lines.where(F.col("ds").isin(list(folders))).repartition("ds").sortWithinPartitions("ds", "rank").drop("rank") \
            .write.partitionBy("ds").text(staged)
        path = spark._jvm.org.apache.hadoop.fs.Path
        system = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
        for day, folder in folders.items():
            written = f"{staged}/ds={day.isoformat()}"
            if not system.exists(path(written)):
                system.create(path(f"{written}/part-00000.txt")).close()
            put_folder(spark, written, folder)
    for folder in gone:
        put_folder(spark, None, folder)


def create_tables(spark: SparkSession, target: str) -> list[str]:
    """Create each star and staging table that does not exist yet, empty; existing data is kept.

    Returns the names of the tables created.
    """
    made = [name for name in STAR_TABLES if versions.current(spark, target, name) is None]
    for name in made:
        versions.publish(spark, target, name, [], 0)
    return made
