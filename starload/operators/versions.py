"""Tables that are replaced in one step.

A table is a folder ``<target>/<name>`` of data folders ``version=...``, which never change once written, and of
numbered lists in ``_lists``. The list with the highest number says which data makes up the table. A job writes its
rows to a new data folder first and adds a list last, so a job that fails or is killed midway leaves the old table
as it was, and readers keep the rows they started with.

Data that no list needs any more stays where it is; ``unlisted`` names it for whoever clears the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload.workspace import table_path

LISTS = "_lists"


class ConcurrentWriteError(RuntimeError):
    """Another job replaced the table between this one's reading and its writing."""


def _path(spark: SparkSession, *parts: str):
    return spark._jvm.org.apache.hadoop.fs.Path("/".join(parts))


def _system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it is missing."""
    path = _path(spark, folder)
    system = _system(spark, path)
    return sorted(f.getPath().getName() for f in system.listStatus(path)) if system.exists(path) else []


def _number(spark: SparkSession, root: str) -> int:
    """Number of the current list, 0 before the first one."""
    return max((int(n) for n in _names(spark, f"{root}/{LISTS}") if n.isdigit()), default=0)


def _entries(spark: SparkSession, root: str, number: int) -> list[str]:
    path = _path(spark, root, LISTS, f"{number:010d}")
    stream = _system(spark, path).open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def current(spark: SparkSession, target: str, name: str) -> list[str] | None:
    """The folders and files, below the table's own folder, that make up the table; None if it does not exist."""
    root = table_path(target, name)
    number = _number(spark, root)
    return _entries(spark, root, number) if number else None


def partition_of(entry: str) -> str | None:
    """The ``column=value`` part of a partitioned table's entry."""
    parts = entry.split("/")
    return parts[1] if len(parts) > 1 and "=" in parts[1] else None


def kind_of(entry: str) -> str:
    """The kind of load that an entry's data came from; '' for a table's ordinary data."""
    return entry.split("/")[0].removeprefix("version=").rpartition("-")[0]


def store(df: DataFrame, target: str, name: str, partitions: Sequence[str] = (), kind: str = "") -> list[str]:
    """Write rows as new data of a table, in one pass, without making them part of it. Returns their entries.

    Data of another ``kind`` than the table's ordinary data stays apart from it, so that each can be replaced alone.
    """
    version, spark = f"version={kind and kind + '-'}v{uuid.uuid4().hex[:12]}", df.sparkSession
    folder = f"{table_path(target, name)}/{version}"
    df.write.partitionBy(*partitions).parquet(folder)
    return [f"{version}/{n}" for n in _names(spark, folder) if "=" in n] if partitions else [version]


def publish(spark: SparkSession, target: str, name: str, entries: Iterable[str], number: int | None = None) -> None:
    """Make ``entries`` the table's data. With the ``number`` of the list they were derived from, that must still be current."""
    root = table_path(target, name)
    last = _number(spark, root)
    if number is not None and number != last:
        raise ConcurrentWriteError(f"{root} was replaced meanwhile")
    draft, final = _path(spark, root, LISTS, f".{uuid.uuid4().hex}"), _path(spark, root, LISTS, f"{last + 1:010d}")
    system = _system(spark, draft)
    stream = system.create(draft, False)
    stream.write(bytearray("".join(f"{e}\n" for e in entries), "utf-8"))
    stream.close()
    if system.exists(final) or not system.rename(draft, final):
        raise ConcurrentWriteError(f"{root} was replaced meanwhile")


def change(spark: SparkSession, target: str, name: str, added: list[str], kept) -> None:
    """Add entries and keep those present ones for which ``kept(entry)`` holds."""
    root = table_path(target, name)
    number = _number(spark, root)
    present = _entries(spark, root, number) if number else []
    publish(spark, target, name, [e for e in present if kept(e)] + added, number)


def read(spark: SparkSession, target: str, name: str, schema: T.StructType | None = None, entries: list[str] | None = None) -> DataFrame:
    """The table's rows as they stand now, or those of some of its entries."""
    root = table_path(target, name)
    entries = current(spark, target, name) if entries is None else entries
    if entries is None:
        raise FileNotFoundError(f"no table {root}")
    if not entries:
        return spark.createDataFrame([], schema or T.StructType())
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
    rows = reader.parquet(*[f"{root}/{e}" for e in entries])
    return rows.select(*schema.names) if schema is not None else rows.drop("version")


def unlisted(spark: SparkSession, target: str, name: str) -> list[str]:
    """Data folders from which the table needs nothing any more: of replaced versions and of failed jobs."""
    root = table_path(target, name)
    needed = {e.split("/")[0] for e in current(spark, target, name) or []}
    return [f"{root}/{n}" for n in _names(spark, root) if n.startswith("version=") and n not in needed]
