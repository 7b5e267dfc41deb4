"""Checked releases: readers see all star tables of one run together, or those of the last run that passed.

A release is a list of the data that makes up each table. That data never changes once written, so publishing is one
step for all tables, and readers are not disturbed by later runs that write, fail or stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starload.operators import quality, versions
from starload.plans import jobs
from starload.schemas import STAR_TABLES
from starload.sources.raw import LogSource, SongSource

RELEASE = "star_release"


def _tables(spark: SparkSession, target: str, entries: dict[str, list[str]]) -> dict[str, DataFrame]:
    return {name: versions.read(spark, target, name, STAR_TABLES[name], entries[name]) for name in jobs.STAR}


def release_day(spark: SparkSession, logs: LogSource, target: str, ds: dt.date) -> None:
    """Load one day and release the star tables if all checks pass; otherwise raise ``QualityError`` and release nothing.

    The catalogue must be loaded. What is checked is exactly what gets released.
    """
    jobs.load_day(spark, logs, target, ds)
    entries = {name: versions.current(spark, target, name) for name in jobs.STAR}
    jobs.check_run(spark, _tables(spark, target, entries), target, ds)
    versions.publish(spark, target, RELEASE, [f"{ds.isoformat()} {name} {e}" for name in jobs.STAR for e in entries[name]])


def released(spark: SparkSession, target: str) -> tuple[dt.date | None, dict[str, DataFrame]]:
    """The date of the current release and its tables; None and no tables before the first one."""
    parts = [line.split(" ", 2) for line in versions.current(spark, target, RELEASE) or []]
    if not parts:
        return None, {}
    entries = {name: [e for _, table, e in parts if table == name] for name in jobs.STAR}
    return dt.date.fromisoformat(parts[0][0]), _tables(spark, target, entries)


def release_days(spark: SparkSession, logs: LogSource, catalogue: SongSource, target: str, days: list[dt.date]) -> DataFrame:
    """Run days one after another and tell what readers see after each: ``run_ds``, ``table_name``, ``release_ds``, ``rows``."""
    jobs.load_catalogue(spark, catalogue, target)
    seen, release, rows = [], None, dict.fromkeys(jobs.STAR, 0)
    for day in days:
        try:
            release_day(spark, logs, target, day)
        except quality.QualityError:
            pass  # its results are stored in check_results; readers keep what they have
        now, tables = released(spark, target)
        if now != release:
            release, rows = now, {r.table_name: r.observed for r in quality.has_rows(tables).collect()}
        seen += [(day, name, release, rows[name]) for name in jobs.STAR]
    return spark.createDataFrame(seen, "run_ds date, table_name string, release_ds date, rows long")
