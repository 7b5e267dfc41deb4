"""Daily listening figures that are restated when late lines arrive.

A figure has two dates: the day it is about (``event_date``) and the file date since which it is known (``ds``).
``first_known`` holds every play once, under the date that first brought it; ``daily_figures`` holds, for every date
that brought plays of a day, that day's figures as known then. Both are partitioned by ``ds``, so loading dates
replaces exactly their own partitions, and earlier versions never change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import epoch_ms_utc_date
from starload.operators import versions, writers
from starload.operators.star import LINE_COLUMNS, song_plays

FIRST_KNOWN = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("play", T.BinaryType()), T.StructField("userid", T.IntegerType()),
    T.StructField("seconds", T.DecimalType(18, 0)), T.StructField("ds", T.DateType())])
FIGURES = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("plays", T.LongType()), T.StructField("listeners", T.LongType()),
    T.StructField("seconds", T.DecimalType(28, 0)), T.StructField("ds", T.DateType())])


def _stored(spark: SparkSession, target: str, name: str, schema: T.StructType, before: dt.date) -> DataFrame:
    if versions.current(spark, target, name) is None:
        return spark.createDataFrame([], schema)
    return writers.read_table(spark, target, name, schema).where(F.col("ds") < F.lit(before))


def restate(spark: SparkSession, staged: DataFrame, target: str, days: Sequence[dt.date]) -> None:
    """Take in the staged lines of one or more file dates; later dates must not have been loaded yet, or be loaded again.

    Plays equal in all columns but ``ds`` count once, from their earliest date on. Only days that get new plays get
    new figures: the last ones known, plus what is new. So one load of many dates gives the same as many loads.
    """
    first_day = min(days)
    line = F.unhex(F.md5(F.to_json(F.struct(*LINE_COLUMNS))))  # leaves out NULLs by name, so that they differ from values
    arrived = song_plays(staged.where(F.col("ds").isin(list(days)))).select(
        epoch_ms_utc_date("ts").alias("event_date"), line.alias("play"), "userid", F.coalesce("length", F.lit(0)).alias("seconds"), "ds")
    arrived = arrived.groupBy("event_date", "play").agg(F.min("userid").alias("userid"), F.min("seconds").alias("seconds"), F.min("ds").alias("ds"))
    touched = [r.event_date for r in arrived.select("event_date").distinct().collect()]  # a few dates, so that the scans below skip the rest
    known = _stored(spark, target, "first_known", FIRST_KNOWN, first_day).where(F.col("event_date").isin(touched))
    writers.replace_partitions(arrived.join(known, ["event_date", "play"], "left_anti").select(FIRST_KNOWN.names), target, "first_known", FIRST_KNOWN, days)

    new = writers.read_table(spark, target, "first_known", FIRST_KNOWN).where(F.col("ds").isin(list(days)))
    people = new.where("userid is not null").groupBy("event_date", "userid").agg(F.min("ds").alias("ds")) \
        .join(known.select("event_date", "userid"), ["event_date", "userid"], "left_anti").groupBy("event_date", "ds").agg(F.count("*").alias("listeners"))
    added = new.groupBy("event_date", "ds").agg(F.count("*").alias("plays"), F.sum("seconds").alias("seconds")).join(people, ["event_date", "ds"], "left")
    last = _stored(spark, target, "daily_figures", FIGURES, first_day).groupBy("event_date").agg(
        F.max_by(F.struct("plays", "listeners", "seconds"), "ds").alias("last"))
    so_far = Window.partitionBy("event_date").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: (F.sum(F.coalesce(c, F.lit(0))).over(so_far) + F.coalesce(f"last.{c}", F.lit(0))).alias(c)
    figures = added.join(last, "event_date", "left").select("event_date", total("plays"), total("listeners"), total("seconds"), "ds")
    writers.replace_partitions(figures, target, "daily_figures", FIGURES, days)


def figures_with_versions(spark: SparkSession, target: str) -> DataFrame:
    """Every published figure, numbered per day from 1; the last one ``is_current``."""
    rows = writers.read_table(spark, target, "daily_figures", FIGURES)
    order = Window.partitionBy("event_date").orderBy("ds")
    return rows.select("event_date", "ds", F.row_number().over(order).alias("version"), "plays", "listeners", "seconds",
                       F.lead("ds").over(order).isNull().alias("is_current"))
