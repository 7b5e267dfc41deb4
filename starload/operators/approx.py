"""Approximate aggregates and sampling for dashboards over very large logs.

All are single grouped passes with mergeable sketches (HyperLogLog++, Greenwald-Khanna quantiles),
so each task keeps a fixed-size summary however many lines it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import epoch_ms_utc_date
from starload.operators.star import PLAY_PAGE


def approx_daily_listeners(raw_log: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct logged-in listeners per event day (HyperLogLog++, relative std. error ``rsd``)."""
    uid = F.col("userid")
    lines = raw_log.where((F.col("auth") == "Logged In") & uid.isNotNull() & (uid != ""))
    return lines.groupBy(epoch_ms_utc_date("ts").alias("event_date")).agg(
        F.approx_count_distinct(uid, rsd).cast("long").alias("listeners"))


QUANTILES = [0.5, 0.9, 0.99]  # median and tail quantiles of played length


def approx_length_quantiles(raw_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of raw played length; each returned value's rank is within n/accuracy."""
    plays = raw_log.where((F.col("page") == PLAY_PAGE) & F.col("length").isNotNull())
    q = plays.agg(F.percentile_approx("length", QUANTILES, accuracy).alias("v"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"),
                                           F.col("v").alias("length"))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col("z.length").cast("double").alias("length"))


def heavy_titles(raw_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Logged song titles with at least ``share`` of all plays, with their play counts.

    Counts are combined map-side per title (partial aggregation), so the shuffle carries one row per
    title per task; the threshold needs only the total, one number.
    """
    plays = raw_log.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull()).select("song")
    counts = plays.groupBy("song").agg(F.count(F.lit(1)).alias("est_plays"))
    total = counts.agg(F.sum("est_plays")).collect()[0][0] or 0
    return counts.where(F.col("est_plays") >= F.lit(share * total))


def sample_plays_per_file(raw_log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each play kept independently with probability ``fraction``.

    The draw is a hash of the line, its number among equal lines and the seed, so the same input gives the
    same sample however it is partitioned.
    """
    plays = raw_log.where(F.col("page") == PLAY_PAGE).select(
        "source_file", "sessionid", "ts", "userid", "song", "artist", "length")
    copy = F.row_number().over(Window.partitionBy(*plays.columns).orderBy(F.lit(0)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *plays.columns), F.lit(1 << 30))
    return plays.withColumn("_copy", copy).where(draw < int(fraction * (1 << 30))).drop("_copy")
