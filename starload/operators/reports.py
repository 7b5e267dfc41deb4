"""Ranked reports over the star tables.

Top-k reports pre-aggregate the fact on the join key before joining the dimension, so the shuffle
carries one row per key instead of one per play, and a hot key is collapsed map-side. Per-group top-k
uses ``row_number`` with a ``<= k`` filter, which Spark plans with a partial group limit before the
shuffle, so a group never holds more than k rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_k(
    fact: DataFrame,
    dim: DataFrame,
    join_column: str,
    group_by: str,
    measure: str,
    k: int = 10,
) -> DataFrame:
    """The k groups with the largest ``SUM(ROUND(measure, 2))`` over ``fact JOIN dim USING (join_column)``.

    The measure may be a column of either table; one that both have is taken from the fact. Output
    ``(group_by, total_<measure>)``; NULL totals rank first, ties go to the smaller group value. Fact rows are summed
    up per key before the join: a fact measure by itself, a dimension's measure as ``rows(key) * ROUND(measure, 2)``.
    Sums are exact: floating-point measures are added as decimals with two places.
    """
    total, in_fact = f"total_{measure}", measure in fact.columns
    table = fact if in_fact else dim
    kind = table.schema[measure].dataType
    rounded = F.col(measure).cast("decimal(18,2)") if isinstance(kind, (T.DoubleType, T.FloatType)) else F.round(F.col(measure), 2)
    result_type = table.select(F.sum(rounded)).schema[0].dataType  # type the plain SUM would have
    own = F.sum(rounded) if in_fact else F.count(F.lit(1)).cast("decimal(20,0)")
    keys = fact.where(F.col(join_column).isNotNull()).groupBy(join_column).agg(own.alias("__own"))
    joined = keys.join(dim.select(join_column, group_by, *([] if in_fact else [measure])), join_column, "inner")
    grouped = joined.groupBy(group_by).agg(F.sum(F.col("__own") if in_fact else F.col("__own") * rounded).cast(result_type).alias(total))
    return grouped.orderBy(F.desc_nulls_first(total), F.asc(group_by)).limit(k)


def song_popularity(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Ten titles with the largest total listened duration (title, total_duration DECIMAL(29,0))."""
    out = top_k(songplays, songs, "songid", "title", "duration", k)
    return out.select("title", F.col("total_duration").cast(T.DecimalType(29, 0)).alias("total_duration"))


def popularity_order() -> list[Column]:
    """Rank order of the popularity report: total descending (NULL first), then title."""
    return [F.desc_nulls_first("total_duration"), F.asc("title")]


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order`` itself)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def song_popularity_per_day(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Per file date: the k songs with most matched plays, ties by songid; title from ``songs``
    (the smallest if a song has several)."""
    plays = (songplays.where(F.col("songid").isNotNull())
             .groupBy("ds", "songid").agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_k_per_group(plays, ["ds"], [F.desc("plays"), F.asc("songid")], k)
    titles = songs.groupBy("songid").agg(F.min("title").alias("title"))
    return (ranked.join(titles, "songid", "left")
            .select("ds", F.col("rank").cast("int").alias("rank"), "songid", "title", "plays"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows ordered by every column ascending, NULL first (a fixed, comparable preview)."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(n)
