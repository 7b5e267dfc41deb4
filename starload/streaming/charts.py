"""The cumulative chart of titles, kept current as log files arrive, and the record of its changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators import star, writers
from starload.plans.jobs import title_days, top_titles
from starload.sources.staging import stage_events
from starload.streaming.changelog import batch_writer, read_changes
from starload.streaming.jobs import log_stream, run

TOTAL = T.DecimalType(38, 0)
DAY_TOTALS = T.StructType([T.StructField("ds", T.DateType()), T.StructField("title", T.StringType()), T.StructField("day_total", TOTAL)])
CHANGES = T.StructType([
    T.StructField("ds", T.DateType()), T.StructField("title", T.StringType()), T.StructField("previous_rank", T.IntegerType()),
    T.StructField("rank", T.IntegerType()), T.StructField("total_duration", T.DecimalType(29, 0))])


def chart_changes(spark: SparkSession, folder: str, target: str, out: str, checkpoint: str, k: int = 10, files_per_batch: int = 1) -> DataFrame:
    """Every entry, exit and change of place in the chart of the ``k`` titles with the largest total duration.

    Log files arrive in date order, any number to a batch; the catalogue is staged in ``target``. A batch writes three
    things under its own id, so a replay replaces them: its totals per date and title (the only reading of its files),
    the totals of all titles after it, from which the next batch starts, and the changes of its dates' charts.
    """
    catalogue, songs = writers.read_table(spark, target, "staging_songs"), writers.read_table(spark, target, "songs")
    arrived_at, totals_at, changes_at = (f"{out.rstrip('/')}/{name}" for name in ("arrived", "totals", "changes"))

    def record(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fact = star.songplays(stage_events(batch.where(F.col("page") == star.PLAY_PAGE)), catalogue, columns=["ds", "songid"])
        batch_writer(arrived_at)(title_days(fact, songs).withColumn("day_total", F.col("day_total").cast(TOTAL)), batch_id)
        arrived = session.read.schema(DAY_TOTALS).parquet(f"{arrived_at}/batch={batch_id}")
        first, last = arrived.agg(F.min("ds"), F.max("ds")).first()
        if first is None:
            return  # no title was played
        eve = first - dt.timedelta(days=1)  # stands for all dates before this batch
        stored = read_changes(session, totals_at, DAY_TOTALS).where(F.col("batch") < batch_id)
        latest = stored.agg(F.max("batch")).first()[0]
        known = stored.where(F.col("batch") == F.lit(latest)).select(F.lit(eve).alias("ds"), "title", "day_total")
        totals = known.union(arrived)
        batch_writer(totals_at)(totals.groupBy("title").agg(F.sum("day_total").cast(TOTAL).alias("day_total")).select(F.lit(last).alias("ds"), "title", "day_total"), batch_id)
        batch_writer(changes_at)(_changes(totals, eve, last, k), batch_id)

    run(log_stream(spark, folder, files_per_batch).writeStream.foreachBatch(record), checkpoint)
    return read_changes(spark, changes_at, CHANGES).select(CHANGES.names)


def _changes(totals: DataFrame, eve: dt.date, last: dt.date, k: int) -> DataFrame:
    """Places that differ from the day before, for each day after ``eve``; dates without a file change nothing."""
    chart = top_titles(totals, eve, last, k)
    nowhere = F.lit(None).cast("int")
    places = chart.select("ds", "title", nowhere.alias("previous_rank"), "rank").union(
        chart.select(F.date_add("ds", 1), "title", "rank", nowhere)).where(F.col("ds").between(F.lit(eve + dt.timedelta(days=1)), F.lit(last)))
    moved = places.groupBy("ds", "title").agg(F.max("previous_rank").alias("previous_rank"), F.max("rank").alias("rank")) \
        .where(~F.col("previous_rank").eqNullSafe(F.col("rank")))
    days = totals.select(F.col("ds").alias("_ds"), F.col("title").alias("_title"), "day_total")
    return moved.join(days, F.col("title").eqNullSafe(F.col("_title")) & (F.col("_ds") <= F.col("ds")), "left") \
        .groupBy("ds", "title", "previous_rank", "rank").agg(F.sum("day_total").cast("decimal(29,0)").alias("total_duration"))
