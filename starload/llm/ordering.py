"""Number rows in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.workspace import fresh_dir

_IN_PARTITION = (1 << 33) - 1  # monotonically_increasing_id holds the row's number in its lower 33 bits


def number_rows(rows: DataFrame, *order: str | Column, total: str | None = None) -> DataFrame:
    """``rows`` with ``position``, 0, 1, 2 ... in the given order, and ``before``, the sum of ``total`` so far.

    Rows are sorted within ranges and written once; then only each range's length (and total) is summed up.
    Rows that agree in all of ``order`` are numbered in any order, so name enough columns.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "ordered")
    rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    size = F.col(total) if total else F.lit(0)
    ranges = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.sum(size).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sums"))
    out = placed.join(F.broadcast(ranges), "_part")  # one row per range
    if total:
        within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("before", F.col("_sums") + F.coalesce(F.sum(total).over(within), F.lit(0)))
    return out.withColumn("position", F.col("_rows") + F.col("_at").bitwiseAND(_IN_PARTITION)) \
        .drop("_at", "_part", "_rows", "_sums")
