"""A replay-safe table of streaming results.

Each micro-batch writes the rows it produced into its own partition ``batch=<id>`` with overwrite, so a
batch replayed after a restart replaces its earlier attempt instead of adding to it. Readers take, per
key, the row of the latest batch (aggregates emitted in update mode carry full values, not deltas).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.workspace import exists


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to the change log in ``folder``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")

    return write


def read_changes(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not exists(spark, folder):  # no batch written yet
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def latest(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    changes = read_changes(spark, folder, schema)
    values = [c for c in schema.names if c not in keys]
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
