"""Shards along a Hilbert curve over several metadata columns.

Each column is cut at its quantiles into cells, the cell numbers of a row are a point in a cube, and the
curve visits the cube so that neighbours on it are neighbours in every column. Runs of the curve are the
shards, so each shard spans a small range of all the columns at once and readers can skip the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.ordering import number_rows


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (rows x dimensions, each below 2**bits).

    Works on all rows at once: first the curve's turns are undone from the highest bit down, then the
    bits of all dimensions are interleaved and decoded from Gray code.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            set_ = (x[i] >> bit) & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[n - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def _with_numbers(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add ``_d0``, ``_d1`` ...: each dimension as a number in its own order, NULL first.

    A string counts by the number of rows with smaller strings, so values with a common start stay apart.
    """
    points = rows
    for i, name in enumerate(dimensions):
        if rows.schema[name].dataType.typeName() == "string":
            values = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_value")).agg(F.count("*").alias("_weight"))
            placed = number_rows(values, "_value", total="_weight").select("_value", F.col("before").cast("double").alias("_place"))
            points = points.join(placed, F.col(name) == F.col("_value"), "left") \
                .withColumn(f"_d{i}", F.coalesce("_place", F.lit(-1.0))).drop("_value", "_place")
        else:
            points = points.withColumn(f"_d{i}", F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))))
    return points


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int, key: list[str], size: str,
                  law: str = "rows", bits: int = 5) -> DataFrame:
    """``rows`` with ``curve``, ``shard`` (from 0) and ``slot`` (the row's number in its shard, from 0).

    ``law`` says what the cuts even out: ``rows`` gives shards whose row counts differ by one at most,
    ``bytes`` cuts at even sums of ``size``, so that shards differ by about one row's size. ``key`` orders
    rows in one cell; repeated rows take neighbouring slots. NULLs are a value of their own, before all
    others. With fewer rows than shards some shards are empty. Pass narrow rows: they are sorted once. Columns already
    named ``position``, ``before``, ``curve``, ``shard`` or ``slot`` are replaced or left out.
    """
    if law not in ("rows", "bytes"):
        raise ValueError(f"law must be 'rows' or 'bytes', not {law!r}")
    points = _with_numbers(rows.drop("position", "before", "curve", "shard", "slot"), dimensions)
    steps = [k / 2**bits for k in range(1, 2**bits)]
    found = points.agg(*[F.percentile_approx(f"_d{i}", steps, 10_000) for i in range(len(dimensions))]).first()
    cuts = [np.unique(np.array(c if c is not None else [], float)) for c in found]

    @F.pandas_udf("bigint")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(c, v.to_numpy(float), "left") for c, v in zip(cuts, columns)]
        return pd.Series(hilbert_index(np.column_stack(cells), bits))

    placed = points.withColumn("curve", curve(*[f"_d{i}" for i in range(len(dimensions))])) \
        .drop(*[f"_d{i}" for i in range(len(dimensions))])
    numbered = number_rows(placed, "curve", *key, total=size if law == "bytes" else None)
    n, total = numbered.agg(F.count("*"), F.sum(size)).first()
    if law == "rows":
        shard = F.floor(F.col("position") * shards / F.lit(max(n, 1)))
        out = numbered.withColumn("shard", shard.cast("int"))
    else:
        middle = (F.col("before") + F.col(size) / 2) * shards / F.lit(float(max(total or 0, 1)))
        out = numbered.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int")).drop("before")
    first = out.groupBy("shard").agg(F.min("position").alias("_first"))
    return out.join(F.broadcast(first), "shard").withColumn("slot", F.col("position") - F.col("_first")) \
        .drop("_first", "position")
