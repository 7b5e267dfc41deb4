"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. Its documents are taken a whole number of times, and a fraction
of them once more. That fraction starts as the same inclusion probability for every document. Three
documents at a time, the probabilities move along the direction that changes neither the expected words nor
the expected number of documents, until one of the three is decided. Blocks of documents fly on their own;
what they leave open (two documents at most) flies again in larger company, and one small landing problem
per source remains, small enough to try every way to decide it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.ordering import number_rows
from starload.llm.textblocks import NOT_BLANK, blocks
from starload.workspace import fresh_dir

BLOCK_DOCUMENTS = 20_000
LANDING = 11


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of each text, 0 for NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("source"), pa.array(np.diff(block.words(NOT_BLANK)[2]))],
                names=["doc_id", "source", "size"])

    return documents.select("doc_id", "source", "text").mapInArrow(run, "doc_id bigint, source string, size bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes(source, size)``.

    Sources in code-point order, NULL last, take the weights in turn and split ``share`` of all words by
    them. A target stops at ``most`` times its source's size; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(sources, F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = _written(ranked.select("source", "source_size", weight.alias("_w")), "source-weights")
    cap, level, stopped = most * F.col("source_size"), 0.0, -1
    while True:
        full = cap <= level * F.col("_w")
        words, capped, open_weight, n = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("_w"))), F.count_if(full)).first()
        if not open_weight or n == stopped:
            return ranked.select("source", "source_size", F.least(cap, level * F.col("_w")).cast("double").alias("target"))
        level, stopped = max(0.0, min(share, most) * words - (capped or 0.0)) / open_weight, n


def fly(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping sum(chance) and sum(chance * size); two at most stay open.

    With ``land`` the last ones are decided too. Up to ``LANDING`` documents join them on the ground, and of
    all ways to decide these few together the one that keeps both sums best is taken.
    """
    p, s = chance.tolist(), size.tolist()
    flying = rng.permutation(np.flatnonzero((chance > 0) & (chance < 1))).tolist()
    ground = [flying.pop() for _ in range(min(LANDING, len(flying)))] if land else []
    coins, held = iter(rng.random(len(flying) + 1).tolist()), []
    while flying or len(held) == 3:
        while flying and len(held) < 3:
            held.append(flying.pop())
        if len(held) < 3:
            break
        a, b, c = (s[i] for i in held)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - p[i]) / u if u > 0 else -p[i] / u for i, u in zip(held, way) if u)
        down = min(p[i] / u if u > 0 else (p[i] - 1) / u for i, u in zip(held, way) if u)
        move = up if next(coins) * (up + down) < down else -down
        for i, u in zip(held, way):
            x = p[i] + move * u
            p[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        held = [i for i in held if 0 < p[i] < 1]
    out, last = np.array(p), np.array(held + ground, int)
    if land and len(last):
        ways = (np.arange(1 << len(last))[:, None] >> np.arange(len(last))) & 1
        off = np.abs((ways - out[last]) @ np.column_stack([size[last], np.full(len(last), size[last].mean() / 50)]))
        out[last] = ways[np.argmin(off.sum(axis=1))]
    return out


def _decided(units: DataFrame) -> DataFrame:
    """``units(source, doc_id, size, n, chance)`` with every chance moved to 0 or 1."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], ignore_index=True)
        seed = [len(rows), int(rows["size"].sum()), int(rows["_block"].iloc[0])]
        weight = (rows["size"] * rows["n"]).to_numpy(float)
        return rows.assign(chance=fly(weight, rows["chance"].to_numpy(float), np.random.default_rng(seed),
                                      bool(rows["_blocks"].iloc[0] == 1)))

    done, columns = [], units.columns
    while True:
        counts = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("_blocks")) \
            .withColumnRenamed("source", "_s")
        flown = units.join(counts, F.col("source").eqNullSafe(F.col("_s"))).drop("_s") \
            .withColumn("_block", F.pmod(F.xxhash64("doc_id", "size"), "_blocks").cast("int"))
        flown = _written(flown.groupBy("source", "_block").applyInPandas(run, flown.schema).select(columns), "flown")
        done.append(flown.where("chance in (0, 1)"))
        units = flown.where("chance > 0 and chance < 1")
        if units.isEmpty():
            break
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def mix_sources(documents: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``documents``.

    ``copies`` is how often the mix takes the document: at most ``most`` rounded up, and on average its
    source's target over its source's size. The draw depends on the data only, so reruns agree. Documents
    without words count for no target and are taken as often as the whole part of that ratio. Rows that agree
    in id, source and size share one decision. An empty table has no rows.
    """
    sizes = _written(word_counts(documents), "sizes")
    targets = source_targets(sizes, list(weights), share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = _written(targets.withColumn("_whole", F.floor(rate + 1e-9).cast("int"))
                       .withColumn("_part", F.greatest(F.lit(0.0), rate - F.col("_whole"))), "targets")
    by = targets.withColumnRenamed("source", "_s")
    same = F.col("source").eqNullSafe(F.col("_s"))
    units = sizes.where("size > 0").groupBy("source", "doc_id", "size").agg(F.count("*").alias("n")).join(by, same) \
        .select("source", "doc_id", "size", "n", F.when(F.col("_part") > 1e-9, F.col("_part")).otherwise(0.0).alias("chance"))
    more = _decided(units).where("chance = 1").select(
        F.col("source").alias("_s2"), F.col("doc_id").alias("_d2"), F.col("size").alias("_n2"), F.lit(1).alias("_more"))
    on = F.col("source").eqNullSafe(F.col("_s2")) & F.col("doc_id").eqNullSafe(F.col("_d2")) & (F.col("size") == F.col("_n2"))
    return sizes.join(by, same).join(more, on, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("_whole") + F.coalesce("_more", F.lit(0))).alias("copies"))
