"""Hard negatives by inner product, found with cover trees over norm-augmented vectors.

A further component lifts all candidates to one length, so that a larger inner product is a smaller angle. A cover
tree groups them level by level: each node's point covers its members within an angle, members that it picks as
centres of the next, narrower level are farther apart than that level's angle. From a node's own inner product
and its angle follow bounds for all members.

Candidates lie in many trees of bounded size, written to the shared folder. A task takes a block of anchors
through some of the trees, best bounds first. Nodes that cannot hold anything in an anchor's window of scores or
above its best finds are skipped; all others are verified with exact whole numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm import files
from starload.workspace import fresh_dir

TREE_ROWS = 8192
NARROWER = 1.5  # how much narrower each level's angle is
LEAF_ROWS = 64  # so many members hang on their node without further levels
ANCHOR_ROWS = 4096  # searches in one task
TREES_PER_TASK = 256
SLACK = 1e-6  # radians, far more than rounding
_TREE = "ids binary, labels binary, codes binary, begin binary, end binary, angle binary, n int"


def cover_tree(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order the points so that a node's children stand together; also each node's children and covering angle.

    The first point is the root. What the next level's first centres leave uncovered hangs on the node directly.
    """
    squares = (codes**2).sum(1)
    points = np.column_stack([codes, np.sqrt(squares.max() - squares)]) / max(1.0, np.sqrt(squares.max()))
    away = lambda some, center: np.arccos(np.clip(points[some] @ points[center], -1, 1))
    order, begin, end, angle, members = [0], [], [], [], {0: np.arange(1, len(codes))}
    while len(begin) < len(order):
        center, inside = order[len(begin)], members.pop(len(begin), np.empty(0, np.int64))
        begin.append(len(order))
        angle.append(away(inside, center).max() + SLACK if len(inside) else 0.0)
        for _ in range(len(inside) // LEAF_ROWS):
            if len(inside):
                near = away(inside, inside[0]) <= angle[-1] / NARROWER
                near[0] = True
                members[len(order)] = inside[near][1:]
                order.append(inside[0])
                inside = inside[~near]
        order.extend(inside)
        end.append(len(order))
    return np.array(order), np.array(begin, np.int64), np.array(end, np.int64), np.array(angle)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cover trees of up to ``TREE_ROWS`` candidates, one per row."""

    def tree(rows: pa.Table) -> pa.RecordBatch:
        ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        codes = rows.column("code").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float)
        order, *nodes = cover_tree(codes)
        parts = [ids[order].astype(np.int64), labels[order].astype(np.int64), codes[order], *nodes]
        return pa.RecordBatch.from_pylist([dict(zip(("ids", "labels", "codes", "begin", "end", "angle"), [p.tobytes() for p in parts])) | {"n": len(ids)}],
                                          pa.schema([(c, pa.binary()) for c in ("ids", "labels", "codes", "begin", "end", "angle")] + [("n", pa.int32())]))

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        while sum(b.num_rows for b in waiting) >= TREE_ROWS:
            rows = pa.Table.from_batches(waiting)
            yield tree(rows.slice(0, TREE_ROWS))
            waiting = rows.slice(TREE_ROWS).to_batches()
    if sum(b.num_rows for b in waiting):
        yield tree(pa.Table.from_batches(waiting))


class Search:
    """The ``k`` best candidates of each of many searches, kept up to date tree by tree.

    Search i looks for scores from ``low[i]`` to ``high[i]`` among candidates of its own label, or of others.
    """

    def __init__(self, anchors: np.ndarray, labels: np.ndarray, codes: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.anchors, self.labels, self.high, self.same, self.k = anchors, labels, high, same, k
        _, first, self.vector = np.unique(anchors, return_index=True, return_inverse=True)
        self.codes, self.floor = codes[first], low.astype(float)
        self.length = np.sqrt((codes**2).sum(1))
        self.found = np.empty((0, 3), np.int64)  # search, score, candidate

    def _offer(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take over candidates that are among a search's best so far; equal scores go by the smaller id."""
        floor = self.floor[who]
        if scores.shape[1] > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, col = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
        if len(row):
            new = np.column_stack([who[row], scores[row, col].astype(np.int64), ids[col]])
            every = np.concatenate([self.found, new])
            every = every[np.lexsort((every[:, 2], -every[:, 1], every[:, 0]))]
            place = np.arange(len(every)) - np.searchsorted(every[:, 0], every[:, 0])
            self.found = every[place < self.k]
            last = every[place == self.k - 1]
            self.floor[last[:, 0]] = np.maximum(self.floor[last[:, 0]], last[:, 1])

    def visit(self, ids, labels, codes, begin, end, angle) -> None:
        radius = np.sqrt((codes**2).sum(1).max())
        everyone = np.arange(len(self.anchors))
        heap, pushed = [(0.0, 0, 0, 1, everyone, None, None)], 0
        while heap:
            _, _, start, stop, who, most, least = heapq.heappop(heap)
            if most is not None:
                who = who[(most >= self.floor[who]) & (least <= self.high[who])]
            for at in range(start, stop if len(who) else start, 512):
                some = slice(at, min(at + 512, stop))
                rows, back = np.unique(self.vector[who], return_inverse=True)
                scores = (self.codes[rows] @ codes[some].T)[back]
                reach = self.length[who] * radius
                for node in at + np.flatnonzero(end[some] > begin[some]):
                    theta = np.arccos(np.clip(scores[:, node - at] / np.maximum(reach, 1e-9), -1, 1))
                    upper = reach * (np.cos(np.maximum(theta - angle[node], 0)) + SLACK)
                    lower = reach * (np.cos(np.minimum(theta + angle[node], np.pi)) - SLACK)
                    pushed += 1
                    heapq.heappush(heap, (-upper.max(), pushed, begin[node], end[node], who, upper, lower))
                fits = ((labels[some][None, :] == self.labels[who][:, None]) == self.same) & (ids[some][None, :] != self.anchors[who][:, None])
                self._offer(who, np.where(fits & (scores <= self.high[who][:, None]), scores, -np.inf), ids[some])


def _best(searches: DataFrame, trees: list[str], same: bool, k: int) -> DataFrame:
    """The ``k`` best candidates of each row of ``searches(anchor_id, label, code, positive_id, low, high)``."""
    spark = searches.sparkSession
    groups = max(1, -(-len(trees) // TREES_PER_TASK))
    n = searches.count()
    blocks = max(-(-n // ANCHOR_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // LEAF_ROWS)), 1)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        search = Search(rows["anchor_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["code"]).astype(float).reshape(len(rows), -1),
                        rows["low"].to_numpy(), rows["high"].to_numpy(float), same, k)
        for path in trees[rows["_group"].iloc[0] :: groups]:
            with files.open_input(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                    tree = batch.to_pylist()[0]
                    kinds = {"ids": np.int64, "labels": np.int64, "codes": float, "begin": np.int64, "end": np.int64, "angle": float}
                    parts = {c: np.frombuffer(tree[c], kind) for c, kind in kinds.items()}
                    search.visit(**parts | {"codes": parts["codes"].reshape(tree["n"], -1)})
        at = search.found[:, 0]
        return pd.DataFrame({"anchor_id": rows["anchor_id"].to_numpy()[at], "positive_id": rows["positive_id"].to_numpy()[at],
                             "found_id": search.found[:, 2], "score": search.found[:, 1]})

    spread = searches.withColumn("_block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks))) \
        .withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = spread.groupBy("_block", "_group").applyInPandas(run, "anchor_id bigint, positive_id bigint, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score nearly as high.

    ``vectors(vec_id, label, embedding)`` are the candidates; rows for which ``anchor`` holds are the anchors. A
    score is the inner product of the components times ``scale``, rounded down. Positives are other rows of the
    anchor's label; negatives are of another label and score from ``low`` to ``high`` percent of the positive.
    Higher scores come first, then smaller ids. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, without rows for positives that have no such negative.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no part. Shorter
    vectors count as if they ended in zeros. Rows with the anchor's own id are none of its partners. Scaled components
    must fit an INT and scores 53 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    rows = vectors.withColumn("_anchor", F.coalesce(anchor, F.lit(False))).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
    rows = rows.select("vec_id", F.col("label").cast("bigint").alias("label"), "_anchor",
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("code"))
    path = fresh_dir(spark, "vector-codes")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    longest = rows.agg(F.max(F.size("code"))).first()[0] or 0
    rows = rows.withColumn("code", F.concat("code", F.array_repeat(F.lit(0), F.lit(longest) - F.size("code"))))

    # of equal vectors with one label no anchor needs more than the first few
    copies = Window.partitionBy("label", "code").orderBy("vec_id")
    few = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= max(positives + 1, negatives))
    path = fresh_dir(spark, "cover-trees")
    few.select("vec_id", "label", "code").mapInArrow(_grow, _TREE).write.parquet(path)
    trees = sorted(spark.read.schema(_TREE).parquet(path).inputFiles())

    anchors = rows.where("_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "code").dropDuplicates(["anchor_id"])
    every = anchors.select("*", F.lit(0).cast("bigint").alias("positive_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    path = fresh_dir(spark, "positives")
    _best(every, trees, True, positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
    best = spark.read.parquet(path)
    at_least, at_most = F.ceil(F.col("positive_score") * low / 100), F.floor(F.col("positive_score") * high / 100)
    windows = anchors.join(best, "anchor_id").select("anchor_id", "label", "code", "positive_id", at_least.cast("double").alias("low"), at_most.cast("double").alias("high"))
    found = _best(windows.where("low <= high"), trees, False, negatives)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
