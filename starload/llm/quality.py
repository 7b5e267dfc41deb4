"""Quality rules: fixed rules, then gradient-boosted trees over statistics of each document.

``document_statistics`` makes one pass over the texts. ``fit_trees`` learns a small boosted model from a
bounded sample of labelled rows, holding the score monotone in chosen features. The trees are complete
binary trees in flat arrays, so scoring walks all rows of a batch at once, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.textblocks import NOT_BLANK, TextBlock, blocks, mix, ngrams, owners
from starload.workspace import fresh_dir

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_chars", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words"]
#: Features of the model, with +1 or -1 where a higher value may only raise or lower the score.
FEATURES = {"n_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
            "upper": 0, "digits": 0, "marks": 0, "distinct": 0, "line_words": 0}

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_CONTINUES = (_BYTES & 0xC0) == 0x80
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGITS = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_MARKS = np.isin(_BYTES, list(b".,;:!?'\"()-"))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and which sorted ones equal their predecessor."""
    order = np.argsort(keys)
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order][1:] == keys[order][:-1]
    return order, same


def block_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a block."""
    data, n = block.data, len(block)
    starts, ends, ptr = block.words(NOT_BLANK)
    words, own = block.hashes(starts, ends), owners(ptr)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))

    five, first = ngrams(words, ptr, 5)
    order, same = _repeated(five ^ salt[own[first]])
    again = same.copy()
    again[:-1] |= same[1:]
    change = np.zeros(len(words) + 1, np.int64)
    at = first[order[again]]
    np.add.at(change, at, 1)
    np.add.at(change, at + 5, -1)
    covered = np.cumsum(change[:-1]) > 0

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.concatenate([block.ptr[:-1], breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([breaks, block.ptr[1:]]), kind="stable")
    line_own = np.repeat(np.arange(n), 1 + np.diff(np.searchsorted(breaks, block.ptr)))
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_own = line_own[filled]
    line_order, line_same = _repeated(block.hashes(line_start[filled], line_end[filled]) ^ salt[line_own])

    word_order, word_same = _repeated(words ^ salt[own])
    n_words = np.diff(ptr)
    return {
        "n_words": n_words,
        "word_chars": block.count(NOT_BLANK[data] & ~_CONTINUES[data]),
        "n_symbols": block.count(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_own[line_order[line_same]], minlength=n),
        "n_repeat_words": np.bincount(own[covered], minlength=n),
        "n_chars": block.count(~_CONTINUES[data]),
        "n_lines": np.bincount(line_own, minlength=n),
        "n_upper": block.count(_UPPER[data]),
        "n_digits": block.count(_DIGITS[data]),
        "n_marks": block.count(_MARKS[data]),
        "n_distinct_words": n_words - np.bincount(own[word_order[word_same]], minlength=n),
    }


def document_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns named in ``keep`` (without the text) and the counts of each row's whole text."""
    schema = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
                       + [f"{c} bigint" for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            counts = block_statistics(block)
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in keep] + [pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                names=[*keep, *COUNTS])

    return documents.select(*keep, "text").mapInArrow(run, schema)


def features(rows: pd.DataFrame) -> np.ndarray:
    """The model's features, in the order of ``FEATURES``: counts as shares, so that length matters once."""
    part = lambda a, b: (rows[a] / rows[b].clip(lower=1)).to_numpy(float)
    return np.column_stack([
        rows["n_words"].to_numpy(float), part("word_chars", "n_words"), part("n_symbols", "n_chars"),
        part("n_dup_lines", "n_lines"), part("n_repeat_words", "n_words"), part("n_upper", "n_chars"),
        part("n_digits", "n_chars"), part("n_marks", "n_chars"), part("n_distinct_words", "n_words"),
        part("n_words", "n_lines")])


@dataclass
class Trees:
    """Complete binary trees in flat arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right if the feature is above it
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of being good, for every row of x."""
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - len(feature)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.15, bins: int = 32, ridge: float = 5.0) -> Trees:
    """Boost trees on logistic loss with binned features.

    A split on a constrained feature is taken only if its children's values stand in the allowed order,
    and the middle of both bounds what either subtree may give; so the score is monotone in that feature.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = [np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)]
    inner, rate_y = 2**depth - 1, np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate_y / (1 - rate_y)))
    raw, trees = np.full(len(y), start), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-raw))
        g, h, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            here, best = np.flatnonzero(node == i), (1e-6, None)
            lo, hi = low[i], high[i]
            low[2 * i + 1 : 2 * i + 3], high[2 * i + 1 : 2 * i + 3] = lo, hi
            total_g, total_h = g[here].sum(), h[here].sum()
            value = lambda a, b: np.clip(a / (b + ridge), lo, hi)
            gain = lambda a, b: 2 * a * value(a, b) - (b + ridge) * value(a, b) ** 2
            for j, e in enumerate(edges):
                if not len(e) or len(here) < 20:
                    continue
                left_g = np.cumsum(np.bincount(binned[j][here], g[here], len(e) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[j][here], h[here], len(e) + 1))[:-1]
                right_g, right_h = total_g - left_g, total_h - left_h
                won = gain(left_g, left_h) + gain(right_g, right_h) - gain(total_g, total_h)
                step = value(right_g, right_h) - value(left_g, left_h)
                won[(monotone[j] * step < 0) | (left_h < 1) | (right_h < 1)] = 0
                k = int(np.argmax(won))
                if won[k] > best[0]:
                    best = (won[k], (j, k, float(value(left_g[k], left_h[k]) + value(right_g[k], right_h[k])) / 2))
            if best[1]:
                j, k, middle = best[1]
                feature[i], threshold[i] = j, edges[j][k]
                if monotone[j]:
                    upper, lower = (2 * i + 2, 2 * i + 1) if monotone[j] > 0 else (2 * i + 1, 2 * i + 2)
                    low[upper], high[lower] = max(lo, middle), min(hi, middle)
            node[here] = 2 * i + 1 + (x[here, feature[i]] > threshold[i])
        leaf_g = np.bincount(node - inner, g, inner + 1)
        leaf_h = np.bincount(node - inner, h, inner + 1)
        leaf = rate * np.clip(leaf_g / (leaf_h + ridge), low[inner:], high[inner:])
        raw += leaf[node - inner]
        trees.append((feature, threshold, leaf))
    return Trees(*(np.array(a) for a in zip(*trees)), start)


def rate_documents(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None,
                   max_labelled: int = 20_000, lost_good: float = 0.005) -> DataFrame:
    """One row per document: the columns in ``keep``, its counts, ``base_failed``, ``score`` and ``kept``.

    The fixed rules reject texts of fewer than 10 words and texts of which more than a fifth of the words
    lie in five-word windows that occur again. The trees learn ``labels.quality`` (1 good, 0 bad) from at
    most ``max_labelled`` labelled documents, chosen by a hash of the id. A document is rejected when it
    scores below all but a share ``lost_good`` of the good labelled ones and is more likely bad than good.
    NULL and empty texts have no words and fail the rules. Without labels of both kinds only the fixed
    rules decide. Repeated rows are rated alike; labels without a document are ignored.
    """
    spark, keep = documents.sparkSession, keep or ["doc_id"]
    path = fresh_dir(spark, "document-statistics")
    document_statistics(documents, keep).write.parquet(path)
    counts = spark.read.parquet(path).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))

    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("_y"))
    sample = (counts.where(~F.col("base_failed")).join(known, "doc_id").select("_y", "doc_id", *COUNTS)
              .orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(max_labelled).toPandas())
    y = sample["_y"].to_numpy(float)
    model, limit = None, 0.0
    if len(y) and 0 < y.mean() < 1:
        x = features(sample)
        model = fit_trees(x, y, list(FEATURES.values()))
        limit = min(0.0, float(np.quantile(model.score(x)[y == 1], lost_good)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            value = model.score(features(rows)) if model else np.zeros(len(rows))
            yield rows.assign(score=value, kept=~rows["base_failed"].astype(bool) & (value >= limit))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)
    return counts.mapInPandas(score, fields + ", score double, kept boolean")
