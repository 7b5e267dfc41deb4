"""Toxic passages: maximum-scoring segments of word log-odds, weighed by extreme-value statistics.

A word's score is the log-odds of meeting it in toxic rather than other texts. Its Dirichlet prior is centred on
the rate of all words that begin with the same letters, so unseen forms of a known word count too. Every word
costs ``DRIFT``, which makes clean text score below zero. One linear scan then finds all maximal segments.

How high such segments come in clean text by chance is fitted as an exponential tail. A text's segments are
summed up by the statistic that Karlin and Altschul gave for several high-scoring segments, and a logistic curve
turns this evidence into the probability of a toxic label. Tail and curve are fitted on texts that the words'
scores were not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.textblocks import ALPHANUMERIC, TextBlock, blocks, owners

DRIFT = 1.5  # cost of each word; only words whose odds of a toxic text are e**1.5 times the usual ones score above zero
STEM_LETTERS = 4
PRIOR = 1.0  # texts that the prior of a word's rate counts for
LEAST_TEXTS = 3  # toxic texts that a word must stand in to have a score of its own
_STEM = np.uint64(0x5851F42D4C957F2D)  # keeps the keys of stems and words apart
PASSAGES = "array<struct<first_word: bigint, end_word: bigint, score: double>>"


def _keys(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each word and of its first letters, and where each text's words begin."""
    starts, ends, ptr = block.words(ALPHANUMERIC)
    letters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), [len(block.data)] * STEM_LETTERS)
    stem_ends = np.minimum(ends, letters[np.searchsorted(letters[: len(letters) - STEM_LETTERS], starts) + STEM_LETTERS])
    return block.hashes(starts, ends), block.hashes(starts, stem_ends) ^ _STEM, ptr


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a sequence, in linear time.

    A segment is maximal if each of its beginnings and ends scores above zero and no longer one has that property
    with a higher score (the method of Ruzzo and Tompa). Only scores above zero can begin or end one.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # start, end, total before it, total at its end, the last earlier segment with a lower total before it
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = at, at + 1, total[at], total[at + 1]
        while True:
            back = len(found) - 1
            while back >= 0 and found[back][2] >= left:
                back = found[back][4]
            if back < 0 or found[back][3] >= right:
                found.append([start, end, left, right, back])
                break
            start, left = found[back][0], found[back][2]
            del found[back:]
    return [(s, e, float(r - l)) for s, e, l, r, _ in found]


@dataclass(frozen=True)
class Model:
    """Scores of words and stems by sorted key, the tail of chance segments, and the curve to probabilities."""

    keys: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    curve: tuple[float, float] = (0.0, 0.0)

    def passages(self, block: TextBlock) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Number of words and scoring segments of each text of a block."""
        words, stems, ptr = _keys(block)
        value = np.zeros(len(words))
        if len(self.keys):
            for keys in (stems, words):  # a word's own score replaces its stem's
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                value = np.where(self.keys[at] == keys, self.scores[at], value)
        value -= DRIFT
        found: list[list] = [[] for _ in range(len(block))]
        for text in np.unique(owners(ptr)[value > 0]):
            found[text] = segments(value[ptr[text] : ptr[text + 1]])
        return np.diff(ptr), found

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """Minus the log of the chance that clean text of so many words has segments like these."""
        if not scores:
            return 0.0
        t = np.cumsum(self.decay * np.sort(scores)[::-1] - np.log(self.rate * n_words))
        r = np.arange(1, len(t) + 1)
        logs = np.cumsum(np.log(r))
        orders = 2 * logs - np.log(r)  # log of r! (r-1)!
        return float(max(0.0, np.max(np.where(t > r, t + orders - (r - 1) * np.log(np.maximum(t, 1)), 0))))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * np.log1p(evidence))))


def _count_words(known: np.ndarray | None):
    """In how many toxic and other texts of either half words and stems stand; of toxic ones alone if none are ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, lower=True):
            words, stems, ptr = _keys(block)
            own = owners(ptr)
            seen = pd.DataFrame({"key": np.concatenate([words, stems]), "stem": np.concatenate([stems, np.zeros_like(stems)]), "text": np.concatenate([own, own])})
            if known is not None:
                seen = seen[np.isin(seen["key"], known)]
            seen = seen.drop_duplicates(["key", "text"])
            toxic, half = (rows.column(c).to_numpy()[seen["text"]] for c in ("toxic", "half"))
            for i in range(4):
                seen[f"n{i}"] = (toxic + 2 * half == i).astype(np.int64)
            seen = seen.groupby("key", as_index=False).agg({"stem": "first", "n0": "sum", "n1": "sum", "n2": "sum", "n3": "sum"})
            seen[["key", "stem"]] = seen[["key", "stem"]].astype(np.uint64).to_numpy().view(np.int64)
            yield pa.RecordBatch.from_pandas(seen, preserve_index=False)

    return run


def _word_counts(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    counts = texts.mapInArrow(_count_words(known), "key bigint, stem bigint, n0 bigint, n1 bigint, n2 bigint, n3 bigint")
    return counts.groupBy("key").agg(F.min("stem").alias("stem"), *[F.sum(f"n{i}").alias(f"n{i}") for i in range(4)])


def _log_odds(counts: pd.DataFrame, toxic: np.ndarray, other: np.ndarray, share: float) -> Model:
    """Score words whose texts are ``toxic`` and ``other`` in number, of which a ``share`` is toxic overall."""
    prior = pd.Series((toxic + PRIOR * share) / (toxic + other + PRIOR), counts["key"]).reindex(counts["stem"]).fillna(share).to_numpy()
    rate = (toxic + PRIOR * prior) / (toxic + other + PRIOR)
    keys = counts["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Model(keys[order], (np.log(rate / (1 - rate)) - np.log(share / (1 - share)))[order])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope (not below zero) of a logistic curve, by Newton steps."""
    design, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + ridge * w
        w -= np.clip(np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2), slope), -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = 100_000, vocabulary: int = 200_000) -> Model | None:
    """Learn from at most ``max_labelled`` labelled texts, chosen by a hash of their id.

    The model holds at most ``vocabulary`` words and stems, those in most toxic texts. None without labels of both kinds.
    """
    sample = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("bigint").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) \
        .withColumn("half", F.when(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0, 1).otherwise(0).cast("bigint"))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic", "half")
    size = {(r.toxic, r.half): r["count"] for r in sample.groupBy("toxic", "half").count().collect()}
    n_toxic, n_all = size.get((1, 0), 0) + size.get((1, 1), 0), sum(size.values())
    if n_toxic in (0, n_all):
        return None

    often = _word_counts(texts.where("toxic = 1")).where(F.col("n1") + F.col("n3") >= LEAST_TEXTS)
    known = often.orderBy(F.desc(F.col("n1") + F.col("n3")), "key").limit(vocabulary).select("key").toPandas()["key"].to_numpy(np.int64)
    counts = _word_counts(texts, np.sort(known.view(np.uint64))).toPandas().astype(np.int64)
    n = [counts[f"n{i}"].to_numpy(float) for i in range(4)]
    share = n_toxic / n_all
    trial, model = _log_odds(counts, n[1], n[0], share), _log_odds(counts, n[1] + n[3], n[0] + n[2], share)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, lower=True):
            n_words, found = trial.passages(block)
            scores = [[s for _, _, s in f] for f in found]
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(n_words), pa.array(scores, pa.list_(pa.float64()))], names=["toxic", "n_words", "scores"])

    seen = texts.where("half = 1").mapInArrow(scan, "toxic bigint, n_words bigint, scores array<double>").toPandas()
    clean = seen[seen["toxic"] == 0]
    chance = np.concatenate([*clean["scores"], [1.0]])  # one more, so that there is a tail without any
    model = replace(model, decay=len(chance) / float(chance.sum()), rate=len(chance) / (int(clean["n_words"].sum()) + 1))
    x = np.array([model.evidence(n, s) for n, s in zip(seen["n_words"], seen["scores"])])
    return replace(model, curve=_logistic(np.log1p(x), seen["toxic"].to_numpy(float)))


def score_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 100_000) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (the probability of a toxic label) and its ``passages``.

    Passages are the maximal segments of words that speak for toxicity, with the place of their first word, the
    place after their last one, and their score. Words are runs of ASCII letters and digits and of other non-ASCII
    characters; A-Z are lowered. ``labels(doc_id, toxic)`` holds 1 for toxic and 0 for other texts; rows with
    other values or without a document are ignored, and of several labels of one id the largest counts. Texts are
    scored whole, and alike if equal. A NULL text counts as an empty one, which gets the score of a text without
    passages. Without labels of both kinds every score is 0. Other columns are ignored.
    """
    model = fit(documents, labels, max_labelled)
    kind = documents.schema["doc_id"].dataType.simpleString()
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"), F.expr(f"CAST(array() AS {PASSAGES})").alias("passages"))
    spans = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, lower=True):
            n_words, found = model.passages(block)
            evidence = np.array([model.evidence(n, [s for _, _, s in f]) for n, f in zip(n_words, found)])
            listed = pa.array([[dict(zip(("first_word", "end_word", "score"), p)) for p in f] for f in found], spans)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.probability(evidence)), listed], names=["doc_id", "score", "passages"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, passages {PASSAGES}")
