"""Toxic passages: the scan against its definition, and accuracy on texts held out. All texts are made up."""

import random

import numpy as np
import pytest

from starload.llm import toxicity

SCHEMA = "doc_id long, text string, score string, passages int"
RUDE = ["blorg", "snarf", "vexum"]


def best_first(scores, start, end):
    """Take the best segment, then look on either side of it."""
    best = max(((sum(scores[i:j]), i, j) for i in range(start, end) for j in range(i + 1, end + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    return best_first(scores, start, best[1]) + [best[1:]] + best_first(scores, best[2], end)


def test_segments_equal_their_definition():
    rng = np.random.default_rng(4)
    for _ in range(60):
        scores = rng.normal(-0.3, 1.5, rng.integers(0, 30))
        got = toxicity.segments(scores)
        assert [(s, e) for s, e, _ in got] == best_first(list(scores), 0, len(scores))
        assert all(abs(v - scores[s:e].sum()) < 1e-9 for s, e, v in got)


def test_segments_take_linear_time():
    scores = np.tile([1.0, -1.5], 200_000) + np.linspace(0, 1e-3, 400_000)
    assert len(toxicity.segments(scores)) == 200_000


@pytest.fixture(scope="module")
def texts():
    """A quarter of the texts have rude words; every other one of these has forms that stand in no other text."""
    rng, rows = random.Random(6), []
    for i in range(800):
        said = ["".join(rng.choices(["ka", "lo", "mi", "tu"], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 90))]
        if i % 4 == 0:
            for _ in range(3):
                said[rng.randrange(len(said))] = rng.choice(RUDE).capitalize() + (f"x{i}" if i % 8 else "")
        rows.append((i, " ".join(said), "clash", 1))
    return rows


def test_held_out_texts_are_told_apart(spark, texts):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(texts, SCHEMA), labels).collect()}
    assert len(found) == len(texts)
    wrong = [i for i in range(600, 800) if (found[i].score >= 0.3) != (i % 4 == 0)]
    assert len(wrong) <= 2
    for i, text, *_ in texts[600:]:
        spans = found[i].passages
        rude = {n for n, w in enumerate(text.split(" ")) if w.lower()[:5] in RUDE}
        assert rude <= {n for p in spans for n in range(p.first_word, p.end_word)}


def test_odd_texts_and_labels(spark, texts):
    odd = [(900, None, None, None), (901, "", None, None), (901, "", None, None), (None, "blorg snarf", None, None), (902, "é" * 9 + " 漢字 \n" * 5, None, None),
           (903, "ka lo " * 40_000 + "blorg vexum snarf", None, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(0, None), (0, 0), (None, 1), (5, 7), (10_000, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark.createDataFrame(texts + odd, SCHEMA), labels).where("doc_id >= 900 or doc_id is null").collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == len(odd) and score[900] == score[901] == score[902] < 0.1 and score[None] > 0.9
    assert [p.first_word for r in found if r.doc_id == 903 for p in r.passages] == [80_000]


def test_without_labels_or_texts(spark, texts):
    documents = spark.createDataFrame(texts[:9], SCHEMA)
    for rows in ([], [(0, 1), (4, 1)], [(1, 0)]):
        got = toxicity.score_toxicity(documents, spark.createDataFrame(rows, "doc_id long, toxic int")).collect()
        assert [(r.score, r.passages) for r in got] == [(0.0, [])] * 9
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(documents.limit(0), labels).collect() == []
