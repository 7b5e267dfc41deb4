"""Hard negatives against a comparison of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, code string, low int"


def all_pairs(rows, step, low=80, high=100, k=5):
    fine = [(i, lab, v) for i, lab, v, *_ in rows if None not in (i, lab, v) and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels = np.array([r[0] for r in fine]), np.array([r[1] for r in fine])
    codes = np.zeros((len(fine), max(len(v) for *_, v in fine)))
    for i, (*_, v) in enumerate(fine):
        codes[i, : len(v)] = np.floor(np.float32(v).astype(float) * 256)
    found = set()
    for a in np.flatnonzero(ids % step == 0):
        scores = (codes @ codes[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:k]:
            near = [j for j in order if labels[j] != labels[a] and low * scores[p] <= 100 * scores[j] <= high * scores[p]][:k]
            found |= {(ids[a], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(near)}
    return found


@pytest.fixture(scope="module")
def vectors():
    """Clusters, single points, groups of equal vectors larger than any result, and odd rows."""
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(12, 6))
    points = np.concatenate([centers[rng.integers(0, 12, 500)] + rng.normal(scale=0.1, size=(500, 6)), rng.normal(size=(200, 6)), np.tile(centers[:2], (60, 1)), np.zeros((9, 6))])
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in np.float32(v)], "clash", 1) for i, v in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    odd = [[1.0, None], [nan, 1.0], [1.0, -inf], None, [], [2.0], [1.5] * 7]
    return rows + [(900 + i, 1, v, None, None) for i, v in enumerate(odd)] + [(950, None, [1.0] * 6, None, None), (None, 1, [1.0] * 6, None, None)]


@pytest.mark.parametrize("tree_rows, low, high", [(8192, 80, 100), (100, 50, 90)])
def test_all_hard_negatives_are_found(spark, vectors, monkeypatch, tree_rows, low, high):
    monkeypatch.setattr(hard_negatives, "TREES_PER_TASK", 3)
    frame = spark.createDataFrame(vectors, SCHEMA).repartition(8192 // tree_rows % 40 + 1)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0, low=low, high=high).collect()
    want = all_pairs(vectors, 5, low, high)
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_tree_covers_and_skips(vectors):
    """Every node covers its members, and a narrow window leaves most of a clustered tree unvisited."""
    codes = np.floor(np.array([v for _, _, v, *_ in vectors[:500]]) * 256)
    codes = np.concatenate([codes + i for i in range(8)])
    order, begin, end, angle = hard_negatives.cover_tree(codes)
    assert sorted(order) == list(range(len(codes)))
    squares = (codes**2).sum(1)
    points = np.column_stack([codes, np.sqrt(squares.max() - squares)])[order] / np.sqrt(squares.max())
    for node in np.flatnonzero(end > begin):
        below, inside = list(range(begin[node], end[node])), []
        while below:
            inside.append(below.pop())
            below.extend(range(begin[inside[-1]], end[inside[-1]]))
        assert np.arccos(np.clip(points[inside] @ points[node], -1, 1)).max() <= angle[node]
    search = hard_negatives.Search(np.array([-1]), np.array([0]), codes[:1], np.array([-np.inf]), np.array([np.inf]), True, 5)
    offered, offer = [], search._offer
    search._offer = lambda who, scores, ids: (offered.append(len(ids)), offer(who, scores, ids))
    search.visit(order, np.zeros(len(order), int), codes[order], begin, end, angle)
    scores = codes @ codes[0]
    assert search.found[:, 1].tolist() == sorted(scores.astype(int), reverse=True)[:5] and sum(offered) < len(codes) / 2


def test_without_vectors_or_anchors(spark, vectors):
    frame = spark.createDataFrame(vectors[:50], SCHEMA)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(frame, F.col("vec_id") < 0).collect() == []
    assert hard_negatives.hard_negatives(frame.where("label = 1"), F.lit(True)).collect() == []
