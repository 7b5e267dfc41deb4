"""Queries without an exact SQL statement, checked against brute force or their stated laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from starload.plans import queries


@pytest.fixture(scope="module")
def log(sf_mid):
    return pq.read_table(f"{sf_mid}/log_events.parquet").to_pandas()


def test_approx_daily_listeners_within_two_percent(spark, sf_mid, log):
    got = {r.event_date: r.listeners for r in queries.approx_daily_listeners(spark, sf_mid).collect()}
    lines = log[(log.auth == "Logged In") & log.userid.notna() & (log.userid != "")]
    day = (lines.ts // 86_400_000).map(lambda d: __import__("datetime").date(1970, 1, 1)
                                       + __import__("datetime").timedelta(days=int(d)))
    exact = lines.assign(day=day).groupby("day").userid.nunique().to_dict()
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.02 * n


def test_approx_length_quantiles_rank_bounds(spark, sf_mid, log):
    values = np.sort(log[(log.page == "NextSong") & log.length.notna()].length.to_numpy())
    n = len(values)
    got = {r.quantile: r.length for r in queries.approx_length_quantiles(spark, sf_mid).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert v in set(values)
        rank = np.searchsorted(values, v, side="right")
        assert abs(rank - q * n) <= 0.01 * n


def test_heavy_titles_law(spark, sf_mid, log):
    songs = log[(log.page == "NextSong") & log.song.notna()].song
    n = len(songs)
    counts = Counter(songs)
    got = {r.song: r.est_plays for r in queries.approx_heavy_titles(spark, sf_mid).collect()}
    for title, c in counts.items():
        if c >= 0.01 * n:
            assert title in got
    for title, est in got.items():
        assert counts[title] >= 0.005 * n
        assert abs(est - counts[title]) <= 0.001 * n


def test_sample_is_reproducible_sub_multiset(spark, sf_mid, log):
    a = queries.sample_plays_per_file(spark, sf_mid).collect()
    b = queries.sample_plays_per_file(spark, sf_mid).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    plays = log[log.page == "NextSong"]
    per_file = plays.groupby("source_file").size().to_dict()
    kept = Counter(r.source_file for r in a)
    for f, n in per_file.items():
        assert abs(kept.get(f, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    universe = Counter(map(tuple, plays[["source_file", "sessionid", "ts", "userid", "song", "artist", "length"]]
                           .astype(object).where(plays.notna(), None).itertuples(index=False)))
    for row, c in Counter(map(tuple, a)).items():
        assert universe[row] >= c


def _artist_sessions(spark, sf):
    fact = queries.refreshed_songplays(spark, sf).where("artistid IS NOT NULL").select("sessionid", "artistid")
    per = defaultdict(set)
    for r in fact.distinct().collect():
        per[r.sessionid].add(r.artistid)
    w = Counter()
    for arts in per.values():
        arts = sorted(arts)
        for i, a in enumerate(arts):
            for b in arts[i + 1:]:
                w[(a, b)] += 1
    nodes = {r.artistid for r in fact.select("artistid").distinct().collect()}
    return w, nodes


def test_pagerank_matches_power_iteration(spark, sf_small):
    w, _ = _artist_sessions(spark, sf_small)
    names = sorted({x for ab in w for x in ab})
    idx = {a: i for i, a in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for (a, b), c in w.items():
        m[idx[a], idx[b]] = m[idx[b], idx[a]] = c
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(names), 1 / len(names))
    for _ in range(2000):
        nr = 0.15 / len(names) + 0.85 * r @ p
        if np.abs(nr - r).max() <= 1e-13:
            break
        r = nr
    got = {row.artistid: row.rank for row in queries.artist_rank(spark, sf_small).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1) < 1e-9
    for a, i in idx.items():
        assert abs(got[a] - r[i]) < 1e-9


def test_components_match_union_find(spark, sf_small):
    w, nodes = _artist_sessions(spark, sf_small)
    parent = {a: a for a in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for (a, b), c in w.items():
        if c >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in nodes:
        groups[find(a)].append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.artistid: (r.component, r.size) for r in queries.artist_components(spark, sf_small).collect()}
    assert got == want
