"""Document operators against brute force on small corpora."""

import hashlib
import os
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import decontamination, licenses, mixing, near_duplicates, quality, repeated_spans, sharding, token_files

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {65 + i: 97 + i for i in range(26)}


def texts(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def shingles(text: str, n: int) -> frozenset:
    w = BLANK.findall(text.translate(LOWER))
    return frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_all_pairs(corpus, n):
    sets = {d: shingles(t, n) for d, t in texts(corpus).items()}
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(corpus, n).collect()}
    assert got == {d: (len(sets[d]), root[d]) for d in sets}
    assert len(set(root.values())) < len(root) - 10


def test_links_that_stars_leave_apart(spark):
    """A chain of windows over one text: neighbours are similar, the smallest id and the others are not."""
    word = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(word[i * 8 : i * 8 + 120])) for i in range(35)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.component_id for r in got} == {0}


def test_crowded_buckets_are_compared_in_bounded_blocks(spark, monkeypatch):
    """Texts on one template are too different to be linked, but for some pairs; a chain of windows is linked throughout."""
    template = [f"t{i}" for i in range(100)]
    rows = [(i, " ".join(template + [f"u{i - i % 10 // 9}_{k}" for k in range(25)] + ["end"] * (i % 2))) for i in range(300)]
    rows += [(1000 + i, " ".join(f"w{k}" for k in range(i * 8, i * 8 + 120))) for i in range(35)]
    most, compare = 2_000, near_duplicates._links_within

    def bounded(percent):
        run = compare(percent)

        def check(rows):
            if rows["shingles"].map(len).sum() > 3 * most:
                raise MemoryError("too many shingles in one task")
            return run(rows)

        return check

    monkeypatch.setattr(near_duplicates, "_links_within", bounded)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", most)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 1000 if i >= 1000 else i - i % 10 // 9 for i, _ in rows}


def test_members_of_a_block_are_joined_once():
    import pandas as pd

    sets = [np.arange(10) + s for s in (0, 1, 2, 100)]
    rows = pd.DataFrame({"bucket": 1, "block": 0, "doc_id": [1, 2, 3, 4], "label": [1, 2, 3, 4],
                         "main": [True, False, False, False], "shingles": sets})
    links = near_duplicates._links_within(80)(rows)
    assert len(links) == 2 and not (links == 4).to_numpy().any()


def removed(rows: list[tuple[int, bytes]], span: int) -> dict:
    seen, out = set(), {}
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - span + 1):
            if text[i : i + span] in seen:
                gone[i : i + span] = True
            seen.add(text[i : i + span])
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.setdefault(doc, []).append((len(text), runs, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("span", [100, 40])
def test_repeated_spans_equal_a_set_of_all_strings(corpus, span):
    want = removed(sorted((d, t.encode()) for d, t in texts(corpus).items()), span)
    got = repeated_spans.remove_repeats(corpus, span).collect()
    assert {r.doc_id: [(r.n_bytes, len(r.spans), bytes(r.remaining))] for r in got} == want
    assert all(r.sha256 == hashlib.sha256(r.remaining).hexdigest() for r in got)
    assert sum(len(r.spans) for r in got) > 15


def test_repeated_rows_are_repeats_of_the_first(repeated):
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "") for r in repeated.collect()))
    want = removed([(r[1] if r[0] else None, r[3].encode()) for r in rows], 100)
    got = {}
    for r in repeated_spans.remove_repeats(repeated).collect():
        got.setdefault(r.doc_id, []).append((r.n_bytes, len(r.spans), bytes(r.remaining)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_runs_around_a_common_line_are_spread(spark, monkeypatch):
    """A line that is shorter than the span stands in every text between other neighbours; some whole passages repeat."""
    rng = np.random.default_rng(8)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    line, passage = letters(80), letters(150)
    rows = [(i, letters(120) + line + (passage if i % 50 == 7 else letters(120))) for i in range(400)]
    most = 5_000

    class Bounded(repeated_spans.Suffixes):
        def __init__(self, data, ptr, width):
            if len(data) > 3 * most:
                raise MemoryError(f"{len(data)} bytes in one task")
            repeated_spans.Suffixes.__init__(self, data, ptr, width)

    monkeypatch.setattr(repeated_spans, "Suffixes", Bounded)
    monkeypatch.setattr(repeated_spans, "MERGE_BYTES", most)
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert {r.doc_id: [(r.n_bytes, len(r.spans), bytes(r.remaining))] for r in got} == removed([(i, t.encode()) for i, t in rows], 100)


def test_spread_strings_equal_merged_ones(repeated, monkeypatch):
    order = lambda df: sorted(df.collect(), key=str)
    merged = order(repeated_spans.remove_repeats(repeated))
    monkeypatch.setattr(repeated_spans, "MERGE_BYTES", 500)
    assert order(repeated_spans.remove_repeats(repeated)) == merged


def test_transforms_merge_into_the_sorted_suffixes():
    rng = np.random.default_rng(3)
    texts_ = [rng.integers(97, 99, n).astype(np.uint8) for n in (70, 3, 90, 41)]
    suffixes = repeated_spans.Suffixes(np.concatenate(texts_), np.cumsum([0] + [len(t) for t in texts_]), 2)
    order, block = repeated_spans.merge_transforms(suffixes, [suffixes.sort(0, 2), suffixes.sort(2, 4)], 3)
    by_block: dict = {}
    for i, b in zip(order, block):
        if suffixes.left[i] >= 6:
            text, start = texts_[suffixes.text[i]], suffixes.start[i]
            by_block.setdefault(b, set()).add(text[start : start + 6].tobytes())
    strings = {t[i : i + 6].tobytes() for t in texts_ for i in range(len(t) - 5)}
    assert all(len(x) == 1 for x in by_block.values()) and len(by_block) == len(strings)


def test_benchmark_matches_equal_a_search(spark, corpus):
    docs = texts(corpus)
    long = docs[22]  # also in a near copy and in a text of two
    items = [(1, " ".join(long.split()[3:40])), (2, long[:90].replace("ka", "KA")), (3, "two words"), (4, None), (5, "..."), (6, "na na"),
             (7, " ".join(long.split()[3:40])), (None, " ".join(long.split()[60:90])), (None, None)]
    found = decontamination.benchmark_matches(corpus.withColumn("n_hit", F.lit("clash")), spark.createDataFrame(items, "item_id long, text string"))
    total = 0
    for r in found.collect():
        w, hit, ids = ALNUM.findall(docs[r.doc_id].translate(LOWER)), set(), set()
        for item, text in items:
            v = ALNUM.findall((text or "").translate(LOWER))
            n = min(13, len(v))
            for j in range(len(v) - n + 1 if v else 0):
                for i in range(len(w) - n + 1):
                    if w[i : i + n] == v[j : j + n]:
                        hit |= set(range(i, i + n))
                        ids.add(item)
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(w), len(hit), ids)
        for m in r.matches:
            v = ALNUM.findall(dict(items[:-1])[m.item_id].translate(LOWER))
            assert w[m.word : m.word + m.n_words] == v[m.item_word : m.item_word + m.n_words]
        total += len(ids)
    assert total > 6


def test_benchmark_in_blocks_gives_the_same(spark, corpus, monkeypatch):
    items = spark.createDataFrame([(i if i % 15 else None, t) for i, t in texts(corpus).items() if i % 5 == 0], "item_id long, text string")
    once = decontamination.benchmark_matches(corpus, items).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60_000)
    assert decontamination.benchmark_matches(corpus, items).orderBy("doc_id").collect() == once


def test_statistics_equal_plain_python(corpus):
    got = {r.doc_id: r for r in quality.document_statistics(corpus, ["doc_id"]).collect()}
    for doc, t in texts(corpus).items():
        w = BLANK.findall(t)
        at: dict = {}
        for i in range(len(w) - 4):
            at.setdefault(tuple(w[i : i + 5]), []).append(i)
        again = {k for v in at.values() if len(v) > 1 for i in v for k in range(i, i + 5)}
        lines = [x for x in t.split("\n") if BLANK.search(x)]
        assert tuple(got[doc])[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert (got[doc].n_chars, got[doc].n_distinct_words) == (len(t), len(set(w)))


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = (np.sin(6 * x[:, 0]) - 2 * x[:, 1] + rng.normal(0, 0.3, 4000) > -0.5).astype(float)
    model = quality.fit_trees(x[:3000], y[:3000], [0, -1, 0])
    assert ((model.score(x[3000:]) > 0) == y[3000:]).mean() > 0.85
    grid = np.repeat(x[:50], 40, axis=0)
    grid[:, 1] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(model.score(grid).reshape(50, 40), axis=1) <= 1e-12).all()


def test_quality_on_held_out_labels(spark, sf_mid):
    docs, labels = spark.read.parquet(f"{sf_mid}/documents.parquet"), spark.read.parquet(f"{sf_mid}/labels.parquet")
    rated = quality.rate_documents(docs, labels.where("doc_id % 2 = 0"))
    rows = rated.where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.95
    assert rated.where("base_failed and kept").isEmpty()


def test_mix_comes_near_its_targets(corpus, repeated):
    for docs in (corpus, repeated):
        rows = mixing.mix_sources(docs).collect()
        assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs.repartition(3)).collect(), key=str)
        assert len(rows) == docs.count() and max(r.copies for r in rows) <= 2
        by: dict = {}
        for r in rows:
            by.setdefault(r.source, []).append(r)
        assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
        for v in by.values():
            assert v[0].source_size == sum(r.size for r in v) and v[0].target <= 2 * v[0].source_size
            assert abs(sum(r.size * r.copies for r in v) - v[0].target) <= max(r.size for r in v)


def test_flight_keeps_both_sums():
    rng = np.random.default_rng(0)
    size, chance = rng.integers(1, 500, 300).astype(float), np.full(300, 0.37)
    out = mixing.fly(size, chance, rng, land=False)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(111) and (out * size).sum() == pytest.approx((chance * size).sum())
    landed = mixing.fly(size, chance, rng, land=True)
    assert set(landed) <= {0.0, 1.0} and abs((landed - chance) @ size) < 5


@pytest.mark.parametrize("by_piece", [True, False])
def test_token_files_round_trip(spark, corpus, by_piece):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(9001, "Don't.'s “…” <|endoftext|> a1b2 c \x1c é"), (9002, "it's ...—x É'S ‘n’ 3rd#2")]  # made up to break pieces
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    manifest = token_files.write_token_files(docs, path, 2, length=64, by_piece=by_piece)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_index(manifest).collect()}
    tokenizer, start, everything = Tokenizer.from_file(path), 0, []
    for r in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert got[r.doc_id] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
        everything += ids
    first = manifest.orderBy("part").first()
    ids, mask = token_files.read_sequence(first.path, 3)
    assert ids.tolist() == everything[192:256] and mask.all()
    ids, mask = token_files.read_sequence(first.path, (first.n_tokens - 1) // 64)
    assert mask.sum() == (first.n_tokens - 1) % 64 + 1


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_are_even_and_gapless(repeated, law):
    rows = repeated.select("doc_id", "source", F.octet_length(F.coalesce("text", F.lit(""))).alias("size"))
    got = sharding.assign_shards(rows, ["source", "size"], 7, ["doc_id"], "size", law=law).collect()
    assert len(got) == repeated.count()
    by: dict = {}
    for r in got:
        by.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    counts, sizes = [len(v) for v in by.values()], [sum(r["size"] for r in v) for v in by.values()]
    if law == "rows":
        assert max(counts) - min(counts) <= 1
    else:
        assert max(sizes) <= sum(sizes) / 7 + max(r["size"] for r in got)


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_license_notices(spark):
    rows = [(1, "Licensed under the MIT License. See the Apache License, Version 2.0!"), (2, "the GNU Lesser General Public License v3"),
            (3, "mit\nlicense mit license"), (4, "SPDX-License-Identifier: GPL-2.0"), (5, None), (6, "admit licenses"), (7, "mit éa license")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    base = {k: [(b.label, b.first_word) for b in r.base] for k, r in got.items()}
    assert base == {1: [("mit", 3), ("apache", 7)], 2: [("gpl", 3)], 3: [("mit", 0), ("mit", 2)], 4: [], 5: [], 6: [], 7: []}
    labels = {k: {d.label for d in r.detections} for k, r in got.items()}
    assert labels[1] == {"mit", "apache", "apache-2.0"} and labels[2] == {"lgpl"} and labels[4] == {"gpl-2.0"} and not labels[6]
    assert len(licenses.RULES) > 200


def test_repeated_rows_and_missing_ids(spark, repeated):
    n = repeated.count()
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1)], "doc_id long, quality int")
    assert quality.rate_documents(repeated, labels).count() == n
    assert licenses.scan_licenses(repeated).count() == n
    assert decontamination.benchmark_matches(repeated, repeated.selectExpr("doc_id as item_id", "text")).count() == n
    found = near_duplicates.near_duplicates(repeated)
    assert found.count() == n and {r.component_id for r in found.where("doc_id is null").collect()} == {None}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for out in (near_duplicates.near_duplicates(nothing), repeated_spans.remove_repeats(nothing), quality.rate_documents(nothing, labels),
                decontamination.benchmark_matches(nothing, nothing.selectExpr("doc_id as item_id", "text")), mixing.mix_sources(nothing),
                licenses.scan_licenses(nothing), token_files.token_index(token_files.write_token_files(nothing, path, 2)),
                sharding.assign_shards(nothing.select("doc_id", "source", "n_chars"), ["source"], 4, ["doc_id"], "n_chars")):
        assert out.count() == 0


def test_joined_versions_and_long_runs_of_notices(spark):
    rows = [(1, "Licensed GPLv2, LGPLv2.1 and AGPL3"), (2, "mit license apache license " * 8_000)]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [d.label for d in got[1].detections] == ["gpl-2.0", "lgpl-2.1", "agpl-3.0"]
    assert len(got[2].base) == 16_000 and len(got[2].detections) >= 16_000


def test_strings_with_a_common_start_lie_apart(spark):
    """Two sources of equal size differ in their last letter only; the curve keeps them in shards of their own."""
    rows = [(i, f"https://corpus.example/part-{i % 2}", 1) for i in range(400)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, source string, size int"), ["source"], 2, ["doc_id"], "size").collect()
    assert {(r.shard, r.source[-1]) for r in got} == {(0, "0"), (1, "1")}
