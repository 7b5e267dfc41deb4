"""The corpus queries over whole tables, each against a plain computation of its columns."""

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from starload.llm import queries
from tests.llm.test_documents import ALNUM, BLANK, LOWER, removed, shingles


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] if len(columns) > 1 else r[1] for r in df.select(df.columns[0], *columns).collect()}


def test_web_transactions(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet").select("page_id", "html").collect()
    first = {}
    for r in sorted(pages):
        first.setdefault(r.html or "", r.page_id)
    want = {r.page_id: (len((r.html or "").encode()), base64.b32encode(hashlib.sha1((r.html or "").encode()).digest()).decode(),
                        *(("response", None) if first[r.html or ""] == r.page_id else ("revisit", first[r.html or ""]))) for r in pages}
    assert by_id(queries.web_transactions(spark, sf_small), "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_near_duplicate_classes(spark, sf_small, documents):
    sets, root = {d: shingles(t, 2) for d, t in documents.items()}, {d: d for d in documents}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    want = {d: (len(sets[d]), root[d], root[d] == d) for d in sets}
    assert by_id(queries.near_duplicate_classes(spark, sf_small), "n_shingles", "component_id", "kept") == want


def test_repeated_passages(spark, sf_small, documents):
    found = removed([(d, t.encode()) for d, t in documents.items()], 100)
    want = {d: (n, n - len(rest), runs, hashlib.sha256(rest).hexdigest()) for d, [(n, runs, rest)] in found.items()}
    assert by_id(queries.repeated_passages(spark, sf_small), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_license_notices(spark, sf_small, documents):
    phrases, want = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}, {}
    for d, text in documents.items():
        words = ALNUM.findall(text.translate(LOWER))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
        at = [i for i, _ in found]
        want[d] = (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found})))
    assert by_id(queries.license_notices(spark, sf_small), "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_curve_shards(spark, sf_small, documents):
    rows = queries.curve_shards(spark, sf_small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in documents.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_encoded_documents(spark, sf_small, documents):
    tokenizer, start, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)), 0, {}
    for d, text in documents.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID]
        want[d] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert by_id(queries.encoded_documents(spark, sf_small), "start", "n_tokens", "ids_crc32") == want


def test_rated_documents(spark, sf_small, documents):
    want = {}
    for d, text in documents.items():
        words, lines = BLANK.findall(text), [line for line in text.split("\n") if BLANK.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        want[d] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
                   len(words) < 10 or 100 * len(inside) > 20 * len(words))
    got = queries.rated_documents(spark, sf_small)
    assert by_id(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert got.where("base_failed and kept").isEmpty()


def test_benchmark_overlap(spark, sf_small, documents):
    items = defaultdict(set)
    for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect():
        words = ALNUM.findall((r.text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            items[tuple(words[i : i + 13])].add(str(r.item_id))
    want = {}
    for d, text in documents.items():
        words, hit, found = ALNUM.findall(text.translate(LOWER)), set(), set()
        for n in {len(w) for w in items}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in items:
                    hit |= set(range(i, i + n))
                    found |= items[w]
        want[d] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
    assert by_id(queries.benchmark_overlap(spark, sf_small), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_toxic_documents(spark, sf_mid):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    rows = queries.toxic_documents(spark, sf_mid).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    known = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a in known for b in known if labels[a.doc_id] > labels[b.doc_id]]
    assert sum(pairs) / len(pairs) > 0.9
