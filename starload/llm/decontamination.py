"""Benchmark decontamination with suffix arrays of the training texts.

Every task builds word-level suffix arrays over shards of its documents and searches them for every suffix
of the benchmark by bisection. What agrees for a whole window is a verbatim match; matches that continue one
another are joined into the longest ones, each with its place in the document and in the item. Documents
never move: only their matches leave the task. The benchmark is sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.textblocks import ALPHANUMERIC, TextBlock, blocks, owners

#: Benchmark text that one pass searches for.
BLOCK_BYTES = 16 << 20
_KEY_WORDS = 4  # words in one sort key, 16 bits of hash each

MATCH = pa.struct([("item_id", pa.int64()), ("item_word", pa.int64()), ("word", pa.int64()), ("n_words", pa.int64())])


def _keys(words: np.ndarray, ptr: np.ndarray, depth: int) -> np.ndarray:
    """For each word, sort keys of the ``depth`` words from it on; past a text's end all bits are 0.

    A row holds 16 bits per word, four words to a key, so rows compare like the suffixes' word sequences.
    """
    left = np.repeat(ptr[1:], np.diff(ptr)) - np.arange(len(words))
    code = np.concatenate([(words >> np.uint64(48)) | np.uint64(1), np.zeros(depth, np.uint64)])
    out = np.zeros((-(-depth // _KEY_WORDS), len(words)), np.uint64)
    for k in range(depth):
        part = np.where(left > k, code[k : k + len(words)], np.uint64(0))
        out[k // _KEY_WORDS] |= part << np.uint64(16 * (_KEY_WORDS - 1 - k % _KEY_WORDS))
    return out


def suffix_array(keys: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes: by the first key, then only ties by the next ones."""
    order = np.argsort(keys[0])
    tied = np.zeros(len(order) + 1, bool)
    first = keys[0][order]
    tied[1:-1] = first[1:] == first[:-1]
    at = np.flatnonzero(tied[1:] | tied[:-1])
    order[at] = order[at][np.lexsort(keys[::-1, order[at]])]
    return order


def _bisect(keys: np.ndarray, order: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """Where the wanted keys begin (or end) in the suffix array, for all of them at once."""
    lo, hi = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], len(order))
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        have = keys[:, order[np.minimum(mid, len(order) - 1)]]
        below, equal = np.zeros(len(lo), bool), np.ones(len(lo), bool)
        for a, b in zip(have, wanted):
            below |= equal & (a < b)
            equal &= a == b
        down = open_ & (below | equal if right else below)
        lo, hi = np.where(down, mid + 1, lo), np.where(open_ & ~down, mid, hi)
    return lo


class Benchmark:
    """Suffixes of the items as sort keys, with the words that each window spans.

    An item's windows start at each word that has ``window`` words from it on; an item of fewer words, but
    not none, is one window.
    """

    def __init__(self, ids: list, texts: list[str | None], window: int):
        block = TextBlock(pa.array(texts, pa.large_string()), lower=True)
        starts, ends, ptr = block.words(ALPHANUMERIC)
        self.words, own = block.hashes(starts, ends), owners(ptr)
        place = np.arange(len(self.words)) - ptr[own]
        span = np.minimum(np.diff(ptr), window)[own]
        self.at = np.flatnonzero((np.diff(ptr)[own] - place >= window) | (place == 0))
        self.span, self.item, self.place = span[self.at], own[self.at], place[self.at]
        self.low = _keys(self.words, ptr, window)[:, self.at]
        bits = np.arange(len(self.low) * _KEY_WORDS).reshape(len(self.low), _KEY_WORDS)
        free = (bits[:, :, None] >= self.span).astype(np.uint64) * np.uint64(0xFFFF)
        rest = sum(free[:, k] << np.uint64(16 * (_KEY_WORDS - 1 - k)) for k in range(_KEY_WORDS))
        self.low, self.high = self.low & ~rest, self.low | rest
        self.ids, self.window = ids, window

    def search(self, words: np.ndarray, ptr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (position in ``words``, window of the benchmark) that agree word by word."""
        if not len(words) or not len(self.at):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        keys = _keys(words, ptr, self.window)
        order = suffix_array(keys)
        lo, hi = _bisect(keys, order, self.low, False), _bisect(keys, order, self.high, True)
        n = hi - lo
        which = np.repeat(np.arange(len(n)), n)
        found = order[np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())]
        own = np.searchsorted(ptr, found, "right")
        same = found + self.span[which] <= ptr[np.minimum(own, len(ptr) - 1)]
        found, which = found[same], which[same]
        same = np.ones(len(found), bool)
        for k in range(self.window):  # keys hold a part of each hash only
            inside = k < self.span[which]
            at = np.minimum(found + k, len(words) - 1), np.minimum(self.at[which] + k, len(self.words) - 1)
            same &= ~inside | (words[at[0]] == self.words[at[1]])
        return found[same], which[same]

    def matches(self, words: np.ndarray, ptr: np.ndarray) -> tuple[np.ndarray, ...]:
        """The longest matches: text, item, first word in the item and in the text, number of words."""
        found, which = self.search(words, ptr)
        item, place, span = self.item[which], self.place[which], self.span[which]
        order = np.lexsort((found, found - place, item))
        found, item, place, span = found[order], item[order], place[order], span[order]
        text = np.searchsorted(ptr, found, "right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(found - place) != 0) | (np.diff(found) != 1) | (np.diff(text) != 0)
        last = np.flatnonzero(np.append(new[1:], True)) if len(found) else np.empty(0, np.int64)
        return text[new], item[new], place[new], found[new] - ptr[text[new]], found[last] - found[new] + span[last]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Each document's columns, its ``n_words``, ``n_hit`` and ``matches`` with the benchmark.

    Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters. ``matches`` lists every
    longest verbatim match of at least a window: the item, the first word in it, the first word in the
    document, the number of words. ``n_hit`` counts the document's words inside any match. NULL and empty
    texts have no words and no matches; items without words match nothing. Items without an id are searched like all
    others, and their matches have a NULL ``item_id``. Repeated rows are each answered.
    Columns of ``documents`` named like the three results are replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    base = documents.drop("n_words", "n_hit", "matches")
    match = "array<struct<item_id: bigint, item_word: bigint, word: bigint, n_words: bigint>>"
    out = base.withColumns({"n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"),
                            "matches": F.array().cast(match)})
    schema = out.schema

    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        block = spark.sparkContext.broadcast(Benchmark([r.item_id for r in part], [r.text for r in part], window))

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for rows, texts in blocks(batches, lower=True):
                starts, ends, ptr = texts.words(ALPHANUMERIC)
                text, item, place, word, count = block.value.matches(texts.hashes(starts, ends), ptr)
                old = rows.column("matches")
                have, ends_ = old.flatten(), np.diff(old.offsets.to_numpy())
                text = np.concatenate([np.repeat(np.arange(len(texts)), ends_), text])
                ids = pa.array(block.value.ids, pa.int64())
                no_id = np.concatenate([have.field(0).is_null(), ids.is_null().to_numpy(zero_copy_only=False)[item]]).astype(bool)
                new = [np.concatenate([have.field(i).fill_null(0).to_numpy(zero_copy_only=False), x])
                       for i, x in enumerate([ids.fill_null(0).to_numpy(zero_copy_only=False)[item], place, word, count])]
                order = np.lexsort((new[0], no_id, new[2], text))
                text, no_id, new = text[order], no_id[order], [x[order].astype(np.int64) for x in new]
                edge = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edge, ptr[text] + new[2], 1)
                np.add.at(edge, ptr[text] + new[2] + new[3], -1)
                hit = np.bincount(owners(ptr)[np.cumsum(edge[:-1]) > 0], minlength=len(texts))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(new[0], mask=no_id), *map(pa.array, new[1:])], fields=list(MATCH)))
                made = {"n_words": pa.array(np.diff(ptr)), "n_hit": pa.array(hit), "matches": lists}
                names = rows.schema.names
                yield pa.RecordBatch.from_arrays([made.get(c, rows.column(i)) for i, c in enumerate(names)], names=names)

        out = out.mapInArrow(run, schema)
    return out


def contaminated(least: int = 20):
    """A document is contaminated if at least one in ``least`` of its words is hit, and any is."""
    return (F.col("n_hit") > 0) & (least * F.col("n_hit") >= F.col("n_words"))
