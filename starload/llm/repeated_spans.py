"""Remove verbatim passages that stand earlier in the corpus, found by merging Burrows-Wheeler transforms.

Every start of a ``span``-byte string has a key: the smallest hash among the string's 32-byte pieces. Equal
strings have equal keys, so runs of starts with one key can be judged apart from all others, and a key that
occurs once needs no judging. Runs whose keys repeat are dealt by key to tasks. If the runs of one key are too
many for a task, as those around a very common line, their starts are dealt by a digest of the whole string
instead, which equal strings share and others do not. For all other keys, a task sorts the suffixes of
small shards, takes each shard's transform, and merges them: it begins with the shards' suffixes side by side
and refines that interleave letter by letter through the transforms, never comparing suffixes again. The
places where refinement splits a block are the common prefixes, and what a whole span never splits is a
repeated string, of which the earliest start stays.

A letter is a hash of several consecutive bytes, so that few rounds of refinement cover a span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.ordering import number_rows
from starload.llm.textblocks import _BYTE_CODES, TextBlock, blocks, list_array, mix, owners
from starload.workspace import fresh_dir

PIECE = 32
_PLACE = np.uint64((1 << 28) - 1)
#: Bytes of text that one merge works on, and of one of its shards.
MERGE_BYTES, SHARD_BYTES = 3 << 19, 1 << 18
#: Tables of up to so many numbers are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_NUMBERS = 1_000_000
#: Bytes of a digest that stands for a whole string; runs of text are always longer.
DIGEST = 16


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, built from hashes of half as many."""
    out, covered, factor = None, 0, 1
    step, size, power = _BYTE_CODES[data], 1, 0x2545F4914F6CDD1D
    while True:
        if width & size:
            if out is None:
                out = step
            else:  # the bytes covered so far, then the next ``size`` ones
                n = len(data) - covered - size + 1
                out = out[:n] * np.uint64(power) + step[covered : covered + n]
            covered += size
        if covered == width:
            return mix(out)
        n = len(step) - size
        step = step[:n] * np.uint64(power) + step[size : size + n]
        size, power = 2 * size, power * power % 2**64


def key_runs(block: TextBlock, span: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one key: text, first start in the text, number of starts, key, whether it recurs.

    A key recurs within a run if several of its pieces stand there, as in periodic text.
    """
    n = len(block.data) - span + 1
    long = np.flatnonzero(np.diff(block.ptr) >= span)
    if not len(long):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, bool))
    pieces = _rolling(block.data, PIECE)
    # the smallest piece hash of each start, and in the lower bits where the leftmost such piece is
    least = (pieces & ~_PLACE) | (np.arange(len(pieces), dtype=np.uint64) & _PLACE)
    covered, wanted = 1, span - PIECE + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    inside = np.zeros(n + 1, np.int8)  # starts whose span ends within their text
    inside[block.ptr[long]] += 1
    inside[block.ptr[long + 1] - span + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    edge = np.ones(n, bool)
    edge[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    edge[block.ptr[long]] = True
    begins = np.flatnonzero(edge & inside)
    text = np.searchsorted(block.ptr, begins, "right") - 1
    ends = np.minimum(np.append(begins[1:], n), block.ptr[text + 1] - span + 1)
    key = pieces[(begins & ~int(_PLACE)) | (least[begins] & _PLACE).astype(np.int64)]
    new = np.ones(len(begins), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(new)) - 1
    return text[at], begins[at] - block.ptr[text[at]], ends[last] - begins[at], key[at], last > at


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Stable argsort of non-negative integers by 16-bit digits, which numpy sorts by counting."""
    order, shift, top = None, 0, int(values.max(initial=0))
    while order is None or top >> shift:
        digit = (values >> shift).astype(np.uint16)
        order = np.argsort(digit, kind="stable") if order is None else order[np.argsort(digit[order], kind="stable")]
        shift += 16
    return order


class Suffixes:
    """All suffixes of some texts: text, start, bytes left, and the code of the letter at their start.

    A text of n bytes has n + 1 suffixes; the last ones are too short for a letter and have the code 0.
    """

    def __init__(self, data: np.ndarray, ptr: np.ndarray, width: int):
        self.width, self.ptr = width, ptr + np.arange(len(ptr))
        self.text = owners(self.ptr)
        at = np.arange(len(self.text)) - self.text  # the suffix's place in data
        self.start, self.left = at - ptr[self.text], ptr[self.text + 1] - at
        has = self.left >= width
        self.letter = np.zeros(len(self.text), np.int64)
        if has.any():
            self.letter[has] = 1 + np.unique(_rolling(data, width)[at[has]], return_inverse=True)[1]

    def sort(self, first: int, last: int) -> np.ndarray:
        """The suffixes of texts ``first`` to ``last`` in order. Equal ones keep the order of their texts."""
        lo, hi = self.ptr[first], self.ptr[last]
        rank, ends = self.letter[lo:hi].copy(), self.letter[lo:hi] == 0
        rank[~ends] += ends.sum()
        rank[ends] = np.arange(1, ends.sum() + 1)
        step = np.where(ends, -1, np.arange(hi - lo) + self.width)
        while True:
            bits = int(rank.max()).bit_length()
            key, at = rank, step
            for _ in range(63 // bits - 1):  # as many letters as one key can hold
                key = (key << bits) | np.where(at < 0, 0, rank[at])
                at = np.where(at < 0, -1, step[at])
            order = np.argsort(key)
            key = key[order]
            fresh = np.ones(len(order), np.int64)
            fresh[1:] = key[1:] != key[:-1]
            if fresh.all():
                return order + lo
            rank = np.empty_like(rank)
            rank[order], step = np.cumsum(fresh), at


def merge_transforms(suffixes: Suffixes, shards: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the sorted suffixes of all shards in the order of their first ``rounds`` letters.

    A shard's transform is the letter before each of its sorted suffixes. Returns the suffixes in their
    common order and the number of each one's block; those in one block agree in all the letters.
    """
    sorted_ = np.concatenate(shards)
    preceded = suffixes.start[sorted_] >= suffixes.width
    transform = np.where(preceded, suffixes.letter[sorted_ - np.where(preceded, suffixes.width, 0)], 0).astype(np.int32)
    lengths = [len(s) for s in shards]
    ends = np.repeat(np.arange(len(shards)), [int((suffixes.letter[s] == 0).sum()) for s in shards]).astype(np.int32)
    source, block = np.repeat(np.arange(len(shards), dtype=np.int32), lengths), np.zeros(len(sorted_), np.int32)

    def places(source: np.ndarray) -> np.ndarray:
        """Each shard's suffixes keep their order, so the k-th mention of a shard is its k-th suffix."""
        out = np.empty(len(source), np.int32)
        out[_stable_order(source)] = np.arange(len(source), dtype=np.int32)
        return out

    for _ in range(rounds):
        letter = transform[places(source)]
        live = np.flatnonzero(letter)  # a suffix that nothing stands before has no letter to go by
        letter = letter[live]
        order = _stable_order(letter)
        letter, live = letter[order], live[order]
        old = block[live]
        split = np.ones(len(live), np.int32)
        split[1:] = (letter[1:] != letter[:-1]) | (old[1:] != old[:-1])
        source = np.concatenate([ends, source[live]])
        block = np.concatenate([np.zeros(len(ends), np.int32), np.cumsum(split, dtype=np.int32)])
    return sorted_[places(source)], block


def _intervals(text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive starts: text, first, number."""
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.flatnonzero(new)
    return text[at], start[at], np.diff(np.append(at, len(text)))


def _first_strings(block: TextBlock, doc: np.ndarray, start: np.ndarray, n: np.ndarray, at: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Runs as single strings: document, start, number of starts and digest. What is known to repeat comes last, without one.

    The block's first mention of a string has its digest; the later ones repeat it whatever else there is.
    """
    own = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
    doc, start, at = doc[own], start[own] + step, at[own] + step
    order = np.lexsort((start, doc))
    doc, start, at = doc[order], start[order], at[order]
    digest = np.stack([block.hashes(at, at + span), _rolling(block.data, span)[at]], axis=1)
    first = np.zeros(len(at), bool)
    first[np.unique(digest[:, 0], return_index=True)[1]] = True
    later, begin, count = _intervals(doc[~first], start[~first])
    return (np.concatenate([doc[first], later]), np.concatenate([start[first], begin]),
            np.concatenate([np.ones(first.sum(), np.int64), count]), digest[first])


def _merged_repeats(span: int, width: int):
    """Starts in one task's runs whose string also starts earlier; equal runs are judged once."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[rows["run"].isna()]  # a copy within its own map task
        rows = rows[~rows["run"].isna()].sort_values(["doc", "start"], ignore_index=True)
        copies = rows.duplicated("run")
        out = [known[["doc", "start", "n"]], rows.loc[copies, ["doc", "start", "n"]]]
        rows = rows[~copies & (rows["run"].map(len) > DIGEST)]  # what has a digest is decided by now
        if len(rows):
            sizes = rows["run"].map(len).to_numpy()
            data = np.frombuffer(b"".join(rows["run"]), np.uint8)
            ptr = np.concatenate([[0], np.cumsum(sizes)])
            cuts = np.unique(np.append(np.searchsorted(ptr, np.arange(0, ptr[-1], SHARD_BYTES)), len(sizes)))
            suffixes = Suffixes(data, ptr, width)
            order, block = merge_transforms(suffixes, [suffixes.sort(a, b) for a, b in zip(cuts, cuts[1:])], span // width)
            whole = suffixes.left[order] >= span
            text, start, block = suffixes.text[order[whole]], suffixes.start[order[whole]], block[whole]
            same = np.zeros(len(block) + 1, bool)
            same[1:-1] = block[1:] == block[:-1]
            again = np.flatnonzero(same[1:] | same[:-1])
            text, start, block = text[again], start[again], block[again]
            doc, place = rows["doc"].to_numpy()[text], rows["start"].to_numpy()[text] + start
            order = np.lexsort((place, doc, block))
            later = np.zeros(len(order), bool)
            later[1:] = block[order][1:] == block[order][:-1]
            text, start, n = _intervals(text[order[later]], start[order[later]])
            out.append(pd.DataFrame({"doc": rows["doc"].to_numpy()[text], "start": rows["start"].to_numpy()[text] + start, "n": n}))
        return pd.concat(out).astype("int64")

    return run


def _small_or_not(df: DataFrame, lists: str | None = None) -> DataFrame:
    """Mark a written table for broadcast if its rows and what their ``lists`` hold are few enough."""
    numbers = df.agg(F.count("*") + F.coalesce(F.sum(2 * F.size(lists)), F.lit(0)) if lists else F.count("*")).first()[0]
    return F.broadcast(df) if numbers <= BROADCAST_NUMBERS else df


def remove_repeats(documents: DataFrame, span: int = 100) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``spans`` removed and the ``remaining`` bytes' SHA-256 and text.

    Texts are UTF-8 bytes, NULL an empty one. A byte goes if a ``span``-byte string that covers it also starts
    earlier: in a document of a smaller id, or before it in its own. Matches never cross documents, and all
    are judged on the input. Rows that repeat an id (or have none) are numbered by id and text first, so the
    later of two equal rows is a repeat of the earlier. ``spans`` holds (start, end) in bytes. A cut may fall
    inside a character, so ``remaining`` is binary.
    """
    if span <= PIECE:
        raise ValueError(f"span must be above {PIECE}")
    spark = documents.sparkSession
    width = max(w for w in range(1, PIECE + 1) if span % w == 0)

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = documents.select("doc_id", "text")
    total, ids = texts.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if ids < total:
        texts = number_rows(texts, "doc_id", "text").withColumnRenamed("position", "doc")
    else:
        texts = texts.withColumn("doc", F.col("doc_id"))

    hashed = written(texts.where(F.octet_length("text") >= span).select("doc", F.sha2("text", 256).alias("_h")), "text-digests")
    first = hashed.groupBy("_h").agg(F.min("doc").alias("_first"))
    copies = written(hashed.join(first, "_h").where("doc > _first").select("doc"), "copies")
    unlike = texts.where(F.octet_length("text") >= span).join(_small_or_not(copies), "doc", "left_anti").select("doc", "text")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            text, start, n, key, again = key_runs(block, span)
            _, at, of, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            alone = np.zeros(len(key), bool)
            alone[at] = True
            doc = rows.column("doc").to_numpy()[text]
            # one row stands for the key and tells the bytes of all the block's runs with it, 0 if nothing repeats yet;
            # the other runs are known to repeat, whatever the key meets
            size = np.where(alone, np.bincount(of, n + span - 1, len(at))[of], 1) * (again | (count[of] > 1))
            key = np.where(alone, key, mix(doc.astype(np.uint64) * np.uint64(PIECE) + mix(start.astype(np.uint64))))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), doc, start.astype(np.int32), size.astype(np.int32))],
                                             names=["key", "doc", "start", "size"])

    same = Window.partitionBy("key")
    run_bytes = int(1.5 * span)
    met = unlike.mapInArrow(keys, "key bigint, doc bigint, start int, size int") \
        .withColumn("_n", F.count("*").over(same)).withColumn("_bytes", F.sum(F.greatest("size", F.lit(run_bytes))).over(same)) \
        .where("_n > 1 or size > 0")
    crowded = F.when(F.col("_bytes") > MERGE_BYTES, F.struct("key", "_bytes"))
    wanted = written(met.groupBy("doc").agg(F.sort_array(F.collect_list("start")).alias("starts"), F.collect_set(crowded).alias("crowded")),
                     "repeated-keys")
    n_runs = wanted.agg(F.sum(F.size("starts"))).first()[0] or 0
    split = wanted.select(F.explode("crowded").alias("_c")).select("_c.*").distinct().toPandas()  # one row for MERGE_BYTES of runs at least
    split_keys = np.sort(split["key"].to_numpy(np.int64).view(np.uint64))
    parts = int(1 + (n_runs * run_bytes + split["_bytes"].sum() * DIGEST // 2) // MERGE_BYTES)
    wanted = wanted.drop("crowded")

    names = ["part", "doc", "start", "n", "run"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            text, start, n, key, _ = key_runs(block, span)
            chosen = rows.column("starts")
            own = owners(np.concatenate([[0], np.cumsum(chosen.value_lengths().to_numpy())]))
            code = lambda t, s: (t.astype(np.int64) << 40) | s
            pick = np.isin(code(text, start), code(own, chosen.flatten().to_numpy().astype(np.int64)), assume_unique=True)
            text, start, n, key = text[pick], start[pick], n[pick], key[pick]
            doc, at = rows.column("doc").to_numpy()[text], block.ptr[text] + start
            alike = np.isin(key, split_keys)
            if alike.any():
                *found, digest = _first_strings(block, doc[alike], start[alike], n[alike], at[alike], span)
                part = np.concatenate([digest[:, 1], mix(found[0][len(digest) :].astype(np.uint64))]) % np.uint64(parts)
                cut = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(digest), [None, pa.py_buffer(digest.tobytes())])
                cut = pa.concat_arrays([cut.cast(pa.binary()), pa.nulls(len(part) - len(digest), pa.binary())])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part.astype(np.int64), *found)] + [cut], names=names)
                text, start, n, key, doc, at = (x[~alike] for x in (text, start, n, key, doc, at))
            order = np.lexsort((start, doc))
            _, once = np.unique(block.hashes(at, at + n + span - 1)[order], return_index=True)
            new = np.zeros(len(order), bool)
            new[order[once]] = True
            part = (key % np.uint64(parts)).astype(np.int64)
            data = block.data.tobytes()
            cut = [data[a:b] if f else None for a, b, f in zip(at.tolist(), (at + n + span - 1).tolist(), new.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(doc), pa.array(start), pa.array(n), pa.array(cut, pa.binary())],
                                             names=names)

    found = unlike.join(_small_or_not(wanted, "starts"), "doc").mapInArrow(runs, "part bigint, doc bigint, start bigint, n bigint, run binary") \
        .groupBy("part").applyInPandas(_merged_repeats(span, width), "doc bigint, start bigint, n bigint")
    removed = found.groupBy("doc").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("n") + span - 1).alias("end"))).alias("cuts"))
    whole = copies.select("doc", F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.lit(2**62).alias("end"))).alias("cuts"))
    removed = written(removed.union(whole), "removed")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            cuts, data = rows.column("cuts").to_pylist(), block.data.tobytes()
            size, spans, rest = np.diff(block.ptr), [], []
            for i, (a, b) in enumerate(zip(block.ptr[:-1].tolist(), block.ptr[1:].tolist())):
                joined: list[list[int]] = []
                for c in sorted((c["start"], min(c["end"], b - a)) for c in cuts[i] or []):
                    if joined and c[0] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], c[1])
                    else:
                        joined.append(list(c))
                edges = [a, *(a + x for c in joined for x in c), b]
                rest.append(b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2])))
                spans.append([{"start": x, "end": y} for x, y in joined])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(size), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([hashlib.sha256(r).hexdigest() for r in rest]), pa.array(rest, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "sha256", "remaining"])

    return texts.join(_small_or_not(removed, "cuts"), "doc", "left").select("doc_id", "text", "cuts").mapInArrow(
        cut_out, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, sha256 string, remaining binary")
