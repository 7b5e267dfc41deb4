"""Near-duplicate documents by one-permutation MinHash with optimal densification.

A document is the set of its distinct shingles (runs of consecutive words). One hash per shingle fills all
bins of its signature at once: the top bits choose the bin, the rest compete for its minimum. An empty bin
borrows from the first filled bin in an order fixed for that bin, which keeps the chance that two sets agree
in a bin equal to their similarity. Runs of bins form bands, and documents that agree in a band share a
bucket.

Within a bucket every member is compared with the smallest id only, so candidates form stars and their
number is linear in the members. Full sets confirm each link. Members that their stars leave apart may still
be linked with one another; those, and only those, are compared within their buckets, so no link is lost to
the stars and no list of all pairs is ever made. Of buckets too large for one task, only members whose rarest
shingles meet another class can still be linked; they are split into blocks, and tasks compare pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.textblocks import NOT_BLANK, TextBlock, blocks, list_array, mix, ngrams, owners, release_memory
from starload.workspace import fresh_dir

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
_BIN_BITS = BINS.bit_length() - 1
_DONORS = np.argsort(np.random.default_rng(1).random((BINS, BINS)), axis=1)  # for each bin, whom to ask in turn
_EMPTY = np.uint64(2**64 - 1)
#: Members of a bucket that are compared together hold about so many shingles.
BLOCK_SHINGLES = 1 << 20
#: Up to so many ids are sent to all executors to pick documents; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Counters that tell rare shingles from common ones; shingles that share one only make the order less sharp.
COUNTERS = 1 << 20


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and where each text's begin.

    A text of fewer words than a shingle has its whole sequence as its one shingle; without words, none.
    """
    starts, ends, ptr = block.words(NOT_BLANK)
    words = block.hashes(starts, ends)
    values, first = ngrams(words, ptr, size)
    own = owners(ptr)[first]
    count = np.diff(ptr)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            whole = np.full(len(short), n, np.uint64)
            for k in range(n):
                whole = mix(whole + words[ptr[short] + k])
            values, own = np.concatenate([values, whole]), np.concatenate([own, short])
    order = np.argsort(values)
    order = order[np.argsort(own[order].astype(np.uint16 if len(block) < 2**16 else np.int64), kind="stable")]
    values, own = values[order], own[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (own[1:] != own[:-1])
    values, own = values[fresh], own[fresh]
    return values, np.searchsorted(own, np.arange(len(block) + 1))


def signatures(values: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` minima for each non-empty set; rows of empty sets hold no meaning."""
    own, bins = owners(ptr), (values >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    least = np.ones(len(values), bool)  # the sets are sorted, so a bin's minimum comes first
    least[1:] = (bins[1:] != bins[:-1]) | (own[1:] != own[:-1])
    out = np.full((len(ptr) - 1, BINS), _EMPTY)
    out[own[least], bins[least]] = values[least]
    filled = out != _EMPTY
    row, at = np.nonzero(~filled & (np.diff(ptr) > 0)[:, None])
    for turn in range(BINS):
        if not len(row):
            break
        donor = _DONORS[at, turn]
        found = filled[row, donor]
        out[row[found], at[found]] = out[row[found], donor[found]]
        row, at = row[~found], at[~found]
    return out


def _signed(documents: DataFrame, size: int) -> DataFrame:
    """Per document: id, number of shingles, a 128-bit digest of the set, and its bucket in every band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, lower=True):
            values, ptr = shingle_sets(block, size)
            total = lambda x: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[ptr]).view(np.int64)
            rows_of = signatures(values, ptr).reshape(len(block), BANDS, ROWS)
            bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(block), BANDS))
            for k in range(ROWS):
                bucket = mix(bucket * np.uint64(31) + rows_of[:, :, k])
            full = np.diff(ptr) > 0
            ends = np.concatenate([[0], np.cumsum(full * BANDS)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(ptr)), pa.array(total(mix(values))),
                 pa.array(total(mix(values ^ np.uint64(0x5BF03635)))), list_array(bucket[full].view(np.int64).ravel(), ends)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, buckets array<bigint>")


def _sets(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, lower=True):
            values, ptr = shingle_sets(block, size)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), list_array(values.view(np.int64), ptr)],
                                             names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, shingles array<bigint>")


def _similar(shared: Column | np.ndarray, a: Column | np.ndarray, b: Column | np.ndarray, percent: int):
    return 100 * shared >= percent * (a + b - shared)


def _can_link(members: DataFrame, percent: int) -> DataFrame:
    """Ids in ``members(doc_id, label, shingles)`` that may be similar to one of another label; no such id is missed.

    With all shingles in one order, rarest first, two similar sets share one near their beginnings: within the
    short beginning of the smaller set and the long one of the larger.
    """
    spark = members.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for rows in batches:
            total += np.bincount(rows.column("shingles").flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["slot", "n"])

    counts = members.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(COUNTERS, np.int64)
    table[counts["slot"].to_numpy(np.int64)] = counts["n"]
    seen = spark.sparkContext.broadcast(table)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                sizes = rows.column("shingles").value_lengths().to_numpy().astype(np.int64)
                values = rows.column("shingles").flatten().to_numpy()
                own = np.repeat(np.arange(len(rows)), sizes)
                values = values[np.lexsort((values, seen.value[values & (COUNTERS - 1)], own))]
                place = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                long, short = sizes + 1 + -percent * sizes // 100, sizes + 1 + -2 * percent * sizes // (100 + percent)
                keep = place < long[own]
                own, place = own[keep], place[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[keep]), rows.column("doc_id").take(pa.array(own)), rows.column("label").take(pa.array(own)),
                     pa.array(place < short[own])], names=["shingle", "doc_id", "label", "short"])

    path = fresh_dir(spark, "rare-shingles")
    members.select("doc_id", "label", "shingles").mapInArrow(begin, "shingle bigint, doc_id bigint, label bigint, short boolean").write.parquet(path)
    rare = spark.read.parquet(path)
    meeting = rare.groupBy("shingle").agg(F.min("label").alias("_lo"), F.max("label").alias("_hi"), F.bool_or("short").alias("_short")) \
        .where("_lo < _hi and _short").select("shingle")
    return rare.join(meeting, "shingle", "left_semi").select("doc_id").distinct()


def _links_within(percent: int):
    """Compare the members of a bucket's block, or of two blocks with each other, that no link has joined yet."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["main", "doc_id"]).reset_index(drop=True)
        sizes, block = rows["shingles"].map(len).to_numpy(), rows["block"].to_numpy()
        others = np.flatnonzero(block == block.min())
        owner, values = np.repeat(others, sizes[others]), np.concatenate(rows["shingles"].to_numpy()[others])
        order = np.argsort(values)
        owner, values = owner[order], values[order]
        label, out = rows["label"].to_numpy().copy(), []
        for i in np.flatnonzero(~rows["main"].to_numpy() & (block == block.max())):
            mine = rows["shingles"][i]
            lo, hi = np.searchsorted(values, mine, "left"), np.searchsorted(values, mine, "right")
            n = hi - lo
            at = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(rows))
            for j in np.flatnonzero(_similar(shared, sizes, sizes[i], percent)):
                if label[i] != label[j]:  # one link is enough to join two classes
                    out.append((label[i], label[j]))
                    label[label == label[j]] = label[i]
        if len(values) > BLOCK_SHINGLES // 8:
            del owner, values, order
            release_memory()
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, its class's smallest id.

    Two documents are linked if their shingle sets share at least ``percent`` of their union; a class is what
    links connect. ASCII letters are lower-cased and words stand between blanks. NULL and empty texts have no
    shingles and stand alone. Documents with equal sets are one class from the start, so copies cost nothing
    further. Rows that repeat an id count as one document; rows with a NULL id have a NULL class.
    """
    spark = documents.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    signed = written(_signed(documents, shingle), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    unlike = filled.join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    member = unlike.select("doc_id", F.explode("buckets").alias("bucket"))
    center = member.groupBy("bucket").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("_last")) \
        .where("center < _last").drop("_last")
    starred = written(member.join(center, "bucket"), "buckets")

    pairs = written(starred.where("doc_id <> center").select("doc_id", "center").distinct(), "candidates")
    ids = pairs.select("doc_id").union(pairs.select("center")).distinct()
    chosen = F.broadcast(ids) if 2 * pairs.count() <= BROADCAST_IDS else ids
    sets = written(_sets(documents.join(chosen, "doc_id", "left_semi"), shingle).dropDuplicates(["doc_id"]), "shingles")
    of = lambda name, other: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(other))
    shared = F.size(F.array_intersect("_s", "_t"))
    links = pairs.join(of("doc_id", "_s"), "doc_id").join(of("center", "_t"), "center") \
        .where(_similar(shared, F.size("_s"), F.size("_t"), percent)).select(F.col("doc_id").alias("a"), F.col("center").alias("b"))
    classes = written(connected_components(links), "classes")

    # what the stars left apart: members of one bucket, but of several classes, beside its center
    label = lambda df, name, out: df.join(classes.select(F.col("node").alias(name), F.col("component").alias(out)), name, "left") \
        .withColumn(out, F.coalesce(out, name))
    named = label(label(starred.where("doc_id <> center"), "doc_id", "label"), "center", "_center_label") \
        .select("bucket", "doc_id", "label", (F.col("label") == F.col("_center_label")).alias("main"))
    apart = named.groupBy("bucket").agg(F.min("label").alias("_lo"), F.max("label").alias("_hi")).where("_lo < _hi").select("bucket")
    open_members = written(named.join(apart, "bucket"), "open-members")
    size = sets.select("doc_id", F.size("shingles").alias("_size"))
    crowded = written(open_members.join(size, "doc_id").groupBy("bucket").agg(F.sum("_size").alias("_all"))
                      .where(F.col("_all") > BLOCK_SHINGLES).select("bucket"), "crowded-buckets")
    if not crowded.isEmpty():
        within = open_members.join(crowded, "bucket", "left_semi")
        able = _can_link(within.select("doc_id", "label").distinct().join(sets, "doc_id"), percent)
        open_members = written(open_members.join(crowded, "bucket", "left_anti").unionByName(within.join(able, "doc_id", "left_semi")),
                               "open-members")

    # the center's class fills blocks 0 to _m - 1, all others the next _u; a small bucket is one block
    of_main = F.coalesce(F.sum(F.when(F.col("main"), F.col("_size"))), F.lit(0))
    in_blocks = lambda n: F.ceil(2 * F.col(n) / BLOCK_SHINGLES).cast("int")
    small = F.col("_all") <= BLOCK_SHINGLES
    parts = open_members.join(size, "doc_id").groupBy("bucket").agg(F.sum("_size").alias("_all"), of_main.alias("_main")) \
        .withColumn("_rest", F.col("_all") - F.col("_main")).where("_rest > 0") \
        .select("bucket", F.when(small, 0).otherwise(in_blocks("_main")).alias("_m"), F.when(small, 1).otherwise(in_blocks("_rest")).alias("_u"))
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    more = open_members.join(parts, "bucket") \
        .withColumn("block", F.when(F.col("main"), dealt(F.greatest("_m", F.lit(1)))).otherwise(F.col("_m") + dealt(F.col("_u")))) \
        .withColumn("_other", F.explode(F.sequence(F.when(F.col("main"), F.col("_m")).otherwise(0), F.col("_m") + F.col("_u") - 1))) \
        .withColumn("_low", F.least("block", "_other")).withColumn("_high", F.greatest("block", "_other")) \
        .join(sets, "doc_id").select("bucket", "_low", "_high", "block", "doc_id", "label", "main", "shingles") \
        .groupBy("bucket", "_low", "_high").applyInPandas(_links_within(percent), "a bigint, b bigint")
    joined = connected_components(more)

    classes = classes.join(joined.select(F.col("node").alias("component"), F.col("component").alias("_to")), "component", "left") \
        .select("node", F.coalesce("_to", "component").alias("component")) \
        .union(joined.join(classes, "node", "left_anti"))
    return signed.join(first, ["set_a", "set_b"], "left") \
        .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", F.when(
            F.col("n_shingles") > 0, F.col("first_id")), "doc_id")).alias("component_id"))
