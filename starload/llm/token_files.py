"""Token ids in Arrow files of equal-length sequences.

Documents are sorted by id across tasks, encoded, each closed by an end id, and laid end to end. Each task
writes one Arrow file whose batches hold fixed-size lists: the ids and a mask that is false on the padding
of the file's last sequence. Every batch has the same number of sequences, so a reader finds any sequence by
its number and maps it without a copy. A second Arrow file beside it says where each document starts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import files
from starload.llm.textblocks import TextBlock, blocks, small_batches
from starload.workspace import fresh_dir

BATCH_SEQUENCES = 256
#: Pieces that a worker remembers between blocks and tasks.
REMEMBERED = 2_000_000
#: The tokenizer's own results are much larger than their ids, so only so many are held.
ENCODED_AT_ONCE = 4096

_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= 0x61) & ((_CODES | 32) <= 0x7A) & (_CODES < 0x80)
_BLANK = np.isin(_CODES, [0x20, *range(0x09, 0x0E)])
_OTHER = (_CODES < 0x80) & ~_LETTER & ~_BLANK


class Encoder:
    """Encodes the texts of a block, optionally piece by piece with a memory of the pieces seen.

    Pieces end at blanks and where an ASCII letter meets another ASCII character; an apostrophe stays with
    what follows it. A tokenizer that ignores case, drops white space and splits at all these places gives
    the same ids for the pieces as for the whole text, and a corpus has far fewer pieces than words. Texts
    that hold a special token's string are always encoded whole.
    """

    def __init__(self, definition: str, by_piece: bool):
        self.tokenizer, self.by_piece = Tokenizer.from_str(definition), by_piece
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        self.keys, self.first = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.count, self.ids = np.empty(0, np.int32), np.empty(0, self.dtype)

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [e.ids for at in range(0, len(texts), ENCODED_AT_ONCE)
                 for e in self.tokenizer.encode_batch_fast(texts[at : at + ENCODED_AT_ONCE], add_special_tokens=False)]
        count = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter((i for x in lists for i in x), self.dtype, count.sum()), count

    def _learn(self, block: TextBlock, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.keys) > REMEMBERED:
            self.forget()
        fresh, at = np.unique(keys, return_index=True)
        place = np.searchsorted(self.keys, fresh)
        known = self.keys[np.minimum(place, len(self.keys) - 1)] == fresh if len(self.keys) else np.zeros(len(fresh), bool)
        fresh, at, place = fresh[~known], at[~known], place[~known]
        if len(fresh):
            data = block.data.tobytes()
            ids, count = self.whole([data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            first = len(self.ids) + np.cumsum(count) - count
            self.keys, self.first = np.insert(self.keys, place, fresh), np.insert(self.first, place, first)
            self.count, self.ids = np.insert(self.count, place, count), np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        if not self.by_piece or any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            return self.whole([t or "" for t in texts.to_pylist()])
        block = TextBlock(texts, lower=True)
        data = block.data
        if not len(data):
            return np.empty(0, self.dtype), np.zeros(len(block), np.int64)
        letter, other, blank = _LETTER[data], _OTHER[data], _BLANK[data]
        cut = np.ones(len(data), bool)
        cut[1:] = (letter[:-1] & other[1:]) | (other[:-1] & letter[1:] & (data[:-1] != 0x27)) | blank[:-1]
        cut[block.ptr[:-1][block.ptr[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut & ~blank)
        if not len(starts):
            return np.empty(0, self.dtype), np.zeros(len(block), np.int64)
        stops = np.flatnonzero(np.append(cut | blank, True))
        ends = stops[np.searchsorted(stops, starts, "right")]
        keys = block.hashes(starts, ends)
        self._learn(block, keys, starts, ends)
        at = np.searchsorted(self.keys, keys)
        count = self.count[at]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[at] - total[:-1], count) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, block.ptr)])


_encoders: dict[tuple[int, bool], Encoder] = {}  # a worker process serves many tasks


def _encoder(definition: str, by_piece: bool) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; each thread keeps memory of its own
    key = hash(definition), by_piece
    if key not in _encoders:
        _encoders[key] = Encoder(definition, by_piece)
    return _encoders[key]


def _sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Ids as rows of ``length``; the last row is padded with 0, which the mask leaves out."""
    full = -(-len(ids) // length) * length
    mask = np.arange(full) < len(ids)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length)
             for x in (np.concatenate([ids, np.zeros(full - len(ids), ids.dtype)]), mask)]
    return pa.RecordBatch.from_arrays(lists, names=["ids", "mask"])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      length: int = 2048, by_piece: bool = False) -> DataFrame:
    """Encode all documents into files and return their manifest: ``part, path, n_documents, n_tokens``.

    ``tokenizer`` is the path of a tokenizers JSON file, read by the caller's process and sent to the tasks.
    Files follow one another in the order of ``part`` and so do the ids in ``doc_id`` (NULL first); rows that
    repeat an id are ordered by their text. NULL and empty texts hold the end id alone. An empty table has no
    files. For ``by_piece`` see ``Encoder``.
    """
    spark = documents.sparkSession
    folder = folder or fresh_dir(spark, "token-files")
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = _encoder(definition.value, by_piece), None
        doc_ids, counts = [], []
        step = length * BATCH_SEQUENCES
        for rows, _ in blocks(batches):
            ids, count = encoder.encode(rows.column("text"))
            if out is None:
                path, part, out = files.create(folder, ".arrow")
                left = np.empty(0, encoder.dtype)
                writer = pa.ipc.new_file(out, _sequences(left, length).schema)
            left = np.concatenate([left, np.insert(ids, np.cumsum(count), end_id)])
            doc_ids.append(rows.column("doc_id"))
            counts.append(count + 1)
            for at in range(0, len(left) - step + 1, step):
                writer.write_batch(_sequences(left[at : at + step], length))
            left = left[len(left) // step * step :].copy()
        if out is None:
            return
        if len(left):
            writer.write_batch(_sequences(left, length))
        writer.close()
        out.close()
        count = np.concatenate(counts)
        index = pa.table({"doc_id": pa.chunked_array(doc_ids), "start": np.cumsum(count) - count, "n_tokens": count})
        with files.open_output(path + ".index") as f, pa.ipc.new_file(f, index.schema) as w:
            w.write_table(index)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_documents": len(count), "n_tokens": int(count.sum())}])

    manifest = fresh_dir(spark, "token-manifest")
    with small_batches(spark):
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
            .mapInArrow(run, "part bigint, path string, n_documents bigint, n_tokens bigint").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """One sequence of a token file and its mask, by its number; only its own pages are touched."""
    with pa.ipc.open_file(files.open_input(path)) as reader:
        batch = reader.get_batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return (batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values.to_numpy(zero_copy_only=False))


def read_documents(path: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The documents of a token file in order: rows of its index with the ids of each."""
    with pa.ipc.open_file(files.open_input(path + ".index")) as reader:
        index = reader.read_all().combine_chunks()
    ends = np.cumsum(index["n_tokens"].to_numpy())
    done, base, have = 0, 0, None
    with pa.ipc.open_file(files.open_input(path)) as reader:
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy()
            have = ids if have is None else np.concatenate([have, ids])
            last = int(np.searchsorted(ends, base + len(have), "right"))
            if last > done:
                cuts = ends[done:last] - base
                yield index.slice(done, last - done).to_batches()[0], np.split(have[: cuts[-1]], cuts[:-1])
                have, base, done = have[cuts[-1] :], int(ends[last - 1]), last


def token_index(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: ``doc_id, start, n_tokens, ids_crc32`` for every document.

    ``start`` counts the ids of all documents before it in all files; the checksum is taken over the ids as
    little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, before in zip(rows["path"], rows["before"]):
                for index, ids in read_documents(path):
                    yield pd.DataFrame({
                        "doc_id": index.column("doc_id").to_pandas().astype("Int64"), "start": before + index.column("start").to_numpy(),
                        "n_tokens": index.column("n_tokens").to_numpy(), "ids_crc32": [zlib.crc32(x.astype("<u4")) for x in ids]})

    files_ = spark_parallel(placed, "part")
    return files_.mapInPandas(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def spark_parallel(rows: DataFrame, key: str) -> DataFrame:
    """Deal a few rows, each standing for much work, to as many tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism * 4, key)
