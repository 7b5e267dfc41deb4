"""Web captures as WARC files, and their transactions put together again.

``write_archive`` stores each page as a request, a response and a metadata record; the first and the last
name the response they belong to in ``WARC-Concurrent-To``. A payload that an earlier capture already holds
is stored once: later captures get a revisit record that refers to it. ``read_records`` streams the records
of such files, and ``assemble_transactions`` joins them through the concurrent-to ids into one nested row
per capture, wherever its records lie.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm import files
from starload.llm.token_files import spark_parallel
from starload.workspace import fresh_dir

RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "date string, payload_digest string, payload_bytes bigint, fields string")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "urn:unknown"


def _record_id(kind: str, page: int | None, copy: int) -> str:
    h = hashlib.md5(f"{kind}:{page}:{copy}".encode()).hexdigest()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, uri: str, date: str, body: bytes, **more: str) -> bytes:
    """One record as a gzip member of its own, so that a reader may start at any record."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": uri,
            **{k.replace("_", "-"): v for k, v in more.items()}, "Content-Length": str(len(body))}
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return packer.compress(text.encode() + body + b"\r\n\r\n") + packer.flush()


def write_archive(pages: DataFrame, date: str, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as compressed WARC files; return their paths and record counts.

    The payload is the html in UTF-8, empty for NULL. Of captures with equal payloads of at least
    ``least_bytes`` bytes the one with the smallest id is a response and the others revisit it; among rows
    that repeat both id and payload one is the response. A NULL id comes last. ``date`` is the capture time
    in WARC form. Other columns are left out; an empty table has no files.
    """
    spark = pages.sparkSession
    folder = folder or fresh_dir(spark, "warc")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("_digest"),
                         F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("_id"))
    narrow = pages.select("_digest", "_id", "page_id").distinct()
    first = narrow.groupBy("_digest").agg(F.min("page_id").alias("_first"))
    source = narrow.join(first, "_digest").select("_digest", "_id", "_first")
    copy = F.row_number().over(Window.partitionBy("_digest", "_id").orderBy("url"))
    rows = pages.join(source, ["_digest", "_id"]).withColumn("_copy", copy) \
        .select("page_id", "url", "html", "_first", "_copy")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = None, 0
        for batch in batches:
            for page, url, text, origin, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, _, out = files.create(folder, ".warc.gz")
                payload, uri = text.encode(), quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else _UNKNOWN_URI
                parts, own, digest = urlsplit(uri), _record_id("response", page, copy), "sha1:" + _digest(payload)
                where = (parts.path or "/") + ("?" + parts.query if parts.query else "")
                ask = f"GET {where} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n".encode()
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                if (page == origin and copy == 1) or len(payload) < least_bytes:
                    main = _record("response", own, uri, date, head + payload, WARC_Payload_Digest=digest,
                                   Content_Type="application/http; msgtype=response")
                else:
                    main = _record("revisit", own, uri, date, head, WARC_Payload_Digest=digest, WARC_Profile=_REVISIT,
                                   WARC_Refers_To=_record_id("response", origin, 1),
                                   Content_Type="application/http; msgtype=response")
                out.write(_record("request", _record_id("request", page, copy), uri, date, ask, WARC_Concurrent_To=own,
                                  Content_Type="application/http; msgtype=request") + main
                          + _record("metadata", _record_id("metadata", page, copy), uri, date,
                                    b"" if page is None else f"page_id: {page}\r\n".encode(),
                                    WARC_Concurrent_To=own, Content_Type="application/warc-fields"))
                n += 3
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    manifest = fresh_dir(spark, "warc-manifest")
    rows.mapInArrow(run, "path string, n_records bigint").write.parquet(manifest)
    return spark.read.parquet(manifest)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and body of each record; one record at a time is held."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        size = int(head["content-length"])
        body = stream.read(size)
        if len(body) < size:
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        yield head, body


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of the files in ``archives(path)``, with the size and SHA-1 of its actual payload.

    For a revisit, which has no payload of its own, the digest is the one that its header states.
    """
    names = [f.strip().split()[0] for f in RECORD.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            rows = []
            with files.open_stream(path) as raw, gzip.GzipFile(fileobj=raw) as unpacked:
                for head, body in parse_records(io.BufferedReader(unpacked, 1 << 20)):
                    kind, http = head["warc-type"], "application/http" in head.get("content-type", "")
                    payload = body.partition(b"\r\n\r\n")[2] if http else body
                    stated = re.sub("^sha1:", "", head.get("warc-payload-digest", ""))
                    uri = head.get("warc-target-uri")
                    rows.append((kind, head["warc-record-id"], head.get("warc-concurrent-to"), head.get("warc-refers-to"),
                                 None if uri == _UNKNOWN_URI else uri, head.get("warc-date"),
                                 stated if kind == "revisit" else _digest(payload), len(payload),
                                 body.decode("utf-8", "replace") if kind == "metadata" else None))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_SCHEMA)
                        rows = []
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_SCHEMA)

    return spark_parallel(archives.select("path"), "path").mapInArrow(run, RECORD)


_SCHEMA = pa.schema([(f.split()[0], pa.int64() if f.endswith("bigint") else pa.string()) for f in RECORD.split(", ")])


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata`` records.

    A record belongs to the capture that its concurrent-to id names, or else to its own id. A part without a
    record is NULL, so requests that no response answers are kept. Of several records for one part, such as
    a record stored twice, the greatest by type, id and further fields stands. A revisit takes the place of a
    response, and ``payload_bytes`` and ``original`` (the capture it refers to) come from that response;
    they are NULL if no file read here holds it.
    """
    whole = F.struct(*[f.split()[0] for f in RECORD.split(", ")])
    part = lambda *kinds: F.max(F.when(F.col("record_type").isin(*kinds), whole))
    captures = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"))
    originals = captures.where("response.record_type = 'response'").select(
        F.col("capture_id").alias("_to"), F.struct("request", "response", "metadata").alias("original"))
    return captures.withColumn("_to", F.when(F.col("response.record_type") == "revisit", F.col("response.refers_to"))) \
        .join(originals, "_to", "left").drop("_to") \
        .withColumn("payload_bytes", F.when(F.col("response.record_type") == "revisit", F.col("original.response.payload_bytes"))
                    .otherwise(F.col("response.payload_bytes")))


def page_id(metadata: str):
    """The page id in a metadata record's fields; NULL if it has none."""
    found = F.regexp_extract(F.col(f"{metadata}.fields"), r"(?m)^page_id: (-?\d+)", 1)
    return F.when(found != "", found).cast("bigint")
