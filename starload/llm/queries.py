"""The corpus operators applied to whole tables, with the settings they are run with.

Every function takes the session and the folder of the tables (``documents``, ``pages``, ``benchmark``,
``labels``) and returns one row per document or page. Texts, spans and files are the operators' own results;
these queries reduce them to ids, counts and checksums that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    decontamination,
    extraction,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_spans,
    sharding,
    token_files,
    toxicity,
    warc,
)

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def web_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Store all pages as WARC captures, read the files back and join each capture's records.

    ``refers_to`` is the page whose response holds the payload of a revisit; responses have none.
    """
    archives = warc.write_archive(_table(spark, tables, "pages"), date="2018-11-30T00:00:00Z")
    captures = warc.assemble_transactions(warc.read_records(archives))
    return captures.select(
        warc.page_id("metadata").alias("page_id"), "payload_bytes", F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), warc.page_id("original.metadata").alias("refers_to"),
        F.col("response.target_uri").alias("target_uri"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents whose sets of two-word shingles overlap by 80 percent; the smallest id is kept."""
    found = near_duplicates.near_duplicates(_table(spark, tables, "documents"), shingle=2, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mixing.mix_sources(_table(spark, tables, "documents"), weights=[5, 2, 1], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 100-byte passages that stand earlier in the corpus."""
    found = repeated_spans.remove_repeats(_table(spark, tables, "documents"), span=100)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.col("sha256").alias("kept_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_main_text(_table(spark, tables, "pages"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Which licenses each document names, and where its plain license phrases stand.

    ``score`` is the confidence of the document's surest notice; a base phrase alone counts for one half.
    """
    found = licenses.scan_licenses(_table(spark, tables, "documents"))
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    sure = F.coalesce(F.array_max("detections.priority") / 100, F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"), F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"), joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("base.label", "detections.label")).alias("labels"),
        F.greatest(sure, F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"))


def curve_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of equal row counts along a curve through source, language and text size."""
    rows = _table(spark, tables, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(rows, ["source", "lang", "size"], 16, ["doc_id", "text_crc32"], "size", law="rows")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into Arrow token files and read each document's ids back from them."""
    manifest = token_files.write_token_files(_table(spark, tables, "documents"), tokenizer_path(), END_ID, by_piece=True)
    return token_files.token_index(manifest)


def rated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics, fixed rules and the verdict of trees learnt from the quality labels."""
    rated = quality.rate_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "score")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document inside verbatim 13-word passages of benchmark items, and whether they are too many.

    Passages of items without an id count as hit, but only items with one are listed and counted.
    """
    found = decontamination.benchmark_matches(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), window=13)
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"].cast("string")))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels; the others are held out for tests."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, tables, "labels").where(~held_out)
    found = toxicity.score_toxicity(_table(spark, tables, "documents"), labels)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
