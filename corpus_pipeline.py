"""From raw documents to training tokens in five stages.

Low-quality documents go first, then near copies, then what overlaps with benchmarks. The rest is mixed to
the sources' target weights and written as token files. Every stage reads what its predecessor kept; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import decontamination, mixing, near_duplicates, quality, queries, token_files
from starload.workspace import fresh_dir

#: Tables of ids of up to so many rows are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents with ``ids(_id, ...)``, which is written first so that its size is known."""
    path = fresh_dir(docs.sparkSession, "decisions")
    ids.write.parquet(path)
    ids = docs.sparkSession.read.parquet(path)
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), how)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Rows that repeat an id go only if all are rejected."""
    rated = quality.rate_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    bad = rated.groupBy(F.col("doc_id").alias("_id")).agg(F.bool_or("kept").alias("_kept")).where("not _kept").select("_id")
    return _by_id(docs, bad, "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each class of near duplicates, once. Documents without an id all stay."""
    found = near_duplicates.near_duplicates(docs)
    kept = _by_id(docs, found.where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct(), "left_anti")
    total, ids = docs.agg(F.count("doc_id"), F.countDistinct("doc_id")).first()
    if ids < total:
        kept = kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
    return kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands verbatim in a benchmark."""
    found = decontamination.benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~decontamination.contaminated()).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its target. Rows of one id are taken alike."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return _by_id(docs, copies, "inner").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into token files; one row per document in them."""
    return token_files.token_index(token_files.write_token_files(docs, queries.tokenizer_path(), queries.END_ID, by_piece=True))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = fresh_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
