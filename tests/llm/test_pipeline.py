"""The pipeline from documents to token files."""

import corpus_pipeline
from starload.llm import queries


def test_stages_keep_the_columns_and_take_effect(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_mid).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] < counts[4]
    out = corpus_pipeline.STAGES[-1][1](spark, docs, sf_mid)
    assert out.count() == counts[-1]


def test_queries_answer_every_row(spark, odd_dir):
    for query, table in ((queries.web_transactions, "pages"), (queries.page_texts, "pages"), (queries.source_mix, "documents"),
                         (queries.curve_shards, "documents"), (queries.license_notices, "documents")):
        assert query(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
