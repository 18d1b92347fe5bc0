"""The corpus pipeline on a small sample table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import prose


def test_stages_keep_columns_and_take_effect(spark, sf001):
    documents = docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.schema.names == documents.schema.names
        assert [f.dataType for f in docs.schema] == [f.dataType for f in documents.schema]
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] >= sizes[4] > sizes[0] / 2
    assert corpus_pipeline.run(spark, sf001).count() == sizes[-1]


def test_rows_that_share_an_id_or_have_none_are_judged_by_their_text(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    # Invented texts: two under one id, two without an id, a repeated row, and a copy under an id with another text.
    one, two, three, four, five = (" ".join(prose(seed, 60, 5000)) for seed in range(40, 45))
    texts = [(1, one), (1, two), (None, three), (None, four), (2, five), (2, five), (3, one), (3, "short and different")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    expected = {(1, one), (1, two), (None, three), (None, four), (2, five), (3, "short and different")}
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.without_repeated_passages, corpus_pipeline.without_benchmarks):
        docs = stage(spark, docs, sf001).cache()
        found = [tuple(r) for r in docs.collect()]
        assert len(found) == len(expected)
        assert {t for _, t in found} == {t for _, t in expected}
    assert sorted(str(r.doc_id) for r in corpus_pipeline.token_ids(spark, docs, sf001).collect()) == sorted(str(i) for i, _ in found)
    twice = documents.unionByName(documents.withColumn("doc_id", F.lit(None).cast("long")))
    good = corpus_pipeline.good_documents(spark, twice, sf001).cache()
    assert good.where("doc_id is null").count() == good.where("doc_id is not null").count() > 0
