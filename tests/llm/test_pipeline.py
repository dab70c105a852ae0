"""The corpus pipeline from documents to tokens."""

import corpus_pipeline


def test_stages_keep_the_columns_and_the_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == columns
    assert len(good & {r.doc_id for r in kept.select("doc_id").collect()}) >= 0.98 * len(good)
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids"] and {r.doc_id for r in tokens.collect()} <= ids
    assert tokens.agg({"n_tokens": "sum"}).first()[0] > 10_000
