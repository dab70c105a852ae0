"""Jobs over the corpus tables: each takes ``(spark, corpus_dir)`` and returns a DataFrame.

``corpus_dir`` holds ``documents``, ``labels``, ``pages``, ``conversations`` and
``embeddings``, each as ``<table>.parquet``. Every job reads its whole table.
Long texts and token lists are returned as SHA-256 digests, so that results can
be compared; the operators themselves return the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storelens.llm import byte_pairs
from storelens.llm.main_text import extract_main_text
from storelens.llm.mixture import draw_mixture, plan_mixture, word_count
from storelens.llm.neighbour_graph import nearest_neighbours
from storelens.llm.perspectives import render_perspectives
from storelens.llm.quality import fit_quality, score_quality
from storelens.llm.shards import shard
from storelens.llm.simhash import near_duplicates
from storelens.llm.storage import stored
from storelens.llm.substring_dedup import remove_repeated_passages
from storelens.llm.top_products import top_inner_products

SHARDS = 8


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, chosen by its id, whose label is only used to judge the quality model."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{corpus_dir}/embeddings.parquet"), F.col("id") % 50 == 0)


def highest_products(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector."""
    return top_inner_products(spark.read.parquet(f"{corpus_dir}/embeddings.parquet"), F.col("id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one holds."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, 13, rejoin=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes; equal texts stay together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "document-sizes")
    return shard(docs, SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{corpus_dir}/pages.parquet"))


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return byte_pairs.decode(byte_pairs.encode(docs)).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicates(spark.read.parquet(f"{corpus_dir}/documents.parquet"), shingle=3, limit=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{corpus_dir}/labels.parquet"), ~held_out())
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def chat_perspectives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return render_perspectives(spark.read.parquet(f"{corpus_dir}/conversations.parquet"))


def document_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix the sources by weight and count how many words of every document the mix holds."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text", "source")
    # Ids may repeat or be null, so a document is known by all it holds.
    parts = [part for c in docs.columns for part in (F.col(c), F.col(c).isNull())]
    planned = plan_mixture(docs.withColumn("document", F.xxhash64(*parts)))
    mixed = stored(draw_mixture(planned, SHARDS).select("document", "text", "shard"), "mixture")
    drawn = mixed.groupBy("document").agg(F.sum(word_count(F.col("text"))).alias("words"))
    plan = planned.select("document", "doc_id", "size", "source_size", "target")
    # Equal rows are drawn equally often.
    rows = plan.groupBy("document", "doc_id", "size", "source_size", "target").agg(F.count("*").cast("int").alias("rows"))
    taken = F.coalesce(F.expr("words div rows"), F.lit(0)).cast("long")
    return rows.join(drawn, "document", "left").withColumn("taken", taken).withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))).select("doc_id", "size", "source_size", "target", "taken")
