"""Turn raw documents into training tokens, stage by stage.

Every stage takes ``(spark, docs, corpus_dir)`` and works on all that the stage
before it kept. Between stages the documents are written to the cluster's
shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.llm import byte_pairs
from storelens.llm.jobs import SHARDS, held_out
from storelens.llm.mixture import mix
from storelens.llm.quality import fit_quality, score_quality
from storelens.llm.simhash import drop_near_duplicates
from storelens.llm.storage import stored
from storelens.llm.substring_dedup import remove_repeated_passages


def keep_good(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{corpus_dir}/labels.parquet"), ~held_out())
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, limit=2)


def remove_repeats(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return remove_repeated_passages(docs, 13).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents in their target shares, repeated where the mix asks for it and shuffled."""
    return mix(docs, SHARDS).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The tokens of every document."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", remove_repeats),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, corpus_dir), name)
    return docs
