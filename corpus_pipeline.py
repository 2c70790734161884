"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  All but the last
return the columns of ``documents``.  ``run`` writes every stage to the shared
folder and reads it back, so a lost executor costs no more than its own tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import mixing, packing, secret_scan, similarity_join, toxicity
from halyard.llm.tables import read_table, saved, unused_name
from halyard.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    score = unused_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, score_col=score).where(F.col(score) < 0.5).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word n-grams."""
    return similarity_join.without_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked; ``n_chars`` follows."""
    spans = unused_name(docs, "secrets")
    found = secret_scan.with_secrets(docs, name=spans)
    found = found.withColumn("text", secret_scan.masked(F.col("text"), F.col(spans)))
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", F.when(F.size(spans) > 0, size).otherwise(F.col("n_chars"))).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled so that small sources, languages and topics gain weight."""
    return mixing.mixed(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return packing.packed(saved(packing.pieces_of(docs)))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
