"""Token totals kept up to date by signed changes.

A ledger is a folder with two tables: ``changes`` holds, for each batch, the
change of tokens and documents by source, language and tokenizer version, and
``commits`` names the batches that are complete, with the attempt that wrote them.  Totals are sums over committed
batches, so an insert adds, a delete subtracts, and a revision does both."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.tables import read_table
from halyard.llm.tokenizing import default_vocabulary, encoder, shared_ranks
from halyard.session import scratch_path

KEYS = ["source", "lang", "tokenizer"]
CHANGES = "source string, lang string, tokenizer string, tokens long, documents long, attempt string"


def token_counts(docs: DataFrame, vocabulary: str | None = None, tokenizer: str | None = None, text_col: str = "text") -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` (the version's name, by default the
    file's) and ``tokens`` of every row; null and empty texts have 0 tokens."""
    path = vocabulary or default_vocabulary()
    ranks = shared_ranks(docs.sparkSession, path)
    name = tokenizer or os.path.splitext(os.path.basename(path))[0]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks.value)
        for batch in batches:
            yield pd.DataFrame({"source": batch["source"], "lang": batch["lang"], "tokenizer": name,
                                "tokens": [len(ids) for ids in encode(batch["text"].tolist())]})

    rows = docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col(text_col).alias("text"))
    return rows.mapInPandas(counted, "source string, lang string, tokenizer string, tokens long")


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The changes of a batch from token counts of new and of removed rows.  A
    revised document is in both, with its old and its new count."""
    parts = [rows.select(*KEYS, (F.lit(sign) * F.col("tokens")).alias("tokens"), F.lit(sign).cast("long").alias("documents"))
             for rows, sign in ((inserted, 1), (deleted, -1)) if rows is not None]
    if not parts:
        raise ValueError("a batch needs inserted or deleted rows")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit(changes: DataFrame, ledger: str, batch: str) -> bool:
    """Add a batch to the ledger, once: a batch that is committed already is left
    alone.  Every attempt writes under a name of its own, and the commit says which
    one counts, so that nothing of a stopped attempt is ever read.  Returns
    whether the batch was added."""
    spark = changes.sparkSession
    if _committed(spark, ledger).where(F.col("batch") == batch).count():
        return False
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
    sums.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(os.path.join(ledger, "changes"))
    done = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    done.coalesce(1).write.mode("append").parquet(os.path.join(ledger, "commits"))
    return True


def _committed(spark: SparkSession, ledger: str) -> DataFrame:
    """The attempt that counts for each batch, the same one if two were committed at once."""
    # An append of no rows makes the folder, so that a new ledger can be read.
    path, schema = os.path.join(ledger, "commits"), "batch string, attempt string"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).groupBy("batch").agg(F.min("attempt").alias("attempt"))


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Tokens and documents by source, language and tokenizer version, over all
    committed batches.  Null sources and languages are groups of their own;
    groups whose documents are all gone are left out."""
    changes = spark.read.schema(CHANGES).parquet(os.path.join(ledger, "changes"))
    return (changes.join(_committed(spark, ledger), "attempt", "left_semi").groupBy(*KEYS)
            .agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents")).where("documents <> 0"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents by source and language, through a new ledger."""
    ledger = scratch_path(spark, f"token-ledger-{uuid.uuid4().hex}")
    commit(signed_changes(inserted=token_counts(read_table(spark, data_dir, "documents"))), ledger, "first load")
    return totals(spark, ledger)
