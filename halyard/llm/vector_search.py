"""Nearest vectors by inner product, found block by block.

Vectors are cut into blocks, and each pair of a query block and a candidate block
is one task.  It multiplies the vectors rounded to 8 bits; the rounding error of
each product is bounded, so only pairs that may be among a query's nearest are
computed again in full.  The nearest of all blocks are then merged."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.tables import read_table, saved

QUERY_BLOCK, BLOCK = 2048, 8192  # vectors
EXACT = 1024  # components whose 8-bit products single precision sums without error


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and all its components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit whole numbers (held as floats) and their scale, the
    length of what they stand for and the length of the rounding error."""
    scale = np.abs(x).max(axis=1) / 127
    scale = np.where(scale > 0, scale, 1.0)
    whole = np.rint(x / scale[:, None])
    stands = whole * scale[:, None]
    return whole.astype(np.float32), scale, np.sqrt((stands ** 2).sum(axis=1)), np.sqrt(((x - stands) ** 2).sum(axis=1))


def nearest_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query, ties to the smaller id."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(candidates):
        # Of equal vectors only the first k + 1 ids can be among the nearest.
        candidates = candidates.sort_values("id")
        same = pd.Series([np.asarray(v).tobytes() for v in candidates["vector"]])
        candidates = candidates[(same.groupby(same).cumcount() <= k).to_numpy()]
        q, c = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (queries, candidates))
        ids = candidates["id"].to_numpy()
        q8, q_scale, q_size, q_error = _rounded(q)
        c8, c_scale, c_size, c_error = _rounded(c)
        for low in range(0, len(q), 256):
            some = slice(low, low + 256)
            products = sum((q8[some, i:i + EXACT] @ c8[:, i:i + EXACT].T).astype(np.float64) for i in range(0, q.shape[1], EXACT))
            about = products * q_scale[some, None] * c_scale
            error = (q_error[some, None] * (c_size + c_error) + q_size[some, None] * c_error) * (1 + 1e-9) + 1e-12 * q_size[some, None] * c_size
            for i, query in enumerate(queries["id"].to_numpy()[some]):
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    least = np.partition((about[i] - error[i])[others], -k)[-k]
                    others = others[(about[i] + error[i])[others] >= least]
                score = (c[others] * q[low + i]).sum(axis=1)
                best = np.lexsort((ids[others], -score))[:k]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += ids[others[best]].tolist()
                found["score"] += score[best].tolist()
    return pd.DataFrame(found)


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where
    ``is_query`` holds: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    The result is exact.  Ties go to the smaller id; a query is never its own
    neighbour, and with fewer candidates it gets them all.  Vectors that are null,
    zero or hold null or non-finite components take no part, nor do rows without an
    id.  Vectors of different lengths don't meet.  Of rows with one id, the least
    vector counts."""
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))
    rows = saved(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
                 .withColumn("size", F.size("vector")))
    n, asking = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    query_blocks, blocks = max(1, math.ceil(asking / QUERY_BLOCK)), max(1, math.ceil(n / BLOCK))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("asks").select("id", "vector", "size", own(query_blocks).alias("x")).select("*", every(blocks).alias("y"))
    candidates = rows.select("id", "vector", "size", own(blocks).alias("y")).select("*", every(query_blocks).alias("x"))
    found = queries.groupBy("size", "x", "y").cogroup(candidates.groupBy("size", "x", "y")).applyInPandas(
        lambda q, c: nearest_in_block(q, c, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
