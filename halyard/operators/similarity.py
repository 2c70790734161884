"""Pairwise overlap of sparse vectors without putting a key's pairs in one group.

The vectors are a long table ``(id, key, value)``: a document's word weights,
or a song's listeners.  For every ordered pair of ids sharing at least one
key the operator returns the dot product of their values over the shared
keys and the number of shared keys.

An inverted-index self-join on the key would emit, for a key held by ``h``
ids, all ``h * h`` pairs inside one task: a common word or a heavy listener
turns that into the whole job.  Instead, ids are hashed into blocks of
bounded size and keys into chunks, and every (block, block, chunk) triple is
one group, small by construction.  A group multiplies its two blocks'
vectors restricted to the chunk's keys as dense NumPy matrices (a few
thousand columns at a time), and the partial products of the chunks are
summed per pair by an ordinary aggregation.  Work stays quadratic in the
ids that share keys -- that is the size of the answer -- but it is spread
evenly over many tasks, and no group grows with the data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the dense slices multiplied at a time inside one group.
KEY_SLICE = 2048


def _block_product(pdf: pd.DataFrame, key_slice: int = KEY_SLICE, mirror: bool = False,
                   weighted: bool = True) -> pd.DataFrame:
    """Dot products and shared-key counts between the left and right rows of
    one (block, block, chunk) group; only pairs sharing a key are returned,
    and an id is never paired with itself.  ``mirror`` (a group of two
    different blocks) adds each pair the other way round as well; without
    ``weighted`` every value is 1 and the dot product is the shared count."""
    empty = pd.DataFrame({"a": pd.Series(dtype=object), "b": pd.Series(dtype=object),
                          "dot": pd.Series(dtype="float64"), "shared": pd.Series(dtype="int64")})
    left, right = pdf[pdf["_side"] == 0], pdf[pdf["_side"] == 1]
    keys = np.intersect1d(left["_key"].to_numpy(dtype=object), right["_key"].to_numpy(dtype=object))
    if len(keys) == 0:
        return empty
    left = left[left["_key"].isin(keys)]
    right = right[right["_key"].isin(keys)]
    lid, li = np.unique(left["_id"].to_numpy(dtype=object), return_inverse=True)
    rid, ri = np.unique(right["_id"].to_numpy(dtype=object), return_inverse=True)
    lk = np.searchsorted(keys, left["_key"].to_numpy(dtype=object))
    rk = np.searchsorted(keys, right["_key"].to_numpy(dtype=object))
    lv = left["_value"].to_numpy(dtype="float64")
    rv = right["_value"].to_numpy(dtype="float64")
    dot = np.zeros((len(lid), len(rid)))
    shared = np.zeros((len(lid), len(rid)))
    for start in range(0, len(keys), key_slice):
        width = min(key_slice, len(keys) - start)
        ls = (lk >= start) & (lk < start + width)
        rs = (rk >= start) & (rk < start + width)
        ia = np.zeros((len(lid), width))
        ib = np.zeros((len(rid), width))
        ia[li[ls], lk[ls] - start] = 1.0
        ib[ri[rs], rk[rs] - start] = 1.0
        shared += ia @ ib.T
        if weighted:
            a = np.zeros((len(lid), width))
            b = np.zeros((len(rid), width))
            np.add.at(a, (li[ls], lk[ls] - start), lv[ls])
            np.add.at(b, (ri[rs], rk[rs] - start), rv[rs])
            dot += a @ b.T
    if not weighted:
        dot = shared
    mask = shared > 0
    mask &= lid[:, None] != rid[None, :]
    ai, bi = np.nonzero(mask)
    if len(ai) == 0:
        return empty
    a_ids, b_ids = lid[ai], rid[bi]
    d, c = dot[ai, bi], np.rint(shared[ai, bi]).astype("int64")
    if mirror:
        a_ids, b_ids = np.concatenate([a_ids, b_ids]), np.concatenate([b_ids, a_ids])
        d, c = np.concatenate([d, d]), np.concatenate([c, c])
    return pd.DataFrame({"a": a_ids, "b": b_ids, "dot": d, "shared": c})


def sparse_overlap(vectors: DataFrame, id_col: str, key_col: str, value_col: str | None = None,
                   block_ids: int = 1024, group_entries: int = 400_000,
                   key_slice: int = KEY_SLICE) -> DataFrame:
    """``(a, b, dot, shared)`` for every ordered pair of distinct ids that
    share a key: ``dot`` sums ``value_a * value_b`` over the shared keys
    (values default to 1, making ``dot`` the shared count as well),
    ``shared`` counts the shared keys.  Input rows are one per (id, key);
    null ids, keys and values are ignored.

    ``block_ids`` bounds the ids of a block, ``group_entries`` the entries a
    group receives from one block and ``key_slice`` the width of the dense
    slices multiplied in a group; they set only task size, never the
    result."""
    value = F.col(value_col).cast("double") if value_col else F.lit(1.0)
    e = vectors.select(F.col(id_col).cast("string").alias("_id"), F.col(key_col).cast("string").alias("_key"),
                       value.alias("_value")).dropna()
    stats = e.agg(F.count_distinct("_id").alias("n"), F.count(F.lit(1)).alias("m")).first()
    n_ids, n_entries = int(stats["n"] or 0), int(stats["m"] or 0)
    blocks = max(1, math.ceil(n_ids / block_ids))
    e = e.withColumn("_blk", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int"))
    # Keys are split into chunks so that the largest block, hot ids included,
    # reaches each group in pieces of about ``group_entries`` entries.
    biggest = e.groupBy("_blk").count().agg(F.max("count")).first()[0] if n_entries else 0
    chunks = max(1, math.ceil((biggest or 0) / group_entries))
    e = e.withColumn("_chunk", F.pmod(F.xxhash64("_key", F.lit("chunk")), F.lit(chunks)).cast("int"))
    # Unordered block pairs (i <= j): a row of block x is the left side of
    # (x, j) for j >= x and the right side of (i, x) for i <= x.
    cols = ["_id", "_key", "_value", "_chunk"]
    left = e.select(*cols, F.lit(0).alias("_side"), F.col("_blk").alias("_bi"),
                    F.explode(F.sequence(F.col("_blk"), F.lit(blocks - 1))).alias("_bj"))
    right = e.select(*cols, F.lit(1).alias("_side"),
                     F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bi"), F.col("_blk").alias("_bj"))
    routed = left.unionByName(right)
    weighted = value_col is not None
    both = routed.groupBy("_bi", "_bj", "_chunk").applyInPandas(
        lambda key, pdf: _block_product(pdf, key_slice, mirror=key[0] != key[1], weighted=weighted),
        schema="a string, b string, dot double, shared long")
    if chunks == 1:
        return both
    return both.groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))
