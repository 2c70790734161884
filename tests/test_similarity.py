"""Blocked pair overlap against a brute-force count over every pair."""

from __future__ import annotations

import itertools
import math
import random

from halyard.operators.similarity import sparse_overlap


def brute(rows):
    vec = {}
    for i, k, v in rows:
        if i is None or k is None or v is None:
            continue
        vec.setdefault(i, {})[k] = vec.get(i, {}).get(k, 0.0) + v
    out = {}
    for a, b in itertools.permutations(vec, 2):
        common = set(vec[a]) & set(vec[b])
        if common:
            out[(a, b)] = (sum(vec[a][k] * vec[b][k] for k in common), len(common))
    return out


def test_overlap_matches_brute_force_across_blocks_and_chunks(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        for k in rnd.sample(range(40), rnd.randint(0, 12)):
            rows.append((f"id{i}", f"k{k}", float(rnd.randint(1, 5))))
    # a key every id holds, an id holding every key, and rows with nulls
    rows += [(f"id{i}", "common", 2.0) for i in range(60)]
    rows += [("hub", f"k{k}", 1.0) for k in range(40)]
    rows += [(None, "k1", 1.0), ("id1", None, 1.0), ("id2", "k2x", None)]
    df = spark.createDataFrame(rows, "id string, key string, value double")
    want = brute(rows)
    for block_ids, group_entries in [(1000, 10**6), (7, 10**6), (7, 50)]:
        got = {(r["a"], r["b"]): (r["dot"], r["shared"])
               for r in sparse_overlap(df, "id", "key", "value", block_ids, group_entries, key_slice=7).collect()}
        assert set(got) == set(want), (block_ids, group_entries)
        for pair, (dot, shared) in want.items():
            assert math.isclose(got[pair][0], dot, rel_tol=1e-12)
            assert got[pair][1] == shared


def test_overlap_of_disjoint_and_single_vectors_is_empty(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "id string, key string")
    assert sparse_overlap(df, "id", "key", block_ids=1).count() == 0
    one = spark.createDataFrame([("a", "x")], "id string, key string")
    assert sparse_overlap(one, "id", "key").count() == 0
