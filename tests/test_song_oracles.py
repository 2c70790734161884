"""Song recommendation jobs against their reference SQL."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halyard.operators.recommend import item_similarity, recommend_personal, similar_items, top_pairs
from halyard.operators.text import top_k
from halyard.plans import songs
from halyard.plans.reference_sql import load
from tests.disk import shuffle_files, soon_gone

JOBS = {
    "listen_distinct_counts": songs.listen_distinct_counts,
    "song_popularity_recommend": songs.song_popularity_recommend,
    "song_item_similarity": songs.song_item_similarity,
    "song_similar_items": songs.song_similar_items,
    "song_cooccurrence_top_pairs": songs.song_cooccurrence_top_pairs,
    "song_personal_recommend": songs.song_personal_recommend,
}


def test_approx_listeners_within_bounds(spark, sf0001):
    from tests.oracle import duck
    got = {r["song_id"]: (r["rows"], r["approx_users"])
           for r in songs.listeners_approx_distinct(spark, sf0001).collect()}
    exact = duck("SELECT song_id, count(*) AS rows, count(DISTINCT user_id) AS users FROM listens GROUP BY 1",
                 sf0001)
    ok = 0
    for song_id, rows, users in exact.itertuples(index=False):
        g_rows, approx = got[song_id]
        assert g_rows == rows and approx <= rows
        ok += abs(approx - users) <= max(0.05 * users, 2)
    assert ok >= 0.95 * len(exact)


def test_top_pairs_match_brute_force(spark):
    """One listener has heard everything, and popular songs needn't share listeners."""
    rng = random.Random(2)
    heard = {u: {f"s{int(60 * rng.random() ** 3)}" for _ in range(rng.randrange(1, 9))} for u in range(300)}
    heard[300] = {f"s{i}" for i in range(400)}
    heard |= {1000 + u: {f"alone{u % 3}"} for u in range(600)}
    pairs = spark.createDataFrame([(str(u), s) for u, songs in heard.items() for s in songs] + [("x", None)], "user_id string, item string")
    counts = Counter(p for songs in heard.values() for p in itertools.combinations(sorted(songs), 2))
    best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))
    for k, first in ((10, 3), (10, 1000), (60, 8)):
        got = [tuple(r) for r in top_pairs(pairs, k, first).collect()]
        assert got == [(i, *pair, n) for i, (pair, n) in enumerate(best[:k], 1)]
    few = pairs.where("item in ('s1', 's2', 'alone1')")
    assert [r.item_a for r in top_pairs(few).collect()] == ["s1"]
    assert top_pairs(pairs.limit(0)).count() == 0


def test_personal_recommendations_match_brute_force_in_any_blocks(spark):
    """One listener has heard nearly everything; many scores tie."""
    rng = random.Random(5)
    heard = {f"u{u}": {f"s{int(40 * rng.random() ** 2)}" for _ in range(rng.randrange(1, 7))} for u in range(60)}
    heard["all"] = {f"s{i}" for i in range(50)} - {"s3"}
    heard["alone"] = {"unknown"}
    fans = {s: {u for u in heard if s in heard[u]} for s in set().union(*heard.values())}
    want = set()
    for user, own in heard.items():
        scores = {s: round(sum(len(fans[s] & fans[h]) / len(fans[s] | fans[h]) for h in own) / len(own), 12) for s in set(fans) - own}
        best = sorted((s for s in scores if scores[s] > 0), key=lambda s: (-scores[s], s))[:4]
        want |= {(user, rank, s, scores[s]) for rank, s in enumerate(best, 1)}
    pairs = spark.createDataFrame([(u, s) for u, own in heard.items() for s in own], "user_id string, item string")
    similar = item_similarity(pairs)
    for sizes in ({}, {"block_items": 7, "block_history": 50}, {"block_links": 100}):
        got = recommend_personal(pairs, similar, pairs.select("user_id"), 4, **sizes).collect()
        assert {(r.user_id, r.rank, r.item, round(r.score, 12)) for r in got} == want
    for sizes in ({}, {"block_history": 20}):
        got = recommend_personal(pairs, None, pairs.select("user_id"), 4, **sizes).collect()
        assert {(r.user_id, r.rank, r.item, round(r.score, 12)) for r in got} == want
    one = recommend_personal(pairs, None, pairs.where("user_id = 'u7'").select("user_id"), 4).collect()
    assert {(r.user_id, r.rank, r.item, round(r.score, 12)) for r in one} == {r for r in want if r[0] == "u7"}
    assert recommend_personal(pairs.limit(0), None, pairs.select("user_id")).count() == 0
    assert recommend_personal(pairs.limit(0), similar.limit(0), pairs.select("user_id")).count() == 0


def test_similar_items_are_the_best_of_all_pairs_which_are_not_built(spark, monkeypatch):
    rng = random.Random(1)
    pairs = spark.createDataFrame([(f"u{rng.randrange(40)}", f"s{int(70 * rng.random() ** 2)}") for _ in range(500)], "user_id string, item string")
    want = top_k(item_similarity(pairs.distinct()), ["item_a"], [F.desc("similarity"), F.col("item_b")], 3)
    want = {(r.item_a, r["rank"], r.item_b, r.shared, r.similarity) for r in want.collect()}
    monkeypatch.setattr("halyard.operators.recommend.sparse_overlap", None)
    assert {tuple(r) for r in similar_items(pairs, 3).collect()} == want


def test_recommenders_are_compared_without_a_table_of_all_pairs(spark, sf0001, monkeypatch):
    monkeypatch.setattr("halyard.operators.recommend.sparse_overlap", None)
    got = songs.recommender_comparison(spark, sf0001, user_share=0.5).collect()
    assert len(got) == 10 and len({r.users for r in got}) == 1 and got[0].users > 0


def test_comparing_recommenders_leaves_no_shuffle_files(spark, sf0001):
    before = shuffle_files(spark)
    songs.recommender_comparison(spark, sf0001, user_share=0.5)
    assert soon_gone(spark, before)
