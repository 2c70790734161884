"""Song recommendation study: listener counts, popularity and item
similarity recommenders, and their comparison on held-out listens.
Feedback is implicit: a (user, song) record means the user heard it;
listen counts are not used by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.recommend import (
    interactions, item_similarity, popularity, precision_recall, rank_by_value,
    recommend_personal, recommend_popular, similar_items, top_pairs,
)
from halyard.operators.sampling import uniform
from halyard.operators.text import top_k
from halyard.session import brief_shuffles, checkpoint_dir
from halyard.sources.tables import load_table


def listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listens")


def listen_distinct_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Distinct users, distinct songs and the ``k`` most played songs."""
    l = listens(spark, data_dir)
    counts = l.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("song_id").alias("s"))
    heads = counts.select(F.explode(F.array(
        F.struct(F.lit("users").alias("kind"), F.lit(0).alias("rank"), F.lit(None).cast("string").alias("value"),
                 F.col("u").alias("count")),
        F.struct(F.lit("songs").alias("kind"), F.lit(0).alias("rank"), F.lit(None).cast("string").alias("value"),
                 F.col("s").alias("count")))).alias("e")).select("e.*")
    plays = l.groupBy("song_id").agg(F.count(F.lit(1)).alias("count"))
    top = top_k(plays, [], [F.col("count").desc(), F.col("song_id")], k).select(
        F.lit("top_song").alias("kind"), "rank", F.col("song_id").alias("value"), "count")
    return heads.unionByName(top)


def listeners_approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct listeners (HyperLogLog++, relative
    standard deviation ``rsd``) per song, never above the row count."""
    l = listens(spark, data_dir)
    g = l.groupBy("song_id").agg(F.count(F.lit(1)).alias("rows"),
                                 F.approx_count_distinct("user_id", rsd).alias("_a"))
    return g.select("song_id", "rows", F.least("_a", "rows").alias("approx_users"))


def song_popularity_recommend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten most popular songs each user has not heard."""
    pairs = interactions(listens(spark, data_dir))
    recs = recommend_popular(pairs, pairs.select("user_id"), k)
    return recs.select("user_id", "rank", F.col("item").alias("song_id"), "popularity")


def song_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of listener sets for song pairs sharing a listener."""
    sim = item_similarity(interactions(listens(spark, data_dir)))
    return sim.select(F.col("item_a").alias("song_a"), F.col("item_b").alias("song_b"),
                      "shared", "similarity")


def song_similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each song's ``k`` closest songs."""
    sim = similar_items(listens(spark, data_dir).select("user_id", F.col("song_id").alias("item")), k)
    return sim.select(F.col("item_a").alias("song_a"), "rank", F.col("item_b").alias("song_b"), "similarity")


def song_cooccurrence_top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The song pairs that most users have both listened to."""
    found = top_pairs(interactions(listens(spark, data_dir)), k)
    return found.select("rank", F.col("item_a").alias("song_a"), F.col("item_b").alias("song_b"), F.col("shared").alias("listeners"))


def song_personal_recommend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten unheard songs per user by mean similarity to the user's history."""
    pairs = interactions(listens(spark, data_dir))
    recs = recommend_personal(pairs, None, pairs.select("user_id"), k)
    return recs.select("user_id", "rank", F.col("item").alias("song_id"), "score")


def recommender_comparison(spark: SparkSession, data_dir: str, seed: int = 0,
                           user_share: float = 0.05, cutoffs=(1, 5, 10, 20, 50)) -> DataFrame:
    """Mean precision and recall at several cutoffs of the popularity and
    similarity recommenders, both built from a reproducible 80 % of the
    distinct (user, song) pairs and evaluated on a reproducible share of the
    users that have held-out pairs."""
    pairs = interactions(listens(spark, data_dir))
    u = uniform(F.concat_ws("\u0001", "user_id", "item"), f"{seed}:pairs")
    tagged = pairs.withColumn("_train", u < 0.8)
    train = tagged.filter("_train").drop("_train")
    test = tagged.filter(~F.col("_train")).drop("_train")
    users = test.select("user_id").distinct().filter(uniform(F.col("user_id"), f"{seed}:users") < user_share)
    kmax = max(cutoffs)
    checkpoint_dir(spark)

    def quality(model: str, recs: DataFrame) -> DataFrame:
        found = precision_recall(recs.select("user_id", "rank", "item"), test, users, cutoffs)
        return found.select(F.lit(model).alias("model"), F.col("k").cast("int").alias("k"), "users", "precision", "recall").checkpoint()

    # One after the other, so that only one recommender's intermediate data is on disk.
    with brief_shuffles(spark):
        popular = quality("popularity", recommend_popular(train, users, kmax))
        return popular.unionByName(quality("similarity", recommend_personal(train, None, users, kmax)))
