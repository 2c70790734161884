"""Product review sentiment: review counts, a word-count logistic model
(MLlib pipeline) with held-out accuracy and ROC area, and one product's most
positive and most negative reviews."""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.evaluation import auc
from halyard.operators.sampling import row_key, uniform
from halyard.operators.text import top_k
from halyard.session import scratch_path
from halyard.sources.tables import load_table


def product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_reviews")


def product_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per product (null name is its own group) and per rating."""
    p = product_reviews(spark, data_dir)
    e = p.select(F.explode(F.array(
        F.struct(F.lit("product").alias("kind"), F.col("name").alias("value")),
        F.struct(F.lit("rating").alias("kind"), F.col("rating").cast("string").alias("value")))).alias("e"))
    return e.groupBy("e.kind", "e.value").agg(F.count(F.lit(1)).alias("count"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a review text and a rating other than 3; label 1 when
    the rating is 4 or more."""
    p = product_reviews(spark, data_dir)
    return p.filter((F.col("rating") != 3) & F.col("review").isNotNull()) \
            .withColumn("label", (F.col("rating") >= 4).cast("double"))


def sentiment_pipeline(rows: DataFrame) -> Pipeline:
    """Lower-cased white-space tokens, counts of every word in ``rows``,
    logistic regression."""
    words = rows.select(F.explode(F.split(F.lower("review"), r"\s+"))).distinct().count()
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review", outputCol="tokens", pattern=r"\s+", gaps=True,
                       toLowercase=True),
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=max(words, 1)),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return scratch_path(spark, f"{name}_{tag}")


def product_sentiment_model(spark: SparkSession, data_dir: str, seed: int = 0,
                            model_path: str | None = None) -> DataFrame:
    """Fit the sentiment model on a reproducible 80 % of labelled reviews,
    save it with its vocabulary, and report accuracy at 0.5 and ROC area per
    split."""
    rows = labelled(spark, data_dir)
    rows = rows.withColumn("split", F.when(uniform(row_key(rows, ["name", "review", "rating"]),
                                                   f"{seed}:sentiment") < 0.8, "train").otherwise("test"))
    train = rows.filter(F.col("split") == "train")
    model = sentiment_pipeline(train).fit(train)
    model.write().overwrite().save(model_path or _model_path(spark, data_dir, "sentiment_model"))
    scored = model.transform(rows).select(
        "split", "label", vector_to_array("probability")[1].alias("p"))
    acc = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"))
    area = auc(scored, F.col("label") == 1.0, F.col("p"), by=["split"]).select("split", "auc")
    return acc.join(area, "split", "left").select("split", "n", "accuracy", "auc")


def product_extreme_reviews(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The most-reviewed product's ``k`` most positive and ``k`` most negative
    reviews (three-star ones included) under a model trained on all
    labelled reviews."""
    known = labelled(spark, data_dir)
    model: PipelineModel = sentiment_pipeline(known).fit(known)
    p = product_reviews(spark, data_dir)
    top = p.filter(F.col("name").isNotNull()).groupBy("name").count() \
           .orderBy(F.desc("count"), "name").limit(1).select("name")
    rows = p.join(top, "name", "left_semi").filter(F.col("review").isNotNull()) \
            .withColumn("label", F.lit(0.0))
    scored = model.transform(rows).select("review", "rating", vector_to_array("probability")[1].alias("p"))
    pos = top_k(scored, [], [F.col("p").desc(), F.col("review")], k).withColumn("side", F.lit("positive"))
    neg = top_k(scored, [], [F.col("p"), F.col("review")], k).withColumn("side", F.lit("negative"))
    return pos.unionByName(neg).select("side", "rank", "review", "rating", "p")
