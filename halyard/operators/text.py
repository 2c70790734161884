"""Text operators: normalisation, bags of words, n-gram counts, TF-IDF and
document similarity.

Tokens stay in Spark as long tables ``(doc, term, count)``; n-grams are
built with array functions inside the JVM.  Top-k selections are written as
``row_number() <= k`` filters, which Spark turns into a partial group limit
before the shuffle, so only k rows per key and partition move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.operators.similarity import sparse_overlap


def normalize_text(text: Column) -> Column:
    """Lower-case; delete every character that is not a letter or white
    space (punctuation, symbols and digits go; accents stay); collapse white
    space runs to one space; trim."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"(?U)[^\p{L}\s]", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.trim(t)


def words(text: Column) -> Column:
    """Array of words of a normalised text (split on single spaces); an
    empty text gives an empty array."""
    return F.filter(F.split(text, " "), lambda w: w != "")


def ngrams(tokens: Column, n: int) -> Column:
    """All runs of ``n`` consecutive tokens joined by a space; texts shorter
    than ``n`` give an empty array."""
    k = F.size(tokens) - n + 1
    return F.when(k > 0, F.transform(F.sequence(F.lit(0), k - 1),
                                     lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))) \
            .otherwise(F.array().cast("array<string>"))


def ngram_counts(df: DataFrame, text_col: str, ns=(3, 4), keys: tuple[str, ...] = ()) -> DataFrame:
    """Total occurrences of each n-gram (after normalisation) per ``keys``."""
    tok = df.select(*keys, words(normalize_text(F.col(text_col))).alias("_w"))
    exploded = tok.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), ngrams(F.col("_w"), n).alias("g")) for n in ns])).alias("_e")) \
        .select(*keys, "_e.n", F.explode("_e.g").alias("phrase"))
    return exploded.groupBy(*keys, "n", "phrase").agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key by ``order`` with a 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def word_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Bag of words per document: lower-cased, split on white space runs,
    punctuation kept inside tokens; ``(id, word, count)``."""
    toks = F.filter(F.split(F.lower(F.col(text_col)), r"(?U)\s+"), lambda w: w != "")
    return (df.select(id_col, F.explode(toks).alias("word"))
              .groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("count")))


def tf_idf(counts: DataFrame, id_col: str) -> DataFrame:
    """``count * ln(N / df)`` with N the documents that have words and df
    the documents containing the word (a word in every document weighs 0)."""
    n_docs = counts.agg(F.count_distinct(id_col).alias("_N"))
    dfreq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    return (counts.join(dfreq, "word").join(F.broadcast(n_docs), how="inner")
                  .withColumn("tfidf", F.col("count") * F.log(F.col("_N") / F.col("_df")))
                  .drop("_N", "_df"))


def cosine_pairs(weights: DataFrame, id_col: str, pairs: DataFrame | None = None) -> DataFrame:
    """Dot products and norms of weight vectors.  With ``pairs`` (columns
    ``a``, ``b``) only those pairs; otherwise every ordered pair sharing a
    term of non-zero weight, computed block by block (see
    ``operators.similarity``).  Returns ``(a, b, dot)`` and ``(d, norm)``."""
    w = weights.filter(F.col("tfidf") != 0).select(F.col(id_col).alias("d"), "word", "tfidf")
    norms = weights.groupBy(F.col(id_col).alias("d")).agg(F.sqrt(F.sum(F.col("tfidf") ** 2)).alias("norm"))
    if pairs is None:
        return sparse_overlap(w, "d", "word", "tfidf").select("a", "b", "dot"), norms
    left = w.select(F.col("d").alias("a"), "word", F.col("tfidf").alias("wa"))
    right = w.select(F.col("d").alias("b"), "word", F.col("tfidf").alias("wb"))
    j = pairs.join(left, "a").join(right, ["b", "word"])
    dots = j.groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("dot"))
    return dots, norms
