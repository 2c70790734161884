"""Mixing sources to target weights.

Tokens are counted by source, language and topic.  Iterative proportional
fitting scales these cells until the shares of all sources, all languages and all
topics match their targets at once.  Each document is then kept with the
probability that its cell's scale gives.

Everything is Spark SQL; only the table of cells is ever joined or sent."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.tables import read_table, saved, unused_name
from halyard.operators.joins import checked_broadcast

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")
NONE = "(none)"     # stands for a null source, language or topic
FLATTEN = 0.85      # default targets: present shares to this power
KEEP = 0.8          # largest share of all tokens that is kept, in expectation
TOLERANCE = 0.001   # largest error of a share
MOST_ROUNDS = 50
MOST_CELLS = 200_000

# The form of a text, by a string that it holds; the first that fits counts.
TOPICS = {"tables": " | ", "code": "{", "links": "http", "contacts": "@"}


def topic_of(text: Column) -> Column:
    """A text's topic by its form; ``prose`` if nothing else fits or text is null."""
    topic = F.lit("prose")
    for name, mark in reversed(TOPICS.items()):
        topic = F.when(F.contains(text, F.lit(mark)), F.lit(name)).otherwise(topic)
    return topic


def token_weight(text: Column) -> Column:
    """About how many tokens a text has: one for four bytes, at least one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1))


def flattened(cells: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """Target shares of a margin, ``value`` and ``share``: the present ones to a
    power below 1, which lifts small sources."""
    sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("share").alias("all")))).select("value", (F.col("share") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a column ``weight``: tokens scaled until the shares of every
    margin are within TOLERANCE of its targets, or MOST_ROUNDS are over (targets
    can contradict each other where cells are empty).  Column ``error`` has the largest
    difference that is left.  Values without a target get weight 0."""
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        cells = cells.join(target.select(F.col("value").alias(margin), F.col("share").alias(f"want_{margin}")), margin, "left")
    cells = saved(cells.fillna(0.0, [f"want_{margin}" for margin in targets]))
    whole = F.nullif(F.sum("weight").over(Window.partitionBy(F.lit(0))), F.lit(0.0))
    for _ in range(MOST_ROUNDS):
        for margin in targets:
            now, want = F.sum("weight").over(Window.partitionBy(margin)) / whole, F.col(f"want_{margin}")
            cells = (cells.withColumn("now", now).withColumn(f"off_{margin}", F.abs(want - F.col("now")))
                     .withColumn("weight", F.when(F.col("now") > 0, F.col("weight") * want / F.col("now")).otherwise(0.0)))
        cells = saved(cells.drop("now"))
        error = cells.agg(F.max(F.greatest(*[f"off_{margin}" for margin in targets], F.lit(0.0)))).first()[0]
        if error is None or error <= TOLERANCE:
            break
    return cells.select(*MARGINS, "tokens", "weight", F.lit(error).cast("double").alias("error"))


def calibrated(cells: DataFrame, keep: float = KEEP) -> DataFrame:
    """``cells`` with a column ``probability``, proportional to the scale of each cell.

    A share ``keep`` of all tokens is expected, or less: the cell of the largest
    scale can't be kept more than whole, and all others follow it, so that the
    targets are met whatever the share."""
    every = Window.partitionBy(F.lit(0))
    scale = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    factor = F.least(keep * F.sum("tokens").over(every) / F.nullif(F.sum("weight").over(every), F.lit(0.0)),
                     1 / F.nullif(F.max("scale").over(every), F.lit(0.0)))
    return cells.withColumn("scale", scale).withColumn("probability", F.coalesce(F.col("scale") * factor, F.lit(0.0))).drop("scale")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", topic: Column | None = None,
          targets: dict[str, DataFrame] | None = None, keep: float = KEEP, seed: str = "mix") -> DataFrame:
    """The sampled rows of ``docs``, with ``topic``, ``tokens`` and ``probability``.

    ``docs`` needs columns ``source`` and ``lang``.  ``targets`` has the wanted
    shares of tokens of any of the margins source, lang and topic, as tables of
    ``value`` and ``share``; margins left out are flattened.  Whether a row is kept
    depends on its id and ``seed`` alone, so rows that repeat an id go together.
    Null sources, languages and topics count as ``(none)``; null and empty texts
    weigh one token.  New columns get other names, with underscores appended,
    where ``docs`` has theirs."""
    names = {c: unused_name(docs, c) for c in ("topic", "tokens", "probability")}
    keys = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col(text_col)) if topic is None else topic}
    cell = F.struct(*[F.coalesce(c.cast("string"), F.lit(NONE)).alias(k) for k, c in keys.items()])
    own = unused_name(docs, "cell")
    docs = docs.withColumn(own, cell).withColumn(names["tokens"], token_weight(F.col(text_col)))
    cells = saved(docs.groupBy(*[F.col(own)[m].alias(m) for m in MARGINS]).agg(F.sum(names["tokens"]).alias("tokens")))
    targets = {m: flattened(cells, m) for m in MARGINS} | (targets or {})
    raked = saved(rake(cells, targets))
    error = raked.agg(F.max("error")).first()[0] or 0.0
    if error > TOLERANCE:
        log.warning("a share is still %.4f off its target; targets may contradict each other", error)
    chances = calibrated(raked, keep).select(F.struct(*MARGINS).alias(own), F.col("probability").alias(names["probability"]))
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    kept = docs.join(checked_broadcast(saved(chances), MOST_CELLS), own).where(place < F.col(names["probability"]))
    return kept.withColumn(names["topic"], F.col(own)["topic"]).drop(own)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled so that small sources, languages and topics gain weight."""
    docs = read_table(spark, data_dir, "documents")
    return mixed(docs).select("doc_id", "source", "lang", "topic", "tokens", "probability")
