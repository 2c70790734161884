"""Conversations for training, formatted from trees of replies.

Each message may have several replies.  Every path from a first message to one
without replies is a possible conversation.  Self-joins find the ancestors of
each last message, twice as far up in every step; the paths of a tree are then
ranked by score, and each chosen one is formatted as a single text with the
places that training should learn from.

Everything is Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.llm.tables import saved

BEGIN, THEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED = "assistant"  # the role whose texts carry the loss


def escaped(text: Column) -> Column:
    """``text`` without ``<|``, which opens every mark of the format: a backslash
    goes between, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages of conversations without branches: each row, by turn, replies to
    the one before.  Rows of one turn follow by role and text."""
    order = Window.partitionBy(conv_col).orderBy(turn_col, "role", "text")
    return (rows.select(conv_col, turn_col, "role", "text").withColumn("message_id", F.row_number().over(order).cast("long"))
            .select(F.col(conv_col).alias("conv_id"), "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")))


def reply_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The best ``paths`` root-to-leaf paths of every conversation: a row for each
    message of a path, with ``conv_id``, ``path`` (from 1, best first),
    ``message_id`` and ``up``, its distance from the path's last message.

    ``messages`` has ``conv_id``, ``message_id`` (unique in its conversation),
    ``parent_id`` and ``score``.  A path's score is the sum of its messages' (null:
    0); ties go to the smaller last message.  Rows with a null ``conv_id`` are one conversation.  A message whose parent is null or
    missing is a first one; messages on or below a circle of replies have no path."""
    # Inside a struct, a null id equals another.
    nodes = saved(messages.select(F.struct("conv_id").alias("conv_id"), "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    known = nodes.select("conv_id", F.col("message_id").alias("parent_id"))
    jumps = [saved(nodes.join(known, ["conv_id", "parent_id"]).select("conv_id", "message_id", F.col("parent_id").alias("above")))]
    most = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** len(jumps) <= 2 * most and not jumps[-1].isEmpty():
        further = jumps[-1].select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("next"))
        jumps.append(saved(jumps[-1].join(further, ["conv_id", "above"]).select("conv_id", "message_id", F.col("next").alias("above"))))
    leaves = nodes.join(jumps[0].select("conv_id", F.col("above").alias("message_id")), ["conv_id", "message_id"], "left_anti")
    if 2 ** len(jumps) > 2 * most:
        leaves = leaves.join(jumps[-1], ["conv_id", "message_id"], "left_anti")
    steps = leaves.select("conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("up"))
    for far, jump in enumerate(jumps[:-1]):
        more = steps.join(jump, ["conv_id", "message_id"]).select(
            "conv_id", "leaf", F.col("above").alias("message_id"), (F.col("up") + 2 ** far).alias("up"))
        steps = saved(steps.unionByName(more))
    sums = steps.join(nodes.select("conv_id", "message_id", "score"), ["conv_id", "message_id"]).groupBy("conv_id", "leaf").agg(F.sum("score").alias("score"))
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    chosen = sums.withColumn("path", F.row_number().over(best)).where(F.col("path") <= paths).select("conv_id", "leaf", "path")
    return steps.join(chosen, ["conv_id", "leaf"]).select("conv_id.conv_id", "path", "message_id", "up")


def formatted(messages: DataFrame, paths: int = 1) -> DataFrame:
    """Each chosen path as one conversation: ``conv_id``, ``path``, ``formatted``
    and ``loss``, the spans of ``formatted`` (``start``, ``end``; code points, end
    exclusive) that hold the assistant's texts.

    A turn is its role and text between marks; marks inside them are escaped.
    Null roles and texts count as empty."""
    messages = messages.withColumn("conv_id", F.struct("conv_id"))
    turns = reply_paths(messages, paths).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(BEGIN), escaped(F.coalesce("role", F.lit(""))), F.lit(THEN))
    turns = turns.select("conv_id", "path", "up", (F.col("role") == LEARNED).alias("learned"), head.alias("head"), text.alias("body"))
    before = Window.partitionBy("conv_id", "path").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("start", start).select(
        "conv_id", "path", F.struct((-F.col("up")).alias("nth"), F.concat("head", "body", F.lit(END)).alias("turn"),
                                    "learned", "start", (F.col("start") + F.length("body")).alias("end")).alias("t"))
    whole = turns.groupBy("conv_id", "path").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return whole.select("conv_id.conv_id", "path", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"], t["end"])).alias("loss"))


def read_back(formatted_col: str = "formatted") -> Column:
    """The turns of a formatted conversation: structs of ``role`` and ``text``."""
    whole = F.split(F.col(formatted_col), r"<\|im_end\|>", -1)
    turns = F.slice(whole, 1, F.size(whole) - 1)

    def parse(turn: Column) -> Column:
        parts = F.split(F.substring(turn, F.lit(len(BEGIN) + 1), F.length(turn)), r"<\|im_sep\|>", 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(turns, parse)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result:
    the turns, and the text under the loss mask."""
    done = formatted(thread(rows)).withColumn("turns", read_back())
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring(
        F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
