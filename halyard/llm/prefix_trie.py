"""The prefix trie of conversations: which openings they share, and how much text
would be saved by keeping or computing each of them once.

A conversation is a path of turns.  All paths are sorted over the cluster in
ranges.  Nodes whose conversations lie in several ranges can only be beginnings of
the paths at which ranges begin; these few paths form the skeleton, which every
task gets.  Each task walks through its sorted paths, keeping only the current one,
and finishes all nodes off the skeleton by itself.  For nodes on it, tasks give
partial sums, which are then added up."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.tables import saved

TURN = 16            # bytes that stand for a turn in a path
NO_ID = 2**63 - 1    # stands for a null id, after all others
LISTED = 10_000      # ids written at once
ROWS = 10_000
PARTIAL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
           "ends_sha256 string, node long, parent long, own_bytes long, place long, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (TURN bytes for each turn, equal for equal turns) and
    ``sizes``, the UTF-8 bytes of each text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn"), key.alias("key"), F.octet_length(text).alias("size"))
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")
    rows = turns.select(conv, turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv, F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return whole.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), "")).alias("path"),
                        F.transform("turns", lambda t: t["size"]).alias("sizes"))


class Skeleton:
    """The trie of the paths at which ranges begin.  Node 0 is the root; ``above``
    holds each node's parent, which has a smaller number."""

    def __init__(self, paths: list[bytes]):
        self.above: list[int] = [-1]
        self.below: dict[tuple[int, bytes], int] = {}
        for path in paths:
            node = 0
            for i in range(0, len(path), TURN):
                step = (node, path[i:i + TURN])
                if step not in self.below:
                    self.below[step] = len(self.above)
                    self.above.append(node)
                node = self.below[step]


class _Node:
    """A node on the current path, with the sums of what has been seen below it."""

    __slots__ = ("skeleton", "bytes", "least", "convs", "children", "leaves", "saved", "ends", "digest", "waiting")

    def __init__(self, skeleton: int, size: int):
        self.skeleton, self.bytes, self.least = skeleton, size, NO_ID
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []   # ids of conversations that end here, not yet written
        self.digest = None          # of those written before
        self.waiting: list[tuple] = []  # finished children, until this node's least id is known


def _shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax()) // TURN


class _Walk:
    """Goes through the sorted paths of one range; ``rows`` collects results as PARTIAL has them."""

    def __init__(self, skeleton: Skeleton, part: int):
        self.skeleton, self.place, self.rows = skeleton, part << 32, []
        self.path, self.open = b"", []

    def add(self, conv: int, path: bytes, sizes: np.ndarray) -> None:
        if not self.open:
            self.open = [_Node(0, 0)]
        shared = _shared_turns(self.path, path)
        self.close(shared + 1)
        for depth in range(shared, len(path) // TURN):
            above = self.open[-1].skeleton
            node = self.skeleton.below.get((above, path[depth * TURN:(depth + 1) * TURN]), -1) if above >= 0 else -1
            self.open.append(_Node(node, int(sizes[depth])))
        self.path, last = path, self.open[-1]
        last.convs += 1
        last.least = min(last.least, conv)
        last.ends.append(str(conv) if conv != NO_ID else "null")
        if len(last.ends) == LISTED:
            self.write_ends(last)

    def write_ends(self, node: _Node) -> None:
        ends, node.ends = ",".join(node.ends), []
        if node.skeleton >= 0:  # other ranges may have more of them
            self.place += 1
            self.rows.append((NO_ID, 0, NO_ID, 0, 0, 0, 0, None, node.skeleton, -1, 0, self.place, ends))
        elif node.digest:
            node.digest.update(b"," + ends.encode())
        else:
            node.digest = hashlib.sha256(ends.encode())

    def close(self, depth: int) -> None:
        """Finish the open nodes from ``depth`` on, deepest first."""
        while len(self.open) > depth:
            node, level = self.open.pop(), len(self.open)
            if node.ends:
                self.write_ends(node)
            own = node.saved + (node.convs - 1) * node.bytes
            for row in node.waiting:
                self.rows.append((*row[:2], node.least, *row[3:]))
            if self.open:
                up = self.open[-1]
                up.convs, up.least = up.convs + node.convs, min(up.least, node.least)
            if node.skeleton >= 0:
                self.rows.append((node.least, level, NO_ID, node.convs, node.children, node.leaves, node.saved, None, node.skeleton, -1, node.bytes, 0, None))
                continue
            leaves = node.leaves or 1
            up.children, up.leaves, up.saved = up.children + 1, up.leaves + leaves, up.saved + own
            digest = (node.digest or hashlib.sha256()).hexdigest()
            row = (node.least, level, NO_ID, node.convs, node.children, leaves, own, digest, -1, up.skeleton, 0, 0, None)
            (self.rows if up.skeleton >= 0 else up.waiting).append(row)


def _walked(batches: Iterator[pd.DataFrame], skeleton: Broadcast) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in PARTIAL.split(", ")]
    walk = _Walk(skeleton.value, TaskContext.get().partitionId())
    for batch in batches:
        for conv, path, sizes in zip(batch["conv_id"].tolist(), batch["path"], batch["sizes"]):
            walk.add(conv, bytes(path), sizes)
            if len(walk.rows) > ROWS:
                yield pd.DataFrame(walk.rows, columns=names)
                walk.rows = []
    walk.close(0)
    yield pd.DataFrame(walk.rows, columns=names)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The checksum of each node's ids, which arrive in order and in pieces."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch["node"].tolist(), batch["ends"]):
            if own == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ends.encode())
        yield pd.DataFrame(done, columns=["node", "digest"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "digest"])


def _added_up(partial: pd.DataFrame, skeleton: Skeleton) -> pd.DataFrame:
    """Whole values of the skeleton's nodes, from their sums over all ranges."""
    partial = partial.sort_values("node", ignore_index=True)
    children, leaves, kept = (partial[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    own = ((partial["n_convs"] - 1) * partial["own_bytes"]).tolist()
    for node in range(len(partial) - 1, -1, -1):
        leaves[node], kept[node] = leaves[node] or 1, kept[node] + own[node]
        if node:
            up = skeleton.above[node]
            children[up], leaves[up], kept[up] = children[up] + 1, leaves[up] + leaves[node], kept[up] + kept[node]
    parents = [NO_ID if not node else int(partial["conv_id"][skeleton.above[node]]) for node in partial["node"]]
    return partial.assign(parent_conv_id=parents, n_children=children, n_leaves=leaves, saved_tokens=kept)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` can
    name more ``conv_id``s, which have no turns.  Turns follow by ``turn``, null first;
    those of one number in a fixed order.  Null roles and texts count as empty.

    Columns: ``conv_id``, the least id of those that begin so; ``depth``, the number of
    turns; ``parent_conv_id``, that of the beginning one turn shorter (null for the
    root); ``n_convs`` that begin so; ``n_children``, their different continuations;
    ``n_leaves``, beginnings in the subtree that nothing continues; ``saved_tokens``, the
    bytes saved in the subtree if each beginning is kept once; ``ends_sha256``, a
    checksum of the ids of conversations that end there, in order.  Rows with a null id
    are one conversation, listed as ``null`` after all others.  No conversations: no rows.

    One conversation must fit into a task (about 50 bytes a turn).  The driver holds
    the skeleton: as many paths as there are shuffle partitions."""
    spark = turns.sparkSession
    paths = conversation_paths(turns, conversations)
    paths = saved(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    firsts = paths.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("path")).orderBy("part").collect()
    skeleton = Skeleton([bytes(r["path"]) for r in firsts[1:]])
    shared = spark.sparkContext.broadcast(skeleton)
    found = saved(paths.mapInPandas(lambda batches: _walked(batches, shared), PARTIAL))

    on = found.where("node >= 0")
    sums = on.where("ends is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("own_bytes").alias("own_bytes"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).toPandas()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    schema = ", ".join(f"{c} long" for c in [*columns, "node"])
    whole = spark.createDataFrame(_added_up(sums, skeleton)[[*columns, "node"]], schema) if len(sums) else spark.createDataFrame([], schema)
    listed = (on.where("ends is not null").select("node", "place", "ends").repartition("node").sortWithinPartitions("node", "place")
              .mapInPandas(_listed, "node long, digest string"))
    nodes = whole.join(listed, "node", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    # Like the skeleton itself, the ids of its nodes go to every task.
    ids = F.broadcast(whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id")))
    others = found.where("node < 0").join(ids, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_id", "parent_conv_id"))
    both = nodes.select(*columns, "ends_sha256").unionByName(others.select(*columns, "ends_sha256"))
    return both.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c in ("conv_id", "parent_conv_id")})
