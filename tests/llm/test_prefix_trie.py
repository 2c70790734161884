"""The conversation trie against one built in memory.  All chats are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from halyard.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_trie(conversations: dict[int | None, list[tuple[str, str]]]) -> Counter:
    last = lambda c: (c is None, c)
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, kept, rows = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        kept[node] = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(kept[n] for n in below[node])
        ends = sorted((c for c in members[node] if len(conversations[c]) == len(node)), key=last)
        listed = ",".join("null" if c is None else str(c) for c in ends)
        rows[(min(members[node], key=last), len(node), min(members[node[:-1]], key=last) if node else None, len(members[node]),
              len(below[node]), leaves[node], kept[node], hashlib.sha256(listed.encode()).hexdigest())] += 1
    return rows


def test_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LISTED", 7)  # lists of ids come in pieces
    rng = random.Random(5)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é😀", ""]))
    talks = {c: [say() for _ in range(rng.randrange(6))] for c in range(900)}
    common = [("user", "hello"), ("assistant", "hi")]
    talks |= {c: common for c in range(2000, 2700)}  # a third says the same
    talks |= {c: common * 30 for c in range(3000, 3003)} | {None: common}
    rows = [(c, t, 9, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, path long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges, however small the table
    try:
        got = prefix_trie.prefix_trie(turns, ids)
        assert got.columns == COLUMNS
        assert Counter(map(tuple, got.collect())) == brute_trie(talks)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions)


def test_turns_without_number_come_first_and_nulls_are_empty(spark):
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, 5, "user", "b"), (2, 4, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert Counter(map(tuple, prefix_trie.prefix_trie(turns).collect())) == brute_trie({c: [("", ""), ("user", "b")] for c in (1, 2)})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
