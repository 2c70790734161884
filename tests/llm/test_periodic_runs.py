"""Periodic runs against a search at every distance.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from halyard.llm import periodic_runs


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            long = length >= max(6, 4 * period)
            if long and not any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def brute_collapsed(words: list[str]) -> str:
    dropped = {i for start, length, period in brute_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng: random.Random) -> str:
    """Repeated phrases of few different words, some of them nested in longer ones."""
    words: list[str] = []
    size = rng.choice([5, 40, 200])
    while len(words) < size:
        phrase = [rng.choice("abcdef"[:rng.choice([1, 2, 3, 6])]) for _ in range(rng.randrange(1, rng.choice([3, 5, 10, 30])))]
        again = (phrase * rng.randrange(1, 9) + phrase[:rng.randrange(len(phrase))]) * rng.choice([1, 1, 1, 4])
        words += again
    return " ".join(words)


def test_runs_match_brute_force():
    rng = random.Random(7)
    texts = [repetitive(rng) for _ in range(150)]
    got = periodic_runs.collapse(texts)
    assert sum(map(len, got["start"])) > 200
    for text, row in zip(texts, got.itertuples()):
        words = text.split()
        assert list(zip(row.start.tolist(), row.length.tolist(), row.period.tolist())) == brute_runs(words)
        assert row.collapsed == brute_collapsed(words)


def test_runs_do_not_depend_on_chunks(monkeypatch):
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(60)]
    whole = periodic_runs.collapse(texts)
    monkeypatch.setattr(periodic_runs, "CHUNK_WORDS", 50)
    assert whole.astype(str).equals(periodic_runs.collapse(texts).astype(str))


def test_very_long_runs():
    long = [f"w{i}" for i in range(30_000)]
    row = periodic_runs.collapse([" ".join(long * 4), "x " * 100_000, " ".join(long * 3)])
    assert [s.tolist() for s in row["length"]] == [[120_000], [100_000], []]
    assert row["collapsed"].tolist() == [" ".join(long), "x", " ".join(long * 3)]


def test_odd_rows_keep_their_columns(spark):
    rows = [(None, None, 1), (1, "", 2), (2, " \n\t", 3), (3, "É  É É É\nÉ É 😀", 4), (3, "É  É É É\nÉ É 😀", 4), (4, "a a a a a", 5), (5, "b A a b A a b A a b A a b", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs.with_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "runs_", "collapsed"]
    found = {r.runs: ([tuple(x) for x in r.runs_], r.collapsed) for r in got.collect()}
    assert found == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 6, 1)], "É 😀"), 5: ([], "a a a a a"), 6: ([(0, 13, 3)], "b A a")}
    best = got.select(periodic_runs.longest(F.col("runs_")).alias("best")).where("best is not null").distinct().collect()
    assert {tuple(r.best) for r in best} == {(0, 6, 1), (0, 13, 3)}
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
