"""Word lattices against sums over every segmentation.  All texts are made up."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.llm import lattice_scores
from halyard.llm.lattice_scores import Counts, Lattice, Pieces


def some_pieces(pieces: list[bytes]) -> Pieces:
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    hashes = lattice_scores._hashes(lattice_scores._sums(data), ends - sizes, ends)
    order = np.argsort(hashes)
    opens = np.array([p.startswith(b" ") for p in pieces])
    return Pieces(hashes[order], sizes[order], opens[order], np.arange(1.0, len(pieces) + 1)[order]).fitted(0.0, 0)


PIECES = [b" ", b"a", b"b", b" a", b"ab", b" ab", b"ba", b"aba"]


def segmentations(rest: bytes) -> list[list[bytes]]:
    return [[p, *more] for p in PIECES if rest.startswith(p) for more in segmentations(rest[len(p):])] if rest else [[]]


def test_spelling_sums_over_all_segmentations():
    pieces = some_pieces(PIECES)
    number = {p: int(np.flatnonzero(pieces.hashes == some_pieces([p]).hashes[0])[0]) for p in PIECES}
    words = [b"abab", b"b", b"", b"aababba", b"a" * 12]
    chance = lambda way: math.exp(sum(pieces.scores[number[p]] for p in way))
    lattice = Lattice(words, pieces)
    uses = np.zeros(len(PIECES))
    for word, got in zip(words, lattice.spelled(pieces)):
        ways = segmentations(b" " + word)
        whole = sum(map(chance, ways))
        assert got == pytest.approx(math.log(whole) + pieces.close)
        for way in ways:
            for piece in way:
                uses[number[piece]] += chance(way) / whole
    assert lattice.uses(pieces.scores) == pytest.approx(uses)
    assert Lattice([], pieces).spelled(pieces).tolist() == []


def test_probabilities_of_all_words_add_up_to_one():
    pieces = some_pieces(PIECES).fitted(np.arange(8.0), 10)
    words = [b""]
    spelled = 0.0
    for _ in range(15):
        spelled += np.exp(Lattice(words, pieces).spelled(pieces)).sum()
        words = [w + c for w in words for c in (b"a", b"b")]
    assert 0.98 < spelled < 1


def test_scores_match_counts_and_do_not_depend_on_the_table_of_frequent_words(spark, monkeypatch):
    rng = random.Random(9)
    known = [a + b for a in "ba do ki lu me no".split() for b in "ben dor fin gal".split()]
    rows = [(i, " ".join(rng.choice(known) for _ in range(rng.randrange(60))).title()) for i in range(200)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "É 😀 unseen " + "x" * 3000), (303, "baben"), (None, "baben Zzz")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, learned int, row int")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    learn = F.col("doc_id") < 150
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    got = order(lattice_scores.text_scores(docs, learn, vocabulary).collect())
    monkeypatch.setattr(lattice_scores, "FREQUENT", 5)
    again = order(lattice_scores.text_scores(docs, learn, vocabulary).collect())
    for a, b in zip(got, again):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:])

    end = "the end"
    tokens = [(i, [*(t or "").lower().split(), end]) for i, t in rows]
    counts = Counter(w for i, own in tokens if i is not None and i < 150 for w in own)
    n = sum(counts.values())
    base = lambda own: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in own)
    want = order((i, len(own), sum(w in counts for w in own), n, base(own)) for i, own in tokens)
    assert [a[:4] for a in got] == [w[:4] for w in want]
    assert sorted(a[4] for a in got) == pytest.approx(sorted(w[4] for w in want))
    assert all(math.isfinite(a[5]) and a[5] < 0 for a in got)
    likely = {a[0]: a[5] / a[1] for a in got if a[0] is not None and a[1] > 20}
    assert min(likely.values()) > -2.5  # of 24 equally frequent words

    none = lattice_scores.text_scores(docs, F.lit(None).cast("boolean"), vocabulary).where("doc_id = 301").first()
    assert (none.n_tokens, none.n_known, none.train_tokens, none.base_score) == (1, 0, 0, 0.0) and none.score < 0
    assert lattice_scores.text_scores(docs.limit(0), learn, vocabulary).count() == 0


def test_discounted_counts_leave_room_for_spelling(spark):
    counts = Counts(tokens=10, distinct=3, discount=0.5)  # a token seen 7 times, one seen twice, one once
    scores = spark.range(1).select(*[counts.score(F.lit(c), F.lit(math.log(0.1))) for c in (7, 2, 1, 0)]).first()
    assert sum(10 ** s for s in scores[:3]) + 7 * 10 ** scores[3] == pytest.approx(1)
