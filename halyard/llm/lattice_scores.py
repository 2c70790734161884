"""How likely texts are, by word pieces and over all ways to cut words into them.

A public vocabulary gives the pieces and their first scores.  A word is spelled with a
probability that sums over all its segmentations, found by the forward recursion
in log space; expectation maximisation fits the pieces to the words of the
training texts.  A word that occurs in these can also be taken whole, by its count;
what absolute discounting takes from the counts goes to spelling.  The
probabilities of all possible texts add up to 1.

Words are counted over the whole corpus, and each distinct word is spelled once.
Texts then look their words up: frequent words in a table that every task gets,
all others through a join."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.shingles import BYTE_VALUES, mix, powers
from halyard.llm.tables import read_table, saved

ROUNDS = 3              # of expectation maximisation
PRIOR = 1000.0          # weight of the vocabulary's own scores, in pieces
END_SHARE = 0.001       # of what is left for spelling, the part for the end of a text
COUNTED = 500_000       # distinct words that a task holds to count them
FREQUENT = 200_000      # words that every task gets
FREQUENT_BYTES = 64     # longer words are joined, however frequent
CHUNK_BYTES = 1 << 19
FILTER_BITS = 20
START = b" "            # marks the start of a word, as the vocabulary does


@dataclass
class Pieces:
    """Pieces in order of their hashes.  ``opens`` tells which start a word; these have
    probabilities that add up to 1, and so have all others with the end of a word.
    ``scores`` and ``close`` are natural logarithms; ``prior`` are the first weights."""

    hashes: np.ndarray
    sizes: np.ndarray
    opens: np.ndarray
    prior: np.ndarray
    scores: np.ndarray | None = None
    close: float = 0.0

    def fitted(self, uses: np.ndarray | float, words: int) -> Pieces:
        """The pieces with probabilities from their expected uses in ``words`` words."""
        uses = uses + self.prior
        ends = words + PRIOR / 4
        whole = np.where(self.opens, uses[self.opens].sum(), uses[~self.opens].sum() + ends)
        return replace(self, scores=np.log(uses / whole), close=math.log(ends / (uses[~self.opens].sum() + ends)))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums that give the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def read_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece vocabulary that words can hold, and every single
    byte, so that each word can be cut.  The file scores pieces by rank; they start
    with probabilities that fall with it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranks = {bytes([b]): float(model.get_piece_size()) for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and b" " not in piece[1:]:
            ranks[piece] = min(-model.get_score(i), ranks.get(piece, math.inf))
    data = np.frombuffer(b"".join(ranks), dtype=np.uint8)
    sizes = np.array([len(p) for p in ranks])
    ends = np.cumsum(sizes)
    hashes = _hashes(_sums(data), ends - sizes, ends)
    order = np.argsort(hashes)
    weights = 1 / (np.array(list(ranks.values())) + 100)
    opens = np.array([p.startswith(START) for p in ranks])
    return Pieces(hashes[order], sizes[order], opens[order], PRIOR * (weights / weights.sum())[order]).fitted(0.0, 0)


class Lattice:
    """The pieces that some words can be cut into.  Words lie one behind the other, each
    with a place before its first byte and one after every byte.  ``steps`` has, in
    order of the bytes before it, where each piece ends and starts, and which it is;
    within a step no word occurs twice."""

    def __init__(self, words: Sequence[bytes], pieces: Pieces):
        data = np.frombuffer(b"".join(START + w for w in words), dtype=np.uint8)
        lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        self.first = starts + np.arange(len(words))
        self.last = self.first + lengths
        word = np.repeat(np.arange(len(words)), lengths)
        into = np.arange(len(data)) - starts[word] + 1  # bytes of the word up to here
        maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        maybe[pieces.hashes >> np.uint64(64 - FILTER_BITS)] = True
        sums, found = _sums(data), []
        for size in np.unique(pieces.sizes):
            end = np.flatnonzero(into >= size)
            hashes = _hashes(sums, end + 1 - size, end + 1)
            likely = np.flatnonzero(maybe[hashes >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(pieces.hashes, hashes[likely]), len(pieces.hashes) - 1)
            same = pieces.hashes[at] == hashes[likely]
            end = end[likely[same]]
            place = end + word[end] + 1
            found.append((into[end], place, place - size, at[same], np.full(len(end), size)))
        into, end, start, piece, size = map(np.concatenate, zip(*found))
        order = np.argsort(into.astype(np.int16) if into.max(initial=0) < 1 << 15 else into, kind="stable")
        cuts = np.flatnonzero((np.diff(into[order]) != 0) | (np.diff(size[order]) != 0)) + 1
        self.steps = [x for x in zip(*(np.split(v[order], cuts) for v in (end, start, piece))) if len(x[0])]

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Log probability of every beginning of a word, summed over its segmentations."""
        ahead = np.full(self.last.max(initial=-1) + 1, -np.inf)
        ahead[self.first] = 0
        for end, start, piece in self.steps:
            ahead[end] = np.logaddexp(ahead[end], ahead[start] + scores[piece])
        return ahead

    def spelled(self, pieces: Pieces) -> np.ndarray:
        """Log probabilities of the whole words."""
        return self.forward(pieces.scores)[self.last] + pieces.close

    def uses(self, scores: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, if every word is spelled once."""
        ahead, uses = self.forward(scores), np.zeros(len(scores))
        behind = np.full_like(ahead, -np.inf)
        behind[self.last] = -ahead[self.last]
        for end, start, piece in reversed(self.steps):
            rest = behind[end] + scores[piece]
            behind[start] = np.logaddexp(behind[start], rest)
            np.add.at(uses, piece, np.exp(rest + ahead[start]))
        return uses


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of words joined into runs of about CHUNK_BYTES."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["word"].map(len).sum() + len(batch)
        if size > CHUNK_BYTES:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word of a task with its number in all texts and in those to learn from."""
    learned, others = Counter(), Counter()

    def table() -> pd.DataFrame:
        words = list(learned.keys() | others.keys())
        n = np.array([learned[w] for w in words], dtype=np.int64)
        return pd.DataFrame({"word": words, "n": n + np.array([others[w] for w in words], dtype=np.int64), "learned": n})

    for batch in batches:
        for text, learn in zip(batch["text"], batch["learn"]):
            (learned if learn else others).update(_words(text))
        if len(learned) + len(others) > COUNTED:
            yield table()
            learned.clear(), others.clear()
    yield table()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (A-Z lower-cased), ``n`` in all texts and ``learned``, that in texts to learn from."""
    counts = docs.select("text", "learn").mapInPandas(_counted, "word binary, n long, learned long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Fit the pieces' probabilities to all distinct words.  Only sums per piece reach the driver."""
    n = words.count()
    for _ in range(rounds if n else 0):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            uses = np.zeros(len(shared.value.hashes))
            for run in _gathered(batches):
                uses += Lattice(run["word"].tolist(), shared.value).uses(shared.value.scores)
            yield pd.DataFrame({"piece": np.flatnonzero(uses), "uses": uses[uses > 0]})

        sums = words.select("word").mapInPandas(used, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        pieces = pieces.fitted(np.bincount(sums["piece"], weights=sums["uses"], minlength=len(pieces.hashes)), n)
    return pieces


def _spelled(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``words`` with ``spelled``, the natural logarithm of each one's probability by pieces."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _gathered(batches):
            yield run.assign(spelled=Lattice(run["word"].tolist(), shared.value).spelled(shared.value))

    return words.mapInPandas(added, T.StructType([*words.schema.fields, T.StructField("spelled", T.DoubleType())]))


@dataclass
class Counts:
    """``tokens`` learned from, ``distinct`` ones among them, and how much
    ``discount`` takes from the count of each."""

    tokens: int
    distinct: int
    discount: float

    def base(self, count: Column) -> Column:
        """Log10 share of a token, with half a token added to each count and to one unknown."""
        return F.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def score(self, count: Column, spelled: Column) -> Column:
        """Log10 probability of a token that is spelled with log probability ``spelled``."""
        left = self.discount * self.distinct + 1
        known = F.log10(count - self.discount + left * F.exp(spelled))
        return F.when(count > 0, known).otherwise(math.log10(left) + spelled / math.log(10)) - math.log10(self.tokens + 1)


def _frequent(words: DataFrame) -> pd.DataFrame:
    """At most FREQUENT words: all from some count on, which counts in steps of an eighth of a power of 2 give."""
    steps = words.withColumn("step", F.floor(8 * F.log2("n")))
    least, total = math.inf, 0
    for step, n in sorted(map(tuple, steps.groupBy("step").count().collect()), reverse=True):
        total += n
        if total > FREQUENT:
            break
        least = step
    return steps.where(F.col("step") >= least).drop("step").toPandas()


def _looked_up(batches: Iterator[pd.DataFrame], frequent: Broadcast) -> Iterator[pd.DataFrame]:
    """Sums over the frequent words of each text, and its other words."""
    place, values = frequent.value
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = _words(text)
            at = np.fromiter(map(place.get, words, itertools.repeat(len(place))), np.int64, len(words))
            rare = [words[i] for i in np.flatnonzero(at == len(place))]
            rows.append((len(words), *values[at].sum(axis=0), rare))
        yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rare"])
                         .astype({"n_known": np.int64})], axis=1)


def text_scores(docs: DataFrame, learn: Column, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each text is, by a model of the texts of ``docs`` where ``learn`` holds.

    Tokens are words (anything but ASCII white space, A-Z lower-cased) and one end for
    each text.  Returns for each row ``id_col``, ``n_tokens``, ``n_known`` (those that
    occur in training texts), ``train_tokens``, ``base_score`` (log10 of smoothed token
    shares) and ``score``, the log10 probability of the text.

    Whole texts are read.  Null, empty and blank ones are a mere end.  Rows that repeat
    count and are scored each; null in ``learn`` is false.  Without training texts the
    vocabulary's own scores decide.  Other columns of ``docs`` don't matter."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = saved(word_counts(rows))
    texts = rows.where("learn").count()
    n, known, once, twice = words.agg(F.sum("learned"), F.count_if(F.col("learned") > 0), F.count_if(F.col("learned") == 1),
                                      F.count_if(F.col("learned") == 2)).first()
    counts = Counts((n or 0) + texts, known + (texts > 0), once / (once + 2 * twice) if once else 0.0)
    pieces = fit_pieces(words.where("learned > 0"), read_pieces(vocabulary))
    count = F.col("learned")
    values = saved(_spelled(words, pieces).select(
        "word", "n", (count > 0).cast("int").alias("known"), counts.base(count).alias("base"),
        counts.score(count, F.col("spelled") + math.log(1 - END_SHARE)).alias("score")))

    top = _frequent(values.where(F.octet_length("word") <= FREQUENT_BYTES))
    table = np.vstack([top[["known", "base", "score"]].to_numpy(dtype=np.float64), np.zeros((1, 3))])
    frequent = docs.sparkSession.sparkContext.broadcast(({bytes(w): i for i, w in enumerate(top["word"])}, table))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string(
        "n_tokens long, n_known long, base_score double, score double, rare array<binary>").fields])
    found = saved(rows.select("id", "text").mapInPandas(lambda batches: _looked_up(batches, frequent), schema)).withColumn("row", F.monotonically_increasing_id())
    rare = (found.select("row", F.explode("rare").alias("word")).join(values, "word").groupBy("row")
            .agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score")))
    end = docs.sparkSession.range(1).select(counts.base(F.lit(texts)), counts.score(F.lit(texts), F.lit(math.log(END_SHARE)))).first()
    whole = lambda name, more, own: (F.col(name) + F.coalesce(F.col(more), F.lit(0)) + own).alias(name)
    return found.join(rare, "row", "left").select(
        F.col("id").alias(id_col), (F.col("n_tokens") + 1).alias("n_tokens"), whole("n_known", "more_known", int(texts > 0)),
        F.lit(counts.tokens).cast("long").alias("train_tokens"), whole("base_score", "more_base", end[0]), whole("score", "more_score", end[1]))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = text_scores(docs, ~held_out, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
