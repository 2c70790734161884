"""Language identification by unigram pieces, over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its likelihood in a language is the
sum over all of them, found by the forward algorithm.  The probabilities are
learned by expectation maximisation from labelled texts.  A text belongs to the
language in which its words are likeliest."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.shingles import BYTE_VALUES, mix, powers
from halyard.llm.tables import read_table
from halyard.llm.words import LONGEST, Words, padded, sample_by_class, words_of

SAMPLE = 600      # labelled texts of each language that the probabilities are learned from
ROUNDS = 4        # of expectation maximisation
SMOOTHING = 0.05  # added to the expected count of every piece
FILTER_BITS = 20
START = ord(" ")  # marks the start of a word, as the vocabulary does
UNKNOWN = "und"


def vocabulary(path: str) -> list[bytes]:
    """The pieces of a SentencePiece model that words can hold, with a space for
    its mark of word starts; every byte is a piece, so each word can be cut."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    words = {p.encode() for p in pieces if p == p.lower() and p.removeprefix(" ").isalpha() and " " not in p[1:]}
    return sorted({p for p in words if len(p) <= LONGEST} | {bytes([b]) for b in range(256)})


@dataclass
class Model:
    """``chances[p, l]``: probability of piece ``p`` in language ``l``; pieces in order of their hashes."""

    languages: list
    hashes: np.ndarray
    sizes: list[int]
    chances: np.ndarray


def _hashes(pieces: Sequence[bytes]) -> np.ndarray:
    up, _ = powers(LONGEST + 2)
    return mix(np.array([(BYTE_VALUES[np.frombuffer(p, dtype=np.uint8)] * up[:len(p)]).sum() for p in pieces], dtype=np.uint64))


def _cuts(words: Words, hashes: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, list]:
    """Lengths of the distinct words, and for each end position and size of
    piece the words where a known piece ends there: (end, size, words, pieces)."""
    letters, lengths = padded(words)
    framed = np.concatenate([np.full((len(letters), 1), START, dtype=np.uint8), letters], axis=1)
    up, down = powers(LONGEST + 2)
    sums = np.zeros((len(framed), LONGEST + 2), dtype=np.uint64)
    np.cumsum(BYTE_VALUES[framed] * up[:-1], axis=1, out=sums[:, 1:])
    maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
    maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
    order = np.argsort(-lengths, kind="stable")  # the words that reach a position come first
    reach = np.searchsorted(-lengths[order], -np.arange(LONGEST + 2), side="right")
    found = []
    for end in range(1, (lengths.max() if len(lengths) else 0) + 2):
        own = order[:reach[end - 1]]
        for size in sizes:
            if size > end:
                break
            h = mix((sums[own, end] - sums[own, end - size]) * down[end - size])
            likely = np.flatnonzero(maybe[h >> np.uint64(64 - FILTER_BITS)])
            piece = np.minimum(np.searchsorted(hashes, h[likely]), len(hashes) - 1)
            same = hashes[piece] == h[likely]
            if same.any():
                found.append((end, size, own[likely[same]], piece[same]))
    return lengths + 1, found


def _forward(n: int, cuts: list, chances: np.ndarray) -> np.ndarray:
    """Likelihood of each word's beginnings, summed over their segmentations."""
    ahead = np.zeros((LONGEST + 2, n, chances.shape[1]))
    ahead[0] = 1
    for end, size, word, piece in cuts:
        ahead[end, word] += ahead[end - size, word] * chances[piece]
    return ahead


def _expected(n: int, lengths: np.ndarray, cuts: list, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in each language, for words seen ``counts`` times."""
    ahead = _forward(n, cuts, chances)
    whole = ahead[lengths, np.arange(n)]
    behind = np.zeros_like(ahead)
    behind[lengths, np.arange(n)] = counts / whole
    uses = np.zeros_like(chances)
    for end, size, word, piece in reversed(cuts):
        rest = behind[end, word] * chances[piece]
        behind[end - size, word] += rest
        np.add.at(uses, piece, rest * ahead[end - size, word])
    return uses


def fit(texts: Sequence[str | None], languages: Sequence, pieces: Sequence[bytes]) -> Model:
    """Learn the piece probabilities of each language from labelled texts."""
    hashes = _hashes(pieces)
    order = np.argsort(hashes)
    sizes = np.array([len(p) for p in pieces])[order]
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], dtype=np.int64)
    chances = np.tile(np.where(sizes == 1, 1e-4, 1.0)[:, None] / len(pieces), (1, len(names)))
    runs = []
    for words in words_of(texts, digits=False):
        counts = np.zeros((len(words.sample), len(names)))
        np.add.at(counts, (words.which, label[words.text_of + words.first_text]), 1)
        runs.append((len(words.sample), *_cuts(words, hashes[order], sorted(set(sizes.tolist()))), counts))
    for _ in range(ROUNDS):
        uses = sum((_expected(n, lengths, cuts, chances, counts) for n, lengths, cuts, counts in runs if n),
                   np.zeros_like(chances)) + SMOOTHING
        chances = uses / uses.sum(axis=0)
    return Model(names, hashes[order], sorted(set(sizes.tolist())), chances)


def predict(model: Model, texts: Sequence[str | None]) -> pd.DataFrame:
    """``lang_pred`` and ``score``, the share of the likeliest language, for each text."""
    total = np.zeros((len(texts), len(model.languages)))
    lettered = np.zeros(len(texts), dtype=bool)
    for words in words_of(texts, digits=False):
        if len(words.sample):
            lengths, cuts = _cuts(words, model.hashes, model.sizes)
            n = len(words.sample)
            likely = np.log(_forward(n, cuts, model.chances)[lengths, np.arange(n)])
            text = words.text_of + words.first_text
            for k in range(len(model.languages)):
                total[:, k] += np.bincount(text, weights=likely[words.which, k], minlength=len(texts))
            lettered[text] = True
    for i in np.flatnonzero(lettered):  # symbols beyond ASCII count as words but aren't letters
        lettered[i] = any(map(str.isalpha, texts[i]))
    if not model.languages:
        return pd.DataFrame({"lang_pred": None, "score": np.zeros(len(texts))}).fillna({"lang_pred": UNKNOWN})
    share = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    names = np.array(model.languages, dtype=object)[best]
    return pd.DataFrame({"lang_pred": np.where(lettered, names, UNKNOWN), "score": np.where(lettered, 1 / share.sum(axis=1), 0.0)})


def train(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", rows: int = SAMPLE) -> Model:
    """Fit on about ``rows`` whole texts of each language, chosen by id.  Rows
    without text or language are left out."""
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = sample_by_class(known.where("text is not null"), "id", "lang", rows).orderBy("id", "text").select("text", "lang").toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist(), vocabulary(vocabulary_path))


def with_language(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are read.  Null texts and texts without a letter are ``und`` with
    score 0.  A tie goes to the first language by name.  Other columns don't matter."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[["id"]], predict(model.value, batch["text"].tolist())], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInPandas(predicted, schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
