"""Toxicity scores from a small recurrent network.

A text is read in overlapping windows of words.  A word enters as an embedding
of itself plus embeddings of its character triples, so unseen forms of a known
insult still count.  A gated recurrent network reads each window in both
directions, attention weights the states, and a logistic unit scores the
result.  A text is as toxic as its worst window."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.tables import read_table, unused_name
from halyard.llm.words import Words, padded, sample_by_class, words_of

WINDOW, STRIDE = 32, 16  # words
WORD_ROWS, TRIPLE_ROWS = 1 << 14, 1 << 13
WIDTH, STATES = 12, 8
SAMPLE = 2000            # labelled texts of each class that the network learns from
EPOCHS, LEAST_STEPS, BATCH, RATE = 12, 100, 256, 0.01

Model = dict[str, np.ndarray]


def new_model(seed: int = 7) -> Model:
    rng = np.random.default_rng(seed)
    shapes = {"word": (WORD_ROWS, WIDTH), "triple": (TRIPLE_ROWS, WIDTH),
              "in_f": (WIDTH, 3 * STATES), "in_b": (WIDTH, 3 * STATES),
              "own_f": (STATES, 3 * STATES), "own_b": (STATES, 3 * STATES),
              "attend": (2 * STATES, STATES), "ask": (STATES,), "out": (2 * STATES,)}
    scale = {"word": 0.1, "triple": 0.1}
    model = {k: (rng.normal(size=s) * scale.get(k, 1 / np.sqrt(s[0]))).astype(np.float32) for k, s in shapes.items()}
    return model | {k: np.zeros(n, dtype=np.float32) for k, n in
                    (("bias_f", 3 * STATES), ("bias_b", 3 * STATES), ("bias", 1))}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct word its row among the word embeddings, and the rows
    of its character triples (ends marked; -1 beyond the word)."""
    letters, sizes = padded(words)
    n = len(letters)
    framed = np.zeros((n, letters.shape[1] + 2), dtype=np.int64)
    framed[:, 1:-1] = letters
    triples = (framed[:, :-2] * 961 + framed[:, 1:-1] * 31 + framed[:, 2:]) * 2654435761 % (1 << 32) >> 19
    triples = np.where(np.arange(letters.shape[1]) < sizes[:, None], triples, -1).astype(np.int16)
    place = (letters.astype(np.int64) * (31 ** np.arange(letters.shape[1], dtype=np.int64) % 1000003)).sum(axis=1)
    return place * 2654435761 % (1 << 32) >> 18, triples


def inputs(model: Model, word: np.ndarray, triples: np.ndarray) -> np.ndarray:
    known = triples >= 0
    total = np.add.reduceat(model["triple"][triples[known]], np.cumsum(known.sum(1)) - known.sum(1), axis=0) \
        if len(word) else np.zeros((0, WIDTH), dtype=np.float32)
    return model["word"][word] + total / np.maximum(known.sum(1), 1)[:, None].astype(np.float32)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of the words of every window (-1 beyond a text's end), and
    the text of each window.  Windows start every STRIDE words until one
    reaches the end of the text."""
    n = np.bincount(words.text_of, minlength=words.n_texts)
    count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(words.n_texts), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first = np.cumsum(n) - n
    at = (first[text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < (first + n)[text][:, None], at, -1), text


def _read(model: Model, x: np.ndarray, known: np.ndarray, side: str) -> tuple[np.ndarray, list]:
    """States after each word, in the direction ``side``; x: input part of the gates, by step."""
    steps = range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
    own, h = model[f"own_{side}"], np.zeros((x.shape[1], STATES), dtype=np.float32)
    states, trace = np.zeros((len(x), x.shape[1], STATES), dtype=np.float32), []
    for t in steps:
        both = h @ own[:, :2 * STATES]
        both += x[t, :, :2 * STATES]
        gates = _sigmoid(both)
        keep, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(x[t, :, 2 * STATES:] + (reset * h) @ own[:, 2 * STATES:])
        trace.append((t, h, keep, reset, new))
        h = h + known[t] * (1 - keep) * (new - h)
        states[t] = h
    return states, trace


def forward(model: Model, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Log-odds of each window.  x: inputs of distinct words plus a zero row;
    at: windows by step, as rows of x (the last for none)."""
    known = (at < len(x) - 1)[:, :, None].astype(np.float32)
    runs = [_read(model, (x @ model[f"in_{s}"] + model[f"bias_{s}"])[at], known, s) for s in "fb"]
    states = np.concatenate([runs[0][0], runs[1][0]], axis=2)
    heard = np.tanh(states @ model["attend"])
    weight = np.exp(heard @ model["ask"]) * known[:, :, 0] + 1e-9
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tns->ns", weight, states)
    return pooled @ model["out"] + model["bias"][0], (known, runs, states, heard, weight, pooled)


def backward(model: Model, x: np.ndarray, at: np.ndarray, kept: tuple, d_out: np.ndarray) -> tuple[Model, np.ndarray]:
    """Gradients of the weights and of x, given that of the log-odds."""
    known, runs, states, heard, weight, pooled = kept
    g = {"bias": np.array([d_out.sum()], dtype=np.float32), "out": pooled.T @ d_out}
    d_pooled = d_out[:, None] * model["out"]
    d_weight = np.einsum("ns,tns->tn", d_pooled, states)
    d_ask = weight * (d_weight - (weight * d_weight).sum(axis=0))
    g["ask"] = np.einsum("tn,tnk->k", d_ask, heard)
    d_heard = d_ask[:, :, None] * model["ask"] * (1 - heard ** 2)
    g["attend"] = np.einsum("tns,tnk->sk", states, d_heard, optimize=True)
    d_states = weight[:, :, None] * d_pooled + d_heard @ model["attend"].T
    d_x = np.zeros_like(x)
    for i, side in enumerate("fb"):
        own, d_h = model[f"own_{side}"], 0.0
        d_own, d_in = np.zeros_like(own), np.zeros((*at.shape, 3 * STATES), dtype=np.float32)
        for t, h, keep, reset, new in reversed(runs[i][1]):
            d_h = d_h + d_states[t, :, i * STATES:(i + 1) * STATES]
            step = d_h * known[t]
            d_new = step * (1 - keep) * (1 - new ** 2)
            d_mixed = d_new @ own[:, 2 * STATES:].T
            d_gates = np.concatenate([step * (h - new) * keep * (1 - keep), d_mixed * h * reset * (1 - reset)], axis=1)
            d_own[:, :2 * STATES] += h.T @ d_gates
            d_own[:, 2 * STATES:] += (reset * h).T @ d_new
            d_in[t] = np.concatenate([d_gates, d_new], axis=1)
            d_h = d_h - step * (1 - keep) + d_mixed * reset + d_gates @ own[:, :2 * STATES].T
        flat = d_in.reshape(-1, 3 * STATES)
        by_word = np.zeros((len(x), 3 * STATES), dtype=np.float32)
        np.add.at(by_word, at.ravel(), flat)
        by_word[-1] = 0
        g[f"own_{side}"], g[f"bias_{side}"], g[f"in_{side}"] = d_own, by_word.sum(axis=0), x.T @ by_word
        d_x += by_word @ model[f"in_{side}"].T
    return g, d_x


def fit(texts: Sequence[str | None], toxic: Sequence[int], epochs: int = EPOCHS, seed: int = 7) -> Model:
    """Train on texts with labels 0 and 1.  Each pass scores all windows and
    learns from the worst of each text (in the first pass, from every window
    of few-window texts), by Adam steps on the logistic loss."""
    model, rng = new_model(seed), np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=np.float32)
    runs = []
    for w in words_of(texts):
        if len(w.starts):
            at, text = windows(w)
            runs.append((*features(w), np.where(at >= 0, w.which[at], len(w.sample)).astype(np.int32), text + w.first_text))
    if not runs or len(np.unique(toxic)) < 2:
        model["out"][:] = 0
        model["bias"][0] = 4.0 if len(toxic) and toxic.min() == 1 else -4.0
        return model
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    step = 0
    epochs = max(epochs, -(-LEAST_STEPS // max(1, len(toxic) // BATCH)))
    for epoch in range(epochs):
        for r in rng.permutation(len(runs)):
            word, triples, at, text = runs[r]
            if epoch:
                odds = _odds(model, word, triples, at)
                order = np.lexsort((-odds, text))
                chosen = order[np.concatenate(([True], text[order][1:] != text[order][:-1]))]
            else:
                chosen = np.flatnonzero(rng.random(len(text)) < np.minimum(1, 6 / np.bincount(text)[text]))
            for some in np.array_split(rng.permutation(chosen), -(-len(chosen) // BATCH)):
                used, local = np.unique(at[some], return_inverse=True)
                used = used[used < len(word)]
                x = np.vstack([inputs(model, word[used], triples[used]), np.zeros((1, WIDTH), dtype=np.float32)])
                local = np.minimum(local.reshape(len(some), WINDOW), len(used)).T
                odds, kept = forward(model, x, local)
                g, d_x = backward(model, x, local, kept, ((_sigmoid(odds) - toxic[text[some]]) / len(some)).astype(np.float32))
                g["word"], g["triple"] = np.zeros_like(model["word"]), np.zeros_like(model["triple"])
                np.add.at(g["word"], word[used], d_x[:-1])
                known = triples[used] >= 0
                share = d_x[:-1] / np.maximum(known.sum(1), 1)[:, None]
                np.add.at(g["triple"], triples[used][known], np.repeat(share, known.sum(1), axis=0))
                step += 1
                for k, v in model.items():
                    m, s = moments[k]
                    m += 0.1 * (g[k] - m)
                    s += 0.01 * (g[k] ** 2 - s)
                    v -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    worst = np.full(len(toxic), -np.inf)
    for word, triples, at, text in runs:
        np.maximum.at(worst, text, _odds(model, word, triples, at))
    slope, shift = _calibrate(worst[np.isfinite(worst)], toxic[np.isfinite(worst)])
    model["out"] *= slope
    model["bias"] = model["bias"] * slope + shift
    return model


def _calibrate(odds: np.ndarray, toxic: np.ndarray) -> tuple[np.float32, np.float32]:
    """Slope and shift that make the worst windows' log-odds those of whole
    texts, by logistic regression with a weak pull towards no change."""
    x, beta = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ beta)
        pull = beta - [1.0, 0.0]
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (p - toxic) + pull)
    return np.float32(max(beta[0], 0.01)), np.float32(beta[1])


def _odds(model: Model, word: np.ndarray, triples: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-odds of all windows, some at a time."""
    x = np.vstack([inputs(model, word, triples), np.zeros((1, WIDTH), dtype=np.float32)])
    return np.concatenate([forward(model, x, at[i:i + 2048].T)[0] for i in range(0, len(at), 2048)])


def scores(model: Model, texts: Sequence[str | None]) -> np.ndarray:
    """Probability that each text is toxic; one without words gets 0."""
    out = np.zeros(len(texts))
    for w in words_of(texts):
        if len(w.starts):
            at, text = windows(w)
            odds = _odds(model, *features(w), np.where(at >= 0, w.which[at], len(w.sample)))
            np.maximum.at(out, text + w.first_text, _sigmoid(odds.astype(np.float64)))
    return out


def _scored(batches: Iterator[pd.DataFrame], model: Model, text_col: str, score_col: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(**{score_col: scores(model, batch[text_col].tolist())})


def _release_memory() -> None:
    """Give memory that is free again back to the system; the C library would keep
    what training took for as long as the session lasts."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rows: int = SAMPLE) -> Model:
    """Fit the network on about ``rows`` labelled texts of each class, chosen by
    id.  Rows without text or without a label 0 or 1 are left out."""
    marked = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_toxic")).dropDuplicates([id_col])
    chosen = sample_by_class(marked, id_col, "_toxic", rows)
    sample = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col).where("_text is not null")
    rows_ = sample.orderBy(id_col, "_text").select("_text", "_toxic").toPandas()
    model = fit(rows_["_text"].tolist(), rows_["_toxic"].tolist())
    _release_memory()
    return model


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1, over the whole text.
    Null texts and texts without words score 0.  The column gets another name,
    with underscores appended, if ``docs`` has one of that name."""
    score_col = unused_name(docs, score_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])
    text = docs.select(text_col).schema[0].name
    model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInPandas(lambda batches: _scored(batches, model.value, text, score_col), schema)


def held_out(id_col: str, parts: int, part: int):
    """Whether a row's id falls in the part that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from labels of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    scored = with_toxicity(docs, train(docs, labels), score_col="score")
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
