"""Periodic runs of words, and texts without their repetitions.

A run is a stretch of words that repeats itself at least four times and that no
neighbouring word extends.  Comparing a text with itself at every distance would
take the square of its length.  Instead, a synchronising set is chosen for each
scale (4, 8, 16, ... words): positions whose words hash to the least value nearby.
The choice depends on nearby words alone, so positions one period apart are
chosen alike.  Two neighbouring positions with equal words after them propose their
distance as a period, and a comparison at that distance confirms it.

Stretches with much shorter periods than the scale would be chosen everywhere; they
are left out there, as smaller scales have found them.  The shortest periods
come from comparing neighbours directly."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm.shingles import mix
from halyard.llm.tables import unused_name

LEAST_WORDS, TIMES = 6, 4  # a run has at least so many words, and so many periods
FIRST_SCALE = 4            # shorter periods are compared directly
OMITTED = 8                # a scale leaves out stretches that repeat so often within it
CHUNK_WORDS = 1 << 18
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).view(np.int8)))
    return edge[::2], edge[1::2]


def _short_periods(ids: np.ndarray) -> list[np.ndarray]:
    found = []
    for period in range(1, FIRST_SCALE):
        start, end = _stretches(ids[period:] == ids[:-period])
        long = end - start + period >= max(LEAST_WORDS, TIMES * period)
        start, end = start[long], end[long]
        # These periods are prime: a stretch with a smaller one repeats a single word.
        varied = np.full(len(start), period == 1)
        for step in range(1, period):
            varied |= ids[start] != ids[start + step]
        found.append(np.stack([start, end - start + period, np.full(len(start), period)], axis=1)[varied])
    return found


def _synchronising(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions where the least name of ``scale + 1`` neighbours comes first or last.
    Names in ``runs`` with far shorter periods don't take part."""
    short = runs[(runs[:, 2] * OMITTED <= scale) & (runs[:, 1] >= scale)]
    inside = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(inside, np.minimum(short[:, 0], len(names)), 1)
    np.add.at(inside, np.minimum(short[:, 0] + short[:, 1] - scale + 1, len(names)), -1)
    names = np.where(np.cumsum(inside[:-1]) > 0, NEVER, names)
    least, span = names, 1
    while span < scale:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != NEVER) & ((names[:-scale] == least) | (names[scale:] == least)))


def _confirmed(ids: np.ndarray, at: np.ndarray, period: int, offset: int) -> np.ndarray:
    """The runs of one text, from ``offset`` on, that have ``period`` at the places ``at``."""
    start, end = _stretches(ids[period:] == ids[:-period])
    own = np.unique(np.searchsorted(start, at - offset, side="right") - 1)
    start, length = start[own], (end - start)[own] + period
    return np.stack([start + offset, length, np.full(len(own), period)], axis=1)[length >= TIMES * period]


def find_runs(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of several texts: rows of start, length and smallest period.

    Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``.  Its last number occurs nowhere
    else, so that no run goes beyond it.  Longer texts come first."""
    runs = np.concatenate(_short_periods(ids))
    names, scale, sizes = mix(ids.astype(np.uint64) + np.uint64(1)), 1, np.diff(bounds)
    while True:
        texts = np.searchsorted(-sizes, -TIMES * scale, side="left")  # those long enough for a run at this scale
        if not texts:
            return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        names = names[:bounds[texts]]
        context = mix(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + names[scale:])
        if scale >= FIRST_SCALE:
            at = _synchronising(names, scale, runs)
            at = at[np.argsort(context[at], kind="stable")]
            gap = np.diff(at)
            equal = (context[at[1:]] == context[at[:-1]]) & (gap >= scale) & (gap < 2 * scale)
            at, gap = at[:-1][equal], gap[equal]
            text = np.searchsorted(bounds, at, side="right") - 1
            order = np.lexsort((at, gap, text))
            cuts = np.flatnonzero((np.diff(text[order]) != 0) | (np.diff(gap[order]) != 0)) + 1
            found = [_confirmed(ids[bounds[text[own[0]]]:bounds[text[own[0]] + 1]], at[own], gap[own[0]], bounds[text[own[0]]])
                     for own in np.split(order, cuts) if len(own)]
            runs = np.concatenate([runs, *found])
        names, scale = context, 2 * scale


def _chunks(texts: Sequence[str | None]) -> Iterator[list[tuple[int, list[bytes]]]]:
    chunk, size = [], 0
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if chunk and size + len(words) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append((i, words))
        size += len(words)
    if chunk:
        yield chunk


def collapse(texts: Sequence[str | None]) -> pd.DataFrame:
    """For each text the ``start``, ``length`` and ``period`` of its runs, by start
    and period, and ``collapsed``: its words without the repetitions, joined by spaces."""
    out: list = [None] * len(texts)
    for chunk in _chunks(texts):
        chunk.sort(key=lambda own: -len(own[1]))
        number: dict[bytes, int] = {}
        for _, words in chunk:
            for word in words:
                number.setdefault(word, len(number))
        bounds = np.cumsum([0, *(len(words) + 1 for _, words in chunk)])
        ids = np.empty(bounds[-1], dtype=np.int64)
        for i, (_, words) in enumerate(chunk):
            ids[bounds[i]:bounds[i + 1] - 1] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            ids[bounds[i + 1] - 1] = len(number) + i
        runs = find_runs(ids, bounds)
        repeated = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(repeated) == 0
        first = np.searchsorted(runs[:, 0], bounds)
        for i, (text, words) in enumerate(chunk):
            own = runs[first[i]:first[i + 1]] - (bounds[i], 0, 0)
            left = compress(words, kept[bounds[i]:].tolist()[:len(words)]) if len(own) else words
            out[text] = (*own.T, b" ".join(left).decode("utf-8", "surrogatepass"))
    return pd.DataFrame(out, columns=["start", "length", "period", "collapsed"])


def _collapsed(texts: pd.Series) -> pd.DataFrame:
    return collapse(texts.tolist())


def with_runs(docs: DataFrame, text_col: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of the whole text (an array of ``start``, ``length`` and
    ``period``, in words) and the text without repetitions: of each run only the
    first period stays.

    Words are runs of anything but ASCII white space and are equal in every letter.
    Null, empty and blank texts have no runs and an empty collapsed text.  Rows that
    repeat are treated alike.  Columns get other names, with underscores
    appended, where ``docs`` has theirs."""
    both = unused_name(docs, "_collapsed")
    kind = "start array<long>, length array<long>, period array<long>, collapsed string"
    found = F.pandas_udf(_collapsed, kind)
    own = F.col(both)
    return (docs.withColumn(both, found(F.col(text_col).cast("string")))
            .withColumn(unused_name(docs, runs), F.arrays_zip(own["start"].alias("start"), own["length"].alias("length"), own["period"].alias("period")))
            .withColumn(unused_name(docs, collapsed), own["collapsed"]).drop(both))


def longest(runs: Column) -> Column:
    """The run with most words; of equal ones the first, then that of the shortest period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many runs each text has, its longest one, and checksums of the list of
    runs and of the collapsed text."""
    found = with_runs(docs.select(id_col, text_col), text_col, "runs", "collapsed").withColumn("best", longest(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
