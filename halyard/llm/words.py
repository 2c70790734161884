"""The words of many texts at once, as byte ranges with hashes.

Models that score texts word by word look up each distinct word of a batch
once; NumPy finds and hashes the words of the whole batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm.shingles import BYTE_VALUES, CHUNK_BYTES, mix, powers

LONGEST = 32  # bytes; a longer word counts as several


@dataclass
class Words:
    """``data`` holds the bytes of a run of texts; word ``i`` is
    ``data[starts[i]:ends[i]]``, belongs to text ``text_of[i]`` of the run and
    is the ``which[i]``-th of the distinct words, first seen at ``sample``."""

    first_text: int
    n_texts: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    sample: np.ndarray
    which: np.ndarray


def _word_bytes(digits: bool) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[128:] = True
    table[ord("a"):ord("z") + 1] = True
    table[ord("0"):ord("9") + 1] = digits
    return table


def words_of(texts: Sequence[str | None], digits: bool = True) -> Iterator[Words]:
    """The words of ``texts``, lower-cased, in runs of about CHUNK_BYTES.  A
    word is a run of ASCII letters, digits (unless left out) and characters
    beyond ASCII."""
    inside = _word_bytes(digits)
    start, run, size = 0, [], 0
    for i, text in enumerate(texts):
        encoded = (text or "").lower().encode("utf-8", "surrogatepass")
        if run and size + len(encoded) > CHUNK_BYTES:
            yield _words(start, run, inside)
            start, run, size = i, [], 0
        run.append(encoded)
        size += len(encoded) + 1
    if run:
        yield _words(start, run, inside)


def _words(first_text: int, run: list[bytes], inside: np.ndarray) -> Words:
    data = np.frombuffer(b"\n".join(run) + b"\n", dtype=np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside[data], [False])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    pieces = -(-(ends - starts) // LONGEST)
    if len(pieces) and pieces.max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + nth * LONGEST
        ends = np.minimum(np.repeat(ends, pieces), starts + LONGEST)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    _, sample, which = np.unique(mix((sums[ends] - sums[starts]) * down[starts]), return_index=True, return_inverse=True)
    sizes = np.array([len(r) + 1 for r in run])
    text_of = np.searchsorted(np.cumsum(sizes), starts, side="right")
    return Words(first_text, len(run), data, starts, ends, text_of, sample, which)


def padded(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words as rows of bytes, zero beyond their end, and their lengths."""
    starts, sizes = words.starts[words.sample], words.ends[words.sample] - words.starts[words.sample]
    at = starts[:, None] + np.arange(LONGEST)
    return np.where(np.arange(LONGEST) < sizes[:, None], words.data[np.minimum(at, len(words.data) - 1)], 0), sizes


def sample_by_class(docs: DataFrame, id_col: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``label``, or all if there are
    fewer.  The choice depends on ids alone, so it repeats."""
    counts = {r[label]: r["count"] for r in docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share: Column = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, rows / n))).otherwise(share)
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1 << 32)) / float(1 << 32)
    return docs.where(F.col(label).isNotNull()).where(place < share)
