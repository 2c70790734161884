"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of every ``window`` neighbouring
hashes the smallest is chosen, the rightmost of equal ones.  Two texts that share
``gram + window - 1`` characters in a row are certain to share a chosen hash: 40
by default, so that half of a text of 80 characters is recognized."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm.shingles import mix, powers
from halyard.llm.tables import unused_name

GRAM, WINDOW = 20, 21  # characters; hashes
LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen 32-bit hashes and their places (code points from the start).

    A text shorter than ``gram`` is one run; null and empty texts have none."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(points):
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    gram = min(gram, len(points))
    up, down = powers(len(points) + 1)
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(mix(points + np.uint64(1)) * up[:-1], out=sums[1:])
    n = len(points) - gram + 1
    hashes = mix((sums[gram:] - sums[:-gram]) * down[:n])
    # The smallest key of a window has the smallest first half of a hash and, of equal ones,
    # the last place.  The other half is kept: it is spread evenly among chosen hashes too.
    least = (hashes & ~LOW) | (LOW - np.arange(n, dtype=np.uint64))
    window, span = min(window, n), 1
    while 2 * span <= window:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < window:
        least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
    chosen = least[np.concatenate(([True], least[1:] != least[:-1]))]
    places = (LOW - (chosen & LOW)).astype(np.int64)
    return (hashes[places] & LOW).astype(np.uint32), places


def _winnowed(texts: pd.Series) -> pd.DataFrame:
    both = [winnow(t) for t in texts]
    return pd.DataFrame({"fingerprint": [h.astype(">u4").tobytes().hex() for h, _ in both],
                         "positions": [p.astype(np.int32) for _, p in both]})


def _hash_set(fingerprint: str) -> np.ndarray:
    return np.unique(np.frombuffer(bytes.fromhex(fingerprint), dtype=">u4"))


def _likeness(a: Sequence[str], b: Sequence[str]) -> list[float | None]:
    out: list[float | None] = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
        elif x == y:
            out.append(1.0)
        else:
            x, y = _hash_set(x), _hash_set(y)
            shared = np.intersect1d(x, y, assume_unique=True).size
            out.append(shared / (len(x) + len(y) - shared))
    return out


def likeness(a: str, b: str) -> Column:
    """Of two columns of fingerprints, the share of their chosen hashes that both
    have; 1 for equal ones, null if either is null."""
    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_likeness(a, b), dtype="float64")

    return compared(a, b)


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", positions: str | None = None) -> DataFrame:
    """``docs`` with the fingerprint of the whole of ``text_col``: its chosen
    hashes in order, as 8 hexadecimal digits each, and, if ``positions`` names
    a column, their places in the text.

    Equal texts have equal fingerprints; null and empty texts have an empty one.
    Columns get other names, with underscores appended, where ``docs`` has theirs."""
    both = unused_name(docs, "_winnowed")
    out = docs.withColumn(both, F.pandas_udf(_winnowed, "fingerprint string, positions array<int>")(F.col(text_col)))
    out = out.withColumn(unused_name(docs, name), F.col(both)["fingerprint"])
    if positions:
        out = out.withColumn(unused_name(docs, positions), F.col(both)["positions"])
    return out.drop(both)
