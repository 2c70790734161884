"""Word shingles of many texts at once, hashed with NumPy.

A text's words are joined by single spaces, so a shingle is a byte range of
that string.  Prefix sums of ``value(byte) * BASE**position`` (modulo 2**64)
give the hash of any byte range from two lookups; a final mix spreads it
evenly over 64 bits, so that hash order is a random but fixed order of all
shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
SPACE, NEWLINE = 32, 10
CHUNK_BYTES = 1 << 19

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as words joined by spaces, in runs of about CHUNK_BYTES."""
    start, run, size = 0, [], 0
    for i, text in enumerate(texts):
        words = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
        if run and size + len(words) > CHUNK_BYTES:
            yield start, run
            start, run, size = i, [], 0
        run.append(words)
        size += len(words) + 1
    if run:
        yield start, run


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words has its whole word sequence as its one shingle; a
    text without words (or null) has none."""
    for _, run in _chunks(texts):
        data = np.frombuffer(b"\n".join(run) + b"\n", dtype=np.uint8)
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
        ends = np.flatnonzero((data == SPACE) | (data == NEWLINE))
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = data[ends] == NEWLINE
        text_of = np.cumsum(last) - last
        first_word = np.searchsorted(text_of, np.arange(len(run) + 1))
        n_words = np.diff(first_word)
        # A shingle per word that has enough words after it, or the whole of a shorter text.
        begin = np.arange(len(ends))
        room = first_word[text_of + 1] - begin
        keep = (room >= width) | ((begin == first_word[text_of]) & (starts < ends))
        begin = begin[keep]
        end = np.minimum(begin + width, first_word[text_of[begin] + 1]) - 1
        hashes = mix((sums[ends[end]] - sums[starts[begin]]) * down[starts[begin]])
        owner = text_of[begin]
        bounds = np.searchsorted(owner, np.arange(len(run) + 1))
        for i in range(len(n_words)):
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
