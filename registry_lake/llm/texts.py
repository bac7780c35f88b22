"""Words, shingles and sketches of whole texts, as numpy arrays inside tasks.

Words are the runs of bytes that are not ASCII white space, with A-Z folded to
lower case; every word becomes a 64-bit hash, so the functions cost a few
numpy calls per text however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 1 << 20

_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    """A random odd number for each byte: equal for both cases of a letter, 0 for white space."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
    values[65:91] = values[97:123]
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_VALUES = _byte_values()
_MARKS = np.array([chr(b).isascii() and chr(b).isprintable() and not chr(b).isalnum() for b in range(256)])
# What separates words: white space alone, also ASCII marks, or all but those marks.
SPACED, LETTERS, MARKS = _VALUES, np.where(_MARKS, 0, _VALUES).astype(np.uint64), np.where(_MARKS, _VALUES, 0).astype(np.uint64)
_POWERS = _powers(_FACTOR, 1 << 12)
_INVERSE = _powers(pow(_FACTOR, -1, 1 << 64), 1 << 12)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket or an order."""
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _piece_hashes(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    global _POWERS, _INVERSE
    while len(_POWERS) <= len(data):
        n = 2 * len(_POWERS)
        _POWERS, _INVERSE = _powers(_FACTOR, n), _powers(pow(_FACTOR, -1, 1 << 64), n)
    value = values[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = value != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value * _POWERS[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _INVERSE[starts])


def word_hashes(text: str | None, values: np.ndarray = SPACED) -> np.ndarray:
    """The hash of every word of the text, in order; none for null.

    ``values`` is SPACED, LETTERS (marks also separate words) or MARKS (the
    runs of marks are the words).
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = text.encode("utf-8", "surrogatepass")
    if len(raw) <= PIECE_BYTES:
        return _piece_hashes(np.frombuffer(raw, np.uint8), values)
    data, pieces, start = np.frombuffer(raw, np.uint8), [], 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data) and values[data[end]]:  # never cut a word
            end += 1
        pieces.append(_piece_hashes(data[start:end], values))
        start = end
    return np.concatenate(pieces)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words; of all words if there are fewer; none without words."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = words[:n].copy()
    for k in range(1, width):
        out = out * _U(_FACTOR) + words[k : k + n]
    return mix(out + _U(width))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is much faster here than ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of word shingles of a text, as sorted distinct hashes."""
    return distinct(windows(word_hashes(text), width))


def in_pieces(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into runs whose lengths add up to about ``most``; a longer row makes a run of its own."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += int(n)
    if start < len(lengths):
        yield slice(start, len(lengths))
