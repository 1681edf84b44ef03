"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than the space and the control characters
U+0009 to U+000D.  The functions work on the bytes of an Arrow string column,
so no Python object is made per word: a word's hash is a polynomial in its
bytes, read off a running sum over the whole column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18  # texts are hashed in slices of about this size: a process keeps tables of eight times as much

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Between terms stands everything in ASCII but letters and digits, so punctuation is no part of a term.
_NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_EXACT = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"): ord("Z") + 1] = _EXACT[ord("a"): ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def string_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One contiguous array with 64-bit offsets and nulls read as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive parts of the column as ``(first row, UTF-8 bytes, row offsets into them)``."""
    texts = string_column(column)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """The hash of each span ``starts[i]:ends[i]`` of the bytes; equal spans have equal hashes."""
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hashed_words(
    column: pa.Array | pa.ChunkedArray, fold_case: bool = True, terms: bool = False
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the column as ``(first row, word hashes, word offsets)``.

    Row ``first + i`` of the column has the hashes ``offsets[i]:offsets[i + 1]``.  With ``terms``, words
    also end at punctuation.
    """
    for first, part, edges in slices(column):
        inside = ~(_NO_TERM if terms else _SPACE)[part]
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        cut = edges[:-1][edges[:-1] < len(part)]
        start[cut] = inside[cut]
        cut = edges[1:][edges[1:] > 0] - 1
        end[cut] = inside[cut]
        starts = np.flatnonzero(start)
        yield first, span_hashes(part, starts, np.flatnonzero(end) + 1, fold_case), np.searchsorted(starts, edges)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles of one text; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for j in range(1, size):
        out = out * np.uint64(_BASE) + words[j: len(words) - size + 1 + j]
    return np.unique(mix(out))
