"""Word-shingle sets of whole texts, computed on the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and the control characters tab to carriage
return; A-Z count as a-z. A shingle is ``width`` consecutive words; a text with fewer
words is one shingle, and a text without words has none. Shingles are compared by 64-bit
hashes. Every word hash is a polynomial over the word's bytes, read off a running sum, so
the cost is a few vector operations per byte however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Texts are hashed together up to this many bytes, so that the arrays stay in the CPU's
#: cache; a longer text is hashed alone.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15


_EXACT_CODES = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES = _EXACT_CODES.copy()
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the hash base and of its inverse, kept up to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            steps = np.full(size, _BASE, dtype=np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
            for step in steps:
                step[0] = 1
            self.up, self.down = map(np.cumprod, steps)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in ``data`` (bytes that end with a space), in order."""
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _POWERS.get(len(data))
    total = np.cumsum(codes[data] * up[: len(data)])
    before = total[starts - 1]
    if len(starts) and starts[0] == 0:
        before[0] = 0
    return mix((total[ends - 1] - before) * down[starts]), starts


def combine(words: np.ndarray, span: int) -> np.ndarray:
    """Hashes of all windows of ``span`` words."""
    n = len(words) - span + 1
    out = np.full(n, span, dtype=np.uint64)
    for k in range(span):
        out = out * np.uint64(_BASE) + words[k : n + k]
    return mix(out)


def word_chunks(texts: pa.Array, fold: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of some texts at a time, with the places where each text begins and ends.

    With ``fold``, A-Z count as a-z. A null has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        # One space after every text keeps words from running into the next text.
        ends = offsets[row + 1 : last + 1] - offsets[row]
        words, starts = _word_hashes(np.insert(data[offsets[row] : offsets[last]], ends, 0x20), _CODES if fold else _EXACT_CODES)
        yield words, np.concatenate(([0], np.searchsorted(starts, ends + np.arange(1, last - row + 1))))
        row = last


def shingle_lists(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For every text its shingle hashes in text order, repeats included."""
    for words, cuts in word_chunks(texts):
        whole = combine(words, width) if len(words) >= width else words[:0]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            yield whole[a : b - width + 1] if b - a >= width else combine(words[a:b], b - a) if b > a else words[:0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) > 1 else values


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For every text its sorted distinct shingle hashes."""
    return map(distinct, shingle_lists(texts, width))
