"""Word and shingle hashes of whole texts, computed on Arrow string buffers.

A word is a run of bytes other than space and the control characters tab to carriage
return, with A-Z lower-cased. Words are hashed to 64 bits by a polynomial over random
byte codes; a shingle hash combines its words' hashes in order. All steps are NumPy
operations over a slice of half a megabyte, however many texts it holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[_SPACES] = 0
    return codes


_CODES = _byte_codes()
_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """At least ``n`` powers of the polynomial's base, kept between calls."""
    global _POWERS
    if len(_POWERS) < n:
        factors = np.full(max(n, 2 * len(_POWERS), 64), _BASE, dtype=np.uint64)
        factors[0] = 1
        _POWERS = np.multiply.accumulate(factors)
    return _POWERS


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit values over the whole result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different ``values``, sorted. ``np.unique`` hashes them before it sorts, which takes
    several times as long."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts of about ``most`` bytes: first row,
    end row, the bytes, and where each text begins in them (one more entry: the end).
    A null counts as an empty text; a text above ``most`` bytes is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, end, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin among them."""
    codes = _CODES[data]
    inside = codes != 0
    begun = inside.copy()
    begun[1:] &= ~inside[:-1]
    edges = begins[:-1][begins[:-1] < len(data)]
    begun[edges] = inside[edges]
    starts = np.flatnonzero(begun)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(begins), dtype=np.int64)
    codes = codes[inside]
    firsts = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(firsts, len(codes)))
    within = np.arange(len(codes)) - np.repeat(firsts, lengths)
    hashes = np.add.reduceat(codes * _powers(int(lengths.max()))[within], firsts)
    return mixed(hashes), np.searchsorted(starts, begins)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text. A text with fewer than
    ``size`` words has its whole word sequence as one shingle, one without words none."""
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for first, end, data, begins in text_slices(texts):
        words, at = word_hashes(data, begins)
        grams = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for i in range(size):
            grams += words[i : i + len(grams)] * factors[i]
        grams = mixed(grams)
        for row in range(end - first):
            a, b = at[row], at[row + 1]
            if b - a >= size:
                yield first + row, distinct(grams[a : b - size + 1])
            else:
                short = words[a:b] * factors[: b - a]
                yield first + row, mixed(short.sum(keepdims=True, dtype=np.uint64)) if b > a else short
