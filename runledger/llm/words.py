"""Words of whole text columns as 64-bit hashes, computed on the bytes of an Arrow column at once.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Hashing the column's own buffer makes no Python object per
word, which is what lets counts, shingles and language models read every text in full. Different
words share a hash with a probability of about ``words ** 2 / 2 ** 65``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_values(between: list[int]) -> np.ndarray:
    """One random 64-bit value per byte; 0 for those that stand between words, and A-Z as a-z."""
    values = np.random.default_rng(2718).integers(1, 2**64, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[between] = 0
    return values


_VALUES = byte_values([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a one-to-one function."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash of each run of bytes that starts at a place in ``at``; ``values`` has one per byte."""
    sums = np.add.reduceat(values * _powers(_MULTIPLIER, len(values)), at)
    return mix(sums * _powers(_INVERSE, len(values))[at])


def _hash_bytes(data: np.ndarray, bounds: np.ndarray, of_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = of_byte[data]
    inside = values != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    return run_hashes(values, at), np.searchsorted(at, bounds)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, data, bounds)``: the UTF-8 bytes of some rows, and where each row's begin.

    A slice holds about :data:`SLICE_BYTES` of text, or one longer text. A null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hashed_words(texts: pa.Array, of_byte: np.ndarray = _VALUES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, hashes, bounds)`` for slices of a string column.

    The words of row ``first_row + i`` are ``hashes[bounds[i]:bounds[i + 1]]``. Null and empty
    texts have no words. ``of_byte``, from :func:`byte_values`, says which bytes words consist of.
    """
    for row, data, bounds in text_slices(texts):
        yield row, *_hash_bytes(data, bounds, of_byte)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; of all words at once if fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        out = mix(out * _MULTIPLIER + words[i : len(words) - size + 1 + i])
    return np.unique(out)
