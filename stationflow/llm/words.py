"""Vectorised word and shingle hashes over the text column of an Arrow batch.

All functions work on the UTF-8 bytes of many documents at once.  A document is
a slice of the byte array; nothing here makes one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; bounds the temporary arrays of a task.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that end a word made of letters: all of ASCII but its letters.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
_STEP = 0x9E3779B97F4A7C15 | 1
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class Texts(NamedTuple):
    """Documents laid end to end: ``data[bounds[i]:bounds[i + 1]]`` is document ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Hash, first byte and end byte of each word; document i owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, step: int = _STEP) -> tuple[np.ndarray, np.ndarray]:
    """``step ** i`` and its inverse modulo 2**64, for i below n or more (kept between calls)."""
    kept = _powers.get(step)
    if kept is None or len(kept[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        kept = tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                     for base in (step, pow(step, -1, 2**64)))
        _powers[step] = kept
    return kept


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def slices(column: pa.Array, most: int = SLICE_BYTES, rows: int | None = None) -> Iterator[Texts]:
    """The documents of a string column in slices of about ``most`` bytes (a longer document is one slice) and ``rows`` rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        end = min(end, len(column), first + (rows or len(column)))
        yield Texts(first, everything[at[first]:at[end]], at[first:end + 1] - at[first])
        first = end


def words(texts: Texts, breaks: np.ndarray = _SPACE) -> Words:
    """Words are runs of anything but space, tab and line breaks (or the bytes in ``breaks``); A-Z count as a-z."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts.bounds), np.int64))
    inside = ~breaks[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts.bounds), np.int64))
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    closing = edges[edges > 0] - 1
    last[closing] = inside[closing]
    ends = np.flatnonzero(last) + 1
    up, down = powers(n)
    hashes = mixed(np.add.reduceat(_BYTE_CODES[texts.data] * inside * up[:n], starts) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, and each document's bounds among them.

    A document with fewer words gives one shingle of them all; one without words gives none.
    """
    h, counts = found.hashes, np.diff(found.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(n)]
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - found.bounds[:-1], n)
    room = np.repeat(found.bounds[1:], n) - at
    total = np.zeros(len(at), np.uint64)
    padded = np.r_[h, np.zeros(size, np.uint64)]
    for k in range(size):
        term = padded[at + k] * _PLACES[k]
        total += term if k == 0 else np.where(room > k, term, np.uint64(0))
    return mixed(total + np.minimum(room, size).astype(np.uint64)), bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's values sorted and without repeats, and the new bounds."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.searchsorted(owner[keep], np.arange(len(bounds)))
