"""Stretches of a text in which the same words return again and again, for three periods or more.

Two places a period apart agree for as long as such a run lasts.  How long two places agree is found without comparing
all words.  Only suffixes at the places of a difference cover are sorted.  From any two places, few steps lead to two
places of the cover.  Up to there words are compared; from there on the lowest common prefix between the two sorted
suffixes, read from a sparse table, tells the rest.

For each period, a grid of places that lie a period apart meets every run of that period.  All grids of a text together
have about ``n log n`` points, of which most are dismissed because the next few words differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Of every SPAN places, the first ROOT and each ROOT-th one are in the cover.
ROOT = 4
SPAN = ROOT * ROOT
#: Grids of texts up to this many words are kept between texts; those of longer ones are made in parts of AT_ONCE points.
KEPT_WORDS, AT_ONCE = 1 << 15, 1 << 20


class Extensions:
    """How many words agree from two places of a text on.  ``words`` are numbers from 1."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.r_[words, np.zeros(2 * SPAN, np.int64)]  # the end differs from every word
        n = len(words)
        places = np.arange(n + 1)
        places = places[(places % SPAN < ROOT) | (places % ROOT == 0)]
        rank = np.zeros(n + 1, np.int64)  # a suffix beyond the end comes first, as does the empty one
        digits = 62 // n.bit_length()
        columns = [sum(self.words[places + a + b] << n.bit_length() * (digits - 1 - b) for b in range(min(digits, SPAN - a)))
                   for a in range(0, SPAN, digits)]
        order = np.lexsort(columns[::-1])
        differs = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
        ranks, reach = [], SPAN
        while True:
            rank = np.zeros(n + 1, np.int64)
            rank[places[order]] = np.r_[0, np.cumsum(differs)]
            ranks.append(rank)
            if differs.all():
                break
            later = places + reach
            key = rank[places] * (n + 2) + np.where(later <= n, rank[np.minimum(later, n)] + 1, 0)
            order = np.argsort(key, kind="stable")
            differs = key[order[1:]] != key[order[:-1]]
            reach *= 2
        a, b = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            same = np.flatnonzero(np.maximum(a, b) + common <= n)
            same = same[ranks[level][a[same] + common[same]] == ranks[level][b[same] + common[same]]]
            common[same] += SPAN << level
        common += self.compared(a + common, b + common, np.full(len(a), SPAN))
        self.rank, self.lowest = rank, [common]
        while len(self.lowest[-1]) > 1 << len(self.lowest) - 1:
            half, last = 1 << len(self.lowest) - 1, self.lowest[-1]
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from each two places on, up to ``most``, which is SPAN at most."""
        count, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(int(most.max(initial=0))):
            left = left[most[left] > step]
            left = left[self.words[a[left] + step] == self.words[b[left] + step]]
            count[left] += 1
        return count

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from each place in ``a`` and the other one in ``b`` on."""
        steps = ((a - b) % SPAN % ROOT - a) % SPAN
        total = self.compared(a, b, steps)
        on = np.flatnonzero(total == steps)
        x, y = self.rank[a[on] + steps[on]], self.rank[b[on] + steps[on]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            total[on[at]] += np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return total


def grid(first: int, last: int, words: int, glance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of the grid points for the periods from ``first`` to ``last``."""
    periods = np.arange(first, last + 1)
    steps = np.maximum(periods, glance)
    points = np.maximum(0, (words - periods - glance) // steps + 1)
    ends = np.cumsum(points)
    return (np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - points, points)) * np.repeat(steps, points), np.repeat(periods, points)


@lru_cache(maxsize=4)
def kept_grid(words: int, glance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All grid points of a text, by the words a text needs to have them."""
    places, periods = grid(1, words // 3, words, glance)
    needed = np.maximum(places + periods + glance, 3 * periods)
    order = np.argsort(needed, kind="stable")
    return places[order].astype(np.int32), (places + periods)[order].astype(np.int32), needed[order]


def grids(words: int, glance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places a period apart; every run of three periods and ``3 * glance`` words holds one and its next words."""
    if words <= KEPT_WORDS:
        a, b, needed = kept_grid(max(64, 1 << (words - 1).bit_length()), glance)
        end = int(np.searchsorted(needed, words, "right"))
        yield a[:end], b[:end]
        return
    first = 1
    while first <= words // 3:
        last = min(words // 3, first + max(1, AT_ONCE * max(first, glance) // words) - 1)
        places, periods = grid(first, last, words, glance)
        yield places, places + periods
        first = last + 1


def runs(words: np.ndarray, least: int) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period."""
    n, glance = len(words), max(1, least // 3)
    none = np.zeros((0, 3), np.int64)
    if n < max(3, least):
        return none
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(n - glance + 1, np.uint64)
    for k in range(glance):
        total = total * np.uint64(0xD6E8FEB86659FD93) + mixed[k:n - glance + 1 + k]
    found, after = [none], None
    for a, b in grids(n, glance):
        hits = np.flatnonzero(total[a] == total[b])
        if not len(hits):
            continue
        if after is None:
            after, before = Extensions(words), Extensions(words[::-1])
        a, b = a[hits].astype(np.int64), b[hits].astype(np.int64)
        start, end, period = a - before(n - a, n - b), b + after(a, b), b - a
        good = end - start >= np.maximum(least, 3 * period)
        found.append(np.unique(np.stack([start, end - start, period], axis=1)[good], axis=0))
    every = np.unique(np.concatenate(found), axis=0)
    # A run also repeats at multiples of its period; the smallest comes first.
    every = every[np.r_[True, (every[1:, :2] != every[:-1, :2]).any(1)][:len(every)]]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def periodic_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """Runs of each text, and the text with each run cut to its first period.

    ``docs`` needs ``doc_id`` and ``text``.  Words are what stands between spaces, tabs and line breaks, numbered from 0.
    A run is a stretch of ``least`` words or more that holds its smallest period three times or more and can't be
    extended.  Returns ``doc_id``, ``runs`` (structs of ``start``, ``length`` and ``period``, by start, then period) and
    ``collapsed``: the words that no run repeats, joined by single spaces.

    A null or empty text has no runs and an empty ``collapsed``.  Repeated rows each give a row.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, texts = [], [np.zeros((0, 3), np.int64)], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()  # bytes split at ASCII white space only
                numbers = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
                here = runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least)
                if len(here):
                    repeated = np.zeros(len(words) + 1, np.int64)
                    np.add.at(repeated, here[:, 0] + here[:, 2], 1)
                    np.add.at(repeated, here[:, 0] + here[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
                sizes.append(len(here))
                found.append(here)
                texts.append(b" ".join(words))
            every = np.concatenate(found)
            items = pa.StructArray.from_arrays([pa.array(every[:, k]) for k in range(3)], ["start", "length", "period"])
            bounds = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(bounds, items),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as binary) text").mapInArrow(
        scan, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
