"""Subword encoding with a SentencePiece model, and distinct sampled segmentations of each text.

The lattice of a text holds every way to write it with pieces of the vocabulary; a character that is no piece is written as
bytes.  It falls apart into cells wherever no piece can reach across.  Summing each cell backwards gives the probability of every
piece at its place.  Segmentations are drawn without replacement by a perturbed A-star search: the whole lattice gets a Gumbel
value; the segmentation that holds it is drawn; what is left is divided into regions by the piece at which they leave that
segmentation; every region gets the value of its own best, which can't exceed the one drawn; and the best region is
searched next.  The values are those of independently perturbed segmentations, so the draws come in the order of a
Gumbel top-k sample.
"""

from __future__ import annotations

import heapq
import itertools
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from stationflow.llm.words import mixed

#: The weight of a segmentation is the product of (r + 1) ** -FLATNESS over the vocabulary ranks r of its pieces, which are in
#: order of frequency; lower values give more varied draws.
FLATNESS = 0.6
#: Words whose encodings a task remembers, and bytes of words whose lattices it remembers.
REMEMBERED, REMEMBERED_BYTES = 500_000, 3_000_000
#: Words whose lattices are built at once, and texts that are encoded at once; they bound the temporary arrays of a task.
GROWN_WORDS, TEXTS = 4000, 128


@lru_cache(maxsize=2)
def lattice_of(model: bytes) -> Lattice:
    """The lattice of a model, built once in each worker process."""
    return Lattice(model)


def plain(text: str) -> bool:
    """Whether a text is words with one space between them."""
    return bool(text) and "  " not in text and text[0] != " " and text[-1] != " "


class Lattice:
    """The encoder, and the lattices of words: nodes are bytes of a word, edges are pieces that begin there."""

    def __init__(self, model: bytes) -> None:
        self.encoder = sentencepiece.SentencePieceProcessor()
        self.encoder.LoadFromSerializedProto(model)
        size = self.encoder.vocab_size()
        whole = [self.encoder.id_to_piece(i) for i in range(size)]
        #: Bytes that each piece stands for.
        self.spelt = [bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else b"" if self.encoder.is_control(i)
                      else p.replace("\u2581", " ").encode() for i, p in enumerate(whole)]
        self.opens = np.array([p.startswith("\u2581") for p in whole])
        self.weight = -FLATNESS * np.log(np.arange(1, size + 1))
        self.bytes = np.full(256, self.encoder.unk_id(), np.int32)
        pieces = {}
        for i, spelt in enumerate(self.spelt):
            if self.encoder.is_byte(i):
                self.bytes[spelt[0]] = i
            elif not (self.encoder.is_control(i) or self.encoder.is_unknown(i)):
                pieces[spelt] = i
        #: Beginnings of pieces: the one that a further byte leads to (0: none), and the piece that each is (-1: none).
        #: Those that lead on come first, so that the others need no row.
        begun = {p[:k] for p in pieces for k in range(len(p))}
        states = {p: i for i, p in enumerate([*sorted(begun), *sorted(pieces.keys() - begun)])}
        self.onward = np.zeros((len(begun), 256), np.int32)
        self.ends = np.array([pieces.get(p, -1) for p in states], np.int32)
        #: Whether any piece holds one byte right after another.
        self.joined = np.zeros((256, 256), bool)
        for p, i in states.items():
            if p:
                self.onward[states[p[:-1]], p[-1]] = i
            if len(p) > 1:
                self.joined[p[-2], p[-1]] = True
        self.forget_all()

    def forget_all(self) -> None:
        """Drop all that is known of words, so that a worker process which goes on to other tasks does not hold it."""
        self.known: dict[str, bytes] = {}
        #: Words whose pieces don't give them back.
        self.changed: set[str] = set()
        self.forget()

    def forget(self) -> None:
        """Drop the lattices of all words."""
        self.places: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        #: Each word's cells, and the node where each cell begins.
        self.cells, self.heads = np.zeros(1, np.int64), np.zeros(0, np.int32)
        #: Each node's edges.  Of each edge: piece, next node (-1: the cell ends), log-probability, and the sum of
        #: probabilities up to it.
        self.edges = np.zeros(1, np.int64)
        self.piece, self.next = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.log, self.upto = np.zeros(0, np.float32), np.zeros(0, np.float32)
        #: Items in use of each of these arrays; the rest is room for more.
        self.used = {"cells": 1, "heads": 0, "edges": 1, "piece": 0, "next": 0, "log": 0, "upto": 0}

    def append(self, name: str, new: np.ndarray) -> None:
        """Add items to one of the arrays of lattices; a full array is replaced by one with as much room again."""
        whole, used = getattr(self, name), self.used[name]
        end = used + len(new)
        if end > len(whole):
            larger = np.empty(2 * end, whole.dtype)
            larger[:used] = whole[:used]
            setattr(self, name, whole := larger)
        whole[used:end] = new
        self.used[name] = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Canonical pieces of each text.  No piece reaches over the space before a word, so words are encoded once."""
        parts = [x.split(" ") if plain(x) else None for x in texts]
        new = set().union(*filter(None, parts)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set().union(*filter(None, parts))
        new = list(new)
        for k in range(0, len(new), 200):
            self.learn(new[k:k + 200])
        return [np.array(self.encoder.encode(x, num_threads=1), np.int32) if y is None
                else np.frombuffer(b"".join(map(self.known.__getitem__, y)), np.int32) for x, y in zip(texts, parts, strict=True)]

    def learn(self, words: list[str]) -> None:
        """Encode words in one text and cut it where a piece begins with a space."""
        pieces = np.array(self.encoder.encode(" ".join(words), num_threads=1), np.int32)
        cuts = np.flatnonzero(self.opens[pieces])
        if len(cuts) != len(words):  # a word holds the sign that stands for a space
            self.known.update((w, array("i", self.encoder.encode(w, num_threads=1)).tobytes()) for w in words)
            self.changed.update(words)
            return
        if self.decode(pieces) != " ".join(words):
            self.changed.update(words)
        whole, ends = pieces.tobytes(), [*(cuts[1:] * 4).tolist(), len(pieces) * 4]
        self.known.update(zip(words, (whole[a:b] for a, b in zip((cuts * 4).tolist(), ends, strict=True)), strict=True))

    def kept(self, text: str) -> bool:
        """Whether the pieces of an encoded text are known to give it back, as those of each of its words do."""
        return plain(text) and (not self.changed or self.changed.isdisjoint(text.split(" ")))

    def decode(self, pieces: np.ndarray) -> str:
        return b"".join(map(self.spelt.__getitem__, pieces.tolist()))[1:].decode("utf-8", "replace")

    def grow(self, words: list[str]) -> None:
        """Add the lattices of words not known yet, each with the space before it."""
        data = np.frombuffer(b"".join([b" " + w.encode() + b"\xff" for w in words]), np.uint8)  # no text holds the byte 255
        n = len(data)
        opens = np.ones(n, bool)
        opens[1:] = ~self.joined[data[:-1], data[1:]]
        heads = np.flatnonzero(opens)
        ends = np.r_[heads[1:], n]
        left = np.repeat(ends, ends - heads) - np.arange(n)
        # Nodes are numbered by their distance from the end of the cell, so that each step of the sum is one slice.
        order = np.argsort(left.astype(np.uint16) if left.max() < 65536 else left, kind="stable")
        node = np.empty(n + 1, np.int32)
        node[order] = np.arange(n)
        width = np.select([data[order] < 0xC0, data[order] < 0xE0, data[order] < 0xF0], [1, 2, 3], 4)
        at, state, length, lone, found = np.arange(n), self.onward[0][data[order]], 1, np.ones(n, bool), []
        while len(at):
            piece = self.ends[state]
            hit = np.flatnonzero((piece >= 0) & (state > 0))
            found.append((at[hit], piece[hit], length, self.weight[piece[hit]]))
            lone[at[hit[width[at[hit]] == length]]] = False
            on = np.flatnonzero((state > 0) & (state < len(self.onward)) & (left[order[at]] > length))
            at = at[on]
            state = self.onward[state[on], data[order[at] + length]]
            length += 1
        at = np.flatnonzero(lone)
        inner = (data[order[at]] & 0xC0) == 0x80
        found.append((at, self.bytes[data[order[at]]], 1, np.where(inner, 0, self.weight[-1])))
        count = np.bincount(np.concatenate([x[0] for x in found]), minlength=n)
        first = np.cumsum(count) - count
        pieces, after = np.empty(count.sum(), np.int32), np.empty(count.sum(), np.int32)
        value, slot = np.empty(len(pieces)), first + count
        for at, piece, length, weight in found:  # long pieces first, as they are drawn most
            slot[at] -= 1
            k = slot[at]
            pieces[k], value[k] = piece, weight
            after[k] = np.where(left[order[at]] > length, node[order[at] + length], -1)
        total = np.zeros(n + 1)  # the last one, at index -1, stands for the end of a cell
        steps = np.r_[0, np.cumsum(np.bincount(left)[1:])]
        bounds = np.r_[first, len(pieces)]
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            low, many = int(bounds[a]), count[a:b]
            now = value[low:bounds[b]] + total[after[low:bounds[b]]]
            base = now[first[a:b] - low]  # pieces are short, so the others differ from the first by far less than exp can hold
            now -= np.repeat(base, many)
            sums = np.log(np.add.reduceat(np.exp(now), first[a:b] - low))
            value[low:bounds[b]] = now - np.repeat(sums, many)
            total[a:b] = base + sums
        upto = np.cumsum(np.exp(value))
        upto -= np.repeat(np.r_[0, upto[bounds[1:-1] - 1]], count)
        upto[bounds[1:] - 1] = 2
        before, kept = self.used["edges"] - 1, data[heads] != 0xFF
        after[after >= 0] += before
        self.append("cells", self.cells[self.used["cells"] - 1] + np.cumsum(kept)[~kept])
        self.append("heads", node[heads[kept]] + np.int32(before))
        self.append("edges", self.edges[before] + bounds[1:])
        for name, new in (("piece", pieces), ("next", after), ("log", value), ("upto", upto)):
            self.append(name, new)

    def starts(self, texts: list[str | None]) -> list[np.ndarray]:
        """The first node of each cell of each text; None is a text without pieces."""
        if self.used["edges"] > REMEMBERED_BYTES:
            self.forget()
        # No piece reaches over the space before a word.
        words = [[] if x is None else x.split(" ") if plain(x) else [w[1:] for w in re.findall(" +[^ ]*", " " + x)] for x in texts]
        old, sizes = len(self.places), np.array(list(map(len, words)))
        word = np.fromiter(map(self.places.__getitem__, itertools.chain.from_iterable(words)), np.int64, sizes.sum())
        new = list(itertools.islice(self.places, old, None))
        for k in range(0, len(new), GROWN_WORDS):
            self.grow(new[k:k + GROWN_WORDS])
        first, many = self.cells[word], self.cells[word + 1] - self.cells[word]
        ends = np.r_[0, np.cumsum(many)]
        heads = self.heads[np.repeat(first - ends[:-1], many) + np.arange(ends[-1])]
        return np.split(heads, ends[np.cumsum(sizes)[:-1]])

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw the edges from each node to the end of its cell; return them in order, and how many each node has."""
        count, taken = np.zeros(len(nodes), np.int64), []
        active = np.flatnonzero(nodes >= 0)
        node = nodes[active]
        while len(active):
            draw = (mixed(keys[active] + np.uint64(len(taken) * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(11)) * 2.0**-53
            edge = self.edges[node]
            more = np.flatnonzero(draw >= self.upto[edge])
            while len(more):
                edge[more] += 1
                more = more[draw[more] >= self.upto[edge[more]]]
            taken.append((active, edge))
            count[active] += 1
            node = self.next[edge]
            on = np.flatnonzero(node >= 0)
            active, node = active[on], node[on]
        path, first = np.empty(count.sum(), np.int64), np.cumsum(count) - count
        for k, (active, edge) in enumerate(taken):
            path[first[active] + k] = edge
        return path, count

    def sample(self, pieces: np.ndarray, count: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``count`` distinct segmentations of the text that ``pieces`` write: see :meth:`samples`."""
        return self.samples([self.decode(pieces) if len(pieces) else None], count, [seed])[0]

    def samples(self, texts: list[str | None], count: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``count`` distinct draws for each text: pieces, log-probability, and inclusion probability."""
        searches = [Search(self, heads, seed) for heads, seed in zip(self.starts(texts), seeds, strict=True)]
        for _ in range(count):
            going = [x for x in searches if x.regions]
            if not going:
                break
            nodes = [x.leave() for x in going]
            keys = [np.uint64(x.random.integers(2**64, dtype=np.uint64)) + np.arange(len(y), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    for x, y in zip(going, nodes, strict=True)]
            path, steps = self.walk(np.concatenate(nodes), np.concatenate(keys))
            ends = np.r_[0, np.cumsum(steps)][np.cumsum([len(x) for x in nodes])]
            for x, a, b in zip(going, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                x.arrive(path[a:b])
        return [x.drawn() for x in searches]


class Search:
    """The search for distinct segmentations of one text, which ends each draw with a walk to the end of the text."""

    def __init__(self, lattice: Lattice, heads: np.ndarray, seed: int) -> None:
        self.lattice, self.heads, self.random = lattice, heads, np.random.default_rng(seed)
        self.found: list[tuple[np.ndarray, float]] = []
        # Regions by best value, highest first.  Each is a drawn path, left at one place from `low` up to `high`;
        # the first is the whole lattice.
        self.regions: list[tuple] = [(float(np.log(self.random.exponential())), 0, None, 0, 0)]
        self.tie = 0

    def add(self, path: tuple, low: int, high: int) -> None:
        mass = path[1][low:high].sum() if low < high else 0
        if mass > 0:
            self.tie += 1
            own = path[2] + np.log(mass) - np.log(self.random.exponential())
            heapq.heappush(self.regions, (float(np.logaddexp(self.lost, -own)), self.tie, path, low, high))

    def leave(self) -> np.ndarray:
        """Take the best region and leave its path; return the nodes from which the draw goes on."""
        self.lost, _, path, low, high = heapq.heappop(self.regions)
        self.kept, self.shut, self.free = np.zeros(0, np.int64), (), 0.0
        if path is None:
            return self.heads
        edges, mass, _, start, shut = path
        upto = np.cumsum(mass[low:high])
        at = low + min(int(np.searchsorted(upto, self.random.random() * upto[-1], "right")), high - low - 1)
        self.add(path, low, at)
        self.add(path, at + 1, high)
        follow = self.lattice.next
        cell = int(np.count_nonzero(follow[edges[:at]] < 0))
        node = follow[edges[at - 1]] if at and follow[edges[at - 1]] >= 0 else self.heads[cell]
        self.shut = (*(shut if at == start else ()), int(edges[at]))
        first, end = self.lattice.edges[node:node + 2].tolist()
        free = np.exp(self.lattice.log[first:end].astype(float))
        free[np.array(self.shut) - first] = 0
        upto = np.cumsum(free)
        edge = int(np.searchsorted(upto, self.random.random() * upto[-1], "right"))
        free[edge] = 0
        self.free = free.sum()
        self.kept = np.append(edges[:at], first + edge)
        return np.append(follow[first + edge], self.heads[cell + 1:])

    def arrive(self, rest: np.ndarray) -> None:
        """Note the whole path, and the region of all that leave it where it was drawn."""
        edges, start = np.concatenate([self.kept, rest]), max(len(self.kept) - 1, 0)
        logs = self.lattice.log[edges].astype(float)
        self.found.append((self.lattice.piece[edges], float(logs.sum())))
        if not len(edges):
            return
        with np.errstate(divide="ignore"):
            mass = np.log(-np.expm1(logs))
            if self.shut:
                mass[start] = np.log(self.free)
        mass[1:] += np.cumsum(logs[:-1])
        mass[:start] = -np.inf
        top = mass.max()
        if top > -np.inf:
            self.add((edges, np.exp(mass - top), top, start, self.shut), start, len(edges))

    def drawn(self) -> list[tuple[np.ndarray, float, float]]:
        more = -self.regions[0][0] if self.regions else -np.inf
        return [(x, p, float(-np.expm1(-np.exp(min(p - more, 700.0))))) for x, p in self.found]


def encode(docs: DataFrame, model: bytes, samples: int = 2, seed: int = 0, with_pieces: bool = True) -> DataFrame:
    """Canonical and sampled encodings of every whole ``text``, one row per row of ``docs``.

    ``model`` is the content of a SentencePiece model file.  Returns ``doc_id``, ``n_pieces``, ``exact`` (decoding gives
    the text back), ``pieces``, and ``samples``: distinct segmentations in the order drawn, each with its length,
    log-probability, ``inclusion`` (the probability to be in such a sample) and pieces.  ``with_pieces=False`` leaves the
    piece lists null.  Draws depend on ``seed`` and ``doc_id`` only.  A text with fewer segmentations gives all of them.
    A null text has null results; an empty one has no pieces and one empty segmentation.
    """

    pieces_type = pa.list_(pa.int32())
    sample_type = pa.struct([("n_pieces", pa.int32()), ("log_prob", pa.float64()), ("inclusion", pa.float64()), ("pieces", pieces_type)])

    def coded_batch(lattice: Lattice, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        coded = lattice.encode([x or "" for x in texts])
        decoded = [x if x and lattice.kept(x) else lattice.decode(c) for x, c in zip(texts, coded, strict=True)]
        keys = [int(mixed(np.array([hash((seed, i or 0)) % 2**64], np.uint64))[0]) for i in ids]
        found = lattice.samples([x if len(c) else None for x, c in zip(decoded, coded, strict=True)], samples, keys)
        found = [[] if x is None else y for x, y in zip(texts, found, strict=True)]
        each = list(itertools.chain.from_iterable(found))
        fields = [pa.array([len(s) for s, *_ in each], pa.int32()), pa.array([p for _, p, _ in each], pa.float64()),
                  pa.array([q for *_, q in each], pa.float64()),
                  pa.array([s if with_pieces else None for s, *_ in each], pieces_type)]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32(), mask=np.array([*(x is None for x in texts), False]))
        drawn = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(sample_type)))
        return pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([None if x is None else len(c) for x, c in zip(texts, coded, strict=True)], pa.int64()),
            pa.array([None if x is None else x == y for x, y in zip(texts, decoded, strict=True)], pa.bool_()),
            pa.array([c if with_pieces and x is not None else None for x, c in zip(texts, coded, strict=True)], pieces_type),
            drawn], ["doc_id", "n_pieces", "exact", "pieces", "samples"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model)
        try:
            for whole in batches:
                for first in range(0, whole.num_rows, TEXTS):
                    yield coded_batch(lattice, whole.slice(first, TEXTS))
        finally:
            lattice.forget_all()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        write, "doc_id long, n_pieces long, exact boolean, pieces array<int>, "
               "samples array<struct<n_pieces:int,log_prob:double,inclusion:double,pieces:array<int>>>")
