"""Toxicity by a classifier chain over word presence.

Categories are predicted one after the other by logistic regression.  Each later model also sees the earlier
categories' probabilities; in training these come from models that did not see the text (out-of-fold), as in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.words import NOT_LETTERS, distinct, mixed, slices, words

#: Words are hashed to this many places.
PLACES = 1 << 20
#: Labelled texts that the models are fitted on.
FIT_TEXTS = 8000
#: Words that each model may weigh, and the least chi-squared value with which a word must go with the category.
#: A word unrelated to it reaches that value once in 10 million, so chance words can't add up in long texts.
FEATURES, LEAST_TIE = 200, 28.0
FOLDS = 4
PENALTY = 0.1
#: Besides whole words, their first so many bytes are features: inflected and compound forms share a stem.
STEMS = (4, 5, 6)


class Link(NamedTuple):
    """One model of the chain: a weight for each place, one for each earlier category, and the constant."""

    category: str
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


def present(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, places of each text's distinct words and stems, and their bounds."""
    for texts in slices(column):
        found = words(texts, NOT_LETTERS)
        letters = np.r_[texts.data, np.zeros(max(STEMS), np.uint8)]
        letters = letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
        features, stem = [found.hashes], np.zeros(len(found.starts), np.uint64)
        for k in range(max(STEMS)):
            stem = (stem << np.uint64(8)) | letters[found.starts + k]
            if k + 1 in STEMS:
                features.append(np.where(found.ends - found.starts > k + 1, mixed(stem), found.hashes))
        places = (np.stack(features, axis=1) % np.uint64(PLACES)).ravel()
        places, bounds = distinct(places, found.bounds * len(features))
        yield texts.first, places.astype(np.int64), bounds


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last column of ``x`` is the constant."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit_chain(places: np.ndarray, bounds: np.ndarray, labels: pd.DataFrame) -> list[Link]:
    """One model for each column of ``labels``, in order.  Null labels are left out of their own model only."""
    n, owner = len(bounds) - 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    earlier, chain = np.zeros((n, 0)), []
    for category in labels:
        known = labels[category].notna().to_numpy()
        y = labels[category].fillna(0).to_numpy(float)
        rows = np.bincount(places[known[owner]], minlength=PLACES)
        hits = np.bincount(places[known[owner]], weights=y[owner[known[owner]]], minlength=PLACES)
        total, positive = max(known.sum(), 1), y[known].sum()
        expected = rows * positive / total
        with np.errstate(divide="ignore", invalid="ignore"):
            tie = (hits - expected) ** 2 / (expected * (1 - rows / total))
        tie = np.where((rows >= 5) & np.isfinite(tie), tie, 0)
        chosen = np.argsort(-tie, kind="stable")[:FEATURES]
        chosen = chosen[tie[chosen] >= LEAST_TIE]
        column = np.full(PLACES, -1)
        column[chosen] = np.arange(len(chosen))
        x = np.zeros((n, len(chosen)))
        used = column[places] >= 0
        x[owner[used], column[places[used]]] = 1
        x = np.hstack([x, earlier, np.ones((n, 1))])
        w = logistic(x[known], y[known])
        fold, guess = np.arange(n) % FOLDS, np.zeros(n)
        for k in range(FOLDS):
            guess[fold == k] = x[fold == k] @ logistic(x[known & (fold != k)], y[known & (fold != k)])
        weights = np.zeros(PLACES, np.float32)
        weights[chosen] = w[:len(chosen)]
        chain.append(Link(category, weights, w[len(chosen):-1], float(w[-1])))
        earlier = np.hstack([earlier, logit(1 / (1 + np.exp(-np.clip(guess, -30, 30))))[:, None]])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[Link]:
    """Fit on up to ``FIT_TEXTS`` labelled texts, taken in pseudo-random order of their ids."""
    ids = (labels.where("doc_id is not null").groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
           .orderBy(F.xxhash64("doc_id")).limit(FIT_TEXTS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, places, bounds in present(batch.column(0)):
                part = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.ListArray.from_arrays(bounds.astype(np.int32), places.astype(np.int32))],
                    [*part.schema.names[1:], "places"])

    kept = ", ".join(f"`{c}` double" for c in categories)
    sample = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where("text is not null")
              .select("text", "doc_id", *(F.col(c).cast("double").alias(c) for c in categories))
              .mapInArrow(features, f"doc_id long, {kept}, places array<int>").toArrow().to_pandas())
    if not len(sample):
        return []
    sample = sample.sort_values("doc_id", kind="stable").reset_index(drop=True)
    sizes = sample.places.map(len).to_numpy()
    return fit_chain(np.concatenate(sample.places.to_list()).astype(np.int64), np.r_[0, np.cumsum(sizes)], sample[categories])


def rate(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """``doc_id`` and the probability of each category, for every row of ``docs`` and from its whole ``text``.

    A null or empty text gets the probabilities of a text without words.  An empty chain gives ``doc_id`` alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, places, bounds in present(batch.column(1)):
                found = []
                for link in chain:
                    total = np.r_[0.0, np.cumsum(link.weights[places], dtype=np.float64)]
                    margin = total[bounds[1:]] - total[bounds[:-1]] + link.constant
                    for weight, p in zip(link.earlier, found, strict=True):
                        margin += weight * logit(p)
                    found.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), *map(pa.array, found)],
                    ["doc_id", *(x.category for x in chain)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, ", ".join(["doc_id long", *(f"`{x.category}` double" for x in chain)]))
