"""Language of a text by string kernels, Nystroem landmarks and one-versus-rest kernel ridge regression.

Two texts are similar by the byte n-grams of every length up to ``GRAMS`` that both contain (a blended-spectrum
presence kernel).  A text's kernel values with a few landmark texts are its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.words import NOT_LETTERS, Texts, slices

#: n-grams of 1 to this many bytes, hashed to this many places.
GRAMS, PLACES = 4, 1 << 15
#: Labelled texts that the model is fitted on, and landmarks among them, for each language.
FIT_TEXTS, LANDMARKS = 300, 60
#: Ridge penalty for each fitted text.
PENALTY = 1e-3
#: Texts whose places are held at once.
ROWS = 512
#: Stands for the language of a text without letters.
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def presence(texts: Texts) -> np.ndarray:
    """A row for each text, true where it has an n-gram hashed to that place.  A-Z count as a-z."""
    data, n = texts.data.astype(np.uint32), len(texts.bounds) - 1
    data += 32 * ((data >= 65) & (data <= 90)).astype(np.uint32)
    owner = np.repeat(np.arange(n, dtype=np.int64), np.diff(texts.bounds))
    out, gram = np.zeros(n * PLACES, bool), data
    for size in range(1, GRAMS + 1):
        if size > 1:
            gram = (gram[:-1] << np.uint32(8)) | data[size - 1:]
        if not len(gram):
            break
        place = ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(17)
        whole = owner[:len(gram)] == owner[size - 1:]
        out[(owner[:len(gram)] * PLACES + place)[whole]] = True
    return out.reshape(n, PLACES)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))
    return rows


def fit(rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Kernel ridge regression of each language against the rest, on the landmarks' kernel values."""
    names = sorted(set(languages.tolist()))
    x = unit(rows)
    marks = np.concatenate([np.flatnonzero(languages == k)[:LANDMARKS] for k in names])
    values, vectors = np.linalg.eigh((x[marks] @ x[marks].T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    z = (x @ x[marks].T).astype(np.float64) @ root
    target = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    balance = 1 / np.array([(languages == k).sum() for k in languages])[:, None]
    inner = (z * balance).T @ z + PENALTY * len(names) * np.eye(z.shape[1])
    solved = np.linalg.solve(inner, (z * balance).T @ target)
    return LanguageModel(names, (x[marks].T @ (root @ solved)).astype(np.float32))


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on up to ``FIT_TEXTS`` texts of each ``lang``, taken in pseudo-random order of their ids.

    Rows without ``lang`` or ``text`` are left out; without any others the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= FIT_TEXTS).select("doc_id", "lang").distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1), rows=ROWS):
                bits = np.packbits(presence(texts), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(bits)), pa.array([x.tobytes() for x in bits], pa.binary())],
                    ["lang", "bits"])

    # At most FIT_TEXTS rows for each language, so small enough for every executor.
    sample = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
              .mapInArrow(features, "lang string, bits binary").toPandas())
    if not len(sample):
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    sample = sample.sort_values(["lang", "bits"])
    bits = np.frombuffer(b"".join(sample.bits), np.uint8).reshape(len(sample), -1)
    return fit(np.unpackbits(bits, axis=1), sample.lang.to_numpy(str))


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    n = len(texts.bounds) - 1
    full = np.diff(texts.bounds) > 0
    out = np.zeros(n, bool)
    if full.any():
        ascii_letter = ~NOT_LETTERS[texts.data] & (texts.data < 128)
        out[full] = np.logical_or.reduceat(ascii_letter, texts.bounds[:-1][full])
    for i in np.flatnonzero(full & ~out):
        out[i] = any(map(str.isalpha, texts.data[texts.bounds[i]:texts.bounds[i + 1]].tobytes().decode("utf-8", "replace")))
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A null, empty or letterless text is ``und`` with score 0; so is any text if the model knows no language.
    Columns of ``docs`` named as the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    position = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for texts in slices(batch.column(position), rows=ROWS):
                values = unit(presence(texts)) @ model.weights
                known = has_letter(texts) & bool(model.languages)
                best = values.argmax(1) if model.languages else np.zeros(len(values), int)
                top = np.clip((values[np.arange(len(best)), best] + 1) / 2, 0, 1) if model.languages else np.zeros(len(best))
                part = batch.slice(texts.first, len(best))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(np.where(known, top, 0).astype(np.float64))], [*part.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, lang_pred string, score double")
