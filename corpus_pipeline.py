"""Prepare a text collection for training: five stages, each written and read again before the next.

``run(spark, folder)`` applies them to the ``documents`` table in ``folder``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import contamination, language, minhash_duplicates, secret_scan, subwords
from stationflow.llm.graph import stored
from stationflow.llm.queries import table


#: Least score of a text in one of the learnt languages.  A text that has nothing in common with any scores 0.5, random
#: letters less, and so do 2 real texts in 1,000.
LEAST_SCORE = 0.505

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage that returns all columns of the documents, whatever names it gives to columns of its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        used = ("doc_id", "text", "lang", "source", "n_chars")
        plain = docs.toDF(*(c if c in used else f"own_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, plain, sf_dir).toDF(*docs.columns)

    return run_stage


@keeps_columns
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages of the collection, judged by their text alone.

    The model learns from the labelled documents of the collection; if there are none, every document stays.
    """
    model = language.train(table(spark, sf_dir, "documents"))
    if not model.languages:
        return docs
    return language.identify(docs, model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``document``: its id or, for a row without one, a number from its text above all usual ids."""
    own = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("document", F.coalesce(F.col("doc_id").cast("long"), own))


@keeps_columns
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its shingles: that with the lowest id.

    Rows that repeat a ``doc_id`` are one document.  A row without ``doc_id`` is kept if no other document is like it.
    """
    every = named(docs)
    found = minhash_duplicates.near_duplicates(every.select(F.col("document").alias("doc_id"), "text"), percent=80)
    kept = found.where("kept").select(F.col("doc_id").alias("document")).distinct()
    return every.join(kept, "document", "left_semi").dropDuplicates(["document"]).select(docs.columns)


@keeps_columns
def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    every = named(docs)
    leaks = contamination.contaminated(every.select(F.col("document").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return every.join(leaks.select(F.col("doc_id").alias("document")), "document", "left_anti").select(docs.columns)


@keeps_columns
def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind in brackets; ``n_chars`` follows the new text."""
    found = secret_scan.redact(secret_scan.find_secrets(docs))
    changed = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of each document, and distinct sampled segmentations, in the vocabulary of the folder that TOKENIZER_DIR names."""
    return subwords.encode(docs, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark items", no_benchmark_items),
    ("secrets", no_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
