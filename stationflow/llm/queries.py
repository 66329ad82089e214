"""The operators applied to the tables of one folder; each returns a result small enough to compare and count."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (contamination, inner_products, language, minhash_duplicates, pages, periodic_runs, repeated_text,
                             secret_scan, subwords, toxicity, vector_duplicates, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents over five-word shingles."""
    return minhash_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the three quarters of them that are not held out."""
    docs = table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not, with the probability of each labelled category."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    categories = ["low_quality", "toxic"]
    rated = toxicity.rate(docs, toxicity.train(docs, labels, categories))
    # Without labels there is no probability, and no document is listed.
    unknown = {c: F.lit(None).cast("double") for c in categories if c not in rated.columns}
    return rated.withColumns(unknown).where("toxic >= 0.5")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.NOVEL)
    return found.select("doc_id", count(secret_scan.ASSIGN).alias("n_assign"), count(secret_scan.ACCESS).alias("n_access"),
                        count(secret_scan.HEX).alias("n_hex"), F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(table(spark, folder, "pages"))


def document_encodings(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Pieces and sampled segmentations of every document in a SentencePiece vocabulary.

    ``model``: path of the model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = Path(model or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return subwords.encode(table(spark, folder, "documents"), path.read_bytes())


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return vector_duplicates.near_duplicates(table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere too."""
    return repeated_text.remove_repeats(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest principal components, each scaled to variance one."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every 50th embedding with all others."""
    vectors = table(spark, folder, "embeddings")
    return inner_products.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Of each document: its periodic runs counted, the one with most periods, and digests of all runs and of the text without them."""
    most = F.array_sort("runs", lambda a, b: (b["length"] * a["period"] - a["length"] * b["period"]).cast("int"))
    found = periodic_runs.periodic_runs(docs).withColumn("best", F.get(most, F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
