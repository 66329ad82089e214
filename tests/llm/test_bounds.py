"""Text collection operators stay within bounds of time and memory, and answer without labels."""

import time

import numpy as np
import pyarrow as pa
import zstandard

from stationflow.llm import language, queries, secret_scan
from stationflow.llm.words import slices


def test_short_texts_are_scored_in_slices_of_bounded_rows():
    parts = list(slices(pa.array(["ab cd"] * 3000), rows=language.ROWS))
    assert [p.first for p in parts] == list(range(0, 3000, language.ROWS))
    assert max(len(p.bounds) - 1 for p in parts) == language.ROWS


def test_time_grows_with_the_text_not_with_its_square():
    # Credentials made up for this test, many in one text.
    rng = np.random.default_rng(1)
    line = lambda: "token = " + "".join(rng.choice(list("abcdefghij0123456789"), 20)) + " secret key " + "".join(
        rng.choice(list("ABCDEFGHIJKLMNOPabcdefghijkl0123456789"), 30)) + "\n"
    once = "".join(line() for _ in range(1000))
    compressor, took = zstandard.ZstdCompressor(level=3), []
    for times in (1, 8):
        start = time.process_time()
        found = secret_scan.find(once * times, compressor)
        took.append(time.process_time() - start)
        assert sum(f["kind"] == secret_scan.ASSIGN for f in found) == 1000 * times
    assert took[1] < 24 * took[0]


def test_no_document_is_toxic_without_labels(spark, tmp_path):
    spark.createDataFrame([(1, "some text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rated = queries.toxic_documents(spark, str(tmp_path))
    assert rated.columns == ["doc_id", "low_quality", "toxic"] and rated.isEmpty()
