"""The encodings of a folder's documents, on texts made up here."""

import os
from pathlib import Path

import pyarrow as pa
import sentencepiece

import corpus_pipeline
from stationflow.llm import queries, subwords


def test_encodings_and_samples_come_with_their_pieces(spark, tmp_path):
    texts = ["the other one", "several reasonable explanations"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    model = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    rows = queries.document_encodings(spark, str(tmp_path)).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.pieces == model.encode(texts[r.doc_id])
        assert len({tuple(s.pieces) for s in r.samples}) == 2
        assert all(model.decode(s.pieces) == texts[r.doc_id] and len(s.pieces) == s.n_pieces for s in r.samples)


def test_the_encoding_stage_draws_several_segmentations(spark):
    docs = spark.createDataFrame([(1, "several reasonable explanations")], "doc_id long, text string")
    assert len({tuple(s.pieces) for s in corpus_pipeline.encoded(spark, docs, "").first().samples}) == 2


def test_a_worker_holds_no_words_after_its_encoding_task(spark):
    docs = spark.createDataFrame([(1, "several reasonable explanations")], "doc_id long, text string").coalesce(1)
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()

    def encode_and_count(batches):
        # Encodes within this process, as a task does, then looks at what it left behind.
        class Rows:
            def selectExpr(self, *columns):
                return self

            def mapInArrow(self, task, schema):
                return list(task(batches))

        done = subwords.encode(Rows(), model)
        lattice = subwords.lattice_of(model)
        held = len(lattice.known) + len(lattice.places) + len(lattice.piece)
        yield pa.RecordBatch.from_pydict({"rows": [sum(x.num_rows for x in done)], "held": [held]})

    assert tuple(docs.mapInArrow(encode_and_count, "rows long, held long").first()) == (1, 0)
