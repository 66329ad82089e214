"""Stages that prepare a text collection, on rows made up here."""

import random

import corpus_pipeline


def test_near_copies_go_and_rows_without_id_stay(spark, tmp_path):
    rng = random.Random(5)
    draw = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]
    first, second, third, item = draw(100), draw(100), draw(100), draw(40)
    copy = list(first)
    copy[40] = copy[60] = "changed"  # 86 of 106 shingles are shared
    texts = [(1, first), (2, copy), (3, second), (None, second), (None, third), (None, third), (None, [*draw(20), *item]), (4, draw(30))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    want = [texts[k] for k in (0, 2, 4, 6, 7)]
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted((i or 0, " ".join(t)) for i, t in want)
    items = [(k, " ".join(t)) for k, t in enumerate([item, *(draw(40) for _ in range(5))])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.no_benchmark_items(spark, left, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted(
        (i or 0, " ".join(t)) for i, t in want if t != texts[6][1])


def test_only_texts_in_a_known_language_stay(spark, tmp_path):
    # Texts made up for this test: four languages with words of their own, and random letters.
    rng = random.Random(6)
    letters = {"a": "aeiklmnt", "b": "orszuüdg", "c": "aoprstvé", "d": "eiunmwhy"}
    words = {k: ["".join(rng.choices(v, k=rng.randint(2, 7))) for _ in range(200)] for k, v in letters.items()}
    known = [(i, " ".join(rng.choices(words["abcd"[i % 4]], k=80)), "abcd"[i % 4]) for i in range(200)]
    noise = [(1000 + i, "".join(rng.choices("0123456789+/=-_.bcfhjpqvwxy", k=400)), None) for i in range(20)]
    # Columns that clash with names used inside the stages.
    docs = spark.createDataFrame([(*row, 0.5, "x", "y", 7) for row in known + noise],
                                 "doc_id long, text string, lang string, score double, secrets string, document string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert left.schema == docs.schema
    assert {r["doc_id"] for r in left.collect()} == set(range(200))
    assert {(r["score"], r["document"]) for r in corpus_pipeline.one_of_each(spark, left, str(tmp_path)).collect()} == {(0.5, "y")}
    unlabelled = f"{tmp_path}/unlabelled"
    docs.selectExpr("doc_id", "text", "cast(null as string) lang").write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.known_language(spark, docs, unlabelled).count() == 220


def test_secrets_are_replaced_and_other_columns_stay(spark, tmp_path):
    # A credential made up for this test.
    docs = spark.createDataFrame([(1, "password = abcdefgh1 end", 24, "mine"), (2, None, None, "mine"), (3, "clean", 5, "mine")],
                                 "doc_id long, text string, n_chars long, secrets string")
    got = {tuple(r) for r in corpus_pipeline.no_secrets(spark, docs, str(tmp_path)).collect()}
    assert got == {(1, "[ASSIGN] end", 12, "mine"), (2, None, None, "mine"), (3, "clean", 5, "mine")}
