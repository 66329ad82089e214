"""Benchmark items that a document holds word for word but for their end."""

import random

from stationflow.llm import contamination


def test_items_without_their_end_are_found(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    items = [rng.choices(words, k=59) for _ in range(12)]
    ending = lambda: rng.choices(words, k=60)
    texts = [items[0][:50], [*ending(), *items[1][:50], *ending()], [*items[2][:20], "other", *items[2][21:50], *ending()],
             [*items[3][:25], *ending()], ending()]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
