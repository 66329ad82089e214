"""Whitening, largest inner products and periodic runs against brute force on rows made up here."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm import inner_products, periodic_runs, queries, whitening

SCHEMA = "vec_id long, embedding array<double>, score string, block string"
ODD_VECTORS = [(901, None), (902, [1.0, None, 2.0]), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)


def some_vectors(count, size, seed=1):
    rng = np.random.default_rng(seed)
    return rng.standard_normal((count, size)) * rng.gamma(2, 1, (count, 1)) * np.linspace(0.5, 2, size) + 3


def best_by_hand(rows, ids, k):
    whole = {i: np.floor(256 * np.pad(np.array(v, float), (0, 12 - len(v)))).astype(int) for i, v in rows}
    found = []
    for q in ids:
        scores = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale_up", [1, 30000])
def test_largest_products_match_brute_force(spark, monkeypatch, scale_up):
    monkeypatch.setattr(inner_products, "BUCKET", 16)
    x = some_vectors(400, 12) * scale_up
    x[50:60] = x[0]  # ties
    x[70:75] = 0
    x[100:140] = x[99] * 5 + np.random.default_rng(2).normal(0, 0.01, (40, 12))  # long and alike: coordinates prune
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, x[3, :4].tolist()), (501, [])]
    asked = [i for i, _ in rows if i % 10 == 0]
    vectors = table(spark, rows + [(i, v) for i, v in ODD_VECTORS] + [(None, x[0].tolist())])
    got = inner_products.top_products(vectors, vectors.where("vec_id % 10 = 0"), k=5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_by_hand(rows, asked, 5)


def test_largest_products_of_small_and_empty_tables(spark):
    few = table(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])])
    got = sorted(map(tuple, inner_products.top_products(few, few.where("vec_id = 0"), k=5).collect()))
    assert got == [(0, 1, 1, 128 * 256), (0, 2, 2, -256 * 256)]
    assert inner_products.top_products(few.where("false"), few, k=5).isEmpty()
    assert inner_products.top_products(few, few.where("false"), k=5).isEmpty()


def test_one_search_prunes_by_coordinates():
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((3000, 20))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    q, r = inner_products.within(rows[:50], np.full(50, 0.9), rows)
    pairs = set(zip(q.tolist(), r.tolist(), strict=True))
    assert {(i, j) for i, j in zip(*np.nonzero(rows[:50] @ rows.T >= 0.9), strict=True)} <= pairs
    assert len(pairs) < 50 * 3000 / 2


def test_whitening_matches_a_dense_solver(spark):
    x = some_vectors(500, 24)
    x[10:20] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3, x[5, :7].tolist()), (None, x[6].tolist())]
    got = whitening.whiten(table(spark, rows + ODD_VECTORS), components=10).toPandas()
    whole = np.stack([np.floor(64 * np.pad(np.array(v, float), (0, 24 - len(v)))) for _, v in rows])
    centred = whole - whole.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    values, axes = values[::-1], axes[:, ::-1]
    assert set(got.n) == {len(rows)} and len(got) == 10 * len(rows) and got.identity_error.max() < 1e-9
    assert np.allclose(got.explained[:10], values[:10] / values.sum(), rtol=1e-9)
    white = got.whitened.to_numpy().reshape(-1, 10)
    expected = centred @ axes[:, :10] / np.sqrt(values[:10])
    # Rows come in no fixed order, and an axis may point either way.
    assert np.allclose(np.sort(np.abs(white), axis=0), np.sort(np.abs(expected), axis=0), atol=1e-7)
    exact = ((len(rows) * whole.astype(int) - whole.astype(int).sum(0)) ** 2).sum(1)
    assert sorted(got.deviation[::10]) == sorted(exact)


def test_whitening_without_variance_gives_no_rows(spark):
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).isEmpty()
    assert whitening.whiten(table(spark, ODD_VECTORS)).isEmpty()
    assert whitening.whiten(table(spark, [])).isEmpty()
    line = whitening.whiten(table(spark, [(1, [0.0, 1.0]), (2, [1.0, 1.0])])).collect()
    assert sorted(abs(r["whitened"]) for r in line) == pytest.approx([1, 1])


@pytest.mark.parametrize("values", [np.r_[np.full(20, 5.0), np.full(30, 1.0)], np.r_[1e6, np.linspace(2, 1, 60)], np.ones(40),
                                    np.r_[9.0, 9.0, 4.0, np.zeros(30)]])
def test_repeated_and_distant_eigenvalues_are_all_found(values):
    axes = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    found, vectors = whitening.principal(axes @ np.diag(values) @ axes.T, 32)
    wanted = np.sort(values[values > 0])[::-1][:32]
    assert np.allclose(found, wanted, atol=1e-9 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-7)


def runs_by_hand(words, least):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least, 3 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((start, p, length) for (start, length), p in found.items())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=12), st.integers(1, 9)), max_size=8), st.sampled_from([3, 9, 24]))
def test_runs_match_brute_force(parts, least):
    words = [w for part, times in parts for w in part * times]
    got = periodic_runs.runs(np.array(words, np.int64), least)
    assert [(s, p, n) for s, n, p in got.tolist()] == runs_by_hand(words, least)


def test_long_texts_use_the_same_grids(monkeypatch):
    words = np.r_[np.arange(1, 900), np.tile(np.arange(1, 98), 9), np.ones(60, np.int64), np.arange(1, 500)]
    expected = periodic_runs.runs(words, 24)
    monkeypatch.setattr(periodic_runs, "KEPT_WORDS", 100)
    monkeypatch.setattr(periodic_runs, "AT_ONCE", 500)
    assert periodic_runs.runs(words, 24).tolist() == expected.tolist() and len(expected) == 2


def test_runs_of_documents(spark):
    chorus = "la " * 30
    docs = spark.createDataFrame(
        [(1, "so it goes " + chorus + "\tend", "x"), (2, None, "x"), (3, "", "x"), (4, "é ü ü " * 8, "x"), (4, "é ü ü " * 8, "x"),
         (None, "A a " * 12 + "a b c " * 40, "x")], "doc_id long, text string, runs string")
    got = {(r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect()}
    words = ("A a " * 12 + "a b c " * 40).split()
    last = runs_by_hand(words, 24)
    assert got == {(1, ((3, 30, 1),), "so it goes la end"), (2, (), ""), (3, (), ""), (4, (), "é ü ü " * 7 + "é ü ü"),
                   (None, tuple((s, n, p) for s, p, n in last), "A a a b c")}
    digests = queries.run_digests(docs).where("doc_id is null or doc_id = 1 or doc_id = 2").collect()
    best = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in digests}
    most = max(last, key=lambda r: (Fraction(r[2], r[1]), -r[0]))
    assert best == {1: (1, 3, 30, 1, 30000), 2: (0, None, None, None, None),
                    None: (len(last), most[0], most[2], most[1], 1000 * most[2] // most[1])}


def test_runs_of_no_documents(spark):
    assert queries.run_digests(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
