"""Text collection operators against brute force on small rows made up here, odd ones included."""

import collections
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest

from stationflow.llm import (contamination, language, minhash_duplicates, pages, repeated_text, secret_scan,
                             subwords, toxicity, vector_duplicates)

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (903, "one two"), (None, "no id here"), (904, "é" * 300)]


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(3)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(800)]


@pytest.fixture(scope="module")
def texts(vocabulary):
    """Random texts, exact copies, copies with changed words, and a passage that several texts share."""
    rng = random.Random(4)
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 300))) for _ in range(60)]
    for i in range(20):
        words = out[i].split()
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=60))
    out += [" ".join(rng.choices(vocabulary, k=40)) + " " + passage + " " + " ".join(rng.choices(vocabulary, k=40)) for _ in range(5)]
    return list(enumerate(out)) + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column that clashes with names used inside the operators.
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, node string")


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_near_duplicate_documents_match_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(sets, links)
    rows = minhash_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(links) > 10


def test_repeated_strings_match_a_count_of_all_strings(docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = collections.Counter(d[p:p + 200] for _, d in data for p in range(len(d) - 199))
    want = collections.Counter()
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        want[i, len(d), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    assert collections.Counter(map(tuple, repeated_text.remove_repeats(docs).collect())) == want


def test_benchmark_items_are_found_also_with_changed_words(spark, vocabulary, docs):
    rng = random.Random(8)
    items = [" ".join(rng.choices(vocabulary, k=35)) for _ in range(12)]
    changed = items[1].split()
    changed[5] = changed[20] = "other"
    held = [(500, "some words before " + items[0] + " and after"), (501, " ".join(changed)), (502, items[2].upper())]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(held, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = contamination.contaminated(more, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(500, 0), (501, 1), (502, 2)}
    assert contamination.contaminated(more, benchmark.limit(0)).count() == 0
    assert contamination.contaminated(more.limit(0), benchmark).count() == 0


def test_known_secrets_are_listed_with_positions_and_redacted(spark):
    # Credentials made up for this test.
    key, random_key = "AKIA" + "ABCDEFGH12345678", "q7Zr9LmX2vKp8TsW4yBn6Hd3"
    rows = [(1, f"é PASSWORD = 'abc123x' then {key}"), (2, "token=short"), (3, "password=token = abcdef12"), (4, None),
            (5, f"private value: {random_key}"), (6, "private value: isinstance_staticmethod"), (7, "secret: " + "0a" * 12)]
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.secrets] for i, r in found.items()}
    assert spans == {1: [("assign", 2, 21), ("access", 28, 48)], 2: [], 3: [], 4: [], 5: [("novel", 15, 39)], 6: [],
                     7: [("assign", 0, 32), ("hex", 8, 32)]}
    clean = secret_scan.redact(secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[1] == "é [ASSIGN]' then [ACCESS]" and texts[7] == "[ASSIGN]" and texts[4] is None and texts[2] == "token=short"


def test_encodings_decode_to_the_text_and_samples_follow_their_probabilities(docs, texts):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    lattice = subwords.Lattice(model)
    rows = subwords.encode(docs, model, samples=3).collect()
    assert len(rows) == len(texts)
    given = dict(texts)
    for r in rows:
        if r.doc_id is None or given[r.doc_id] is None:
            continue
        assert r.exact and r.pieces == lattice.encoder.encode(given[r.doc_id])
        assert all(lattice.decode(np.array(s.pieces, np.int32)) == given[r.doc_id] for s in r.samples)
        assert len({tuple(s.pieces) for s in r.samples}) == len(r.samples)
    pieces, total, first, chance = lattice.encode(["the other one"])[0], 0.0, collections.Counter(), {}
    for seed in range(4000):
        drawn = lattice.sample(pieces, 3, seed)
        first[drawn[0][0].tobytes()] += 1
        chance |= {c.tobytes(): np.exp(p) for c, p, _ in drawn}
        total += sum(np.exp(p) / q for _, p, q in drawn) / 4000
    assert abs(total - 1) < 0.02  # inclusion probabilities give unbiased totals
    assert all(abs(n / 4000 - chance[c]) < 0.03 for c, n in first.items())


def test_every_way_to_write_a_text_is_drawn_with_its_probability():
    lattice = subwords.Lattice(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    ids = {p: i for i, p in enumerate(lattice.spelt) if not lattice.encoder.is_byte(i) and i > 2}

    def ways(left):  # log-weight of each segmentation, by its pieces
        if not left:
            return {(): 0.0}
        heads = {left[:k]: (ids[left[:k]],) for k in range(1, len(left) + 1) if left[:k] in ids}
        if not any(len(x.decode("utf-8", "replace")) == 1 for x in heads):  # this character is no piece
            heads[left[0].to_bytes()] = (int(lattice.bytes[left[0]]),)
        weight = lambda x, i: 0 if 0x80 <= x[0] < 0xC0 else lattice.weight[-1] if lattice.encoder.is_byte(i) else lattice.weight[i]
        return {i + rest: weight(x, i[0]) + w for x, i in heads.items() for rest, w in ways(left[len(x):]).items()}

    for text in ("other", "the on", " a  b ", "né\n梦x", "\U0001F9FFab"):
        want = ways(b" " + text.encode())
        whole = np.logaddexp.reduce(list(want.values()))
        found = {tuple(x.tolist()): p for x, p, _ in lattice.sample(lattice.encode([text])[0], len(want) + 1, 7)}
        assert found.keys() == want.keys()
        assert all(abs(found[x] - want[x] + whole) < 1e-5 for x in want)


def test_languages_and_toxicity_on_held_out_rows(spark, vocabulary):
    rng = random.Random(9)
    pools = {"aa": vocabulary[:200], "bb": [w.translate(str.maketrans("abcdefghijklmnop", "qrstuvwxyzklmnop")) for w in vocabulary[:200]]}
    rows = [(i, " ".join(rng.choices(pools[lang], k=60)), lang) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", None), (902, "", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id < 150"))).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[150:]) >= 148
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}
    toxic = {i: i % 4 == 0 for i in range(300)}
    texts = spark.createDataFrame([(i, t + (" vilest word" if toxic[i] else "")) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(toxic[i])) for i in range(200)], "doc_id long, low long, toxic long")
    rated = {r.doc_id: r.toxic for r in toxicity.rate(texts, toxicity.train(texts, labels, ["low", "toxic"])).collect()}
    assert all((rated[i] >= 0.5) == toxic[i] for i in range(200, 300)) and rated[900] < 0.5


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li><a>Menu</a></ul></nav>
      <article><h1>A &amp; B</h1><p>One
      <b>two</b>.<br>Three<div class="ad">Buy this now</div><script>var x="</p>"</script><p>Yes.</p>
      <section class="comments"><p>I disagree with all of it, as I have said many times before.</p></section></article>
      <aside>See also</aside><form>Mail <input></form><footer>&copy; us</footer></body></html>"""
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", "<!-- open")]
    found = {r.page_id: r for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A & B\nOne two. Three\nYes." and found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 4)] == [""] * 3


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 16))
    rows = [x.tolist() for x in [*base, *(base[:60] + 0.2 * rng.standard_normal((60, 16))), *base[:10], *(base[:5] * 3)]]
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    want = components(range(len(rows)), zip(*np.nonzero(np.triu(near)), strict=True))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vector_duplicates.near_duplicates(frame).collect()}
    assert len(found) == len(rows) + len(odd)
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.98 * near.sum()
    assert sum(found[i].component_id != want[i] for i in range(len(rows))) <= 2
    assert all(found[len(rows) + k].n_links == 0 and found[len(rows) + k].kept for k in range(len(odd)))
