"""Phrases, spelling variants and near vectors against plain versions that compare everything, on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import collocations, near_vectors, spelling_variants
from panelkit.llm.double_array import DoubleArrayTrie


def small(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_trie_takes_exactly_its_transitions():
    rng = np.random.default_rng(2)
    cells = np.unique(rng.zipf(1.3, (4000, 2)) % 900 + 1, axis=0)
    trie = DoubleArrayTrie(cells[:, 0], cells[:, 1], np.arange(1, len(cells) + 1))
    asked = rng.integers(0, 1000, (50_000, 2))
    known = {tuple(c): i for i, c in enumerate(cells.tolist(), 1)}
    assert trie.advance(asked[:, 0], asked[:, 1]).tolist() == [known.get(tuple(a), 0) for a in asked.tolist()]
    assert (trie.advance(cells[:, 0], cells[:, 1]) == np.arange(1, len(cells) + 1)).all()


def test_trie_stays_small_when_many_states_have_many_symbols():
    rng = np.random.default_rng(3)
    symbols = np.concatenate([rng.choice(5000, 500, replace=False) + 1 for _ in range(100)])
    states = np.repeat(np.arange(1, 101), 500)
    trie = DoubleArrayTrie(states, symbols, np.arange(1, len(states) + 1))
    assert len(trie.target) <= 4 * len(states)
    assert (trie.advance(states, symbols) == np.arange(1, len(states) + 1)).all()


def plain_collocations(rows, least, top):
    counts, out = {}, set()
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            of.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n, ranked = sum(a for p, a in f.items() if len(p) == 1), []
        longer = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in longer.items():
            if any(100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in longer.items() if len(q) > len(p)):
                continue
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def talk():
    """Invented texts over few words, so that phrases repeat; with nulls, odd spaces and repeated rows."""
    rng = random.Random(5)
    phrases = ["new york city", "New York", "city hall", "of the", "the the the", "é漢 x"]
    line = lambda: " ".join(rng.choice(phrases) if rng.random() < 0.4 else rng.choice("abcdefg") for _ in range(rng.randint(0, 25)))
    rows = [(line() + rng.choice([".", "  ", "\t", "\r\n", "? "]) + line(), rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    return [*rows, rows[0], rows[0], (None, "en"), ("", None), (None, None), ("x " * 5000, "en")]


@pytest.mark.parametrize("block", [2_000_000, 5])
def test_collocations_equal_a_plain_count(spark, talk, monkeypatch, block):
    monkeypatch.setattr(collocations, "MOST_PHRASES", block)
    monkeypatch.setattr(collocations, "PLACES", 1000)
    docs = spark.createDataFrame([(*row, "kept") for row in talk], "text string, lang string, numbers string").repartition(3)
    found = [tuple(r) for r in collocations.collocations(docs, top=12, least=8).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(talk, 8, 12)


def test_places_of_phrases_keep_a_row_for_each_text(spark):
    """However many texts a task reads, it takes their places a few texts at a time."""
    places = spark.createDataFrame([(np.array([1, 2, 0, 3, 0], np.int32).tobytes(),)] * 40 + [(np.zeros(1, np.int32).tobytes(),)], "numbers binary").coalesce(1)
    phrases = spark.createDataFrame([(1, 2, 7)], "parent int, word int, id int")
    rows = collocations.advanced(places, phrases, 1, 2).collect()
    assert [np.frombuffer(r.numbers, np.int32).tolist() for r in rows] == [[1, 2, 0]] * 40
    assert [np.frombuffer(r.states, np.int32).tolist() for r in rows] == [[7, 0, 0]] * 40


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", small(t)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(around[w]), counts.get(form.get(w))))
    return out


@pytest.mark.parametrize("blocks", [8_000_000, 1])
def test_variants_equal_comparing_all_words(spark, monkeypatch, blocks):
    """A filter of one block lets nearly all edits pass; the join then finds the same pairs."""
    monkeypatch.setattr(spelling_variants, "MOST_BLOCKS", blocks)
    rng, words = random.Random(8), []
    for start in ("letter", "Straße", "aaaaaaa", "bookkeeper", "àéîõüÿ"):
        word, n = start, 700
        while n >= 4:  # chains of ever rarer words, one error apart
            words += [word] * n
            i, n = rng.randrange(len(word)), n // rng.choice([2, 6])
            word = rng.choice([word[:i] + rng.choice("abeßé") + word[i + rng.randint(0, 1) :], word[:i] + word[i + 1 :]])
    rng.shuffle(words)
    texts = [None, "", "short", "z" * 20_000, *[" ".join(words[i : i + 40]) + rng.choice(["", "1", "."]) for i in range(0, len(words), 40)]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    found = [tuple(r) for r in spelling_variants.spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_variants(texts)
    assert any(form and form != root for _, form, root, *_ in found)


def test_no_texts_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([(None,)], "text string")).collect() == []


@pytest.mark.parametrize("block", [2048, 7])
def test_near_vectors_equal_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = []
    for size in (1, 1, 2, 5, 30):  # families around one direction, some links just above the limit and some below
        centre = rng.normal(size=24)
        vectors += [centre + rng.normal(size=24) * rng.uniform(0, 0.35) for _ in range(size)]
    vectors += [*rng.normal(size=(60, 24)), vectors[3], 2 * vectors[3], np.zeros(24), np.full(24, np.nan), np.ones(2), np.ones(2)]
    rows = [(i, v.tolist(), int(i % 9 == 0)) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [], 1), (1002, [None, 1.0], 1), (1003, rows[5][1], None), (1004, [float("inf")] * 24, 0)]
    expected = {i: (0, i) for i, *_ in rows}
    for label in (0, 1):
        same = [(i, np.array(v)) for i, v, at in rows if at == label and v and None not in v and np.isfinite(v).all() and any(v)]
        linked = np.array([[i != j and len(a) == len(b) and a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b) for j, b in same] for i, a in same])
        ids = np.array([i for i, _ in same])
        for i, n, low in zip(ids.tolist(), linked.sum(axis=1).tolist(), near_vectors.smallest_reachable(linked, ids).tolist(), strict=True):
            expected[i] = (n, low)
    table = spark.createDataFrame([(*row, "kept") for row in rows], "vec_id long, embedding array<double>, label int, root string").repartition(3)
    found = near_vectors.near_vectors(table).collect()
    assert len(found) == len(rows) and {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_vectors(empty).collect() == []
