"""Groups of near copies and the n-gram join against brute force, on small made-up rows."""

import os
import re

import numpy as np
import pytest

from roastline.llm import near_copies, ngram_join, overlaps
from roastline.session import checkpoint_root


def shingle_set(text, size=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def brute_force(rows, percent):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def edited_copies(n=400):
    """Copies of one text with up to seven words changed each; the text itself is not among them."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 5000, 150)]
    rows = []
    for i in range(n):
        words = list(base)
        for at in rng.integers(0, 150, rng.integers(2, 8)):
            words[at] = f"x{rng.integers(0, 40)}"
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("percent, find", [
    (80, lambda d: near_copies.near_copies(d, size=4)), (85, lambda d: ngram_join.ngram_groups(d, size=4, percent=85))], ids=["minhash", "ngrams"])
@pytest.mark.parametrize("block", [overlaps.BLOCK, 5000])
def test_large_groups_of_edited_copies_equal_brute_force(spark, monkeypatch, percent, find, block):
    monkeypatch.setattr(overlaps, "BLOCK", block)
    rows = edited_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = brute_force(rows, percent)
    assert got == want and 1 < len({c for _, c in want.values()}) < len(rows)


def test_ngram_join_equals_brute_force(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs, size=4, percent=85).collect()}
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()], 85)


def test_ngram_join_of_odd_rows(odd_docs, no_docs):
    got = {(r.doc_id, r.n_shingles > 1): r.component_id for r in ngram_join.ngram_groups(odd_docs).collect()}
    assert got[(1, True)] == got[(2, True)] == got[(3, True)] == 1
    assert got[(None, True)] is None and [got[(i, False)] for i in (5, 6, 7, 8)] == [5, 6, 7, 8]
    assert ngram_join.ngram_groups(no_docs).count() == 0


def test_repeated_ids_are_judged_by_their_own_texts(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (5, text), (5, "quite another text of a few words"), (7, "quite another text of a few words")], "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_copies.near_copies(docs).collect())
    assert got == [(1, 1), (5, 1), (5, 5), (7, 5)]


def test_ngram_join_stores_little_of_texts_without_company(spark):
    # Made-up texts of random words, so no two share an n-gram.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(map(str, rng.integers(10**6, 10**7, 3000)))) for i in range(200)]
    folder = os.path.join(checkpoint_root(spark), "work")

    def stored():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)
    before = stored()
    found = ngram_join.ngram_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, 2997, i) for i, _ in rows}
    assert stored() - before < 0.1 * sum(len(t) for _, t in rows)
