"""Quiz statistics against plain counts, and ratings against a dense solution."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from roastline.operators import ratings
from roastline.operators.ratings import SCALE, rate


def exact_ratings(matches):
    """Newton's method on the full matrix."""
    names = sorted({("l", m[0]) for m in matches} | {("r", m[1]) for m in matches})
    at = {k: i for i, k in enumerate(names)}
    z, prior = np.zeros(len(names)), 1 / (350 * SCALE) ** 2
    for _ in range(60):
        g, h = prior * z, prior * np.eye(len(names))
        for a, b, n, wins in matches:
            i, j = at["l", a], at["r", b]
            c = 1 / (1 + np.exp(z[j] - z[i]))
            g[i] -= wins - n * c
            g[j] += wins - n * c
            w = n * c * (1 - c)
            h[i, i] += w
            h[j, j] += w
            h[i, j] -= w
            h[j, i] -= w
        step = np.linalg.solve(h, g)
        z -= step * min(1, 1 / max(abs(step).max(), 1e-9))
    return {k: 1500 + z[i] / SCALE for k, i in at.items()}


def test_ratings_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    # Made-up matches: one busy player, one who always wins, and two groups that never meet.
    matches = [(0, q, 40, int(rng.integers(41))) for q in range(20)] + [(1, q, 30, 30) for q in range(20)]
    matches += [(p, int(q), 1, int(rng.random() < 0.3 + p / 60)) for p in range(2, 30) for q in rng.choice(20, 6, replace=False)]
    matches += [(p, 100 + p % 2, 2, p % 3) for p in range(50, 54)]
    players, questions = rate(spark.createDataFrame(matches, "left bigint, right bigint, n bigint, wins bigint"))
    got = {("l", r.left): r.rating for r in players.collect()} | {("r", r.right): r.rating for r in questions.collect()}
    want = exact_ratings(matches)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 0.5


def test_steps_store_keys_and_not_matches(spark, monkeypatch, tmp_path):
    """Several blocks, one of them too small for the matches of test 0."""
    monkeypatch.setattr(ratings, "BLOCK", 150)
    monkeypatch.setattr(ratings, "work_dir", lambda spark, name: str(tmp_path / name))
    rng = np.random.default_rng(5)
    # Made-up matches: everyone took test 0, and half of the players each other test.
    matches = [(p, (t, q), 1, int(rng.random() < 0.2 + p / 60)) for t in range(4) for q in range(8) for p in range(40) if t == 0 or (p + t) % 2]
    players, questions = rate(spark.createDataFrame(matches, "left bigint, right struct<test: bigint, question: bigint>, n bigint, wins bigint"), near="right.test")
    got = {("l", r.left): r.rating for r in players.collect()} | {("r", tuple(r.right)): r.rating for r in questions.collect()}
    want = exact_ratings(matches)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 0.5
    tables = {f.parent for f in tmp_path.rglob("*.parquet")}
    assert tables and max(sum(pq.read_metadata(f).num_rows for f in t.glob("*.parquet")) for t in tables) <= 40


def test_no_matches_give_no_ratings(spark):
    players, questions = rate(spark.createDataFrame([], "left bigint, right bigint, n bigint, wins bigint"))
    assert players.isEmpty() and questions.isEmpty()
