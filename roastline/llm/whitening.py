"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed.  Each step multiplies X with one
small vector and its transpose with the result, in a single pass over the stored blocks.  The left vectors, one
number per row, are never stored: each is X times a small vector that the driver holds, so the overlaps that full
reorthogonalisation removes follow from products already made.  The singular vectors of the small bidiagonal
matrix then give the components and their deviations.

Entries are whole numbers (embeddings scaled and rounded by the caller), so sums are exact and the
centred entries are right to the last bit wherever the mean lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.store import saved

ROWS = 4096  # vectors in a stored block
EXACT = 1e-14  # relative size below which a length counts as zero


@dataclass(frozen=True)
class Whitening:
    """What the fit found: number of vectors, sums per dimension, components as columns, and their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` minus the mean."""
        return (vectors * self.n - self.sums) / self.n

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """The centred vectors along each component, in units of its deviation."""
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def squared_distances(self, vectors: np.ndarray) -> list[Decimal]:
        """Exact squared distances of ``n`` times each vector from the sums."""
        return [Decimal(sum(map(mul, row, row))) for row in (vectors * self.n - self.sums).tolist()]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin in range(0, len(batch), ROWS):
            part = np.stack(batch["vector"].iloc[begin:begin + ROWS].to_numpy()).astype("<i8")
            yield pd.DataFrame({"vectors": [part.tobytes()]})


def _summed(blocks: DataFrame, width: int, length: int, each: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``each`` (an array of ``length`` numbers) over all blocks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length)
        for batch in batches:
            for data in batch["vectors"]:
                total += each(np.frombuffer(data, "<i8").reshape(-1, width))
        yield pd.DataFrame({"at": range(length), "part": total})
    out = np.zeros(length)
    for row in blocks.mapInPandas(run, "at int, part double").groupBy("at").agg(F.sum("part").alias("part")).collect():
        out[row["at"]] = row["part"]
    return out


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # twice is enough
        for other in basis:
            vector = vector - (other @ vector) * other
    return vector


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, wanted: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and singular values of X, largest first, at least ``wanted`` where X has as many.

    ``product(q)`` gives the transpose of X times Xq, and the length of Xq.  ``scale`` is the Frobenius norm of X.  Ends as
    soon as the wanted triplets are exact to double precision, at the latest after ``width`` steps.
    """
    random = np.random.default_rng(13)
    right: list[np.ndarray] = []
    made: list[np.ndarray] = []  # the small vectors that X turns into left vectors
    back: list[np.ndarray] = []  # the transpose of X times each left vector
    diagonal, above = [], []
    while True:
        if not above or above[-1] == 0:  # a start, or a closed subspace: go on in a fresh direction
            v = _orthogonal(random.standard_normal(width), right)
            v = _orthogonal(v / np.linalg.norm(v), right)
        v = v / np.linalg.norm(v)
        right.append(v)
        # The overlap of Xv with a left vector u is the overlap of v with the transpose of X times u.
        q = v - sum((w @ v) * p for w, p in zip(back, made))
        w, length = product(q)
        alpha = length if length > EXACT * scale else 0.0
        diagonal.append(alpha)
        made.append(q / alpha if alpha else np.zeros(width))
        back.append(w / alpha if alpha else np.zeros(width))
        v = _orthogonal(back[-1], right)
        beta = float(np.linalg.norm(v))
        above.append(beta if beta > EXACT * scale else 0.0)
        left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
        settled = above[-1] * np.abs(left[-1, :wanted]) <= EXACT * scale
        # A closed subspace may hide equal values outside it, so only an open one may end early.
        if len(right) == width or (above[-1] and len(right) >= 2 * wanted and settled.all()):
            return np.stack(right, axis=1) @ turned.T, values


def fit(blocks: DataFrame, n: int, sums: list[int], wanted: int) -> Whitening:
    """The ``wanted`` directions of largest variance; those without any variance are left out."""
    width = len(sums)
    start = Whitening(n, np.array(sums, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)
    total = float(_summed(blocks, width, 1, lambda x: np.array([(start.centred(x)**2).sum()]))[0])

    def product(q: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            rows = start.centred(x)
            u = rows @ q
            return np.append(rows.T @ u, u @ u)
        found = _summed(blocks, width, width + 1, both)
        return found[:-1], float(np.sqrt(found[-1]))
    if not total:
        return start
    vectors, values = bidiagonalise(product, width, min(wanted, width), total**0.5)
    sound = np.flatnonzero(values > 1e-7 * values[0])[:wanted]
    return Whitening(n, start.sums, vectors[:, sound], values[sound]**2 / n, total / n)


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", wanted: int = 32) -> DataFrame:
    """Whiten vectors of whole numbers; the fit uses all of them.

    Returns per vector ``vec_id``, ``n`` (vectors in the fit), ``deviation`` (exact squared distance of n times the vector
    from the sums), ``whitened`` (one number per component, largest variance first), ``explained`` (each component's share of
    the variance) and ``identity_error`` (largest entry of the whitened vectors' covariance minus the identity, by size).
    Null vectors and vectors that hold a null take no part.  If lengths differ, only the most frequent length does, the
    shorter one in a tie.  Without any variance there are no components.  Repeated rows count as often as they occur; an
    empty table gives an empty result.
    """
    sound = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    lengths = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, n = lengths or (1, 0)
    rows = saved(sound.where(F.size("vector") == width), "vectors")
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    sums = [r["total"] for r in rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total")).orderBy("at").collect()]
    blocks = saved(rows.select("vector").mapInPandas(_blocks, "vectors binary"), "blocks")
    model = fit(blocks, n, sums, wanted)
    k = len(model.variances)

    def spread(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return np.append(white.T @ white, white.sum(axis=0))
    seen = _summed(blocks, width, k * k + k, spread) / n if k else np.zeros(0)
    error = float(np.abs(seen[:k * k].reshape(k, k) - np.outer(seen[k * k:], seen[k * k:]) - np.eye(k)).max()) if k else 0.0
    shares = model.variances / model.total_variance if k else model.variances

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["vector"].to_numpy()).astype(np.int64) if len(batch) else np.zeros((0, width), np.int64)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "n": n, "deviation": model.squared_distances(x), "whitened": list(model.whiten(x)),
                                "explained": [shares] * len(x), "identity_error": error})
    return rows.mapInPandas(run, schema)


def whole_numbers(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * x) + offset`` for every entry; null where an entry is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")) + offset))
