"""Nearest neighbours by inner product, found by comparing every query with every vector.

Vectors without strong structure cannot be narrowed down by an index: windows on projections lose
neighbours unless together they hold about the whole table.  So nothing is left out.  The vectors
are dealt into ranges by a hash of their ids and the queries into blocks; each pair of a range and a
block is one matrix product, and the best of all ranges are ranked again.

Work grows with the number of queries times the number of vectors; memory per task does not grow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 16384  # queries that meet a range in one task
AT_ONCE = 256  # queries in one matrix product


def _best(near: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Where the scores are that can be among the best ``k`` ids; ids may repeat."""
    n = k
    while True:
        least = np.partition(near, len(near) - n)[len(near) - n] if len(near) > n else -np.inf
        if least == -np.inf:
            return np.flatnonzero(near > -np.inf)
        best = np.flatnonzero(near >= least - 1e-9 * abs(least))
        if len(np.unique(own[best])) >= k:
            return best
        n *= 2


def _search(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype(float)
        ids, asks = rows["vec_id"].to_numpy(), rows["asks"].to_numpy(bool)
        found, own, wanted, asking = vectors[~asks], ids[~asks], vectors[asks], ids[asks]
        out = []
        for start in range(0, len(wanted) if len(found) else 0, AT_ONCE):
            for at, near in enumerate(wanted[start:start + AT_ONCE] @ found.T, start):
                near[own == asking[at]] = -np.inf
                best = _best(near, own, k)
                exact = (found[best] * wanted[at]).sum(axis=1)  # equal vectors get equal scores
                order = np.lexsort((own[best], -exact))
                order = order[np.sort(np.unique(own[best][order], return_index=True)[1])[:k]]
                out.append(pd.DataFrame({"query_id": asking[at], "vec_id": own[best][order], "score": exact[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            range_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors, by inner product, of each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id and a query never
    finds its own id.  Null ids and vectors that are null, empty, zero or hold a null or non-finite component
    take no part; only vectors of equal length are compared.  Rows that repeat an id count once, with their best
    score.  An empty table gives an empty result.  About ``range_rows`` vectors are searched at once.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    plain = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
             .where(F.col("vec_id").isNotNull() & sound))
    rows, queries = plain.agg(F.count("*"), F.count_if("asks")).first()

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    ranges, blocks = 1 + rows // range_rows, 1 + queries // BLOCK_QUERIES
    found = plain.select(F.size("vector").alias("length"), dealt(ranges).alias("range"), each(blocks).alias("block"), "vec_id", "vector", F.lit(False).alias("asks"))
    asked = plain.where("asks").select(F.size("vector").alias("length"), each(ranges).alias("range"), dealt(blocks).alias("block"), "vec_id", "vector", "asks")
    hits = (found.unionByName(asked).groupBy("length", "range", "block").applyInPandas(_search(k), "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
