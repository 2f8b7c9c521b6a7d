"""MinHash near-dedup with circulant permutations.

One permutation places every shingle on a ring; a second one, read from that place onward,
gives all coordinates of the signature at once.  Texts that share a band of equal coordinates are
compared on their full shingle sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.overlaps import overlap_groups
from roastline.llm.shingles import mixed

RING = 1 << 20
BANDS, ROWS = 32, 4  # a pair of similarity 0.8 shares no band once in twenty million times


@lru_cache(maxsize=1)
def _ring() -> np.ndarray:
    """The second permutation, with its start repeated so that shifts can run over the end."""
    order = np.random.default_rng(11).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:BANDS * ROWS]]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates: for each shift, the least value that the shingles meet on the ring."""
    out = np.full(BANDS * ROWS, RING, np.uint32)
    places = (mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(RING - 1)).astype(np.int64)
    for k in range(0, len(places), 4096):
        np.minimum(out, _ring()[places[k:k + 4096]].min(axis=0), out=out)
    return out


def _bands(shingles: np.ndarray) -> np.ndarray:
    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
    value = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(ROWS):
        value = mixed(value + rows[:, k])
    return value.view(np.int64)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if 100 * intersection >= ``percent`` * union of their sets of
    ``size``-word shingles; ``component_id`` is the smallest id reachable over links and the
    document with that id is kept.  Texts without words, empty or null, are linked with nothing.
    A null id takes no part in links and is kept.  Rows that repeat an id are judged by their own
    texts.  An empty table gives an empty result.
    """
    return (overlap_groups(docs, _bands, size, percent, doc_id, text)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that ``near_copies`` keeps, with all their columns.  An id
    goes with all its rows if the text of any of them is a copy."""
    gone = near_copies(docs, doc_id, text, size, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[doc_id].cast("long") == gone["_gone"], "left_anti")
