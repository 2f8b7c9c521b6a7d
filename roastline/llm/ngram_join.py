"""Jaccard join on word n-grams as a sparse product of documents by n-grams.

Two sets that overlap enough must share some n-grams among the first of each, in any order that holds for
all sets; how many follows from their sizes.  With rare n-grams first, texts that share only common phrases or a
passage never meet.  Those that do are multiplied block by block: the product holds the overlap of every pair, and
pairs below the bound that their two sizes give are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.overlaps import overlap_groups
from roastline.llm.shingles import shingle_sets

COUNTERS, CHUNK = 1 << 18, 1 << 12
EXTRA = 20  # one in twenty n-grams is listed beyond the fewest, so linked sets share that many more


def _counted(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"], size)])
            total += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"chunk": range(COUNTERS // CHUNK), "counts": list(total.reshape(-1, CHUNK))})
    return run


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"chunk": rows["chunk"][:1], "counts": [np.sum(rows["counts"].to_list(), axis=0)]})


def commonness(docs: DataFrame, size: int, text: str = "text") -> np.ndarray:
    """How common n-grams are, as the binary logarithm of the count that all n-grams with the same low bits share.

    The table has a fixed size, however large the corpus is.
    """
    counted = docs.select(docs[text].alias("text")).mapInPandas(_counted(size), "chunk int, counts array<long>")
    chunks = counted.groupBy("chunk").applyInPandas(_added, "chunk int, counts array<long>").collect()
    total = np.zeros((COUNTERS // CHUNK, CHUNK), np.int64)
    for row in chunks:
        total[row["chunk"]] = row["counts"]
    return np.log2(total.ravel() + 1).astype(np.uint8)


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link if 100 * intersection >= ``percent`` * union of their sets of ``size``-word n-grams, and no
    link is missed; ``component_id`` is the smallest id reachable over links.  A text with fewer words has one n-gram
    of all its words.  Texts without words, empty or null, link with nothing, and neither do rows with a null id, whose
    ``component_id`` is null.  Rows that repeat an id are judged by their own texts.  An empty table gives an empty result.
    """
    common = commonness(docs, size, text)

    def rarest(shingles: np.ndarray) -> np.ndarray:
        kept = len(shingles) + percent * len(shingles) // -100 + 1 + len(shingles) // EXTRA
        order = np.lexsort((shingles, common[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
        return shingles[order[:kept]].view(np.int64)
    return overlap_groups(docs, rarest, size, percent, doc_id, text, least=lambda n: 1 + F.floor(n / EXTRA))
