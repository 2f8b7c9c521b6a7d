"""Best-fit packing of documents into training sequences, planned on counts.

Only the number of pieces per length reaches the planner, at most one number per possible
length however large the corpus is.  It fills sequences best-fit, longest pieces first, in whole
groups of equal sequences.  Pieces then take the planned places by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.llm.store import saved
from roastline.llm.tokens import definition, encoder

RANKED = 200_000  # pieces of a length that one task ranks, about


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: (length, first rank, number, first sequence, offset)."""
    groups: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, number) of equally filled ones
    rooms: list[int] = []
    places, fresh = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = groups[room].pop()
                if number > left:
                    groups[room].append((first + left, number - left))
                if not groups[room]:
                    del groups[room], rooms[at]
            else:  # as many new sequences as hold the rest, each filled with this length
                room, first, number = capacity, fresh, -(-left // (capacity // length))
                fresh += number
            taken = min(number, left)
            places.append((length, rank, taken, first, capacity - room))
            rank, left = rank + taken, left - taken
            for begin, size, free in ((first, taken, room - length), (first + taken, number - taken if room == capacity else 0, room)):
                if size and free:
                    if free not in groups:
                        groups[free] = []
                        insort(rooms, free)
                    groups[free].append((begin, size))
    return places


def _pieces(source: str, end_id: int, capacity: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(source).encode(batch["text"].tolist())):
                ids += end
                total = len(ids) // 4
                cuts = list(range(total % capacity or capacity, total + 1, capacity))
                rows += [(doc_id, k, b - a, a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip([0, *cuts], cuts))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "length", "start", "ids_crc32"]).astype({"doc_id": batch["doc_id"].dtype})
    return run


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document, ended by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (checksum of its ids),
    ``sequence_id`` and ``offset``.  Only documents over ``capacity`` are cut; of their pieces only the first may be
    shorter.  Null and empty texts hold just the end id; repeated rows and null ids are packed like any other; an
    empty table gives an empty result.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = saved(plain.mapInPandas(_pieces(definition(tokenizer_file), end_id, capacity),
                                     "doc_id long, piece int, length long, start long, ids_crc32 long"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(plan(counts, capacity), "length long, from long, number long, first long, offset long")
    # A length may be that of very many copies: rank it in slices and add up the slices before.
    slices = 1 + max(counts.values(), default=0) // RANKED
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = (sliced.groupBy("length", "slice").count()
              .select("length", "slice", (F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col("count")).alias("before")))
    ranked = (sliced.withColumn("nth", F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")))
              .join(before, ["length", "slice"]).withColumn("rank", F.col("before") + F.col("nth") - 1))
    # The plan's size depends on the capacity alone.
    return (ranked.join(F.broadcast(places), "length").where((F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("from") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank") - F.col("from")).alias("sequence_id"), "offset"))
