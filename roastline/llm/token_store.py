"""Token ids stored as directly addressable codes.

An id is split into chunks of eight bits.  Level 0 holds every id's lowest chunk, level 1 the next
chunk of those ids that have one, and so on.  A bitmap per level says which ids go on, and a rank
directory counts its bits up to every 512th, so any id is found with one small count per level and
no block is ever decoded.

A stored table has one row per segment: documents in ascending id order, where each ends, and the
codes.  Segments are ordered by (``part``, ``segment``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastline.llm.tokens import definition, encoder

BLOCK = 512
SEGMENT = 1_000_000  # ids, about
SCHEMA = "part int, segment int, n_ids long, doc_ids array<long>, ends array<long>, codes binary"


def encode(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids to codes: for each level the number of chunks, chunks, bitmap and ranks."""
    out, left = [], np.asarray(ids, "<u4")
    while True:
        more = left > 255
        bits = np.packbits(more, bitorder="little")
        per_block = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype="<u4") if len(more) else np.zeros(0, "<u4")
        ranks = np.concatenate([np.zeros(1, "<u4"), np.cumsum(per_block, dtype="<u4")])
        out += [np.array([len(left)], "<u8").tobytes(), left.astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()]
        if not more.any():
            return b"".join(out)
        left = left[more] >> np.uint32(8)


class Codes:
    """Read access to encoded ids."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + 8 + n)
            ranks = np.frombuffer(data, "<u4", -(-n // BLOCK) + 1, at + 8 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + len(bits) + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, i: int) -> int:
        """How many of the first ``i`` chunks of a level go on."""
        _, bits, ranks = self.levels[level]
        begin = i // BLOCK * BLOCK
        return int(ranks[i // BLOCK]) + int(np.unpackbits(bits[begin // 8:-(-i // 8)], bitorder="little")[:i - begin].sum())

    def __getitem__(self, i: int) -> int:
        """The i-th id."""
        return int(self.slice(i, i + 1)[0])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        out = np.zeros(stop - start, np.uint32)
        where = np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            out[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            goes_on = np.unpackbits(bits[start // 8:-(-stop // 8)], bitorder="little")[start % 8:start % 8 + stop - start].astype(bool)
            where = where[goes_on]
            if not len(where):
                break
            start = self._rank(level, start)
            stop = start + len(where)
        return out


def _segments(source: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, segment, docs, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pd.DataFrame:
            ends = np.cumsum([len(x) // 4 for x in ids])
            codes = encode(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({"part": [part], "segment": [segment], "n_ids": [int(ends[-1])], "doc_ids": [docs], "ends": [ends], "codes": [codes]})
        for batch in batches:
            numbers = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for begin in range(0, len(batch), 500):
                texts = batch["text"].iloc[begin:begin + 500].tolist()
                for doc_id, found in zip(numbers[begin:], encoder(source).encode(texts)):
                    docs.append(doc_id)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= SEGMENT:
                        yield row()
                        segment, docs, ids, size = segment + 1, [], [], 0
        if docs:
            yield row()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and store the ids at ``path`` in ascending id order.

    Null texts count as empty; rows that repeat an id are all stored, ordered by their texts; null ids come
    first; an empty table stores an empty one.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = plain.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    ordered.mapInPandas(_segments(definition(tokenizer_file), end_id), SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            codes, begins = Codes(row.codes), np.concatenate([[0], row.ends[:-1]]).astype(int)
            yield pd.DataFrame({
                "part": row.part, "segment": row.segment, "doc_id": pd.array(row.doc_ids, "Int64"), "begin": begins, "n_tokens": row.ends - begins,
                "ids_crc32": [zlib.crc32(codes.slice(a, int(b)).astype("<u4").tobytes()) for a, b in zip(begins, row.ends)]})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What a stored table holds, by document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("in_part"))  # one row per file
    parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("parts_before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    before = sizes.withColumn("within", within).join(parts, "part").select("part", "segment", (F.col("within") + F.col("parts_before")).alias("before"))
    found = stored.mapInPandas(_documents, "part int, segment int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(before, ["part", "segment"]).select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
