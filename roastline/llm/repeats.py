"""Removal of long byte strings that an earlier document holds, found by hashed anchors.

Suffixes are not sorted.  Each string of ``LENGTH`` bytes has an anchor, the place of its least
hashed ``GRAM``-byte gram, and equal strings have equal anchors.  All strings that share one anchor place
form a stretch, so a batch is known by a sorted array of its anchors: about one entry for 15 bytes of text.

Batches are spread over buckets by gram.  In a bucket, new arrays are merged with levels of about their own
size, so an entry moves a logarithmic number of times.  A stretch that an earlier document holds whole is
decided at once.  Where stretches around one gram differ, their single strings are matched in a second
round, which ends long matches at the exact byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.shingles import mixed
from roastline.llm.store import saved

LENGTH, GRAM = 50, 24
BATCH = 2_000_000  # bytes of text in a batch
BUCKET = 16_000_000  # bytes of text for each bucket of the index
_BASE = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


def _window_hashes(letters: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes, by doubling."""
    base, size, whole, done = _BASE, 1, letters, None
    parts = []
    while True:
        if width & size:
            parts.append((size, whole, base))
        if size * 2 > width:
            break
        whole = whole[:-size] * np.uint64(base) + whole[size:]
        base, size = base * base % 2**64, size * 2
    length, done, _ = parts.pop()
    while parts:
        size, tail, factor = parts.pop()
        n = len(letters) - length - size + 1
        done = done[:n] * np.uint64(factor) + tail[length:length + n]
        length += size
    return mixed(done)


class Batch:
    """The anchors of some documents: where each stretch begins and ends, its gram, its hash and its document."""

    def __init__(self, doc_ids: np.ndarray, texts: list[bytes]):
        self.texts, self.doc_ids = texts, doc_ids
        grams, stretches, begins, ends, owners, strings = [], [], [], [], [], []
        for k, text in enumerate(texts):
            self_strings = np.zeros(0, np.uint64)
            if len(text) >= LENGTH:
                letters = _LETTER[np.frombuffer(text, np.uint8)]
                least = _window_hashes(letters, GRAM)
                span, size = LENGTH - GRAM + 1, 1
                while size * 2 <= span:
                    least, size = np.minimum(least[:-size], least[size:]), size * 2
                least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
                begin = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                self_strings = _window_hashes(letters, LENGTH)
                # A stretch is known by its strings in order.
                order = np.arange(len(least), dtype=np.uint64) - np.repeat(begin, np.diff(np.append(begin, len(least)))).astype(np.uint64)
                grams.append(least[begin])
                stretches.append(np.add.reduceat(mixed(self_strings + order * np.uint64(_BASE)), begin))
                begins.append(begin)
                ends.append(np.append(begin[1:], len(least)))
                owners.append(np.full(len(begin), k))
            strings.append(self_strings)
        join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
        self.grams, self.stretches = join(grams, np.uint64), join(stretches, np.uint64)
        self.begins, self.ends, self.owners = join(begins, np.int64), join(ends, np.int64), join(owners, np.int64)
        self.strings = strings

    def docs(self) -> np.ndarray:
        return self.doc_ids[self.owners]

    def singles(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, owner and place of every single string in the chosen stretches."""
        counts = self.ends[chosen] - self.begins[chosen]
        owner = np.repeat(self.owners[chosen], counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(self.begins[chosen], counts)
        base = np.concatenate([[0], np.cumsum([len(s) for s in self.strings])])
        flat = np.concatenate(self.strings) if self.strings else np.zeros(0, np.uint64)
        return flat[base[owner] + place], owner, place


def _later(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have an equal key in a smaller document."""
    order = np.lexsort((docs, keys))
    first = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(keys)]
    least = docs[order][first][np.cumsum(first) - 1]
    out = np.zeros(len(keys), bool)
    out[order] = docs[order] > least
    return out


class Levels:
    """Sorted arrays of (gram, stretch, document, source), each well over the next one's size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, array: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) <= 2 * len(array):
            array = self._merged(self.levels.pop(), array)
        self.levels.append(array)

    @staticmethod
    def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = np.concatenate([a, b], axis=0)
        return both[np.argsort(both[:, 0], kind="stable")]  # two sorted runs: one merge pass

    def all(self) -> np.ndarray:
        while len(self.levels) > 1:
            self.levels.append(self._merged(self.levels.pop(), self.levels.pop()))
        return self.levels[0] if self.levels else np.zeros((0, 4), np.int64)


def _match(rows: pd.DataFrame) -> pd.DataFrame:
    """Per batch and bucket a mark for each entry: 1 if an earlier document has the whole stretch,
    2 if the gram also stands in other stretches, else 0."""
    family, sizes = Levels(), []
    for k, row in enumerate(rows.itertuples()):
        n = len(row.grams)
        family.add(np.column_stack([row.grams, row.stretches, np.asarray(row.docs), (k << 40) + np.arange(n)]))
        sizes.append(n)
    grams, stretches, docs, source = family.all().T
    marks = _later(stretches, docs).astype(np.uint8)
    new = np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)]
    if len(grams):
        at, group = np.flatnonzero(new), np.cumsum(new) - 1
        differ = np.minimum.reduceat(stretches, at) != np.maximum.reduceat(stretches, at)
        spread = np.minimum.reduceat(docs, at) != np.maximum.reduceat(docs, at)
        marks[(differ & spread)[group] & (marks == 0)] = 2
    out = np.zeros(sum(sizes), np.uint8)
    begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    out[begins[source >> 40] + (source & ((1 << 40) - 1))] = marks
    return pd.DataFrame({"batch": rows["batch"], "bucket": rows["bucket"], "marks": [out[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]})


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries ordered by bucket, then key, and where each bucket begins."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((keys.view(np.int64), bucket))
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _entries(batch: Batch, buckets: int):
    """The entries that go to the index, by bucket; of equal stretches in a batch only the first document's."""
    sent = np.flatnonzero(~_later(batch.stretches, batch.docs()))
    order, bounds = _dealt(batch.grams[sent], buckets)
    return sent[order], bounds


def _singles(batch: Batch, marks: np.ndarray, buckets: int):
    """As ``_entries``, for single strings of the stretches marked 2; also those that the batch itself decides."""
    keys, owner, place = batch.singles(np.flatnonzero(marks == 2))
    later = _later(keys, batch.doc_ids[owner])
    sent = np.flatnonzero(~later)
    order, bounds = _dealt(keys[sent], buckets)
    return keys, owner, place, later, sent[order], bounds


def _collected(batch: Batch, found: list, buckets: int) -> np.ndarray:
    """The marks of all stretches of a batch, from those of its buckets."""
    sent, bounds = _entries(batch, buckets)
    marks = _later(batch.stretches, batch.docs()).astype(np.uint8)
    for x in found:
        marks[sent[bounds[x["bucket"]]:bounds[x["bucket"] + 1]]] = np.frombuffer(x["marks"], np.uint8)
    return marks


def _listed(found) -> list:
    """A batch without entries has no marks."""
    return [] if found is None else found


def _rows(batch: int, bounds: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    used = np.flatnonzero(np.diff(bounds))
    return pd.DataFrame({"batch": batch, "bucket": used} | {
        k: pd.Series([v[bounds[b]:bounds[b + 1]] for b in used], dtype=object) for k, v in columns.items()})


def _per_batch(work: Callable[[pd.Series, Batch], pd.DataFrame]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield work(row, Batch(np.asarray(row.doc_ids, np.int64), list(row.texts)))
    return run


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            ids.append(doc_id)
            texts.append(text or b"")
            size += len(texts[-1])
            if size >= BATCH or len(ids) >= 5000:
                yield pd.DataFrame({"batch": [number], "doc_ids": [ids], "texts": [texts]})
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield pd.DataFrame({"batch": [number], "doc_ids": [ids], "texts": [texts]})


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte that a 50-byte string covers which also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the remaining
    bytes; a cut may split a character) and ``kept_sha256``.  Strings are judged on the input.  Null texts
    count as empty.  Rows that share an id don't remove each other's text; a null id counts as the smallest.
    An empty table gives an empty result.
    """
    smallest = -2**63
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(smallest)).alias("doc_id"), F.encode(text, "UTF-8").alias("text"))
    batches = saved(plain.mapInPandas(_batches, "batch long, doc_ids array<long>, texts array<binary>"), "batches")
    total = batches.select(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x)))).first()[0] or 0
    buckets = 1 + total // BUCKET

    def index(row, batch: Batch) -> pd.DataFrame:
        sent, bounds = _entries(batch, buckets)
        return _rows(row.batch, bounds, grams=batch.grams[sent].view(np.int64), stretches=batch.stretches[sent].view(np.int64), docs=batch.docs()[sent])

    def refine(row, batch: Batch) -> pd.DataFrame:
        keys, owner, _, _, sent, bounds = _singles(batch, _collected(batch, _listed(row.found), buckets), buckets)
        return _rows(row.batch, bounds, grams=keys[sent].view(np.int64), docs=batch.doc_ids[owner[sent]])

    def cut(row, batch: Batch) -> pd.DataFrame:
        marks = _collected(batch, _listed(row.found), buckets)
        _, owner, place, gone, sent, bounds = _singles(batch, marks, buckets)
        for x in _listed(row.single):
            gone[sent[bounds[x["bucket"]]:bounds[x["bucket"] + 1]]] = np.frombuffer(x["marks"], np.uint8) == 1
        base = np.concatenate([[0], np.cumsum([len(t) + 1 for t in batch.texts])])
        whole = marks == 1
        change = np.zeros(base[-1] + 1, np.int64)
        np.add.at(change, base[batch.owners[whole]] + batch.begins[whole], 1)
        np.add.at(change, base[batch.owners[whole]] + batch.ends[whole] + LENGTH - 1, -1)
        np.add.at(change, base[owner[gone]] + place[gone], 1)
        np.add.at(change, base[owner[gone]] + place[gone] + LENGTH, -1)
        removed, out = np.cumsum(change) > 0, []
        for doc, text, a in zip(batch.doc_ids, batch.texts, base):
            off = removed[a:a + len(text)]
            kept = np.frombuffer(text, np.uint8)[~off].tobytes() if off.any() else text
            out.append((doc, len(text), int(off.sum()), int(np.count_nonzero(off[1:] & ~off[:-1]) + off[:1].sum()), kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    def matched(entries: DataFrame, name: str) -> DataFrame:
        marks = entries.groupBy("bucket").applyInPandas(_match, "batch long, bucket long, marks binary")
        return saved(marks.groupBy("batch").agg(F.collect_list(F.struct("bucket", "marks")).alias(name)), name)

    columns = "batch long, bucket long, grams array<long>, stretches array<long>, docs array<long>"
    found = matched(batches.mapInPandas(_per_batch(index), columns), "found")
    marked = batches.join(found, "batch", "left")
    singles = marked.mapInPandas(_per_batch(refine), "batch long, bucket long, grams array<long>, docs array<long>")
    single = matched(singles.withColumn("stretches", F.col("grams")), "single")
    result = marked.join(single, "batch", "left").mapInPandas(
        _per_batch(cut), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return result.withColumn("doc_id", F.when(F.col("doc_id") != smallest, F.col("doc_id")))
