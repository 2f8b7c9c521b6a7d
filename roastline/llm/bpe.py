"""Byte-pair encoding and decoding with word ends.

A word is held as contiguous parts with the ranks of adjacent pairs beside them.  The least rank is
looked for again and again, its boundary deleted and the two neighbouring ranks refreshed; for short words
this beats any queue.  Only unusually long words use a heap.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.tokens import CACHED, SEPARATORS, SLICE, byte_letters, definition

LONG = 100  # parts
NEVER = 1 << 60


class Bpe:
    """Encoder and decoder for a lower-casing vocabulary file whose words end in a suffix."""

    def __init__(self, source: str):
        data = json.loads(source)
        model = data["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = dict(model["vocab"])
        added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.special = added
        self.tokens = {i: t for t, i in (self.ids | added).items()}
        self.pairs = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.joined = [self.ids[a + b] for a, b in model["merges"]]
        self.words = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner, self.final = ([self.ids[letters[b] + end] for b in range(256)] for end in ("", self.suffix))
        self.merged: dict[str, list[int]] = {}
        self.known: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """Join adjacent parts, least rank first and leftmost among equals, until no pair has a rank."""
        if len(parts) > LONG:
            return self._merge_long(parts)
        rank = self.pairs.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NEVER:
                break
            i = ranks.index(least)
            parts[i] = self.joined[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        heap = [(self.pairs[a, b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (a, b) in self.pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.joined[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (parts[x], parts[y]) in self.pairs:
                    heapq.heappush(heap, (self.pairs[parts[x], parts[y]], x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def _encode(self, text: str) -> list[int]:
        out = []
        for k, part in enumerate(self.added.split(text) if self.added and self.added.search(text) else [text]):
            if k % 2:
                out.append(self.special[part])
                continue
            # Letter by letter, so that a final sigma is lower-cased like any other.
            lowered = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(lowered):
                found = self.merged.get(word)
                if found is None:
                    letters = word.encode("utf-8", "surrogatepass")
                    found = self.merge([self.inner[b] for b in letters[:-1]] + [self.final[letters[-1]]])
                    if len(word) <= LONG:
                        self.merged[word] = found
                out += found
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings, joined by blanks."""
        return " ".join([self.tokens[i] for i in ids])

    def both(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str]]:
        """Ids and decoded text of each text.  White space separates words, so those are encoded once each."""
        split = [[text] if SEPARATORS.search(text or "") else (text or "").split() for text in texts]
        for cache in (self.known, self.decoded, self.merged):
            if len(cache) > CACHED:  # frequent words are met early, so the first ones stay
                for word in list(cache)[CACHED // 2:]:
                    del cache[word]
        for word in set(chain.from_iterable(split)).difference(self.known):
            ids = self._encode(word)
            self.known[word], self.decoded[word] = array("i", ids).tobytes(), self.decode(ids)
        for words in split:
            yield (np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32),
                   " ".join(filter(None, map(self.decoded.__getitem__, words))))


@lru_cache(maxsize=2)
def _bpe(source: str) -> Bpe:
    return Bpe(source)


def encode_and_decode(docs: DataFrame, vocabulary_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every whole text.

    Null and empty texts have no ids; repeated rows and null ids are treated like any other; an empty
    table gives an empty result.
    """
    source = definition(vocabulary_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).cumsum() // SLICE
            for _, part in batch.groupby(sizes.to_numpy()):
                found = list(_bpe(source).both(part["text"].tolist()))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": [f[0] for f in found], "decoded": [f[1] for f in found]})
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, "doc_id long, ids array<int>, decoded string")
