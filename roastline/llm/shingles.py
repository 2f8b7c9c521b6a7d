"""Word shingles of many texts at once, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 19  # bytes of text hashed at once; hashing needs about 30 times as much memory


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words data[start:end], one column of letters at a time."""
    out = np.zeros(len(starts), np.uint64)
    letters, lengths = _BYTE[data], ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], lengths[order]
    value = np.zeros(len(starts), np.uint64)
    live = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), side="left")
    for k, n in enumerate(live):
        value[:n] = value[:n] * _BASE + letters[at[:n] + k]
    out[order] = value
    return mixed(out)


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted, one text after the other.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer words has one
    shingle of all its words; one without words has none.  Only a slice of the texts is hashed at a time.
    """
    raw, held = [], 0
    for text in texts:
        raw.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(raw[-1])
        if held >= SLICE:
            yield from _slice_sets(raw, size)
            raw, held = [], 0
    if raw:
        yield from _slice_sets(raw, size)


def _slice_sets(raw: list[bytes], size: int) -> list[np.ndarray]:
    data = LOWER[np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)]
    gap = BLANK[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gap]).astype(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    words = _word_hashes(data, starts, ends)
    last = np.cumsum([len(r) + 1 for r in raw])
    bounds = np.concatenate([[0], np.searchsorted(starts, last)])
    rolled = words.copy()
    with np.errstate(over="ignore"):
        for k in range(1, min(size, len(words))):
            rolled[:len(words) - k] = mixed(rolled[:len(words) - k] + np.uint64(k)) + words[k:]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            short = words[a:a + 1] * np.uint64(3)
            for w in words[a + 1:b]:
                short = mixed(short + np.uint64(1)) + w
            out.append(short)
        else:
            out.append(words[:0])
    return out
