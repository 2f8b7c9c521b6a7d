"""Fast encoding of whole texts with a ``tokenizers`` vocabulary file.

The merges run in ``tiktoken``, which does the same work in a fraction of the time.  It joins the adjacent
parts whose union comes first in the vocabulary.  That is the same choice as by merge rules if the rules
make every token whole out of its own characters, which holds for the public vocabularies and is tested for them.
Texts with rare characters, special tokens or very long words go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to Python, but not to the tokenizers
CACHED = 300_000  # words kept per Python worker
SLICE = 2_000_000  # characters worked on at a time
# Characters of Latin, Cyrillic and common punctuation are classed alike by all libraries.
RARE = re.compile("[^\t\n\r -~\xa0-ͯЀ-ԧ‐-‧]")
BLANKS = re.compile(r"\s{500}")
LONG = 500  # characters of a word
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # the byte-level pattern
END = b"\0"  # stands for a word's end in vocabularies that mark it


def _plain_pattern(pattern: str) -> re.Pattern:
    """A word pattern for plain texts only, with their letters and numbers spelled out, which ``re`` finds much faster."""
    plain = [c for c in map(chr, range(0x2028)) if not RARE.search(c)]
    for kind in "LN":
        pattern = pattern.replace(rf"\p{{{kind}}}", "".join(c for c in plain if unicodedata.category(c)[0] == kind))
    return re.compile(pattern)


def definition(path: str) -> str:
    """The content of a vocabulary file, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def _is_plain(text: str) -> bool:
    """Whether a text holds only common characters and neither special tokens nor very long words or gaps."""
    lengths = list(map(len, text.split()))
    gaps = len(text) - sum(lengths) - len(lengths)
    return not (RARE.search(text) or "<|" in text or max(lengths, default=0) > LONG or (gaps > LONG and BLANKS.search(text)))


class Encoder:
    """Texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        data = json.loads(source)
        model, letters = data["model"], byte_letters()
        self.suffix = model["end_of_word_suffix"] or ""
        singles = [(bytes([b]), c) for b, c in letters.items()]
        if self.suffix:
            singles += [(bytes([b]) + END, c + self.suffix) for b, c in letters.items()]
            self.words = _plain_pattern(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        back = {c: b for b, c in letters.items()}

        def content(token: str) -> bytes:
            ends = bool(self.suffix) and token.endswith(self.suffix)
            return bytes([back[c] for c in (token[:-len(self.suffix)] if ends else token)]) + END * ends
        merged = [a + b for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        order = singles + [(content(t), t) for t in merged]
        self.ids = np.array([model["vocab"][t] for _, t in order], "<u4")
        self.merger = tiktoken.Encoding("merges", pat_str="[^\\x00]*\\x00" if self.suffix else BYTE_WORDS,
                                        mergeable_ranks={b: rank for rank, (b, _) in enumerate(order)}, special_tokens={})

    def _encode(self, text: str) -> bytes:
        if not _is_plain(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self.suffix:
            lowered = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
            text = "\0".join([*self.words.findall(lowered), ""])
        return self.ids[self.merger.encode_to_numpy(text, disallowed_special=())].tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null texts count as empty."""
        return [self._encode(text) if text else b"" for text in texts]


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(source)
