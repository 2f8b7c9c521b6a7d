"""The fast encoder against the ``tokenizers`` library."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roastline.llm import bpe, tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("file", FILES)
def test_ids_equal_those_of_the_tokenizer(vocabularies, file):
    source = tokens.definition(os.path.join(vocabularies, file))
    random.seed(4)
    # Made-up strings of letters, marks, digits, blanks and symbols, some of them rare.
    letters = [*"abcdeèéÈÀ ÆßıİſǅЖжҐ' \t\n\r\x0b\xa0’“,.;:!?0123²½_-—…|<>́–Σσ漢\x00\x1f\x85　", "the ", " of", "'s", " 're", "'VE", "<|endoftext|>"]
    texts = ["".join(random.choice(letters) for _ in range(random.randint(0, 40))) for _ in range(20000)]
    texts += ["a" * 5000, " " * 5000, "ab" * 400 + " x", "", None]
    plain = Tokenizer.from_str(source)
    plain.no_truncation()
    want = [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in tokens.encoder(source).encode(texts)] == want


def test_merge_rules_make_every_token_whole(vocabularies):
    source = tokens.definition(os.path.join(vocabularies, FILES[0]))
    model = Tokenizer.from_str(source).model
    assert all(len(model.tokenize(token)) == 1 for token in json.loads(source)["model"]["vocab"])
    words = bpe.Bpe(tokens.definition(os.path.join(vocabularies, FILES[1])))
    for token, number in words.ids.items():
        ends = token.endswith(words.suffix)
        parts = [words.ids[c] for c in token.removesuffix(words.suffix)]
        if ends:
            parts[-1] = words.ids[token.removesuffix(words.suffix)[-1] + words.suffix]
        assert words.merge(parts) == [number]
