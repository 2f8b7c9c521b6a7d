import os

import pytest

WORDS = "amber basil cedar delta ember fjord grove hazel ivory jolly koala lemon mango noble ocean pearl quilt river solar tulip".split()
SCHEMA = "doc_id long, text string, lang string, n_words string, host string"


def prose(start, n=120):
    return " ".join(WORDS[(start * 7 + i * i + i // 3) % 20] + str((start + i) % 9) for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests: copies, near copies, repeated rows, nulls, blanks and clashing columns."""
    near = prose(1).split()
    near[60] = "changed"
    rows = [(1, prose(1)), (2, prose(1)), (3, " ".join(near)), (4, prose(40)), (4, prose(40)), (5, None), (6, ""), (7, " \n\t "),
            (8, "two words"), (9, "a\nb b\nc\n" + prose(60)), (10, "x\na\nb b\nc\nend"), (None, prose(1)), (11, "é" * 3000), (12, "Σας <|endoftext|> don't 12 É\x1fx")]
    return spark.createDataFrame([(i, t, "en", "own", "own") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
