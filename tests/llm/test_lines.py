"""Line dedup against brute force, and on very long texts."""

import random

from roastline.llm import lines


def plain_dedup(rows):
    """What is left of each text if later places of three equal lines in a row go."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        split = text.split("\n")
        full = [(k, x.strip(" \t\n\x0b\x0c\r")) for k, x in enumerate(split)]
        full = [(k, x) for k, x in full if x]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            window = (a[1], b[1], c[1])
            if window in seen:
                gone |= {a[0], b[0], c[0]}
            seen.add(window)
        out[i] = ("\n".join(x for k, x in enumerate(split) if k not in gone), len(split), len(gone))
    return out


def test_line_dedup_equals_brute_force(spark):
    random.seed(8)
    rows = [(i, "\n".join(random.choice(["a", "b ", " c", "d", "", " "]) for _ in range(random.randint(0, 14)))) for i in range(60)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got} == plain_dedup(rows)


def test_very_long_texts(spark):
    long = [f"line {i}" for i in range(200_000)]
    rows = [(1, "\n".join(long)), (2, "\n".join(["new", *long[:150_000], "end"]))]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "new\nend" and got[2].n_removed == 150_000


def test_clashing_columns_stay(spark):
    names = "doc_id long, text string, _id string, _gone string, _row string, n_lines string, _hash string"
    table = spark.createDataFrame([(1, "a\nb\nc", *"vwxyz"), (2, "a\nb\nc\nd", *"vwxyz")], names)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(table).collect()}
    assert got[2].text == "d" and (got[2]["_id"], got[2]["_gone"], got[2]["_row"], got[2]["_hash"], got[2].n_lines) == ("v", "w", "x", "z", 4)
