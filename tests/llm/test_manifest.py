"""The manifest against a plain tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from roastline.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and for each leaf the runs on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            paths[i].append((a % 8, nodes[a // 8 * 8:a // 8 * 8 + 8]))
        nodes, at = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [a // 8 for a in at]
    return nodes[0], paths


def plain_manifest(rows, change):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {g: tree([leaf(r) for r in rs]) for g, rs in groups.items()}
    root, outer = tree([t[0] for t in trees.values()])
    out = []
    for (g, rs), above in zip(groups.items(), outer):
        for row, path in zip(rs, trees[g][1]):
            node, siblings = leaf(change(row)), []
            for own, run in path + above:
                siblings += run[:own] + run[own + 1:]
                node = sha(*run[:own], node, *run[own + 1:])
            out.append((row[0], leaf(row), trees[g][0], root, sha(*siblings), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 4700, "de": 512, "fr": 513, None: 9, "é": 1}, {"en": 1}, {"en": 8, "de": 1}, {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(1000 * k + i, lang, None if i % 5 == 1 else f"Text {i} é") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.manifest(table, ["doc_id", "lang", "text"], held={"text": changed}).collect()
    want = plain_manifest(rows, lambda r: (*r[:2], r[2].lower() if r[2] and r[0] % 2 == 0 else r[2]))
    assert sorted(map(tuple, got)) == sorted(want)


def test_manifest_of_odd_rows(odd_docs, no_docs):
    got = manifest.manifest(odd_docs, ["doc_id", "text", "host"]).collect()
    assert len(got) == odd_docs.count() and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest.manifest(no_docs, ["doc_id", "text"]).count() == 0
