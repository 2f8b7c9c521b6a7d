"""Groups of documents whose shingle sets overlap enough, without listing the pairs within a group.

An operator gives every text a few keys such that texts which link share one.  Texts with
the same set are joined into one class first.  All texts that share a key meet the one of them that
has most company, their pivot, and are linked into components.  Then only the texts outside a pivot's
largest component still have to meet the others around it.

Both times the overlaps come from a sparse product of documents by shingles, cut into blocks
that fit one task.  A block yields only links that join two components, so thousands of near copies give
thousands of links, not millions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.llm.shingles import mixed, shingle_sets
from roastline.llm.store import saved

BLOCK = 1_000_000  # shingles on either side of a product, about
BUCKET = 8_000_000  # there is one bucket of keys for so many shingles, about
PLACES = 1 << 25  # bits of the map of texts to compare


def components(links: DataFrame) -> DataFrame:
    """The least reachable id (``root``) of every id in ``links`` (a, b), in logarithmically many steps.

    Every id first joins its least neighbour, which leaves few links of a group around one text.
    """
    pairs = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    near = saved(pairs.union(pairs.select("b", "a")).groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("near")), "near")
    lifted = (pairs.join(near.select(F.col("id").alias("a"), F.col("near").alias("x")), "a")
              .join(near.select(F.col("id").alias("b"), F.col("near").alias("y")), "b").where("x <> y"))
    both = saved(lifted.select("x", "y").union(lifted.select("y", "x")).distinct().toDF("a", "b"), "links")
    roots = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        other = both.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("other"))
        step = roots.join(other, "id").select("id", F.col("root").alias("old"), F.least("root", "other").alias("mid"))
        jump = roots.select(F.col("id").alias("mid"), F.col("root").alias("far"))
        moved = saved(step.join(jump, "mid", "left").select("id", "old", F.least("mid", F.coalesce("far", "mid")).alias("root")), "roots")
        roots = moved.select("id", "root")
        if moved.where("root <> old").isEmpty():
            return near.join(roots.withColumnRenamed("id", "near"), "near", "left").select("id", F.coalesce("root", "near").alias("root"))


def joining_links(ids: np.ndarray, roots: np.ndarray, asks: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between rows that ask and rows that don't, as few as join all components that are linked."""
    found = np.flatnonzero(~asks)
    if not len(found):
        return
    sizes = np.array([len(sets[i]) for i in found])
    flat, docs = np.concatenate([sets[i] for i in found]), np.repeat(np.arange(len(found)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, docs = flat[order], docs[order]
    parent = {r: r for r in np.unique(roots).tolist()}

    def top(r: int) -> int:
        while parent[r] != r:
            parent[r] = r = parent[parent[r]]
        return r
    for i in np.flatnonzero(asks):
        begin, end = np.searchsorted(flat, sets[i]), np.searchsorted(flat, sets[i], side="right")
        many = end - begin
        # All places begin..end of every shingle, one range after the other.
        at = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(docs[at], minlength=len(found))
        # 100 * common >= percent * union, with the union taken from both sizes.
        near = found[(100 + percent) * common >= percent * (sizes + len(sets[i]))]
        for root, first in zip(*(x.tolist() for x in np.unique(roots[near], return_index=True))):
            a, b = top(int(roots[i])), top(root)
            if a != b:
                parent[a] = b
                yield int(ids[i]), int(ids[near[first]])


def _links(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        found = joining_links(rows["id"].to_numpy(), rows["root"].to_numpy(), rows["asks"].to_numpy(bool), sets, percent)
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")
    return run


def _products(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of each pivot's members that ask with all its members.  ``members``: pivot, id, n, root, asks."""
    weights = saved(members.groupBy("pivot").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("asks"), F.col("n")).otherwise(0)).alias("asking")), "weights")
    shared = 1 + (weights.agg(F.sum("all")).first()[0] or 0) // BLOCK
    own = weights.select("pivot", (1 + F.expr(f"`all` div {BLOCK}")).alias("parts"), (1 + F.expr(f"asking div {BLOCK}")).alias("askers"))
    # Small neighbourhoods are dealt into shared blocks; a large one gets a block for each of its parts and askers' parts.
    place = F.when((F.col("parts") == 1) & (F.col("askers") == 1), -1 - F.pmod(F.xxhash64("pivot"), F.lit(shared))).otherwise(F.col("pivot"))
    dealt = members.join(own, "pivot").withColumn("place", place)

    def part(of: str):
        return F.pmod(F.xxhash64("id"), F.col(of)).alias(of)

    def each(of: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1)).alias(of)
    rows = (dealt.select("place", part("parts"), each("askers"), "id", "root", F.lit(False).alias("asks"))
            .union(dealt.where("asks").select("place", each("parts"), part("askers"), "id", "root", "asks")).distinct())
    return saved(rows.join(sets, "id").groupBy("place", "parts", "askers").applyInPandas(_links(percent), "a long, b long"), "links")


def _name(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _described(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), _name(s)) if len(s) else (0, None) for s in shingle_sets(batch["text"], size)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "mark": batch["mark"], "n_shingles": [n for n, _ in found], "class": [c for _, c in found]})
    return run


def _dealt(size: int, keys: Callable[[np.ndarray], np.ndarray], buckets: int):
    """Keys by bucket, nine bytes each: four of the key and the first five of its class."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            names, found = [], []
            for shingles in shingle_sets(batch["text"], size):
                if len(shingles) and (name := _name(shingles)) not in seen:
                    seen.add(name)
                    names.append(name[:5])
                    found.append(keys(shingles))
            if not names:
                continue
            flat = mixed(np.concatenate(found).view(np.uint64))
            rows = np.empty((len(flat), 9), np.uint8)
            rows[:, :4] = flat.astype(">u4").view(np.uint8).reshape(-1, 4)
            rows[:, 4:] = np.repeat(np.frombuffer(b"".join(names), np.uint8).reshape(-1, 5), [len(k) for k in found], axis=0)
            bucket = ((flat >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            yield pd.DataFrame({"bucket": used, "rows": [part.tobytes() for part in np.split(rows[order], first[1:])]})
    return run


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """The keys of one bucket that several classes have, with each of these classes."""
    rows = np.frombuffer(b"".join(group["rows"]), np.uint8).reshape(-1, 9)
    key, name = (np.pad(part, ((0, 0), (8 - part.shape[1], 0))).view(">i8").ravel().astype(np.int64) for part in (rows[:, :4], rows[:, 4:]))
    order = np.lexsort((name, key))
    key, name = key[order], name[order]
    once = np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])
    key, name = key[once], name[once]
    _, place, crowd = np.unique(key, return_inverse=True, return_counts=True)
    crowd = crowd[place]
    kept = crowd > 1
    return pd.DataFrame({"key": (int(group["bucket"].iloc[0]) << 32) + key[kept], "name": name[kept], "crowd": crowd[kept]})


def _bits(rows: DataFrame) -> np.ndarray:
    """A bit map of fixed size with the bit ``place`` set for each row."""
    found = rows.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    out = np.zeros((PLACES // 32768, 4096), np.uint8)
    for row in found:
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _sets(size: int, bits: np.ndarray):
    """The sets of all texts whose bit is set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["place"].to_numpy() - 1
            batch = batch[(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "mark": batch["mark"], "shingles": [s.tobytes() for s in shingle_sets(batch["text"], size)]})
    return run


def _near(members: DataFrame, least: Callable[[Column], Column], percent: int) -> DataFrame:
    """Without the neighbourhoods that a text can leave and still meet every text that it may link with.

    Linked texts share ``least`` keys.  Each leaves neighbourhoods that hold fewer than half of these, so one is left where both stay.
    """
    few = Window.partitionBy("id").orderBy(F.col("id") == F.col("pivot"), "held", "pivot")
    smallest = F.min("smallest").over(Window.partitionBy("id"))  # rows that repeat an id may have texts of several sizes
    left = (members.withColumns({"sum": F.sum("held").over(few), "smallest": smallest})
            .where((F.col("id") == F.col("pivot")) | (2 * F.col("sum") >= least(F.floor(F.col("smallest") * percent / 100)))).drop("sum"))
    return left.join(left.groupBy("pivot").agg(F.count("*").alias("size")).where("size > 1").select("pivot"), "pivot", "left_semi")


def _accompanied(crowded: DataFrame, least: Callable[[Column], Column], percent: int) -> DataFrame:
    """Without the texts that have too few keys in company to link with any other, and the keys that are left alone then."""
    enough = (crowded.groupBy("id").agg(F.count("*").alias("held"), F.min("n").alias("n"))
              .where(F.col("held") >= least(F.floor(F.col("n") * percent / 100))).select("id"))
    left = crowded.drop("crowd").join(enough, "id", "left_semi")
    return saved(left.join(left.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1"), "key"), "crowded")


def overlap_groups(docs: DataFrame, keys: Callable[[np.ndarray], np.ndarray], size: int, percent: int, doc_id: str, text: str,
                   least: Callable[[Column], Column] | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id reachable over links, of every row.

    Rows link if 100 * intersection >= ``percent`` * union of their sets of ``size``-word shingles.  ``keys`` turns a
    sorted set into 64-bit keys of which linked sets share at least one, or ``least`` of the smaller set's size.  Texts without words link with nothing; a
    null id takes no part in links; rows that repeat an id are judged by their own texts.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    known = saved(plain.mapInPandas(_described(size), "doc_id long, mark long, n_shingles long, class binary"), "known")
    classes = saved(known.where("class is not null and doc_id is not null").groupBy("class")
                    .agg(F.min(F.struct("doc_id", "mark")).alias("least"), F.min("n_shingles").alias("n"))
                    .select("class", F.col("least.doc_id").alias("id"), "least.mark", "n"), "classes")
    buckets = 1 + (classes.agg(F.sum("n")).first()[0] or 0) // BUCKET
    dealt = plain.where("doc_id is not null").mapInPandas(_dealt(size, keys, buckets), "bucket long, rows binary")
    shared = dealt.groupBy("bucket").applyInPandas(_shared, "key long, name long, crowd long")
    name = F.conv(F.hex(F.substring("class", 1, 5)), 16, 10).cast("long")
    crowded = saved(saved(shared, "shared").join(classes.select(name.alias("name"), "id", "n"), "name").select("id", "n", "key", "crowd"), "crowded")
    if least:
        crowded = _accompanied(_accompanied(crowded, least, percent), least, percent)
    # The text that others were copied from meets more of them than they meet each other.
    company = crowded.groupBy("id").agg(F.sum("crowd").alias("meets"))
    pivots = crowded.join(company, "id").groupBy("key").agg(F.max(F.struct("meets", "id"))["id"].alias("pivot"))
    members = crowded.join(pivots, "key").groupBy("pivot", "id").agg(F.max("n").alias("n"), F.min("n").alias("smallest"), F.count("*").alias("held"))
    members = saved((_near(members, least, percent) if least else members).drop("smallest", "held"), "members")
    # Only texts that share a key with another are ever compared.
    met = saved(classes.join(members.select("id").distinct(), "id", "left_semi").select(F.col("id").alias("doc_id"), "mark"), "met")
    place = (1 + F.pmod(F.xxhash64("doc_id", "mark"), F.lit(PLACES))).alias("place")
    # The bits keep most texts out before the join, which moves sets and no texts.
    found = plain.select("*", place).mapInPandas(_sets(size, _bits(met.select(place))), "doc_id long, mark long, shingles binary")
    sets = saved(found.join(met, ["doc_id", "mark"], "left_semi").dropDuplicates(["doc_id", "mark"]).select(F.col("doc_id").alias("id"), "shingles"), "sets")

    first = _products(members.select("*", F.col("id").alias("root"), (F.col("id") == F.col("pivot")).alias("asks")), sets, percent)
    roots = saved(components(first), "roots")
    rooted = members.join(roots, "id", "left").select("pivot", "id", "n", F.coalesce("root", "id").alias("root"))
    largest = (rooted.groupBy("pivot", "root").agg(F.count("*").alias("size"))
               .groupBy("pivot").agg(F.max(F.struct("size", "root"))["root"].alias("main"), F.sum("size").alias("size"), F.count("*").alias("apart")))
    # Of two texts, one is the pivot, so they have met.
    apart = saved(rooted.join(largest.where("apart > 1 and size > 2").select("pivot", "main"), "pivot").withColumn("asks", F.col("root") != F.col("main")).drop("main"), "apart")
    rest = _products(apart, sets, percent)
    roots = components(roots.toDF("a", "b").union(rest))  # one link per id stands for those found before
    rooted = classes.join(roots, "id", "left").select("class", F.coalesce("root", "id").alias("root"))
    return (known.join(rooted, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")))
