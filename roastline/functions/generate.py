"""Seeded value generators for bulk test columns.

Every value is a hash of (seed, row key, position), so a row gets the same
value on any cluster and partitioning, and generation runs inside the
executors over whatever table supplies the keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER_LATIN = "abcdefghijklmnopqrstuvwxyz"


def _h(seed: int, key: Column, *salt) -> Column:
    return F.xxhash64(F.lit(seed), key, *[F.lit(s) for s in salt])


def gen_int(key: Column, lo: int, hi: int, seed: int = 0) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(_h(seed, key, "int"), F.lit(hi - lo + 1))).cast("int")


def gen_date(key: Column, lo: str, hi: str, seed: int = 0) -> Column:
    """Uniform date in [lo, hi], both ends included."""
    lo_d, hi_d = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    span = F.datediff(hi_d, lo_d) + 1
    return F.date_add(lo_d, F.pmod(_h(seed, key, "date"), span).cast("int"))


def gen_text(key: Column, lo: int, hi: int, seed: int = 0, alphabet: str = LOWER_LATIN) -> Column:
    """Exactly ``hi - lo + 1`` characters drawn from ``alphabet``."""
    n = hi - lo + 1
    letters = F.transform(
        F.sequence(F.lit(1), F.lit(n)),
        lambda i: F.substring(F.lit(alphabet), (F.pmod(F.xxhash64(F.lit(seed), key, i), F.lit(len(alphabet))) + 1).cast("int"), 1))
    return F.array_join(letters, "")


def gen_int_array(key: Column, lo: int = 1, hi: int = 100, seed: int = 0) -> Column:
    """1 to 10 distinct values of the series lo..hi with a random step of 1 to 11, in random order."""
    if lo > hi:
        return F.array().cast("array<int>")
    step = F.lit(1) + F.pmod(_h(seed, key, "step"), F.lit(11))
    series = F.sequence(F.lit(lo), F.lit(hi), step.cast("int"))
    shuffled = F.transform(
        F.array_sort(F.transform(series, lambda v: F.struct(F.xxhash64(F.lit(seed), key, v).alias("k"), v.alias("v")))),
        lambda s: s.getField("v"))
    count = F.lit(1) + F.pmod(_h(seed, key, "count"), F.lit(10))
    return F.slice(shuffled, 1, F.least(count, F.size(series)).cast("int"))
