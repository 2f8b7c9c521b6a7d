"""Derivations that need an order over the whole table, done in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.operators.ranking import global_position, sorted_and_tagged


def fill_down(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Replace nulls in ``value`` by the nearest earlier non-null value in ``order``.

    The table is range-partitioned and sorted by ``order``; each range fills
    itself with a window over its own rows, and a table with one row per range
    (bounded by the partition count) carries each range's last value into the
    ranges after it.  Rows before any non-null value stay null.
    """
    tagged = sorted_and_tagged(df, order)
    in_range = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    filled = tagged.withColumn("_local", F.last(value, ignorenulls=True).over(in_range))
    last_per_range = tagged.groupBy("_part").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("_mid"))).alias("_last"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_range.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    return (filled.join(F.broadcast(carry), "_part", "left")
            .withColumn(value, F.coalesce(F.col(value), F.col("_local"), F.col("_carry")))
            .drop("_mid", "_part", "_local", "_carry"))


def serial_ids(df: DataFrame, order: list[Column], start_after: int, name: str = "id") -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ``order`` without a single-task window."""
    return (global_position(df, order, "_pos", "bigint")
            .withColumn(name, (F.lit(start_after) + F.col("_pos")).cast("bigint")).drop("_pos"))


def with_next(df: DataFrame, group: list[str], order: list[str], cols: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` = column ``c`` of the next row in (group, order) within the same group.

    Rows are range-partitioned over (group, order), so one very large group
    still spreads over many tasks.  Each range looks ahead with a window over
    its own rows; the last row of a range takes the first row of the next
    non-empty range from a table with one row per range.
    """
    keys = group + order
    payload = F.struct(*[F.col(c) for c in dict.fromkeys(group + cols)])
    tagged = sorted_and_tagged(df, [F.col(k) for k in keys])
    in_range = Window.partitionBy("_part").orderBy("_mid")
    ahead = tagged.withColumn("_nx", F.lead(payload).over(in_range))
    firsts = tagged.groupBy("_part").agg(F.min_by(payload, F.col("_mid")).alias("_first"))
    carry = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_carry"))
    nx = F.coalesce(F.col("_nx"), F.col("_carry"))
    same = F.lit(True)
    for g in group:
        same = same & nx.getField(g).eqNullSafe(F.col(g))
    out = ahead.join(F.broadcast(carry), "_part", "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(nx.isNotNull() & same, nx.getField(c)))
    return out.drop("_mid", "_part", "_nx", "_carry")
