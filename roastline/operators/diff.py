"""Differences between two versions of a keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, op, new.*) for keys inserted, deleted or updated between ``old`` and ``new``.

    A full outer join on the key compares every other column null-safely;
    keys whose rows are identical are dropped.  New-side columns keep their
    names; they are null for deletes.
    """
    others = [c for c in new.columns if c != key]
    o = old.select(F.col(key).alias("_k"), F.lit(True).alias("_in_old"),
                   *[F.col(c).alias(f"_o_{c}") for c in others])
    n = new.select(F.col(key).alias("_k"), F.lit(True).alias("_in_new"), *[F.col(c) for c in others])
    joined = o.join(n, "_k", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"_o_{c}").eqNullSafe(F.col(c)) for c in others], F.lit(True))
    op = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
          .when(F.col("_in_new").isNull(), F.lit("delete"))
          .when(~same, F.lit("update")))
    return (joined.withColumn("op", op).where(F.col("op").isNotNull())
            .select(F.col("_k").alias(key), "op", *others))
