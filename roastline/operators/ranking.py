"""Global ordering helpers that stay parallel.

``Window.orderBy`` without a partition moves every row into one task.  To
number a whole sorted table we instead let ``orderBy`` range-partition and
sort it, tag each row with ``monotonically_increasing_id`` (partition index
in the upper bits, position inside the partition in the lower 33 bits), count
rows per partition - a table with one row per partition, so its size is
bounded by the partition count - and add each partition's running offset.
The sorted, tagged rows are written once to the shared work
folder, so the counting branch and the numbering branch read the same
stable copy instead of sorting twice (and a lost executor cannot make the
two branches cut different ranges).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.session import work_dir

_LOW_BITS = 33


def sorted_and_tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows sorted by ``order`` with ``_mid`` (monotonic id) and ``_part`` (range index), stored."""
    tagged = (df.orderBy(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_mid", _LOW_BITS)))
    path = work_dir(df.sparkSession, "sorted")
    tagged.write.parquet(path)
    return df.sparkSession.read.schema(tagged.schema).parquet(path)


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    dtype: str = "int") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` across the whole table.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.  ``dtype`` is the type of the number
    (``bigint`` where counts may pass two billion).
    """
    tagged = sorted_and_tagged(df, order)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is cheap and bounded.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    local = F.col("_mid") - F.shiftleft("_part", _LOW_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast(dtype))
            .drop("_mid", "_part", "_off"))


def top_k(df: DataFrame, order: list[Column], k: int, offset: int = 0,
          name: str = "position") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + k`` of ``order``, numbered from ``offset + 1``.

    Planned as a take-ordered (top-k per task, then a merge), so only
    ``offset + k`` rows per task ever leave the executors; the final numbering
    runs on those few rows.
    """
    page = df.orderBy(*order).offset(offset).limit(k) if offset else df.orderBy(*order).limit(k)
    return page.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))


def dense_rank_within(df: DataFrame, group: str, value: str, name: str = "rank",
                      descending: bool = True) -> DataFrame:
    """Dense rank of ``value`` inside each ``group`` (nulls last), computed in parallel.

    A window partitioned by a low-cardinality group runs in one task per
    group.  Instead, the distinct (group, value) pairs are numbered globally
    in (group, value) order; a pair's dense rank is its number minus the
    first number of its group, plus one.  Rows meet their rank through a
    null-safe join on (group, value).
    """
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    pairs = df.select(group, value).distinct()
    numbered = global_position(pairs, [F.col(group).asc_nulls_first(), v], "_p", "bigint")
    first = numbered.groupBy(group).agg(F.min("_p").alias("_first"))
    ranks = (numbered.join(first, group)
             .select(F.col(group).alias("_g"), F.col(value).alias("_v"),
                     (F.col("_p") - F.col("_first") + 1).cast("int").alias(name)))
    cond = df[group].eqNullSafe(ranks["_g"]) & df[value].eqNullSafe(ranks["_v"])
    return df.join(ranks, cond).drop("_g", "_v")


def group_medians(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """The exact median of the whole numbers in ``value`` per group (nulls left out): the mean of the middle two for an even number.

    All values are sorted and numbered together, so a group with most of the rows still spreads over many tasks.
    """
    keys = [F.col(g) for g in groups]
    numbered = global_position(df.where(F.col(value).isNotNull()).select(*groups, value), [*keys, F.col(value)], "_at", "bigint")
    span = numbered.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg((F.min("_at") + F.max("_at")).alias("_ends"))
    middle = F.col("_at").isin(F.expr("_ends div 2"), F.expr("(_ends + 1) div 2"))
    return (numbered.join(span, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]).where(middle)
            .groupBy(*groups).agg(F.avg(value).alias(name)))
