"""Backups of a keyed table: a full copy now and then, and the differences of each day after it.

A table is restored in one pass: for each key the latest row counts, be it from the full copy or from a
day's differences.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.diff import snapshot_diff


def write_full(table: DataFrame, folder: str, day: dt.date) -> None:
    """Store the whole table as of the end of ``day``."""
    table.write.parquet(os.path.join(folder, "full", f"day={day}"))


def write_changes(before: DataFrame, after: DataFrame, key: str, folder: str, day: dt.date) -> None:
    """Store what differs between two versions of the table: rows inserted, updated and deleted on ``day``."""
    snapshot_diff(before, after, key).write.parquet(os.path.join(folder, "changes", f"day={day}"))


def _days(stored: DataFrame) -> set[dt.date]:
    """The days that have files, even if those hold no rows."""
    return {dt.date.fromisoformat(re.search(r"day=([\d-]+)", f)[1]) for f in stored.inputFiles()}


def restore(spark: SparkSession, folder: str, key: str, day: dt.date) -> DataFrame:
    """The table as of the end of ``day``, from the stored backups alone.

    Raises ValueError if there is no full backup up to that day or if the differences of a day are missing.
    """
    full = spark.read.parquet(os.path.join(folder, "full"))
    start = max((d for d in _days(full) if d <= day), default=None)
    if start is None:
        raise ValueError(f"no full backup up to {day}")
    base = full.where(F.col("day") == F.lit(start)).drop("day")
    if start == day:
        return base
    changes = spark.read.parquet(os.path.join(folder, "changes"))
    missing = {start + dt.timedelta(n) for n in range(1, (day - start).days + 1)} - _days(changes)
    if missing:
        raise ValueError(f"no differences stored for {', '.join(map(str, sorted(missing)))}")
    values = [c for c in base.columns if c != key]
    later = changes.where((F.col("day") > F.lit(start)) & (F.col("day") <= F.lit(day)))
    rows = base.select(key, F.lit(start).alias("day"), F.struct(F.lit("insert").alias("op"), *values).alias("row")).union(
        later.select(key, "day", F.struct("op", *values).alias("row")))
    latest = rows.groupBy(key).agg(F.max_by("row", "day").alias("row")).where("row.op <> 'delete'")
    return latest.select(*[F.col(c) if c == key else F.col(f"row.{c}") for c in base.columns])
