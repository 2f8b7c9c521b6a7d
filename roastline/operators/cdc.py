"""Applying a change feed to a keyed table.

A change row carries the key, an ordering (sequence first, then
tie-breakers), an operation - insert, upsert, delete or truncate - and the
payload.  Each key's state is its greatest change under that ordering:
``max`` of a struct, computed with map-side partial aggregation so a hot key
costs one row per task before the shuffle.  A truncate voids every change
ordered at or before it; a delete hides its key until a later change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPS = ("insert", "upsert", "delete", "truncate")


def change_order(seq: str, tiebreak: list[str], payload: list[str]) -> Column:
    """The struct whose maximum is a key's winning change."""
    fields = [seq] + tiebreak + [c for c in payload if c not in tiebreak] + ["op"]
    return F.struct(*[F.col(c) for c in dict.fromkeys(fields)])


def last_truncate(changes: DataFrame, seq: str) -> int | None:
    """Sequence of the latest truncate in the feed (a single value)."""
    return changes.where(F.col("op") == "truncate").agg(F.max(seq)).first()[0]


def cdc_apply(changes: DataFrame, key: str, seq: str, tiebreak: list[str], payload: list[str]) -> DataFrame:
    """The table after every change, one row per present key: key, last_seq and the payload."""
    cut = last_truncate(changes, seq)
    live = changes.where(F.col(key).isNotNull() & (F.col("op") != "truncate"))
    if cut is not None:
        live = live.where(F.col(seq) > cut)
    won = live.groupBy(key).agg(F.max(change_order(seq, tiebreak, payload)).alias("w"))
    return (won.where(F.col("w.op") != "delete")
            .select(key, F.col(f"w.{seq}").alias("last_seq"), *[F.col(f"w.{c}").alias(c) for c in payload]))


def changes_until(changes: DataFrame, ts: str, as_of: str, delay_seconds: int) -> DataFrame:
    """Changes committed at least ``delay_seconds`` before ``as_of``; a null time never qualifies."""
    cutoff = F.lit(as_of).cast(changes.schema[ts].dataType) - F.make_dt_interval(secs=F.lit(delay_seconds))
    return changes.where(F.col(ts) <= cutoff)
