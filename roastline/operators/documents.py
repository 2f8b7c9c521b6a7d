"""Document-collection updates as set-based rewrites.

Each update returns the next state of the whole collection plus a one-row
DataFrame of matched and modified counts, as a document store reports them.
Nothing is collected: the counts are an aggregate over the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class UpdateResult:
    collection: DataFrame
    counts: DataFrame  # one row: matched, modified


def _counts(docs: DataFrame, match: Column, changes: Column) -> DataFrame:
    return docs.agg(F.count_if(match).cast("bigint").alias("matched"),
                    F.count_if(match & changes).cast("bigint").alias("modified"))


def set_field(docs: DataFrame, match: Column, field: str, value) -> UpdateResult:
    """``$set`` of one top-level field on the matching documents."""
    new = F.lit(value)
    changed = ~F.col(field).eqNullSafe(new)
    cols = [F.when(match, new.cast(docs.schema[field].dataType)).otherwise(F.col(field)).alias(field)
            if c == field else F.col(c) for c in docs.columns]
    return UpdateResult(docs.select(*cols), _counts(docs, match, changed))


def add_field(docs: DataFrame, match: Column, field: str, value: Column) -> UpdateResult:
    """``$set`` of a new field: matching documents get ``value``, others null."""
    return UpdateResult(docs.withColumn(field, F.when(match, value)), _counts(docs, match, F.lit(True)))


def add_to_set(docs: DataFrame, match: Column, field: str, item: Column) -> UpdateResult:
    """``$addToSet``: append ``item`` unless an equal element is present; null arrays count as empty.

    Existing repeats stay; running it twice equals running it once.
    """
    current = F.coalesce(F.col(field), F.array().cast(docs.schema[field].dataType))
    present = F.coalesce(F.array_contains(current, item), F.lit(False))  # unknown if an element is null
    updated = F.when(present, current).otherwise(F.array_append(current, item))
    cols = [F.when(match, updated).otherwise(F.col(field)).alias(field) if c == field else F.col(c)
            for c in docs.columns]
    return UpdateResult(docs.select(*cols), _counts(docs, match, ~present))


def word_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)
