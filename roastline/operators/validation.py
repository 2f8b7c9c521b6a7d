"""Constraints as validation jobs.

Parquet tables cannot enforce NOT NULL, UNIQUE, foreign keys or CHECK rules,
so each constraint becomes a query returning the violating rows.  A writer
can fail on a non-empty result or set the rows aside.  Every check scans its
table once: several columns or rules are tested in one projection and the
failures are exploded into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _failed(labels: dict[str, Column]) -> Column:
    """Array of the labels whose condition is true (null conditions never fail)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in labels.items()])
    return F.filter(arr, lambda x: x.isNotNull())


def missing_values(df: DataFrame, table_name: str, columns: list[str], id_col: str = "id") -> DataFrame:
    """(table_name, row_id, column_name) for every required column holding a null."""
    failed = _failed({c: F.col(c).isNull() for c in columns})
    return (df.select(F.col(id_col).cast("bigint").alias("row_id"), F.explode(failed).alias("column_name"))
            .select(F.lit(table_name).alias("table_name"), "row_id", "column_name")
            .dropDuplicates())


def duplicate_keys(df: DataFrame, key_name: str, columns: list[str]) -> DataFrame:
    """Key values held by two or more rows; rows with a null key part are ignored."""
    not_null = F.lit(True)
    for c in columns:
        not_null = not_null & F.col(c).isNotNull()
    return (df.where(not_null).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(key_name).alias("key_name"),
                    F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("key_value"),
                    "copies"))


def orphans_many(children: list[tuple[DataFrame, list[tuple[str, str]]]],
                 parents: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Orphans of several relations in one aggregation and one anti join.

    ``children`` holds (child table, [(column, relation name), ...]): each child
    table is read once and its references are exploded into (relation, value)
    rows.  ``parents`` holds (parent keys with a single column ``key``,
    [relation names]), each parent read once for all relations it serves.  Values are counted per (relation, value) with map-side
    combining, then anti-joined with the tagged parent keys.
    """
    def refs(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(rel).alias("relation"), F.col(col).cast("bigint").alias("missing_value"))
                          for col, rel in columns])
        return (df.select(F.inline(pairs))
                .where(F.col("missing_value").isNotNull()))
    tagged = reduce(DataFrame.unionByName, [refs(df, cols) for df, cols in children])
    counts = tagged.groupBy("relation", "missing_value").agg(F.count(F.lit(1)).alias("child_rows"))
    keys = reduce(DataFrame.unionByName, [
        p.select(F.explode(F.array(*[F.lit(r) for r in rels])).alias("relation"),
                 F.col("key").cast("bigint").alias("missing_value"))
        for p, rels in parents]).distinct()
    return counts.join(keys, ["relation", "missing_value"], "left_anti").select("relation", "missing_value", "child_rows")


def rule_violations(df: DataFrame, rules: dict[str, Column], id_col: str = "id") -> DataFrame:
    """(rule, row_id) where a rule is false; a null result passes."""
    failed = _failed({name: ~rule for name, rule in rules.items()})
    return (df.select(F.col(id_col).cast("bigint").alias("row_id"), F.explode(failed).alias("rule"))
            .select("rule", "row_id").dropDuplicates())


def domain_violations(df: DataFrame, table_name: str, checks: dict[str, tuple[Column, Column]],
                      id_col: str = "id") -> DataFrame:
    """(table_name, row_id, column_name, bad_value) for values outside their domain.

    ``checks`` maps a column name to (violation condition, value as text).
    """
    arr = F.array(*[F.when(bad, F.struct(F.lit(name).alias("column_name"), text.alias("bad_value")))
                    for name, (bad, text) in checks.items()])
    return (df.select(F.col(id_col).cast("bigint").alias("row_id"),
                      F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(table_name).alias("table_name"), "row_id", "v.column_name", "v.bad_value")
            .dropDuplicates())
