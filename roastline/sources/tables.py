"""Readers for the shop, quiz and document tables stored as Parquet.

Every table lives at ``{base_dir}/{name}.parquet``.  Readers return lazy
DataFrames, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.session import use_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def lookup(spark: SparkSession, base_dir: str, dictionary: str,
           id_col: str = "id", name_col: str = "name") -> DataFrame:
    """One dictionary of the ``lookups`` table as (id, name).

    The table holds each (dict, id) once, so no de-duplication (and no shuffle) is needed.
    """
    lk = read_table(spark, base_dir, "lookups")
    return (lk.where(F.col("dict") == dictionary)
              .select(F.col("id").alias(id_col), F.col("name").alias(name_col)))



def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back, so that later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
