"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roastline.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later jobs neither recompute it nor depend on
    any executor's memory."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
