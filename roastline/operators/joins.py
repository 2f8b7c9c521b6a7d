"""Join and match helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_links(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (product_id, category_id) links to known categories."""
    return (links.select("product_id", "category_id").dropDuplicates()
            .join(categories.select(F.col("id").alias("category_id")),
                  "category_id", "left_semi"))


def contains_ci(col: str | Column, text: str) -> Column:
    """Case-insensitive contains where % and _ in ``text`` keep their wildcard meaning."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike(f"%{text}%")
