"""Sales per supplier over the shared order tables (a supplier stands for the sales employee).

Amounts are the undiscounted line price, as the original employee reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.sources.tables import read_table


def _paid_lines(spark, base_dir, cols):
    paid = (read_table(spark, base_dir, "orders").where(F.col("o_orderstatus") == "F")
            .select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate"))
    return read_table(spark, base_dir, "lineitem").select("l_orderkey", *cols).join(paid, "l_orderkey")


def _names(spark, base_dir):
    return read_table(spark, base_dir, "supplier").select(F.col("s_suppkey").alias("suppkey"), "s_name")


def supplier_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid line count and total per supplier; lines with a null amount or discount are dropped."""
    lines = (_paid_lines(spark, base_dir, ["l_suppkey", "l_extendedprice", "l_discount"])
             .where(F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull()))
    per = (lines.groupBy(F.col("l_suppkey").alias("suppkey"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").alias("total")))
    return per.join(_names(spark, base_dir), "suppkey", "left").select("suppkey", "s_name", "lines", "total")


def supplier_sales_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid lines per supplier and order year, each line rounded to cents before summing."""
    lines = _paid_lines(spark, base_dir, ["l_suppkey", "l_extendedprice"])
    per = (lines.groupBy(F.col("l_suppkey").alias("suppkey"), F.year("o_orderdate").cast("int").alias("year"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.round("l_extendedprice", 2)).alias("total")))
    return (per.join(_names(spark, base_dir), "suppkey", "left")
            .select("suppkey", "year", "s_name", "lines", "total"))


SUPPLIER_SALES_TOTALS_SQL = """
SELECT l.l_suppkey AS suppkey, s.s_name, count(*) AS lines, sum(l.l_extendedprice) AS total
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN supplier s ON s.s_suppkey = l.l_suppkey
WHERE o.o_orderstatus = 'F' AND l.l_extendedprice IS NOT NULL AND l.l_discount IS NOT NULL
GROUP BY l.l_suppkey, s.s_name
"""

SUPPLIER_SALES_YEARLY_SQL = """
SELECT l.l_suppkey AS suppkey, CAST(year(o.o_orderdate) AS INTEGER) AS year, s.s_name, count(*) AS lines,
       sum(round(l.l_extendedprice, 2)) AS total
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN supplier s ON s.s_suppkey = l.l_suppkey
WHERE o.o_orderstatus = 'F'
GROUP BY l.l_suppkey, year, s.s_name
"""
