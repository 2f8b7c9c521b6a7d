"""Order-line building blocks shared by the sales reports.

``order_lines`` is the largest table and may hold late-appended copies of a
line (same id).  Copies are removed with a de-duplication on the line id,
which Spark combines on the map side first, so even a very large group of
copies leaves each task as one row.  The join to the order then shuffles by
order_id, where adaptive execution can split a hot order across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each order line once; copies share every column."""
    return lines.dropDuplicates(["id"])


def unique_lines_by_order(lines: DataFrame) -> DataFrame:
    """Each order line once, hash-partitioned by order for jobs that group whole orders.

    Copies share their order, so removing them inside the order partitioning
    costs no extra shuffle; use it only where a whole order ends up in one
    group anyway (such as one output row per order).
    """
    return lines.repartition("order_id").dropDuplicates(["order_id", "id"])


def lines_of_orders(lines: DataFrame, orders: DataFrame,
                    order_filter: Column | None = None,
                    order_cols: tuple[str, ...] = ("dttmcr",)) -> DataFrame:
    """Unique lines of existing orders, with the chosen order columns as ``o_*``.

    The order filter is applied to ``orders`` before the join, so it reaches
    the scan of ``shop_orders``.
    """
    if order_filter is not None:
        orders = orders.where(order_filter)
    o = orders.select(F.col("id").alias("order_id"),
                      *[F.col(c).alias(f"o_{c}") for c in order_cols])
    return unique_lines(lines).join(o, "order_id")


def units_by_position(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines per stock position before meeting the (skewed) positions.

    A single best-selling position can hold a tenth of all lines; combining
    per position on the map side turns that hot key into one row per task.
    """
    return lines.groupBy("warehouse_id").agg(
        F.sum("amount").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"))
