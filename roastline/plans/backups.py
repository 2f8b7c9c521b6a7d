"""The weekly backup of the orders table, and its restoration for a chosen day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.common import on_dates
from roastline.plans.orders import ORDER_COLUMNS
from roastline.session import work_dir
from roastline.sources.backups import restore, write_changes, write_full
from roastline.sources.tables import read_table

ORDER_STATUSES, NEW, CANCELLED = (4, 8), 4, 7


def daily_statuses(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per order and day from ``first`` to ``last`` its latest status change; earlier ones count for ``first``."""
    changes = history.where((F.col("object_type") == 2) & F.col("status_id").between(*ORDER_STATUSES) & on_dates("dttmcr", None, str(last)))
    return (changes.groupBy(F.col("object_id").alias("order_id"), F.greatest(F.col("dttmcr").cast("date"), F.lit(first)).alias("day"))
            .agg(F.max(F.struct("dttmcr", "id", "status_id")).alias("change")))


def orders_at(orders: DataFrame, statuses: DataFrame, day: dt.date) -> DataFrame:
    """The orders table at the end of a UTC day: orders placed by then with their status then, without cancelled ones."""
    latest = statuses.where(F.col("day") <= F.lit(day)).groupBy("order_id").agg(F.max("change")["status_id"].alias("status"))
    status = F.coalesce("status", F.lit(NEW)).cast("int")
    return (orders.where(on_dates("dttmcr", None, str(day))).join(latest, F.col("id") == F.col("order_id"), "left")
            .withColumn("last_status_id", status).where(F.col("last_status_id") != CANCELLED).select(*ORDER_COLUMNS))


def back_up_orders(spark: SparkSession, base_dir: str, folder: str, last: dt.date) -> None:
    """Store the week's backups up to ``last``: the whole table on Monday, the differences on each later day."""
    monday = last - dt.timedelta(last.weekday())
    orders = read_table(spark, base_dir, "shop_orders")
    stored = work_dir(spark, "daily_statuses")
    daily_statuses(read_table(spark, base_dir, "status_history"), monday, last).write.parquet(stored)
    statuses = spark.read.parquet(stored)
    write_full(orders_at(orders, statuses, monday), folder, monday)
    for n in range(1, last.weekday() + 1):
        day = monday + dt.timedelta(n)
        write_changes(orders_at(orders, statuses, day - dt.timedelta(1)), orders_at(orders, statuses, day), "id", folder, day)


def restore_orders_from_backups(spark: SparkSession, base_dir: str, day: str = "2024-06-30") -> DataFrame:
    """Back up the orders for the week of ``day``, then restore the table for that day from the backups alone."""
    folder, last = work_dir(spark, "order_backups"), dt.date.fromisoformat(day)
    back_up_orders(spark, base_dir, folder, last)
    return restore(spark, folder, "id", last)


RESTORE_ORDERS_FROM_BACKUPS_SQL = """
WITH s AS (SELECT object_id, arg_max(status_id, (dttmcr, id)) AS status FROM status_history
           WHERE object_type = 2 AND status_id BETWEEN 4 AND 8 AND dttmcr < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY object_id)
SELECT o.* REPLACE (CAST(coalesce(s.status, 4) AS INTEGER) AS last_status_id)
FROM shop_orders o LEFT JOIN s ON s.object_id = o.id
WHERE o.dttmcr < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND coalesce(s.status, 4) <> 7
"""
