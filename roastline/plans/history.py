"""Derived history tables: status intervals, a day calendar of orders, and
seeded bulk test columns keyed to real rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.generate import gen_date, gen_int, gen_int_array, gen_text
from roastline.operators.derived import with_next
from roastline.sources.tables import read_table


def status_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each status change with the time the object's next change ended it.

    Changes are ordered by (dttmcr, id) within an object; repeated rows count
    once.  The latest change of an object has no end and is its current status.
    """
    hist = read_table(spark, base_dir, "status_history").dropDuplicates(["id"]).select(
        "object_type", "object_id", "id", "dttmcr", "status_id")
    nxt = with_next(hist, ["object_type", "object_id"], ["dttmcr", "id"], ["dttmcr"])
    return nxt.select(
        "object_type", "object_id", F.col("id").alias("history_id"), "status_id",
        F.col("dttmcr").alias("started_at"), F.col("next_dttmcr").alias("ended_at"),
        ((F.unix_micros("next_dttmcr") - F.unix_micros("dttmcr")) / F.lit(1_000_000)).cast("bigint")
        .alias("duration_seconds"),
        F.col("next_dttmcr").isNull().alias("is_current"))


def orders_calendar(spark: SparkSession, base_dir: str, begin: str = "2024-01-01",
                    end: str = "2024-12-31") -> DataFrame:
    """Orders and revenue for every day of an inclusive range; days without orders show 0.

    The calendar is a generated series of days (one row per day of the range).
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(begin).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY")))
        .alias("day"))
    per_day = (read_table(spark, base_dir, "shop_orders")
               .where((F.col("dttmcr") >= F.lit(begin).cast("timestamp"))
                      & (F.col("dttmcr") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp")))
               .groupBy(F.to_date("dttmcr").alias("day"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_sum").alias("revenue")))
    return (days.join(per_day, "day", "left")
            .select("day", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue")))


def bulk_test_rows(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Seeded random columns for every user, as bulk rows for exercising storage layouts.

    A nickname of 8 letters, a rating 1..5, a visit date in 2022..2024 and a
    set of up to 10 favourite ids; each value depends only on the seed and the user id.
    """
    users = read_table(spark, base_dir, "shop_users").select("id")
    key = F.col("id")
    return users.select(
        "id", gen_text(key, 1, 8, seed).alias("nickname"), gen_int(key, 1, 5, seed).alias("rating"),
        gen_date(key, "2022-01-01", "2024-12-31", seed).alias("visit_date"),
        gen_int_array(key, 1, 100, seed).alias("favourites"))


STATUS_INTERVALS_SQL = """
WITH h AS (SELECT DISTINCT ON (id) * FROM status_history)
SELECT object_type, object_id, id AS history_id, status_id, dttmcr AS started_at,
       lead(dttmcr) OVER w AS ended_at,
       CAST(trunc(epoch(lead(dttmcr) OVER w) - epoch(dttmcr)) AS BIGINT) AS duration_seconds,
       lead(dttmcr) OVER w IS NULL AS is_current
FROM h WINDOW w AS (PARTITION BY object_type, object_id ORDER BY dttmcr, id)
"""

ORDERS_CALENDAR_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
     o AS (SELECT CAST(dttmcr AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(order_sum) AS r
           FROM shop_orders GROUP BY 1)
SELECT days.day, coalesce(o.n, 0) AS orders, CAST(coalesce(o.r, 0) AS DECIMAL(28,4)) AS revenue
FROM days LEFT JOIN o USING (day)
"""
