"""Customer scores: yearly spend per customer treated as points, with
year-over-year and within-year comparisons.

Points are the sum of ``order_sum`` of completed orders (status 8) per user
and UTC year, 2022 to 2024.  A user without such orders in a year has no
row for it, so a user's years can skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastline.operators.common import ts_at
from roastline.operators.ranking import dense_rank_within
from roastline.sources.tables import read_table

POINTS = "decimal(38,4)"


def player_scores(orders: DataFrame, status: int = 8,
                  first_year: int = 2022, last_year: int = 2024) -> DataFrame:
    """(user_id, year, points) from completed orders; map-side combined per user-year."""
    return (orders
            .where((F.col("last_status_id") == status)
                   & (F.col("dttmcr") >= ts_at(f"{first_year}-01-01"))
                   & (F.col("dttmcr") < ts_at(f"{last_year + 1}-01-01")))
            .groupBy("user_id", F.year("dttmcr").alias("year"))
            .agg(F.sum("order_sum").alias("points")))


def yearly_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total points per year beside the previous present year's total."""
    scores = player_scores(read_table(spark, base_dir, "shop_orders"))
    per_year = scores.groupBy("year").agg(F.sum("points").alias("total"),
                                          F.count(F.lit(1)).alias("players"))
    # At most one row per year of the fixed range: a single ordered window is cheap.
    w = Window.orderBy("year")
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        F.col("total").cast(POINTS).alias("total"),
        F.lag("total").over(w).cast(POINTS).alias("prev_total"),
        F.col("players").cast("bigint").alias("players"))


def player_points_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's points beside those of their previous scored year."""
    scores = player_scores(read_table(spark, base_dir, "shop_orders"))
    w = Window.partitionBy("user_id").orderBy("year")
    return scores.select(
        "user_id", F.col("year").cast("int").alias("year"),
        F.col("points").cast(POINTS).alias("points"),
        F.lag("year").over(w).cast("int").alias("prev_year"),
        F.lag("points").over(w).cast(POINTS).alias("prev_points"))


def player_year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank within the year and comparison with the year's mean, low and high."""
    scores = player_scores(read_table(spark, base_dir, "shop_orders"))
    stats = scores.groupBy("year").agg(
        F.round(F.avg("points"), 2).cast("decimal(38,2)").alias("year_mean"),
        F.min("points").alias("year_low"), F.max("points").alias("year_high"))
    ranked = dense_rank_within(scores, "year", "points")
    return (ranked.join(stats, "year")
            .select("user_id", F.col("year").cast("int").alias("year"),
                    F.col("points").cast(POINTS).alias("points"),
                    F.col("rank").cast("int").alias("rank"),
                    "year_mean",
                    (F.col("points") - F.col("year_mean")).cast(POINTS).alias("delta"),
                    F.col("year_low").cast(POINTS).alias("year_low"),
                    F.col("year_high").cast(POINTS).alias("year_high")))


def top_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user holding the year's greatest points, ties included."""
    scores = player_scores(read_table(spark, base_dir, "shop_orders"))
    best = scores.groupBy("year").agg(F.max("points").alias("points"))
    return (scores.join(best, ["year", "points"])
            .select(F.col("year").cast("int").alias("year"), "user_id",
                    F.col("points").cast(POINTS).alias("points")))


_SCORES_CTE = """
WITH scores AS (
  SELECT user_id, year(dttmcr AT TIME ZONE 'UTC') AS year, sum(order_sum) AS points
  FROM shop_orders
  WHERE last_status_id = 8
    AND dttmcr >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND dttmcr < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY 1, 2)
"""

YEARLY_POINTS_SQL = _SCORES_CTE + """
SELECT CAST(year AS INTEGER) AS year, CAST(total AS DECIMAL(38,4)) AS total,
       CAST(lag(total) OVER (ORDER BY year) AS DECIMAL(38,4)) AS prev_total, players
FROM (SELECT year, sum(points) AS total, count(*) AS players FROM scores GROUP BY year) t
"""

PLAYER_POINTS_LAG_SQL = _SCORES_CTE + """
SELECT user_id, CAST(year AS INTEGER) AS year, CAST(points AS DECIMAL(38,4)) AS points,
       CAST(lag(year) OVER w AS INTEGER) AS prev_year,
       CAST(lag(points) OVER w AS DECIMAL(38,4)) AS prev_points
FROM scores WINDOW w AS (PARTITION BY user_id ORDER BY year)
"""

PLAYER_YEAR_STATS_SQL = _SCORES_CTE + """
, st AS (SELECT year, CAST(round(avg(points), 2) AS DECIMAL(38,2)) AS year_mean,
               min(points) AS lo, max(points) AS hi FROM scores GROUP BY year)
SELECT s.user_id, CAST(s.year AS INTEGER) AS year, CAST(s.points AS DECIMAL(38,4)) AS points,
       CAST(dense_rank() OVER (PARTITION BY s.year ORDER BY s.points DESC NULLS LAST) AS INTEGER) AS rank,
       st.year_mean, CAST(s.points - st.year_mean AS DECIMAL(38,4)) AS delta,
       CAST(st.lo AS DECIMAL(38,4)) AS year_low, CAST(st.hi AS DECIMAL(38,4)) AS year_high
FROM scores s JOIN st USING (year)
"""

TOP_PLAYERS_SQL = _SCORES_CTE + """
SELECT CAST(s.year AS INTEGER) AS year, s.user_id, CAST(s.points AS DECIMAL(38,4)) AS points
FROM scores s JOIN (SELECT year, max(points) AS m FROM scores GROUP BY year) b
  ON s.year = b.year AND s.points = b.m
"""
