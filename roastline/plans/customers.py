"""Customers as persons: profiles, retention, merged accounts and who invited whom."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.lines import unique_lines
from roastline.session import work_dir
from roastline.sources.tables import read_table, stored


def build_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored profile per user: purchases, favourite product and quiz activity.

    Every activity is added up per user before it meets the users, so a busy account is one row in the joins.
    """
    users = read_table(spark, base_dir, "shop_users")
    orders = read_table(spark, base_dir, "shop_orders")
    bought = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("order_sum", F.lit(0))).alias("spent"),
        F.min("dttmcr").alias("first_order"), F.max("dttmcr").alias("last_order"))
    stock = read_table(spark, base_dir, "stock_positions").select(F.col("id").alias("warehouse_id"), "product_id")
    # Units per user and position first: a best-selling position is then no longer a hot key.
    favourites = (unique_lines(read_table(spark, base_dir, "order_lines")).join(orders.select(F.col("id").alias("order_id"), "user_id"), "order_id")
                  .groupBy("user_id", "warehouse_id").agg(F.sum("amount").alias("units")).join(stock, "warehouse_id")
                  .groupBy("user_id", "product_id").agg(F.sum("units").alias("units")).where("units >= 1 and product_id is not null")
                  .groupBy("user_id").agg(F.max(F.struct("units", (-F.col("product_id")).alias("rank"), "product_id")).alias("best"))
                  .select("user_id", F.col("best.product_id").alias("favourite_id"), F.col("best.units").alias("favourite_units")))
    written = read_table(spark, base_dir, "quiz_tests").groupBy(F.col("user_fk").alias("user_id")).agg(F.count("*").alias("tests"))
    played = (read_table(spark, base_dir, "quiz_answers").groupBy(F.col("user_fk").alias("user_id"), "game_fk").agg(F.max("created_at").alias("last"))
              .groupBy("user_id").agg(F.count("game_fk").alias("games"), F.max("last").alias("last_answer")))
    path = os.path.join(work_dir(spark, "customer_profiles"), "profiles")
    (users.withColumnRenamed("id", "user_id").join(bought, "user_id", "left").join(favourites, "user_id", "left")
     .join(written, "user_id", "left").join(played, "user_id", "left")
     .select("user_id", F.concat_ws(" ", "last_name", "first_name", "middle_name").alias("fio"),
             F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), F.coalesce("spent", F.lit(0)).cast("decimal(28,4)").alias("spent"),
             "first_order", "last_order", "favourite_id", "favourite_units",
             F.coalesce("tests", F.lit(0)).cast("bigint").alias("tests"), F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
             F.greatest("dttmcr", "last_order", "last_answer").alias("last_active"))
     .write.parquet(path))
    return spark.read.parquet(path)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's new customers order again in the months after, and for how much."""
    month = F.trunc("dttmcr", "month")
    active = (read_table(spark, base_dir, "shop_orders").where("user_id is not null and dttmcr is not null")
              .groupBy("user_id", month.alias("month")).agg(F.sum(F.coalesce("order_sum", F.lit(0))).alias("revenue")))
    joined = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    rows = (active.join(joined, "user_id").groupBy("cohort", after.cast("int").alias("months_after"))
            .agg(F.count("*").alias("customers"), F.sum("revenue").cast("decimal(28,4)").alias("revenue")))
    sizes = joined.groupBy("cohort").agg(F.count("*").alias("joined"))
    return rows.join(sizes, "cohort").select("cohort", "months_after", "joined", "customers", (F.col("customers") / F.col("joined")).alias("share"), "revenue")


def merge_duplicate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the accounts of one person and write users, orders, quiz tests and answers with the kept ids.

    Accounts are one person's when their emails agree apart from outer spaces and letter case; the smallest id is
    kept.  Accounts without an email stay alone.  Missing names and birth dates come from the person's other accounts.
    """
    root = work_dir(spark, "merged_users")
    users = read_table(spark, base_dir, "shop_users")
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    keyed = users.withColumn("person", F.coalesce(F.concat(F.lit("@"), email), F.col("id").cast("string")))
    filled = ["last_name", "middle_name", "birth_date"]
    others = [c for c in users.columns if c not in ["id", *filled]]
    merged = keyed.groupBy("person").agg(
        F.min("id").alias("id"), F.array_sort(F.collect_set("id")).alias("account_ids"),
        F.min_by(F.struct(*others), "id").alias("kept"),
        *[F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(c) for c in filled])
    people = stored(merged.select("id", "account_ids", *[F.col(f"kept.{c}").alias(c) if c in others else F.col(c) for c in users.columns if c != "id"]),
                    os.path.join(root, "users"))
    moved = people.where(F.size("account_ids") > 1).select(F.explode("account_ids").alias("old_id"), F.col("id").alias("kept_id"))

    def with_kept_ids(table: str, column: str) -> DataFrame:
        rows = read_table(spark, base_dir, table)
        return stored(rows.join(moved, F.col(column) == F.col("old_id"), "left").withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns),
                      os.path.join(root, table))
    orders = with_kept_ids("shop_orders", "user_id")
    with_kept_ids("quiz_tests", "user_fk")
    with_kept_ids("quiz_answers", "user_fk")
    counts = orders.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("orders"))
    return (people.join(counts, "id", "left")
            .select("id", "account_ids", "email", *filled, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def referral_levels(users: DataFrame, referrals: DataFrame) -> DataFrame:
    """``user_id``, ``level``, ``root_id`` and ``network`` of every user (``user_id``) under referrals (``user_id``, ``referrer_id``).

    Each step doubles how far a user sees up the chain: ``above`` is the user 1, 2, 4, ... places above, and
    ``seen`` counts the users less than that far below.  Levels have no gaps, so a step in which nobody reaches the
    top leaves only circles and the chains that lead into them; these get nulls.
    """
    spark = users.sparkSession
    root = work_dir(spark, "referral_levels")
    top = F.col("above").isNull()
    state = stored(users.join(referrals, "user_id", "left").select("user_id", F.col("referrer_id").alias("above"), F.lit(1).cast("bigint").alias("seen"))
                   .select("*", F.when(top, 0).alias("level"), F.when(top, F.col("user_id")).alias("root_id")), os.path.join(root, "step0"))
    step = 0
    while True:
        climbing = state.where("above is not null")
        below = climbing.groupBy(F.col("above").alias("user_id")).agg(F.sum("seen").alias("more"))
        higher = state.select(F.col("user_id").alias("above"), F.col("above").alias("next"), F.col("level").alias("rest"), F.col("root_id").alias("end"))
        climbed = climbing.join(higher, "above").select("user_id", "seen", F.col("next").alias("above"), (F.col("rest") + (1 << step)).cast("int").alias("level"), F.col("end").alias("root_id"))
        moved = climbed.unionByName(state.where("above is null")).join(below, "user_id", "left")
        step += 1
        reached = state.where("above is null").count()
        state = stored(moved.select("user_id", "above", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("seen"), "level", "root_id"), os.path.join(root, f"step{step}"))
        if state.where("above is null").count() == reached:
            return state.select("user_id", "level", "root_id", F.when(F.col("above").isNull(), F.col("seen") - 1).alias("network"))


def referral_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's place in their referral chain, its first member, and how many users they brought.

    Referrals of or by unknown users are ignored.  Should a user have several referrers, the smallest id counts.
    """
    users = read_table(spark, base_dir, "shop_users").select(F.col("id").alias("user_id"))
    known = users.where("user_id is not null").distinct()
    referrals = (read_table(spark, base_dir, "user_referrals").groupBy("user_id").agg(F.min("referrer_id").alias("referrer_id"))
                 .join(known, "user_id", "left_semi").join(known.withColumnRenamed("user_id", "referrer_id"), "referrer_id", "left_semi"))
    invited = referrals.groupBy(F.col("referrer_id").alias("user_id")).agg(F.count("*").alias("invited"))
    return (users.join(referral_levels(known, referrals), "user_id", "left").join(invited, "user_id", "left")
            .select("user_id", "level", "root_id", F.coalesce("invited", F.lit(0)).cast("bigint").alias("invited"), "network"))


BUILD_CUSTOMER_PROFILES_SQL = """
WITH bought AS (SELECT user_id, count(*) AS orders, sum(coalesce(order_sum, 0)) AS spent, min(dttmcr) AS first_order, max(dttmcr) AS last_order
                FROM shop_orders GROUP BY user_id),
units AS (SELECT o.user_id, s.product_id, sum(l.amount) AS units
          FROM (SELECT DISTINCT id, order_id, warehouse_id, amount FROM order_lines) l
          JOIN shop_orders o ON o.id = l.order_id JOIN stock_positions s ON s.id = l.warehouse_id GROUP BY ALL HAVING sum(l.amount) >= 1),
favourite AS (SELECT * FROM units WHERE product_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY units DESC, product_id) = 1)
SELECT u.id AS user_id, concat_ws(' ', last_name, first_name, middle_name) AS fio, coalesce(b.orders, 0) AS orders,
       coalesce(b.spent, 0) AS spent, b.first_order, b.last_order, f.product_id AS favourite_id, CAST(f.units AS BIGINT) AS favourite_units,
       (SELECT count(*) FROM quiz_tests t WHERE t.user_fk = u.id) AS tests,
       (SELECT count(DISTINCT game_fk) FROM quiz_answers a WHERE a.user_fk = u.id) AS games,
       greatest(u.dttmcr, b.last_order, (SELECT max(created_at) FROM quiz_answers a WHERE a.user_fk = u.id)) AS last_active
FROM shop_users u LEFT JOIN bought b ON b.user_id = u.id LEFT JOIN favourite f ON f.user_id = u.id
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT user_id, order_sum, CAST(date_trunc('month', dttmcr AT TIME ZONE 'UTC') AS DATE) AS month,
                  min(CAST(date_trunc('month', dttmcr AT TIME ZONE 'UTC') AS DATE)) OVER (PARTITION BY user_id) AS cohort
           FROM shop_orders WHERE user_id IS NOT NULL AND dttmcr IS NOT NULL)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, any_value(j.joined) AS joined,
       count(DISTINCT user_id) AS customers, count(DISTINCT user_id) / any_value(j.joined) AS share, sum(coalesce(order_sum, 0)) AS revenue
FROM o JOIN (SELECT cohort, count(DISTINCT user_id) AS joined FROM o GROUP BY cohort) j USING (cohort)
GROUP BY cohort, month
"""

MERGE_DUPLICATE_USERS_SQL = """
WITH k AS (SELECT *, CASE WHEN coalesce(trim(email, ' '), '') = '' THEN CAST(id AS VARCHAR) ELSE '@' || lower(trim(email, ' ')) END AS person FROM shop_users),
p AS (SELECT min(id) AS id, list_sort(list(DISTINCT id)) AS account_ids, arg_min(email, id) AS email,
             arg_min(last_name, id) FILTER (last_name IS NOT NULL) AS last_name, arg_min(middle_name, id) FILTER (middle_name IS NOT NULL) AS middle_name,
             arg_min(birth_date, id) FILTER (birth_date IS NOT NULL) AS birth_date FROM k GROUP BY person)
SELECT p.*, (SELECT count(*) FROM shop_orders o WHERE list_contains(p.account_ids, o.user_id)) AS orders FROM p
"""

# Every pair of a user and someone above them; a pair is kept once, so circles end.
REFERRAL_CHAINS_SQL = """
WITH RECURSIVE r AS (SELECT user_id, min(referrer_id) AS up FROM user_referrals GROUP BY user_id),
known AS (SELECT * FROM r WHERE user_id IN (SELECT id FROM shop_users) AND up IN (SELECT id FROM shop_users)),
pairs AS (SELECT user_id, up FROM known UNION SELECT p.user_id, k.up FROM pairs p JOIN known k ON k.user_id = p.up),
lost AS (SELECT DISTINCT user_id FROM pairs WHERE up IN (SELECT user_id FROM pairs WHERE user_id = up)),
above AS (SELECT user_id, count(*) AS level, max(up) FILTER (up NOT IN (SELECT user_id FROM known)) AS root_id FROM pairs GROUP BY user_id),
below AS (SELECT up AS user_id, count(*) AS network FROM pairs GROUP BY up),
direct AS (SELECT up AS user_id, count(*) AS invited FROM known GROUP BY up)
SELECT u.id AS user_id, CASE WHEN l.user_id IS NULL THEN coalesce(a.level, 0) END AS level, CASE WHEN l.user_id IS NULL THEN coalesce(a.root_id, u.id) END AS root_id,
       coalesce(d.invited, 0) AS invited, CASE WHEN l.user_id IS NULL THEN coalesce(b.network, 0) END AS network
FROM shop_users u LEFT JOIN lost l ON l.user_id = u.id LEFT JOIN above a ON a.user_id = u.id
LEFT JOIN below b ON b.user_id = u.id LEFT JOIN direct d ON d.user_id = u.id
"""
