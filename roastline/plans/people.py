"""User lookups, user views and the owners of status-history rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.joins import contains_ci
from roastline.operators.ranking import global_position
from roastline.sources.tables import lookup, read_table


def like_literal(text: str) -> str:
    """Escape LIKE wildcards so ``text`` matches only itself."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def full_name_skip_nulls(*cols: str) -> Column:
    """Name parts joined by single spaces, missing parts skipped."""
    return F.concat_ws(" ", *[F.col(c) for c in cols])


def find_users_by_name(spark: SparkSession, base_dir: str, last: str = "ЛОВЕСКАЯ",
                       first: str = "агния") -> DataFrame:
    """Users whose lowered 'surname first-name' equals the lowered arguments (no trimming)."""
    key = F.concat(F.lower("last_name"), F.lit(" "), F.lower("first_name"))
    wanted = F.concat(F.lower(F.lit(last)), F.lit(" "), F.lower(F.lit(first)))
    return (read_table(spark, base_dir, "shop_users").where(key == wanted)
            .select("id", full_name_skip_nulls("last_name", "first_name", "middle_name").alias("fio"),
                    F.date_format("birth_date", "dd.MM.yyyy").alias("birth_date"), "email", "phone"))


def find_users_by_initials(spark: SparkSession, base_dir: str, last: str = "Л", first: str = "М",
                           middle: str = "М") -> DataFrame:
    """Users whose whole 'surname first middle' fits 'L% F% M%' (case-sensitive)."""
    full = F.concat(F.coalesce(F.col("last_name"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("middle_name"), F.lit("")))
    pattern = f"{like_literal(last)}% {like_literal(first)}% {like_literal(middle)}%"
    return (read_table(spark, base_dir, "shop_users").where(full.like(pattern))
            .select("id", "last_name", "first_name", "middle_name"))


def find_users_by_regex(spark: SparkSession, base_dir: str, letter: str = "л",
                        name: str = "тихон") -> DataFrame:
    """Users whose surname contains ``letter`` and whose first name equals ``name`` in any case."""
    cond = (F.instr(F.col("last_name"), letter) > 0) & (F.lower("first_name") == F.lower(F.lit(name)))
    return (read_table(spark, base_dir, "shop_users").where(cond)
            .select("id", "last_name", "first_name", "phone"))


def unconfirmed_users_view(spark: SparkSession, base_dir: str, status: int = 1) -> DataFrame:
    """Users in one status, newest first, with a formatted date and a null-safe full name.

    The surname and the patronymic each carry their own separating space,
    which disappears together with a missing part.
    """
    fio = F.concat_ws("", F.concat(F.col("last_name"), F.lit(" ")), F.col("first_name"),
                      F.concat(F.lit(" "), F.col("middle_name")))
    users = (read_table(spark, base_dir, "shop_users").where(F.col("status_id") == status)
             .select("id", "dttmcr", F.date_format("dttmcr", "dd.MM.yyyy").alias("reg_date"),
                     fio.alias("fio"), "email", "phone"))
    return global_position(users, [F.col("dttmcr").desc(), F.col("id").desc()]).select(
        "position", "id", "reg_date", "fio", "email", "phone")


def history_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner of each status-history row through its (object_type, object_id) reference.

    Type 1 refers to a user; types 2 and 3 to an order, whose user owns it.
    """
    hist = (read_table(spark, base_dir, "status_history").dropDuplicates(["id"])
            .select("id", "object_type", "object_id"))
    orders = read_table(spark, base_dir, "shop_orders").select(F.col("id").alias("oid"), F.col("user_id").alias("o_user"))
    via_order = hist.join(orders, F.col("object_type").isin(2, 3) & (F.col("object_id") == F.col("oid")), "left")
    ref = (F.when(F.col("object_type") == 1, F.col("object_id"))
           .when(F.col("object_type").isin(2, 3), F.col("o_user")))
    users = read_table(spark, base_dir, "shop_users").select(F.col("id").alias("owner_id"), F.col("email").alias("owner_email"))
    return (via_order.withColumn("ref", ref)
            .join(users, F.col("ref") == F.col("owner_id"), "left")
            .select("id", "object_type", "object_id", "owner_id", "owner_email"))


def public_tests_report(spark: SparkSession, base_dir: str, text: str = "уровень") -> DataFrame:
    """Published public tests whose name contains ``text``, with author and category."""
    tests = read_table(spark, base_dir, "quiz_tests").where(
        F.col("is_public") & (F.col("status") == "publicated") & contains_ci("name", text))
    authors = read_table(spark, base_dir, "shop_users").select(F.col("id").alias("user_fk"), F.col("email").alias("author"))
    cats = lookup(spark, base_dir, "quiz_category", "category_fk", "category")
    rows = (tests.join(authors, "user_fk").join(cats, "category_fk")
            .select("id", F.date_format("created_at", "MM.dd.yyyy").alias("dt_create"), "author",
                    "category", "name", "description", "test_config"))
    return global_position(rows, [F.col("name").asc(), F.col("id").asc()]).select(
        "position", "id", "dt_create", "author", "category", "name", "description", "test_config")


FIND_USERS_BY_NAME_SQL = """
SELECT id, concat_ws(' ', last_name, first_name, middle_name) AS fio, strftime(birth_date, '%d.%m.%Y') AS birth_date,
       email, phone
FROM shop_users WHERE lower(last_name) || ' ' || lower(first_name) = lower('ЛОВЕСКАЯ') || ' ' || lower('агния')
"""

FIND_USERS_BY_INITIALS_SQL = """
SELECT id, last_name, first_name, middle_name FROM shop_users
WHERE coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(middle_name, '') LIKE 'Л% М% М%'
"""

FIND_USERS_BY_REGEX_SQL = """
SELECT id, last_name, first_name, phone FROM shop_users
WHERE strpos(last_name, 'л') > 0 AND lower(first_name) = 'тихон'
"""

UNCONFIRMED_USERS_VIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY dttmcr DESC, id DESC) AS INTEGER) AS position, id,
       strftime(dttmcr AT TIME ZONE 'UTC', '%d.%m.%Y') AS reg_date,
       concat(last_name || ' ', first_name, ' ' || middle_name) AS fio, email, phone
FROM shop_users WHERE status_id = 1
"""

HISTORY_OWNERS_SQL = """
SELECT h.id, h.object_type, h.object_id, u.id AS owner_id, u.email AS owner_email
FROM (SELECT DISTINCT ON (id) * FROM status_history) h
LEFT JOIN shop_orders o ON h.object_type IN (2, 3) AND o.id = h.object_id
LEFT JOIN shop_users u ON u.id = CASE WHEN h.object_type = 1 THEN h.object_id
                                      WHEN h.object_type IN (2, 3) THEN o.user_id END
"""

PUBLIC_TESTS_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t.name, t.id) AS INTEGER) AS position, t.id,
       strftime(t.created_at AT TIME ZONE 'UTC', '%m.%d.%Y') AS dt_create, u.email AS author, c.name AS category,
       t.name, t.description, t.test_config
FROM quiz_tests t JOIN shop_users u ON u.id = t.user_fk
JOIN (SELECT id, name FROM lookups WHERE dict = 'quiz_category') c ON c.id = t.category_fk
WHERE t.is_public AND t.status = 'publicated' AND t.name ILIKE '%уровень%'
"""
