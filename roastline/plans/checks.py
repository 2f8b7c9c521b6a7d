"""Validation jobs for the shop and quiz tables, as their schemas declare them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.json_text import whole_json
from roastline.operators import validation as v
from roastline.sources.tables import read_table

REQUIRED = {
    "shop_orders": ["user_id", "order_sum", "pay_method_id", "ship_method_id", "address_id", "last_status_id"],
    "order_lines": ["order_id", "order_date", "warehouse_id", "amount", "sum"],
    "stock_positions": ["product_id", "articul", "pricelist_id", "amount", "status_id"],
}

UNIQUE = {
    "shop_products.upc": ("shop_products", ["upc"]),
    "product_categories.product_id,category_id": ("product_categories", ["product_id", "category_id"]),
    "shop_users.email": ("shop_users", ["email"]),
    "order_lines.id": ("order_lines", ["id"]),
    "status_history.id": ("status_history", ["id"]),
}

# Quiz test statuses allowed by the schema's enumeration.
QUIZ_STATUSES = ["in_progress", "on_moderation", "publicated", "deleted"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_required_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows lacking a value their schema declares required."""
    return _union([v.missing_values(read_table(spark, base_dir, t), t, cols) for t, cols in REQUIRED.items()])


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of declared unique keys held by more than one row (exact comparison)."""
    return _union([v.duplicate_keys(read_table(spark, base_dir, t), name, cols)
                   for name, (t, cols) in UNIQUE.items()])


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose reference names no existing parent row; lookups ids count within their dictionary."""
    def t(name):
        return read_table(spark, base_dir, name)

    def ids(name):
        return t(name).select(F.col("id").alias("key"))

    def dict_ids(d):
        return t("lookups").where(F.col("dict") == d).select(F.col("id").alias("key"))
    children = [
        (t("stock_positions"), [("product_id", "stock_positions.product_id"),
                                ("status_id", "stock_positions.status_id")]),
        (t("product_categories"), [("product_id", "product_categories.product_id"),
                                   ("category_id", "product_categories.category_id")]),
        (t("order_lines"), [("order_id", "order_lines.order_id"), ("warehouse_id", "order_lines.warehouse_id")]),
        (t("shop_orders"), [("user_id", "shop_orders.user_id")]),
        (t("shop_users"), [("status_id", "shop_users.status_id")]),
        (t("quiz_tests"), [("category_fk", "quiz_tests.category_fk")]),
    ]
    parents = [
        (ids("shop_products"), ["stock_positions.product_id", "product_categories.product_id"]),
        (dict_ids("status"), ["stock_positions.status_id", "shop_users.status_id"]),
        (dict_ids("category"), ["product_categories.category_id"]),
        (ids("shop_orders"), ["order_lines.order_id"]),
        (ids("stock_positions"), ["order_lines.warehouse_id"]),
        (ids("shop_users"), ["shop_orders.user_id"]),
        (dict_ids("quiz_category"), ["quiz_tests.category_fk"]),
    ]
    return v.orphans_many(children, parents)


def check_row_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking value, cross-column and date rules; null results pass."""
    c = F.col
    parts = [
        v.rule_violations(read_table(spark, base_dir, "shop_orders"), {
            "order_sum_positive": c("order_sum") > 0,
            "ship_not_before_order": c("ship_date") >= F.to_date("dttmcr"),
            "ship_price_sign": (c("ship_price") == 0) | (c("ship_price") > 0)}),
        v.rule_violations(read_table(spark, base_dir, "order_lines"), {"line_amount_positive": c("amount") > 0}),
        v.rule_violations(read_table(spark, base_dir, "status_history"),
                          {"history_end_after_start": c("dttmend") >= c("dttmcr")}),
        v.rule_violations(read_table(spark, base_dir, "stock_positions"), {
            "pricelist_dates": c("date_end") >= c("date_beg"),
            "stock_amount": c("amount") >= 0}),
        v.rule_violations(read_table(spark, base_dir, "shop_users"), {"gender_domain": c("gender").isin(1, 2)}),
    ]
    return _union(parts)


def json_amount_is_not_number(config) -> F.Column:
    """True when a config is invalid JSON, or holds a non-numeric custom_questions_amount."""
    parsed = whole_json(config)
    field = F.try_variant_get(parsed, "$.custom_questions_amount", "variant")
    kind = F.schema_of_variant(field)
    numeric = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    return parsed.isNull() | (field.isNotNull() & ~numeric)


def check_quiz_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quiz values outside their domains: status enumeration, name length, unsigned byte counts, JSON config."""
    tests = read_table(spark, base_dir, "quiz_tests")
    answers = read_table(spark, base_dir, "quiz_answers")
    c = F.col
    t = v.domain_violations(tests, "quiz_tests", {
        "status": (~c("status").isin(QUIZ_STATUSES), c("status")),
        "name": (~F.length("name").between(1, 255), c("name")),
        "test_config": (c("test_config").isNotNull() & json_amount_is_not_number(c("test_config")),
                        c("test_config")),
    })
    a = v.domain_violations(answers, "quiz_answers", {
        "test_questions_amount": (~c("test_questions_amount").between(0, 255),
                                  c("test_questions_amount").cast("string")),
    }, id_col="answer_id")
    return t.unionByName(a)


CHECK_REQUIRED_VALUES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_orders' AS table_name, id AS row_id, unnest(list_filter([
    CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN order_sum IS NULL THEN 'order_sum' END,
    CASE WHEN pay_method_id IS NULL THEN 'pay_method_id' END, CASE WHEN ship_method_id IS NULL THEN 'ship_method_id' END,
    CASE WHEN address_id IS NULL THEN 'address_id' END, CASE WHEN last_status_id IS NULL THEN 'last_status_id' END],
    lambda x: x IS NOT NULL)) AS column_name FROM shop_orders
  UNION ALL
  SELECT 'order_lines', id, unnest(list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN order_date IS NULL THEN 'order_date' END,
    CASE WHEN warehouse_id IS NULL THEN 'warehouse_id' END, CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN sum IS NULL THEN 'sum' END], lambda x: x IS NOT NULL)) FROM order_lines
  UNION ALL
  SELECT 'stock_positions', id, unnest(list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN articul IS NULL THEN 'articul' END,
    CASE WHEN pricelist_id IS NULL THEN 'pricelist_id' END, CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN status_id IS NULL THEN 'status_id' END], lambda x: x IS NOT NULL)) FROM stock_positions)
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'shop_products.upc' AS key_name, upc AS key_value, count(*) AS copies FROM shop_products
 WHERE upc IS NOT NULL GROUP BY upc HAVING count(*) > 1
UNION ALL
SELECT 'product_categories.product_id,category_id', product_id || ',' || category_id, count(*) FROM product_categories
 WHERE product_id IS NOT NULL AND category_id IS NOT NULL GROUP BY product_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_users.email', email, count(*) FROM shop_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'order_lines.id', CAST(id AS VARCHAR), count(*) FROM order_lines GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'status_history.id', CAST(id AS VARCHAR), count(*) FROM status_history GROUP BY id HAVING count(*) > 1
"""

_FK = """
SELECT '{rel}' AS relation, CAST(c.{col} AS BIGINT) AS missing_value, count(*) AS child_rows FROM {child} c
WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent})
GROUP BY c.{col}
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_FK.format(rel=f"{ch}.{col}", col=col, child=ch, parent=p) for ch, col, p in [
    ("stock_positions", "product_id", "shop_products"),
    ("stock_positions", "status_id", "(SELECT id FROM lookups WHERE dict = 'status')"),
    ("product_categories", "product_id", "shop_products"),
    ("product_categories", "category_id", "(SELECT id FROM lookups WHERE dict = 'category')"),
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "warehouse_id", "stock_positions"),
    ("shop_orders", "user_id", "shop_users"),
    ("shop_users", "status_id", "(SELECT id FROM lookups WHERE dict = 'status')"),
    ("quiz_tests", "category_fk", "(SELECT id FROM lookups WHERE dict = 'quiz_category')"),
])

CHECK_ROW_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'order_sum_positive' AS rule, id AS row_id FROM shop_orders WHERE NOT (order_sum > 0)
  UNION ALL SELECT 'ship_not_before_order', id FROM shop_orders
    WHERE NOT (ship_date >= CAST(dttmcr AT TIME ZONE 'UTC' AS DATE))
  UNION ALL SELECT 'ship_price_sign', id FROM shop_orders WHERE NOT (ship_price = 0 OR ship_price > 0)
  UNION ALL SELECT 'line_amount_positive', id FROM order_lines WHERE NOT (amount > 0)
  UNION ALL SELECT 'history_end_after_start', id FROM status_history WHERE NOT (dttmend >= dttmcr)
  UNION ALL SELECT 'pricelist_dates', id FROM stock_positions WHERE NOT (date_end >= date_beg)
  UNION ALL SELECT 'stock_amount', id FROM stock_positions WHERE NOT (amount >= 0)
  UNION ALL SELECT 'gender_domain', id FROM shop_users WHERE NOT (gender IN (1, 2)))
"""

CHECK_QUIZ_DOMAINS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'quiz_tests' AS table_name, id AS row_id, 'status' AS column_name, status AS bad_value FROM quiz_tests
   WHERE status NOT IN ('in_progress', 'on_moderation', 'publicated', 'deleted')
  UNION ALL SELECT 'quiz_tests', id, 'name', name FROM quiz_tests WHERE NOT (length(name) BETWEEN 1 AND 255)
  UNION ALL SELECT 'quiz_tests', id, 'test_config', test_config FROM quiz_tests
   WHERE test_config IS NOT NULL AND (NOT json_valid(test_config) OR
         coalesce(json_type(test_config, '$.custom_questions_amount') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false))
  UNION ALL SELECT 'quiz_answers', answer_id, 'test_questions_amount', CAST(test_questions_amount AS VARCHAR)
   FROM quiz_answers WHERE NOT (test_questions_amount BETWEEN 0 AND 255))
"""
