"""Set-based table mutations.

Parquet tables take no UPDATE, DELETE or MERGE, so every mutation computes
the table's next state as a DataFrame and writes it as a new table version
under the shared work folder.  All assignments read the old row; a null
condition selects nothing, as in SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.derived import serial_ids
from roastline.plans.catalogue import STOCK_COLUMNS
from roastline.plans.orders import ORDER_COLUMNS
from roastline.session import work_dir
from roastline.sources.tables import read_table

USER_COLUMNS = ["id", "dttmcr", "last_name", "first_name", "middle_name", "birth_date", "email",
                "password_hash", "phone", "gender", "status_id"]

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def write_version(spark: SparkSession, name: str, table: DataFrame) -> str:
    """Write a table's next version to a fresh folder and return its path."""
    path = os.path.join(work_dir(spark, name), "table")
    table.write.parquet(path)
    return path


def _selected(cond: Column) -> Column:
    """A mutation condition where null selects nothing."""
    return F.coalesce(cond, F.lit(False))


def apply_deliveries_to_stock(spark: SparkSession, base_dir: str, deliveries: list[int] | None = None) -> DataFrame:
    """Add the chosen deliveries' amounts to matching stock positions; never insert a position.

    Lines are summed per (article, price list) first, whatever their operation,
    so a position with several matching lines receives their total.
    """
    lines = read_table(spark, base_dir, "delivery_lines")
    if deliveries is not None:
        lines = lines.where(F.col("delivery_id").isin(deliveries)) if deliveries else lines.limit(0)
    added = (lines.groupBy(F.col("upc").alias("articul"), "pricelist_id")
             .agg(F.sum("amount").alias("_added")))
    stock = read_table(spark, base_dir, "stock_positions")
    nxt = (stock.join(added, ["articul", "pricelist_id"], "left")
           .withColumn("amount", (F.col("amount") + F.coalesce(F.col("_added"), F.lit(0))).cast("int"))
           .select(*STOCK_COLUMNS))
    return spark.read.parquet(write_version(spark, "stock_positions", nxt))


def refresh_order_last_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set each order's last status to its latest recorded order status (by change time, then id)."""
    order_statuses = (read_table(spark, base_dir, "lookups")
                      .where((F.col("dict") == "status") & (F.col("parent_id") == 2))
                      .select(F.col("id").alias("status_id")))
    latest = (read_table(spark, base_dir, "status_history").where(F.col("object_type") == 2)
              .join(order_statuses, "status_id", "left_semi")
              .groupBy(F.col("object_id").alias("id"))
              .agg(F.max(F.struct("dttmcr", "id", "status_id")).alias("w")))
    orders = read_table(spark, base_dir, "shop_orders")
    nxt = (orders.join(latest, "id", "left")
           .withColumn("last_status_id", F.coalesce(F.col("w.status_id"), F.col("last_status_id")))
           .select(*ORDER_COLUMNS))
    return spark.read.parquet(write_version(spark, "shop_orders", nxt))


def insert_users_with_defaults(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append users made from customer documents with defaults and serial ids; return the inserted rows."""
    users = read_table(spark, base_dir, "shop_users")
    top = users.agg(F.max("id")).first()[0] or 0
    docs = (read_table(spark, base_dir, "customer_docs")
            .where(F.col("name").isNotNull() & F.col("email").isNotNull()))
    space = F.instr(F.col("name"), " ")
    new = docs.select(
        "_id",
        F.lit(as_of).cast("timestamp").alias("dttmcr"),
        F.when(space > 0, F.expr("substring(name, instr(name, ' ') + 1)")).alias("last_name"),
        F.when(space > 0, F.expr("substring(name, 1, instr(name, ' ') - 1)")).otherwise(F.col("name")).alias("first_name"),
        F.lit(None).cast("string").alias("middle_name"),
        F.lit(None).cast("date").alias("birth_date"),
        "email",
        F.md5(F.encode(F.col("email"), "UTF-8")).alias("password_hash"),
        "phone",
        F.lit(1).cast("smallint").alias("gender"),
        F.lit(1).cast("int").alias("status_id"))
    inserted = serial_ids(new, [F.col("_id").asc()], top).select(*USER_COLUMNS)
    root = work_dir(spark, "shop_users")
    inserted.write.parquet(os.path.join(root, "inserted"))
    added = spark.read.parquet(os.path.join(root, "inserted"))
    users.select(*USER_COLUMNS).unionByName(added).write.parquet(os.path.join(root, "table"))
    return added


def copy_stock_to_next_pricelist(spark: SparkSession, base_dir: str, source: int = 71, target: int = 72,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Copy one price list's positions into another with zero units and new serial ids; return the copies."""
    stock = read_table(spark, base_dir, "stock_positions")
    top = stock.agg(F.max("id")).first()[0] or 0
    copies = (stock.where(F.col("pricelist_id") == source)
              .withColumn("pricelist_id", F.lit(target).cast("bigint"))
              .withColumn("amount", F.lit(0).cast("int"))
              .withColumn("status_id", F.lit(15).cast("int"))
              .withColumn("dttmcr", F.lit(as_of).cast("timestamp"))
              .withColumnRenamed("id", "_src"))
    numbered = serial_ids(copies, [F.col("_src").asc()], top).select(*STOCK_COLUMNS)
    root = work_dir(spark, "stock_positions")
    numbered.write.parquet(os.path.join(root, "copies"))
    added = spark.read.parquet(os.path.join(root, "copies"))
    stock.select(*STOCK_COLUMNS).unionByName(added).write.parquet(os.path.join(root, "table"))
    return added


def block_users(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, status: int = 1,
                older_than_days: int = 365, new_status: int = 3) -> DataFrame:
    """Set a new status on users in ``status`` registered more than ``older_than_days`` before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(older_than_days))
    cond = _selected((F.col("status_id") == status) & (F.col("dttmcr") < cutoff))
    nxt = read_table(spark, base_dir, "shop_users").withColumn(
        "status_id", F.when(cond, F.lit(new_status)).otherwise(F.col("status_id")).cast("int")).select(*USER_COLUMNS)
    return spark.read.parquet(write_version(spark, "shop_users", nxt))


def delete_empty_stock_of_supplier(spark: SparkSession, base_dir: str, supplier_id: int = 1) -> DataFrame:
    """Remove one supplier's positions holding zero units; a null condition keeps the row."""
    cond = _selected((F.col("supplier_id") == supplier_id) & (F.col("amount") == 0))
    nxt = read_table(spark, base_dir, "stock_positions").where(~cond).select(*STOCK_COLUMNS)
    return spark.read.parquet(write_version(spark, "stock_positions", nxt))


APPLY_DELIVERIES_TO_STOCK_SQL = """
SELECT sp.* REPLACE (CAST(sp.amount + coalesce(d.added, 0) AS INTEGER) AS amount)
FROM stock_positions sp LEFT JOIN (SELECT upc, pricelist_id, sum(amount) AS added FROM delivery_lines GROUP BY 1, 2) d
  ON d.upc = sp.articul AND d.pricelist_id = sp.pricelist_id
"""

REFRESH_ORDER_LAST_STATUS_SQL = """
WITH h AS (SELECT object_id, arg_max(status_id, (dttmcr, id)) AS st FROM status_history
           WHERE object_type = 2 AND status_id IN (SELECT id FROM lookups WHERE dict = 'status' AND parent_id = 2)
           GROUP BY object_id)
SELECT o.* REPLACE (coalesce(h.st, o.last_status_id) AS last_status_id)
FROM shop_orders o LEFT JOIN h ON h.object_id = o.id
"""

INSERT_USERS_WITH_DEFAULTS_SQL = """
SELECT (SELECT max(id) FROM shop_users) + row_number() OVER (ORDER BY _id) AS id,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dttmcr,
       CASE WHEN strpos(name, ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) END AS last_name,
       CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END AS first_name,
       CAST(NULL AS VARCHAR) AS middle_name, CAST(NULL AS DATE) AS birth_date, email, md5(email) AS password_hash,
       phone, CAST(1 AS SMALLINT) AS gender, 1 AS status_id
FROM customer_docs WHERE name IS NOT NULL AND email IS NOT NULL
"""

COPY_STOCK_TO_NEXT_PRICELIST_SQL = """
SELECT (SELECT max(id) FROM stock_positions) + row_number() OVER (ORDER BY id) AS id,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dttmcr, product_id, articul, CAST(72 AS BIGINT) AS pricelist_id,
       supplier_id, date_beg, date_end, manufacturer_id, price_per_unit, 0 AS amount, 15 AS status_id
FROM stock_positions WHERE pricelist_id = 71
"""

BLOCK_USERS_SQL = """
SELECT * REPLACE (CASE WHEN status_id = 1 AND dttmcr < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY
                       THEN 3 ELSE status_id END AS status_id)
FROM shop_users
"""

DELETE_EMPTY_STOCK_OF_SUPPLIER_SQL = """
SELECT * FROM stock_positions WHERE NOT coalesce(supplier_id = 1 AND amount = 0, false)
"""
