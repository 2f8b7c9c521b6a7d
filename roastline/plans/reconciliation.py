"""Orders against their lines and history, and loads that keep out rows breaking a constraint."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.lines import unique_lines
from roastline.operators.ranking import group_medians
from roastline.session import work_dir
from roastline.sources.tables import lookup, read_table, stored


def reconcile_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose recorded sum isn't that of their lines and shipping, and orders that only lines know."""
    lines = (unique_lines(read_table(spark, base_dir, "order_lines")).where("order_id is not null").groupBy("order_id")
             .agg(F.sum("sum").alias("total"), F.count_if(F.col("sum").isNull()).alias("unknown")))
    orders = read_table(spark, base_dir, "shop_orders").select(F.col("id").alias("order_id"), F.lit(True).alias("known"), "order_sum", "ship_price")
    expected = (F.col("total") + F.coalesce("ship_price", F.lit(0))).cast("decimal(28,4)")
    problem = (F.when(F.col("known").isNull(), "no order").when(F.col("unknown").isNull(), "no lines")
               .when(F.col("order_sum").isNull() | (F.col("unknown") > 0), "no sum").when(F.col("order_sum") != expected, "differs"))
    differs = F.col("problem") == "differs"
    return (orders.join(lines, "order_id", "full").withColumn("problem", problem).where("problem is not null")
            .select("order_id", "problem", F.col("order_sum").alias("recorded"), F.when(differs, expected).alias("expected"),
                    F.when(differs, F.col("order_sum") - expected).cast("decimal(28,4)").alias("difference")))


def order_funnel_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's orders were paid, completed or cancelled, and the median hours to payment and completion."""
    steps = {"paid": 6, "completed": 8, "cancelled": 7}
    reached = (read_table(spark, base_dir, "status_history").where((F.col("object_type") == 2) & F.col("status_id").isin(*steps.values()))
               .groupBy(F.col("object_id").alias("id")).agg(*[F.min(F.when(F.col("status_id") == s, F.col("dttmcr"))).alias(name) for name, s in steps.items()]))
    orders = (read_table(spark, base_dir, "shop_orders").select("id", "dttmcr").join(reached, "id", "left")
              .select(F.year("dttmcr").alias("year"), F.month("dttmcr").alias("month"), "dttmcr", *steps))
    counts = orders.groupBy("year", "month").agg(F.count("*").alias("orders"), *[F.count(name).alias(name) for name in steps])
    waits = F.array(*[F.struct(F.lit(s).alias("step"), (F.unix_micros(s) - F.unix_micros("dttmcr")).alias("micros")) for s in ("paid", "completed")])
    medians = group_medians(orders.select("year", "month", F.inline(waits)), ["year", "month", "step"], "micros")
    hours = [F.max(F.when(F.col("step") == s, F.col("median") / 3_600_000_000)).alias(f"hours_to_{s}") for s in ("paid", "completed")]
    waited = medians.groupBy("year", "month").agg(*hours).toDF("y", "m", "hours_to_paid", "hours_to_completed")
    return (counts.join(waited, F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m")), "left")
            .select("year", "month", "orders", "paid", "completed", "cancelled", "hours_to_paid", "hours_to_completed"))


def with_reason(rows: DataFrame, valid: Column, references: list[tuple[list[str], DataFrame]], optional: tuple[str, ...] = (), unique: str | None = None) -> DataFrame:
    """Add ``reason``, the first constraint that a row breaks: 'value', 'reference' or 'duplicate'; null if none.

    ``references`` pairs columns with the parent table that must hold them (same number of columns, in order); a null
    in them is a broken value unless the column is ``optional``.  Of the otherwise valid rows that share a
    ``unique`` value, the one with the smallest id is kept.
    """
    columns, found = rows.columns, F.lit(True)
    for i, (names, parent) in enumerate(references):
        keys = [f"_{i}_{n}" for n in names]
        parent = parent.distinct().toDF(*keys).withColumn(f"_{i}", F.lit(True))
        rows = rows.join(parent, [F.col(n) == F.col(k) for n, k in zip(names, keys)], "left")
        absent_allowed = F.lit(False)
        for n in names:
            if n in optional:
                absent_allowed = absent_allowed | F.col(n).isNull()
            else:
                valid = valid & F.col(n).isNotNull()
        found = found & (F.col(f"_{i}").isNotNull() | absent_allowed)
    reason = F.when(~F.coalesce(valid, F.lit(False)), "value").when(~found, "reference")
    rows = rows.select(*columns, reason.alias("reason"))
    if unique is None:
        return rows
    first = rows.where(F.col("reason").isNull()).groupBy(F.col(unique).alias("_shared")).agg(F.min("id").alias("_first"))
    return (rows.join(first, F.col(unique) == F.col("_shared"), "left")
            .select(*columns, F.coalesce("reason", F.when(F.col("id") > F.col("_first"), "duplicate")).alias("reason")))


def load_shop_with_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load users, products, stock, orders and lines in this order, each against the parents that loaded.

    The loaded tables and a quarantine of all other rows are written; the quarantined ids are returned with the
    reason.  Copies of an order line count as one.
    """
    root = work_dir(spark, "constrained_load")
    c = F.col
    rejected = []

    def dictionary(name: str) -> DataFrame:
        return lookup(spark, base_dir, name).select("id")

    def load(table: str, rows: DataFrame, *constraints, **more) -> DataFrame:
        checked = stored(with_reason(rows, *constraints, **more), os.path.join(root, "checked", table))
        rejected.append(checked.where("reason is not null").select(F.lit(table).alias("table_name"), c("id").alias("row_id"), "reason"))
        checked.where("reason is not null").write.parquet(os.path.join(root, "quarantine", table))
        return stored(checked.where("reason is null").drop("reason"), os.path.join(root, "loaded", table))

    def source(table: str) -> DataFrame:
        return read_table(spark, base_dir, table)

    status = (["status_id"], dictionary("status"))
    users = load("shop_users", source("shop_users"), c("gender").isin(1, 2), [status], unique="email")
    products = load("shop_products", source("shop_products"), F.lit(True), [(["unit_id"], dictionary("unit"))], optional=("unit_id",), unique="upc")
    stock = load("stock_positions", source("stock_positions"), c("amount") >= 0, [(["product_id"], products.select("id")), status])
    orders = load("shop_orders", source("shop_orders"), (c("order_sum") > 0) & c("address_id").isNotNull(),
                  [(["user_id"], users.select("id")), (["pay_method_id"], dictionary("pay_method")), (["ship_method_id"], dictionary("ship_method")),
                   (["last_status_id"], dictionary("status"))])
    load("order_lines", unique_lines(source("order_lines")), c("sum").isNotNull() & (c("amount") > 0),
         [(["warehouse_id"], stock.select("id")), (["order_id", "order_date"], orders.select("id", "dttmcr"))])
    found = rejected[0]
    for rows in rejected[1:]:
        found = found.unionByName(rows)
    return found


RECONCILE_ORDERS_SQL = """
WITH l AS (SELECT order_id, sum("sum") AS total, bool_or("sum" IS NULL) AS unknown
           FROM (SELECT DISTINCT id, order_id, "sum" FROM order_lines WHERE order_id IS NOT NULL) GROUP BY order_id),
j AS (SELECT coalesce(o.id, l.order_id) AS order_id, order_sum, total + coalesce(ship_price, 0) AS expected,
             CASE WHEN o.id IS NULL THEN 'no order' WHEN l.order_id IS NULL THEN 'no lines' WHEN order_sum IS NULL OR unknown THEN 'no sum'
                  WHEN order_sum <> total + coalesce(ship_price, 0) THEN 'differs' END AS problem
      FROM shop_orders o FULL JOIN l ON l.order_id = o.id)
SELECT order_id, problem, order_sum AS recorded, CASE problem WHEN 'differs' THEN expected END AS expected,
       CASE problem WHEN 'differs' THEN order_sum - expected END AS difference
FROM j WHERE problem IS NOT NULL
"""

ORDER_FUNNEL_BY_MONTH_SQL = """
WITH h AS (SELECT object_id, min(dttmcr) FILTER (status_id = 6) AS paid, min(dttmcr) FILTER (status_id = 8) AS completed, min(dttmcr) FILTER (status_id = 7) AS cancelled
           FROM status_history WHERE object_type = 2 GROUP BY object_id)
SELECT year(dttmcr AT TIME ZONE 'UTC') AS year, month(dttmcr AT TIME ZONE 'UTC') AS month, count(*) AS orders, count(paid) AS paid, count(completed) AS completed,
       count(cancelled) AS cancelled, median((epoch_us(paid) - epoch_us(dttmcr)) / 3.6e9) AS hours_to_paid, median((epoch_us(completed) - epoch_us(dttmcr)) / 3.6e9) AS hours_to_completed
FROM shop_orders o LEFT JOIN h ON h.object_id = o.id GROUP BY 1, 2
"""

LOAD_SHOP_WITH_CONSTRAINTS_SQL = """
WITH d AS (SELECT dict, id FROM lookups),
u0 AS (SELECT id, email, CASE WHEN gender IS NULL OR gender NOT IN (1, 2) OR status_id IS NULL THEN 'value'
                              WHEN status_id NOT IN (SELECT id FROM d WHERE dict = 'status') THEN 'reference' END AS reason FROM shop_users),
u AS (SELECT id, coalesce(reason, CASE WHEN id > min(id) FILTER (reason IS NULL) OVER (PARTITION BY email) AND email IS NOT NULL THEN 'duplicate' END) AS reason FROM u0),
p0 AS (SELECT id, upc, CASE WHEN unit_id NOT IN (SELECT id FROM d WHERE dict = 'unit') THEN 'reference' END AS reason FROM shop_products),
p AS (SELECT id, coalesce(reason, CASE WHEN id > min(id) FILTER (reason IS NULL) OVER (PARTITION BY upc) AND upc IS NOT NULL THEN 'duplicate' END) AS reason FROM p0),
s AS (SELECT id, CASE WHEN amount IS NULL OR amount < 0 OR product_id IS NULL OR status_id IS NULL THEN 'value'
                      WHEN product_id NOT IN (SELECT id FROM p WHERE reason IS NULL) OR status_id NOT IN (SELECT id FROM d WHERE dict = 'status') THEN 'reference' END AS reason
      FROM stock_positions),
o AS (SELECT id, dttmcr, CASE WHEN order_sum IS NULL OR order_sum <= 0 OR address_id IS NULL OR user_id IS NULL OR pay_method_id IS NULL OR ship_method_id IS NULL OR last_status_id IS NULL THEN 'value'
                              WHEN user_id NOT IN (SELECT id FROM u WHERE reason IS NULL) OR pay_method_id NOT IN (SELECT id FROM d WHERE dict = 'pay_method')
                                OR ship_method_id NOT IN (SELECT id FROM d WHERE dict = 'ship_method') OR last_status_id NOT IN (SELECT id FROM d WHERE dict = 'status') THEN 'reference' END AS reason
      FROM shop_orders),
l AS (SELECT id, CASE WHEN "sum" IS NULL OR amount IS NULL OR amount <= 0 OR warehouse_id IS NULL OR order_id IS NULL OR order_date IS NULL THEN 'value'
                      WHEN warehouse_id NOT IN (SELECT id FROM s WHERE reason IS NULL)
                        OR NOT EXISTS (SELECT 1 FROM o WHERE o.id = x.order_id AND o.dttmcr = x.order_date AND o.reason IS NULL) THEN 'reference' END AS reason
      FROM (SELECT DISTINCT * FROM order_lines) x)
SELECT 'shop_users' AS table_name, id AS row_id, reason FROM u WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_products', id, reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'stock_positions', id, reason FROM s WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_orders', id, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'order_lines', id, reason FROM l WHERE reason IS NOT NULL
"""
