"""The assortment: product cards, what to buy next, and products bought together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastline.operators.common import date_at, on_dates
from roastline.operators.lines import lines_of_orders, units_by_position
from roastline.session import work_dir
from roastline.sources.tables import lookup, read_table, stored


def build_product_cards(spark: SparkSession, base_dir: str, day: str = "2024-06-30") -> DataFrame:
    """Each product with its categories, the offers valid on ``day`` from the cheapest up, lowest price and units."""
    names = lookup(spark, base_dir, "category", "category_id", "category")
    categories = (read_table(spark, base_dir, "product_categories").select("product_id", "category_id").distinct().join(names, "category_id")
                  .groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("category_id", "category")))["category"].alias("categories")))
    held = (F.col("amount") > 0) & (F.col("date_beg") <= date_at(day)) & (F.col("date_end") >= date_at(day))
    offer = F.struct(F.col("price_per_unit").alias("price"), F.col("id").alias("position_id"), "amount")
    offers = (read_table(spark, base_dir, "stock_positions").where(held).groupBy("product_id")
              .agg(F.array_sort(F.collect_list(offer)).alias("offers"), F.min("price_per_unit").alias("price_from"), F.sum("amount").alias("units")))
    in_order = F.transform("offers", lambda o: F.struct(o["position_id"].alias("position_id"), o["price"].alias("price"), o["amount"].alias("amount")))
    cards = (read_table(spark, base_dir, "shop_products").select(F.col("id").alias("product_id"), "product")
             .join(categories, "product_id", "left").join(offers, "product_id", "left")
             .select("product_id", "product", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                     F.coalesce(in_order, F.expr("array()").cast("array<struct<position_id:bigint,price:decimal(18,4),amount:int>>")).alias("offers"),
                     "price_from", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))
    return stored(cards, os.path.join(work_dir(spark, "product_cards"), "cards"))


def plan_purchases(spark: SparkSession, base_dir: str, day: str = "2024-12-31", days: int = 90) -> DataFrame:
    """How many units to buy, and from whom, so that each product's stock covers what the last ``days`` days sold.

    The supplier is the one whose price list holds the lowest price on ``day``.
    """
    stock = read_table(spark, base_dir, "stock_positions")
    recent = on_dates("dttmcr", None, day) & (F.col("dttmcr") >= F.date_sub(date_at(day), days - 1).cast("timestamp"))
    lines = lines_of_orders(read_table(spark, base_dir, "order_lines"), read_table(spark, base_dir, "shop_orders"), recent)
    sold = (units_by_position(lines).join(stock.select(F.col("id").alias("warehouse_id"), "product_id"), "warehouse_id")
            .groupBy("product_id").agg(F.sum("units").alias("sold")))
    offered = F.col("supplier_id").isNotNull() & F.col("price_per_unit").isNotNull() & (F.col("date_beg") <= date_at(day)) & (F.col("date_end") >= date_at(day))
    held = stock.groupBy("product_id").agg(
        F.sum("amount").alias("in_stock"),
        F.min(F.when(offered, F.struct(F.col("price_per_unit").alias("price"), "id", "supplier_id"))).alias("best"))
    suppliers = lookup(spark, base_dir, "supplier", "supplier_id", "supplier")
    known = F.coalesce("sold", F.lit(0)).cast("bigint"), F.coalesce("in_stock", F.lit(0)).cast("bigint")
    return (read_table(spark, base_dir, "shop_products").select(F.col("id").alias("product_id"), "product")
            .join(sold, "product_id", "left").join(held, "product_id", "left")
            .select("product_id", "product", known[0].alias("sold"), known[1].alias("in_stock"), F.greatest(known[0] - known[1], F.lit(0)).cast("bigint").alias("to_order"),
                    F.col("best.supplier_id").alias("supplier_id"), F.col("best.price").alias("price"))
            .join(suppliers, "supplier_id", "left")
            .select("product_id", "product", "sold", "in_stock", "to_order", "supplier_id", "supplier", "price",
                    (F.col("to_order").cast("decimal(19,0)") * F.col("price")).cast("decimal(28,4)").alias("cost")))


def products_bought_together(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products most often bought in the same order.

    Lines become distinct products per order before pairs are formed.  Each pair is counted once and shown from both
    sides, and only the best ``k`` of a task's pairs are sorted with those of others.
    """
    stock = read_table(spark, base_dir, "stock_positions").select(F.col("id").alias("warehouse_id"), "product_id")
    held = (read_table(spark, base_dir, "order_lines").where("order_id is not null").select("order_id", "warehouse_id").distinct()
            .join(stock, "warehouse_id").where("product_id is not null").select("order_id", "product_id").distinct())
    held = stored(held, os.path.join(work_dir(spark, "bought_together"), "held"))
    pairs = (held.join(held.select("order_id", F.col("product_id").alias("companion_id")), "order_id").where("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count("*").alias("together")))
    both = pairs.select("*", F.explode(F.array(F.struct("product_id", "companion_id"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))).alias("p"))
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), "companion_id")
    return (both.select("p.*", "together").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("product_id", "position", "companion_id", "together"))


BUILD_PRODUCT_CARDS_SQL = """
WITH offer AS (SELECT * FROM stock_positions WHERE amount > 0 AND DATE '2024-06-30' BETWEEN date_beg AND date_end),
o AS (SELECT product_id, list({'position_id': id, 'price': price_per_unit, 'amount': amount} ORDER BY price_per_unit NULLS FIRST, id) AS offers,
             min(price_per_unit) AS price_from, sum(amount) AS units FROM offer GROUP BY product_id),
c AS (SELECT product_id, list(name ORDER BY category_id) AS categories
      FROM (SELECT DISTINCT product_id, category_id FROM product_categories) JOIN lookups ON dict = 'category' AND lookups.id = category_id GROUP BY product_id)
SELECT p.id AS product_id, product, coalesce(categories, []) AS categories, coalesce(offers, []) AS offers, price_from, coalesce(units, 0) AS units
FROM shop_products p LEFT JOIN o ON o.product_id = p.id LEFT JOIN c ON c.product_id = p.id
"""

PLAN_PURCHASES_SQL = """
WITH sold AS (SELECT s.product_id, sum(l.amount) AS sold
              FROM (SELECT DISTINCT id, order_id, warehouse_id, amount FROM order_lines) l JOIN shop_orders o ON o.id = l.order_id JOIN stock_positions s ON s.id = l.warehouse_id
              WHERE CAST(o.dttmcr AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-12-31' - 89 AND DATE '2024-12-31' GROUP BY s.product_id),
held AS (SELECT product_id, sum(amount) AS in_stock FROM stock_positions GROUP BY product_id),
best AS (SELECT * FROM stock_positions WHERE supplier_id IS NOT NULL AND price_per_unit IS NOT NULL AND DATE '2024-12-31' BETWEEN date_beg AND date_end
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price_per_unit, id) = 1),
planned AS (SELECT p.id AS product_id, product, coalesce(sold, 0) AS sold, coalesce(in_stock, 0) AS in_stock, greatest(coalesce(sold, 0) - coalesce(in_stock, 0), 0) AS to_order
            FROM shop_products p LEFT JOIN sold s ON s.product_id = p.id LEFT JOIN held h ON h.product_id = p.id)
SELECT n.*, b.supplier_id, s.name AS supplier, b.price_per_unit AS price, to_order * b.price_per_unit AS cost
FROM planned n LEFT JOIN best b USING (product_id) LEFT JOIN lookups s ON s.dict = 'supplier' AND s.id = b.supplier_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines l JOIN stock_positions s ON s.id = l.warehouse_id),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS position, companion_id, together
FROM pairs QUALIFY position <= 5
"""
