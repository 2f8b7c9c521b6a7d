"""Catalogue, stock and category jobs of the shop."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.joins import category_links, contains_ci
from roastline.operators.lines import unique_lines, units_by_position
from roastline.operators.ranking import global_position, top_k
from roastline.session import work_dir
from roastline.sources.tables import lookup, read_table

STOCK_COLUMNS = ["id", "dttmcr", "product_id", "articul", "pricelist_id", "supplier_id", "date_beg",
                 "date_end", "manufacturer_id", "price_per_unit", "amount", "status_id"]


def _categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup(spark, base_dir, "category", "category_id", "category")


# --------------------------------------------------------------------------- product filters

def catalogue_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stock position whose product exists, as the shop's product procedures see it."""
    stock = read_table(spark, base_dir, "stock_positions")
    products = read_table(spark, base_dir, "shop_products").select(
        F.col("id").alias("product_id"), "product", "descr_text", F.col("amount").alias("pack"))
    return stock.join(products, "product_id").select(
        "id", "product_id", "articul", "product", "descr_text", "price_per_unit",
        F.col("pack").alias("amount"),
        F.when(F.col("status_id") == 15, 1).otherwise(0).alias("discontinued"))


def product_predicate(spark: SparkSession, base_dir: str, rows: DataFrame,
                      discontinued: int | None, articul: str | None, category_id: int | None,
                      name: str | None, description: str | None, min_price, pack: int | None) -> DataFrame:
    """Apply the optional filters; a ``None`` argument disables its filter."""
    cond: Column = F.lit(True)
    if discontinued is not None:
        cond = cond & (F.col("discontinued") == discontinued)
    if articul is not None:
        cond = cond & (F.col("articul") == articul)
    if name is not None:
        cond = cond & contains_ci("product", name)
    if description is not None:
        cond = cond & contains_ci("descr_text", description)
    if min_price is not None:
        cond = cond & (F.col("price_per_unit") >= F.lit(min_price).cast("decimal(18,4)"))
    if pack is not None:
        cond = cond & (F.col("amount") == pack)
    out = rows.where(cond)
    if category_id is not None:
        linked = (read_table(spark, base_dir, "product_categories")
                  .where(F.col("category_id") == category_id).select("product_id"))
        out = out.join(linked, "product_id", "left_semi")
    return out


PRODUCT_COLUMNS = ["id", "articul", "product", "descr_text", "price_per_unit", "amount", "discontinued"]


def filter_products(spark: SparkSession, base_dir: str, discontinued: int | None = None,
                    articul: str | None = None, category_id: int | None = None,
                    name: str | None = None, description: str | None = None,
                    min_price=None, pack: int | None = None) -> DataFrame:
    """Catalogue rows under up to seven optional filters, numbered by name then id.

    A missing ``discontinued`` or ``min_price`` means 0, as the shop's procedure defaults them.
    """
    rows = product_predicate(spark, base_dir, catalogue_rows(spark, base_dir),
                             0 if discontinued is None else discontinued, articul, category_id,
                             name, description, 0 if min_price is None else min_price, pack)
    return global_position(rows, [F.lower("product").asc_nulls_first(), F.col("id").asc()]).select(
        "position", *PRODUCT_COLUMNS)


SORT_FIELDS = ("id", "articul", "product", "price_per_unit", "amount")


def page_products(spark: SparkSession, base_dir: str, discontinued: int | None = None,
                  articul: str | None = None, category_id: int | None = None,
                  name: str | None = None, description: str | None = None,
                  min_price=None, pack: int | None = None, sort_field: str = "id",
                  direction: str = "ASC", limit: int = 5, offset: int = 0) -> DataFrame:
    """One sorted page of catalogue rows; consecutive pages concatenate to the whole order."""
    if sort_field not in SORT_FIELDS:
        raise ValueError(f"sort field must be one of {SORT_FIELDS}")
    if direction.upper() not in ("ASC", "DESC"):
        raise ValueError("direction must be ASC or DESC")
    rows = product_predicate(spark, base_dir, catalogue_rows(spark, base_dir),
                             0 if discontinued is None else discontinued, articul, category_id,
                             name, description, min_price, pack)
    key = F.col(sort_field)
    key = key.asc_nulls_first() if direction.upper() == "ASC" else key.desc_nulls_last()
    order = [key] if sort_field == "id" else [key, F.col("id").asc()]
    return top_k(rows, order, limit, offset).select("position", *PRODUCT_COLUMNS)


# --------------------------------------------------------------------------- category joins

def _products(spark, base_dir):
    return read_table(spark, base_dir, "shop_products").select(F.col("id").alias("product_id"), "product")


def _links(spark, base_dir):
    return read_table(spark, base_dir, "product_categories").select("product_id", "category_id")


def products_categories_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with each of its categories, keeping products without any."""
    return (_products(spark, base_dir).join(_links(spark, base_dir), "product_id", "left")
            .join(_categories(spark, base_dir), "category_id", "left")
            .select("product_id", "product", "category_id", "category"))


def products_categories_inner_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of existing products; unknown categories kept with a null name."""
    return (_products(spark, base_dir).join(_links(spark, base_dir), "product_id", "inner")
            .join(_categories(spark, base_dir), "category_id", "left")
            .select("product_id", "product", "category_id", "category"))


def products_categories_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories with their products, keeping categories that have none."""
    left = _products(spark, base_dir).join(_links(spark, base_dir), "product_id", "left")
    cats = _categories(spark, base_dir)
    return (left.join(cats, "category_id", "right")
            .select("product_id", "product", "category_id", "category"))


def products_categories_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose product and category both exist."""
    return (_products(spark, base_dir).join(_links(spark, base_dir), "product_id")
            .join(_categories(spark, base_dir), "category_id")
            .select("product_id", "product", "category_id", "category"))


def supplier_category_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supplier paired with every shop category.

    Both sides are slices of the fixed ``lookups`` dictionary, so the
    Cartesian product is bounded by its size and one side is broadcast.
    """
    sup = lookup(spark, base_dir, "supplier", "supplier_id", "supplier")
    cat = _categories(spark, base_dir)
    return sup.crossJoin(F.broadcast(cat)).select("supplier_id", "supplier", "category_id", "category")


def product_category_arrays(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store, per product, the ascending array of its linked category ids, and read it back."""
    arrays = category_arrays(_links(spark, base_dir),
                             read_table(spark, base_dir, "shop_products").select(F.col("id").alias("product_id")))
    target = out_dir or os.path.join(work_dir(spark, "product_category_arrays"), "arrays")
    arrays.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def category_arrays(links: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, sorted distinct category ids) for links of existing products."""
    return (links.join(products, "product_id", "left_semi")
            .groupBy("product_id")
            .agg(F.array_sort(F.collect_set("category_id")).alias("category_ids")))


def orders_with_all_products(spark: SparkSession, base_dir: str,
                             wanted: list[int] | None = None) -> DataFrame:
    """Orders whose product set contains every wanted product id."""
    stock = read_table(spark, base_dir, "stock_positions").select(F.col("id").alias("warehouse_id"), "product_id")
    if wanted is None:
        # The default list is the products of positions 1 and 2: at most two values.
        wanted = sorted({r.product_id for r in stock.where(F.col("warehouse_id").isin(1, 2)).collect()})
    orders = read_table(spark, base_dir, "shop_orders").select(F.col("id").alias("order_id"))
    # Distinct (order, position) pairs first: repeated positions and copies shrink on the map side.
    pairs = (read_table(spark, base_dir, "order_lines").select("order_id", "warehouse_id").dropDuplicates()
             .join(stock, "warehouse_id").select("order_id", "product_id").dropDuplicates()
             .join(orders, "order_id", "left_semi"))
    per_order = pairs.groupBy("order_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("products"),
        F.count_if(F.col("product_id").isin(wanted)).alias("hits"))
    return per_order.where(F.col("hits") == len(set(wanted))).select("order_id", "products")


# --------------------------------------------------------------------------- stock and prices

def stock_delivery_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery lines matched to stock positions on article and price list."""
    stock = read_table(spark, base_dir, "stock_positions").select(
        F.col("id").alias("stock_id"), "product_id", "articul", "pricelist_id", F.col("amount").alias("stock_amount"))
    lines = read_table(spark, base_dir, "delivery_lines").select(
        F.col("id").alias("line_id"), "delivery_id", "operation", F.col("upc").alias("articul"),
        "pricelist_id", F.col("amount").alias("delivered"))
    products = _products(spark, base_dir)
    return (stock.join(lines, ["articul", "pricelist_id"])
            .join(products, "product_id", "left")
            .select("stock_id", "line_id", "delivery_id", "operation", "articul", "pricelist_id",
                    "stock_amount", "delivered", "product"))


def product_last_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's latest order-line time; null when it never sold."""
    per_position = (read_table(spark, base_dir, "order_lines")
                    .groupBy("warehouse_id").agg(F.max("order_date").alias("last_sold")))
    stock = read_table(spark, base_dir, "stock_positions").select(F.col("id").alias("warehouse_id"), "product_id")
    per_product = (per_position.join(stock, "warehouse_id")
                   .groupBy(F.col("product_id").alias("id")).agg(F.max("last_sold").alias("last_sold")))
    return (read_table(spark, base_dir, "shop_products").select("id", "product")
            .join(per_product, "id", "left"))


def price_lists(stock: DataFrame) -> DataFrame:
    """Distinct price-list headers repeated on stock positions."""
    return stock.select("pricelist_id", "supplier_id", "date_beg", "date_end").dropDuplicates()


def lines_with_pricelist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line with its supplier's price lists valid on the order date (both ends inclusive).

    Dates are checked once per supplier and day that occur; lines then meet their
    lists on both columns.
    """
    stock = read_table(spark, base_dir, "stock_positions")
    positions = stock.select(F.col("id").alias("warehouse_id"), "supplier_id").where(F.col("supplier_id").isNotNull())
    lines = (read_table(spark, base_dir, "order_lines")
             .dropDuplicates(["id"])
             .select(F.col("id").alias("line_id"), "warehouse_id", F.to_date("order_date").alias("day"))
             .join(positions, "warehouse_id"))
    lists = price_lists(stock).where(F.col("supplier_id").isNotNull())
    valid = (lines.select("supplier_id", "day").distinct().join(lists, "supplier_id")
             .where((F.col("day") >= F.col("date_beg")) & (F.col("day") <= F.col("date_end"))))
    return lines.join(valid, ["supplier_id", "day"]).select("line_id", "supplier_id", "pricelist_id", "date_beg", "date_end")


def price_as_of(spark: SparkSession, base_dir: str, as_of: str = "2023-06-30") -> DataFrame:
    """Each product's price from its latest price list starting on or before ``as_of``.

    Ties go to the larger price list, then the larger position id; ``max`` of a
    struct picks the winner with map-side partial aggregation.
    """
    best = (read_table(spark, base_dir, "stock_positions")
            .where(F.col("date_beg") <= F.lit(as_of).cast("date"))
            .groupBy("product_id")
            .agg(F.max(F.struct("date_beg", "pricelist_id", "id", "price_per_unit")).alias("w")))
    return best.select("product_id", "w.pricelist_id", "w.date_beg", "w.price_per_unit")


def products_by_maker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products and positions per manufacturer (two-level aggregation, no distinct)."""
    per_pair = (read_table(spark, base_dir, "stock_positions")
                .groupBy("manufacturer_id", "product_id").agg(F.count(F.lit(1)).alias("n")))
    names = lookup(spark, base_dir, "manufacturer", "manufacturer_id", "manufacturer")
    return (per_pair.groupBy("manufacturer_id")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("n").cast("bigint").alias("positions"))
            .join(names, "manufacturer_id", "left")
            .select("manufacturer_id", "manufacturer", "products", "positions"))


def out_of_stock_products(spark: SparkSession, base_dir: str, status: int = 15,
                          supplier_id: int = 1) -> DataFrame:
    """A supplier's positions in the sold-out status, with product names."""
    return (read_table(spark, base_dir, "stock_positions")
            .where((F.col("status_id") == status) & (F.col("supplier_id") == supplier_id))
            .select("id", "product_id", "articul", "pricelist_id")
            .join(_products(spark, base_dir), "product_id", "left")
            .select("id", "product_id", "articul", "pricelist_id", "product"))


def product_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units ordered per product over unique lines; unsold products have 0."""
    per_position = units_by_position(unique_lines(read_table(spark, base_dir, "order_lines")))
    stock = read_table(spark, base_dir, "stock_positions").select(F.col("id").alias("warehouse_id"), "product_id")
    per_product = (per_position.join(stock, "warehouse_id")
                   .groupBy(F.col("product_id").alias("id")).agg(F.sum("units").alias("units")))
    return (read_table(spark, base_dir, "shop_products").select("id")
            .join(per_product, "id", "left")
            .select(F.col("id").alias("product_id"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")))


def product_popularity(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most and k least ordered products (ties by smaller id)."""
    units = product_units(spark, base_dir)
    most = top_k(units, [F.col("units").desc(), F.col("product_id").asc()], k).withColumn("side", F.lit("most"))
    least = top_k(units, [F.col("units").asc(), F.col("product_id").asc()], k).withColumn("side", F.lit("least"))
    return most.unionByName(least).select("side", "position", "product_id", "units")


def new_products(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most recently added products (ties to the larger id)."""
    rows = read_table(spark, base_dir, "shop_products").select("id", "product", "dttmcr")
    return top_k(rows, [F.col("dttmcr").desc(), F.col("id").desc()], k).select(
        "position", "id", "product", "dttmcr")


def _available_positions(spark, base_dir):
    return (read_table(spark, base_dir, "stock_positions")
            .where((F.col("price_per_unit") > 0) & F.col("status_id").isin(13, 14))
            .select("product_id", "price_per_unit"))


def _category_prices(spark, base_dir):
    links = category_links(read_table(spark, base_dir, "product_categories"),
                           read_table(spark, base_dir, "lookups").where(F.col("dict") == "category"))
    per_product = (_available_positions(spark, base_dir).groupBy("product_id")
                   .agg(F.max("price_per_unit").alias("hi"), F.min("price_per_unit").alias("lo")))
    return (links.join(per_product, "product_id")
            .groupBy("category_id")
            .agg(F.max("hi").alias("max_price"), F.min("lo").alias("min_price"),
                 F.count(F.lit(1)).alias("products")))


def category_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest available price and number of priced products per category."""
    return (_category_prices(spark, base_dir)
            .join(_categories(spark, base_dir), "category_id", "left")
            .select("category_id", "category", "max_price", "min_price", "products"))


def extreme_price_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of products holding each category's highest and lowest price.

    Names are matched on the price alone, across categories, as the shop's
    original report does.
    """
    stats = _category_prices(spark, base_dir)
    wanted = (stats.select(F.col("max_price").alias("price"))
              .union(stats.select(F.col("min_price").alias("price"))).distinct())
    names = (_available_positions(spark, base_dir).withColumnRenamed("price_per_unit", "price")
             .join(F.broadcast(wanted), "price", "left_semi")
             .join(_products(spark, base_dir), "product_id")
             .select("price", "product").dropDuplicates()
             .groupBy("price")
             .agg(F.array_join(F.array_sort(F.collect_list("product")), ", ").alias("names")))
    hi = names.select(F.col("price").alias("max_price"), F.col("names").alias("max_products"))
    lo = names.select(F.col("price").alias("min_price"), F.col("names").alias("min_products"))
    return (stats.join(hi, "max_price", "left").join(lo, "min_price", "left")
            .select("category_id", "max_price", "max_products", "min_price", "min_products"))


# --------------------------------------------------------------------------- rollups

def category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct links per category with subtotals per category id and a grand total."""
    links = _links(spark, base_dir).dropDuplicates()
    named = links.join(_categories(spark, base_dir), "category_id", "left")
    return (named.rollup("category_id", "category")
            .agg(F.count(F.lit(1)).alias("links"),
                 (2 - F.grouping("category_id") - F.grouping("category")).cast("int").alias("level"))
            .select("level", "category_id", "category", "links"))


def products_by_unit_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per unit plus a total row told apart from a missing unit by a flag."""
    return (read_table(spark, base_dir, "shop_products").rollup("unit_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 (F.grouping("unit_id") == 1).alias("is_total"))
            .select("is_total", "unit_id", "products"))


def products_sorted_collated(spark: SparkSession, base_dir: str, collation: str = "ru_CI_AI") -> DataFrame:
    """Product names in Russian, case- and accent-insensitive collation order.

    Equal names under the collation keep their id order.
    """
    rows = read_table(spark, base_dir, "shop_products").select("id", "product")
    key = F.collate(F.col("product"), collation)
    return global_position(rows, [key.asc_nulls_first(), F.col("id").asc()]).select("position", "id", "product")


# --------------------------------------------------------------------------- attribute rows

def attribute_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity-attribute-value rows of the catalogue: one per product and parameter."""
    units = lookup(spark, base_dir, "unit", "unit_id", "unit_name")
    p = read_table(spark, base_dir, "shop_products").join(units, "unit_id", "left")
    null_i, null_t, null_n = F.lit(None).cast("int"), F.lit(None).cast("string"), F.lit(None).cast("decimal(18,4)")

    def row(pid, name, vi, vt, vn):
        return F.struct(F.lit(pid).alias("parameter_id"), F.lit(name).alias("parameter"),
                        vi.alias("value_int"), vt.alias("value_text"), vn.alias("value_numeric"))
    rows = F.array(row(1, "pack size", F.col("amount").cast("int"), null_t, null_n),
                   row(2, "mass", null_i, null_t, F.col("mass")),
                   row(3, "photo", null_i, F.col("photo"), null_n),
                   row(4, "unit", F.col("unit_id"), F.col("unit_name"), null_n))
    return p.select(F.col("id").alias("product_id"), F.inline(rows))


def product_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivot attribute rows into one typed row per product."""
    a = attribute_rows(spark, base_dir)

    def pick(pid, col):
        return F.max(F.when(F.col("parameter_id") == pid, F.col(col)))
    return a.groupBy("product_id").agg(
        pick(1, "value_int").alias("pack_size"), pick(2, "value_numeric").alias("mass"),
        pick(3, "value_text").alias("photo"), pick(4, "value_int").alias("unit_id"),
        pick(4, "value_text").alias("unit"))


def check_attribute_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute rows that fill no value slot or more than one."""
    a = attribute_rows(spark, base_dir)
    slots = sum(F.col(c).isNotNull().cast("int") for c in ("value_int", "value_text", "value_numeric"))
    return (a.select("product_id", F.col("parameter_id").cast("int").alias("parameter_id"),
                     slots.cast("int").alias("slots"))
            .where(F.col("slots") != 1))


def themes_with_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quiz themes with their categories."""
    lk = read_table(spark, base_dir, "lookups")
    themes = lk.where(F.col("dict") == "theme").select(F.col("id").alias("theme_id"), F.col("name").alias("theme"))
    cats = lk.where(F.col("dict") == "quiz_category").select(
        F.col("id").alias("category_id"), F.col("name").alias("category"), F.col("parent_id").alias("theme_id"))
    return themes.join(cats, "theme_id").select("theme_id", "theme", "category_id", "category")


_CAT = "(SELECT id, name FROM lookups WHERE dict = 'category')"

FILTER_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lower(p.product), sp.id) AS INTEGER) AS position,
       sp.id, sp.articul, p.product, p.descr_text, sp.price_per_unit, p.amount,
       CASE WHEN sp.status_id = 15 THEN 1 ELSE 0 END AS discontinued
FROM stock_positions sp JOIN shop_products p ON p.id = sp.product_id
WHERE sp.status_id <> 15 AND sp.price_per_unit >= 0
"""

PAGE_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sp.id) AS INTEGER) AS position,
       sp.id, sp.articul, p.product, p.descr_text, sp.price_per_unit, p.amount,
       CASE WHEN sp.status_id = 15 THEN 1 ELSE 0 END AS discontinued
FROM stock_positions sp JOIN shop_products p ON p.id = sp.product_id
WHERE sp.status_id <> 15 ORDER BY sp.id LIMIT 5
"""

PRODUCTS_CATEGORIES_LEFT_SQL = f"""
SELECT p.id AS product_id, p.product, pc.category_id, c.name AS category
FROM shop_products p LEFT JOIN product_categories pc ON pc.product_id = p.id
LEFT JOIN {_CAT} c ON c.id = pc.category_id
"""

PRODUCTS_CATEGORIES_INNER_LEFT_SQL = f"""
SELECT p.id AS product_id, p.product, pc.category_id, c.name AS category
FROM shop_products p JOIN product_categories pc ON pc.product_id = p.id
LEFT JOIN {_CAT} c ON c.id = pc.category_id
"""

PRODUCTS_CATEGORIES_RIGHT_SQL = f"""
SELECT p.id AS product_id, p.product, c.id AS category_id, c.name AS category
FROM shop_products p LEFT JOIN product_categories pc ON pc.product_id = p.id
RIGHT JOIN {_CAT} c ON c.id = pc.category_id
"""

PRODUCTS_CATEGORIES_INNER_SQL = f"""
SELECT p.id AS product_id, p.product, pc.category_id, c.name AS category
FROM shop_products p, product_categories pc, {_CAT} c
WHERE pc.product_id = p.id AND c.id = pc.category_id
"""

SUPPLIER_CATEGORY_GRID_SQL = f"""
SELECT s.id AS supplier_id, s.name AS supplier, c.id AS category_id, c.name AS category
FROM (SELECT id, name FROM lookups WHERE dict = 'supplier') s CROSS JOIN {_CAT} c
"""

PRODUCT_CATEGORY_ARRAYS_SQL = """
SELECT product_id, list_sort(list(DISTINCT category_id)) AS category_ids
FROM product_categories WHERE product_id IN (SELECT id FROM shop_products) GROUP BY product_id
"""

ORDERS_WITH_ALL_PRODUCTS_SQL = """
WITH w AS (SELECT DISTINCT product_id FROM stock_positions WHERE id IN (1, 2)),
     op AS (SELECT DISTINCT l.order_id, sp.product_id FROM order_lines l
            JOIN stock_positions sp ON sp.id = l.warehouse_id
            WHERE l.order_id IN (SELECT id FROM shop_orders))
SELECT order_id, list_sort(list(product_id)) AS products FROM op GROUP BY order_id
HAVING count(*) FILTER (WHERE product_id IN (SELECT product_id FROM w)) = (SELECT count(*) FROM w)
"""

STOCK_DELIVERY_MATCH_SQL = """
SELECT sp.id AS stock_id, d.id AS line_id, d.delivery_id, d.operation, sp.articul, sp.pricelist_id,
       sp.amount AS stock_amount, d.amount AS delivered, p.product
FROM stock_positions sp JOIN delivery_lines d ON d.upc = sp.articul AND d.pricelist_id = sp.pricelist_id
LEFT JOIN shop_products p ON p.id = sp.product_id
"""

PRODUCT_LAST_SOLD_SQL = """
SELECT p.id, p.product, (SELECT max(l.order_date) FROM order_lines l JOIN stock_positions sp
                          ON sp.id = l.warehouse_id WHERE sp.product_id = p.id) AS last_sold
FROM shop_products p
"""

LINES_WITH_PRICELIST_SQL = """
WITH pl AS (SELECT DISTINCT pricelist_id, supplier_id, date_beg, date_end FROM stock_positions),
     l AS (SELECT DISTINCT ON (id) * FROM order_lines)
SELECT l.id AS line_id, sp.supplier_id, pl.pricelist_id, pl.date_beg, pl.date_end
FROM l JOIN stock_positions sp ON sp.id = l.warehouse_id
JOIN pl ON pl.supplier_id = sp.supplier_id
 AND pl.date_beg <= CAST(l.order_date AT TIME ZONE 'UTC' AS DATE)
 AND CAST(l.order_date AT TIME ZONE 'UTC' AS DATE) <= pl.date_end
"""

PRICE_AS_OF_SQL = """
SELECT product_id, pricelist_id, date_beg, price_per_unit FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date_beg DESC, pricelist_id DESC, id DESC) AS rn
  FROM stock_positions WHERE date_beg <= DATE '2023-06-30') t WHERE rn = 1
"""

PRODUCTS_BY_MAKER_SQL = """
SELECT sp.manufacturer_id, lk.name AS manufacturer, count(DISTINCT sp.product_id) AS products, count(*) AS positions
FROM stock_positions sp LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'manufacturer') lk
  ON lk.id = sp.manufacturer_id GROUP BY 1, 2
"""

OUT_OF_STOCK_PRODUCTS_SQL = """
SELECT sp.id, sp.product_id, sp.articul, sp.pricelist_id, p.product
FROM stock_positions sp LEFT JOIN shop_products p ON p.id = sp.product_id
WHERE sp.status_id = 15 AND sp.supplier_id = 1
"""

PRODUCT_POPULARITY_SQL = """
WITH u AS (SELECT p.id AS product_id, CAST(coalesce(sum(l.amount), 0) AS BIGINT) AS units
           FROM shop_products p LEFT JOIN stock_positions sp ON sp.product_id = p.id
           LEFT JOIN (SELECT DISTINCT ON (id) * FROM order_lines) l ON l.warehouse_id = sp.id
           GROUP BY p.id)
SELECT * FROM (
  SELECT 'most' AS side, CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS position,
         product_id, units FROM u
  UNION ALL
  SELECT 'least', CAST(row_number() OVER (ORDER BY units, product_id) AS INTEGER), product_id, units FROM u
) t WHERE position <= 10
"""

NEW_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY dttmcr DESC, id DESC) AS INTEGER) AS position, id, product, dttmcr
FROM shop_products ORDER BY dttmcr DESC, id DESC LIMIT 20
"""

_AVAIL = "(SELECT product_id, price_per_unit FROM stock_positions WHERE price_per_unit > 0 AND status_id IN (13, 14))"
_CATSTATS = f"""
WITH lk AS (SELECT DISTINCT pc.product_id, pc.category_id FROM product_categories pc
            WHERE pc.category_id IN (SELECT id FROM lookups WHERE dict = 'category')),
     cs AS (SELECT lk.category_id, max(a.price_per_unit) AS max_price, min(a.price_per_unit) AS min_price,
                   count(DISTINCT a.product_id) AS products
            FROM lk JOIN {_AVAIL} a ON a.product_id = lk.product_id GROUP BY 1)
"""

CATEGORY_PRICE_STATS_SQL = _CATSTATS + f"""
SELECT cs.category_id, c.name AS category, max_price, min_price, products FROM cs LEFT JOIN {_CAT} c ON c.id = cs.category_id
"""

EXTREME_PRICE_PRODUCTS_SQL = _CATSTATS + f"""
, nm AS (SELECT price_per_unit AS price, string_agg(product, ', ' ORDER BY product) AS names
         FROM (SELECT DISTINCT a.price_per_unit, p.product FROM {_AVAIL} a JOIN shop_products p ON p.id = a.product_id)
         GROUP BY 1)
SELECT cs.category_id, cs.max_price, hi.names AS max_products, cs.min_price, lo.names AS min_products
FROM cs LEFT JOIN nm hi ON hi.price = cs.max_price LEFT JOIN nm lo ON lo.price = cs.min_price
"""

CATEGORY_ROLLUP_SQL = f"""
SELECT CAST(2 - grouping(l.category_id) - grouping(c.name) AS INTEGER) AS level, l.category_id,
       c.name AS category, count(*) AS links
FROM (SELECT DISTINCT product_id, category_id FROM product_categories) l LEFT JOIN {_CAT} c ON c.id = l.category_id
GROUP BY ROLLUP (l.category_id, c.name)
"""

PRODUCTS_BY_UNIT_ROLLUP_SQL = """
SELECT grouping(unit_id) = 1 AS is_total, unit_id, count(*) AS products FROM shop_products GROUP BY ROLLUP (unit_id)
"""

PRODUCT_ATTRIBUTES_SQL = """
SELECT p.id AS product_id, p.amount AS pack_size, p.mass, p.photo, p.unit_id, u.name AS unit
FROM shop_products p LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'unit') u ON u.id = p.unit_id
"""

CHECK_ATTRIBUTE_SLOTS_SQL = """
WITH a AS (
  SELECT p.id AS product_id, 1 AS parameter_id, CAST(p.amount IS NOT NULL AS INTEGER) AS slots FROM shop_products p
  UNION ALL SELECT id, 2, CAST(mass IS NOT NULL AS INTEGER) FROM shop_products
  UNION ALL SELECT id, 3, CAST(photo IS NOT NULL AS INTEGER) FROM shop_products
  UNION ALL SELECT p.id, 4, CAST(p.unit_id IS NOT NULL AS INTEGER) + CAST(u.name IS NOT NULL AS INTEGER)
  FROM shop_products p LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'unit') u ON u.id = p.unit_id)
SELECT product_id, parameter_id, slots FROM a WHERE slots <> 1
"""

THEMES_WITH_CATEGORIES_SQL = """
SELECT t.id AS theme_id, t.name AS theme, c.id AS category_id, c.name AS category
FROM lookups t JOIN lookups c ON c.parent_id = t.id AND c.dict = 'quiz_category' WHERE t.dict = 'theme'
"""
