"""Order and sales reports of the shop.

All periods are UTC.  Inclusive date ranges become half-open timestamp
ranges so that they push down to the Parquet scan of ``shop_orders``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.common import date_at, in_year, on_dates, ts_at
from roastline.operators.lines import lines_of_orders, unique_lines, unique_lines_by_order, units_by_position
from roastline.sources.tables import lookup, read_table

ORDER_COLUMNS = ["id", "dttmcr", "user_id", "order_sum", "pay_method_id", "ship_method_id",
                 "address_id", "last_status_id", "ship_date", "ship_price", "ship_status_id"]

PERIODS = {"day": "day", "week": "week", "month": "month"}


def sales_report(spark: SparkSession, base_dir: str, begin: str | None = None,
                 end: str | None = None, granularity: str = "month") -> DataFrame:
    """Rounded revenue, lines and units per manufacturer and calendar period.

    Lines are aggregated per (position, period) before the join to stock,
    so a hot position costs one row per period, not one per line.
    """
    if granularity not in PERIODS:
        raise ValueError(f"granularity must be one of {sorted(PERIODS)}")
    lines = lines_of_orders(read_table(spark, base_dir, "order_lines"),
                            read_table(spark, base_dir, "shop_orders"),
                            on_dates("dttmcr", begin, end))
    per_position = (lines
                    .groupBy("warehouse_id",
                             F.date_trunc(PERIODS[granularity], "o_dttmcr").cast("date").alias("period"))
                    .agg(F.count(F.lit(1)).alias("lines"),
                         F.sum("amount").alias("units"),
                         F.sum("sum").alias("revenue")))
    stock = read_table(spark, base_dir, "stock_positions").select(
        F.col("id").alias("warehouse_id"), "manufacturer_id")
    makers = lookup(spark, base_dir, "manufacturer", "manufacturer_id", "manufacturer")
    return (per_position.join(stock, "warehouse_id")
            .groupBy("manufacturer_id", "period")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.round(F.sum("revenue"), 2).cast("decimal(18,2)").alias("revenue"))
            .join(makers, "manufacturer_id", "left")
            .select("manufacturer_id", "period", "manufacturer", "lines", "units", "revenue"))


def _product_lines(spark: SparkSession, base_dir: str, period: Column, begin: str | None, end: str | None) -> DataFrame:
    """Lines, units and revenue per known product and period; ``period`` is made from ``o_dttmcr``, the order's time."""
    lines = lines_of_orders(read_table(spark, base_dir, "order_lines"), read_table(spark, base_dir, "shop_orders"), on_dates("dttmcr", begin, end))

    def added(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    sold = lines.select("warehouse_id", period.alias("period"), F.lit(1).cast("bigint").alias("lines"), F.col("amount").cast("bigint").alias("units"), F.col("sum").alias("revenue"))
    stock = read_table(spark, base_dir, "stock_positions").select(F.col("id").alias("warehouse_id"), "product_id")
    products = read_table(spark, base_dir, "shop_products").select(F.col("id").alias("product_id"), "product")
    return added(added(sold, "warehouse_id", "period").join(stock, "warehouse_id"), "product_id", "period").join(products, "product_id")


def sales_by_product_or_category(spark: SparkSession, base_dir: str, grouping: str = "category", period: str = "hour",
                                 begin: str | None = None, end: str | None = None) -> DataFrame:
    """Lines, units and revenue per product or category and UTC hour, day or week.

    A product counts fully in each of its categories; products without any are summed under a null ``group_id``.
    """
    if grouping not in ("product", "category") or period not in ("hour", "day", "week"):
        raise ValueError("grouping is product or category, period is hour, day or week")
    sold = _product_lines(spark, base_dir, F.date_trunc(period, "o_dttmcr"), begin, end)
    if grouping == "product":
        named = sold.select(F.col("product_id").alias("group_id"), F.col("period").alias("period_start"), F.col("product").alias("group_name"), "lines", "units", "revenue")
    else:
        links = read_table(spark, base_dir, "product_categories").select("product_id", "category_id").distinct()
        names = lookup(spark, base_dir, "category", "category_id", "group_name")
        named = (sold.join(links, "product_id", "left").groupBy("category_id", F.col("period").alias("period_start"))
                 .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
                 .join(names, "category_id", "left").withColumn("group_id", F.col("category_id").cast("bigint")))
    return named.select("group_id", "period_start", "group_name", "lines", "units", F.round("revenue", 2).cast("decimal(18,2)").alias("revenue"))


def report_products_by_week(spark: SparkSession, base_dir: str, begin: str = "2024-01-01", end: str = "2025-03-31") -> DataFrame:
    """Sales per product for every ISO week with a day in the period; weeks without sales show zeros."""
    week = F.date_trunc("week", "o_dttmcr").cast("date")
    sold = _product_lines(spark, base_dir, week, begin, end)
    first, last = (F.date_trunc("week", date_at(d)).cast("date") for d in (begin, end))
    calendar = sold.select("product_id", "product").distinct().select("*", F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("period"))
    return (calendar.join(sold.drop("product"), ["product_id", "period"], "left")
            .select(F.col("period").alias("week_start"), F.extract(F.lit("YEAROFWEEK"), "period").cast("int").alias("iso_year"), F.weekofyear("period").alias("iso_week"),
                    "product_id", "product", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.round(F.coalesce("revenue", F.lit(0)), 2).cast("decimal(18,2)").alias("revenue")))


def orders_in_period(spark: SparkSession, base_dir: str,
                     begin: str = "2023-03-01 00:00:00",
                     end: str = "2023-03-31 23:59:59.999999",
                     user_id: int | None = None) -> DataFrame:
    """All orders with begin <= dttmcr <= end, or only one user's."""
    cond = (F.col("dttmcr") >= ts_at(begin)) & (F.col("dttmcr") <= ts_at(end))
    if user_id is not None:
        cond = cond & (F.col("user_id") == user_id)
    return read_table(spark, base_dir, "shop_orders").where(cond).select(*ORDER_COLUMNS)


def orders_by_month(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    """Order count per month of one year; empty months are absent."""
    return (read_table(spark, base_dir, "shop_orders")
            .where(in_year("dttmcr", year))
            .groupBy(F.month("dttmcr").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders")))


def units_sold(spark: SparkSession, base_dir: str, begin: str = "2024-01-01",
               end: str = "2024-12-31") -> DataFrame:
    """Units and lines per product for lines of orders placed in the period."""
    lines = lines_of_orders(read_table(spark, base_dir, "order_lines"),
                            read_table(spark, base_dir, "shop_orders"),
                            on_dates("dttmcr", begin, end))
    stock = read_table(spark, base_dir, "stock_positions").select(
        F.col("id").alias("warehouse_id"), "product_id")
    products = read_table(spark, base_dir, "shop_products").select(
        F.col("id").alias("product_id"), "product")
    return (units_by_position(lines).join(stock, "warehouse_id")
            .groupBy("product_id")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("lines").cast("bigint").alias("lines"))
            .join(products, "product_id", "left")
            .select("product_id", "product", "units", "lines"))


def orders_by_status(spark: SparkSession, base_dir: str,
                     statuses: list[int] | None = None) -> DataFrame:
    """Order count per last status with the status name."""
    orders = read_table(spark, base_dir, "shop_orders")
    if statuses:
        orders = orders.where(F.col("last_status_id").isin(statuses))
    names = lookup(spark, base_dir, "status", "last_status_id", "status")
    return (orders.groupBy("last_status_id").agg(F.count(F.lit(1)).alias("orders"))
            .join(names, "last_status_id", "left")
            .select("last_status_id", "status", "orders"))


def period_sales(spark: SparkSession, base_dir: str, begin: str = "2024-01-01",
                 end: str = "2024-03-31") -> DataFrame:
    """Order count, revenue (cancelled included) and cancelled count in a period."""
    return (read_table(spark, base_dir, "shop_orders")
            .where(on_dates("dttmcr", begin, end))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_sum").cast("decimal(28,4)").alias("revenue"),
                 F.count_if(F.col("last_status_id") == 7).alias("cancelled")))


def frequent_buyers(spark: SparkSession, base_dir: str, year: int = 2024,
                    threshold: int = 20) -> DataFrame:
    """Users with at least ``threshold`` orders in a year (a HAVING filter)."""
    return (read_table(spark, base_dir, "shop_orders")
            .where(in_year("dttmcr", year))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_sum").cast("decimal(28,4)").alias("revenue"))
            .where(F.col("orders") >= threshold))


def order_status_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per month split by outcome with conditional counts."""
    s = F.col("last_status_id")
    return (read_table(spark, base_dir, "shop_orders")
            .groupBy(F.year("dttmcr").cast("int").alias("year"),
                     F.month("dttmcr").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(s == 8).alias("completed"),
                 F.count_if(s == 7).alias("cancelled"),
                 F.count_if(s.isin(4, 5, 6)).alias("open"),
                 F.count_if(~s.isin(4, 5, 6, 7, 8)).alias("other")))


def new_shipments_view(spark: SparkSession, base_dir: str, as_of: str = "2024-12-01",
                       status: int = 9) -> DataFrame:
    """Shipments in status ``status`` created on or after ``as_of``, with the method name."""
    methods = lookup(spark, base_dir, "ship_method", "ship_method_id", "ship_method")
    return (read_table(spark, base_dir, "shop_orders")
            .where((F.col("ship_status_id") == status) & (F.col("dttmcr") >= ts_at(as_of)))
            .join(methods, "ship_method_id", "left")
            .select("id", "dttmcr", "user_id", "ship_method",
                    F.date_format("ship_date", "dd.MM.yyyy").alias("ship_date"),
                    "ship_price"))


def order_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order as compact JSON with its lines as an array sorted by line id."""
    lines = unique_lines_by_order(read_table(spark, base_dir, "order_lines"))
    per_order = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "warehouse_id", "amount", "sum"))).alias("lines"))
    orders = read_table(spark, base_dir, "shop_orders")
    payload = F.struct(
        F.col("id"),
        F.date_format("dttmcr", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("dttmcr"),
        F.col("user_id"), F.col("order_sum"), F.col("last_status_id"),
        F.coalesce(F.col("lines"), F.array().cast(
            "array<struct<id:bigint,warehouse_id:bigint,amount:int,sum:decimal(18,4)>>")).alias("lines"))
    return (orders.join(per_order, orders["id"] == per_order["order_id"], "left")
            .select("id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload")))


def supplier_delivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest and smallest delivery, line count and delivery count per supplier."""
    per_delivery = (read_table(spark, base_dir, "delivery_lines")
                    .groupBy("supplier_id", "delivery_id")
                    .agg(F.sum("amount").alias("size"), F.count(F.lit(1)).alias("n")))
    names = lookup(spark, base_dir, "supplier", "supplier_id", "supplier")
    return (per_delivery.groupBy("supplier_id")
            .agg(F.max("size").cast("bigint").alias("max_delivery"),
                 F.min("size").cast("bigint").alias("min_delivery"),
                 F.sum("n").cast("bigint").alias("lines"),
                 F.count(F.lit(1)).alias("deliveries"))
            .join(names, "supplier_id", "left")
            .select("supplier_id", "supplier", "max_delivery", "min_delivery", "lines", "deliveries"))


def stock_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts minus supplier returns minus units sold, per stock position."""
    moves = (read_table(spark, base_dir, "delivery_lines")
             .where(F.col("operation").isin(0, 1))
             .groupBy(F.col("upc").alias("articul"), "pricelist_id")
             .agg(F.sum(F.when(F.col("operation") == 1, F.col("amount"))).alias("received"),
                  F.sum(F.when(F.col("operation") == 0, F.col("amount"))).alias("returned")))
    sold = (unique_lines(read_table(spark, base_dir, "order_lines"))
            .groupBy(F.col("warehouse_id").alias("id"))
            .agg(F.sum("amount").alias("sold")))
    stock = read_table(spark, base_dir, "stock_positions").select("id", "articul", "pricelist_id")
    out = (stock.join(moves, ["articul", "pricelist_id"], "left")
           .join(sold, "id", "left"))
    r = F.coalesce(F.col("received"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("returned"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return out.select("id", r.alias("received"), t.alias("returned"), s.alias("sold"),
                      (r - t - s).alias("balance"))


def users_without_orders(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Users with no order in a year (anti join)."""
    orders = (read_table(spark, base_dir, "shop_orders").where(in_year("dttmcr", year))
              .select(F.col("user_id").alias("id")))
    return (read_table(spark, base_dir, "shop_users").join(orders, "id", "left_anti")
            .select("id", "email", "dttmcr"))


def users_without_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who authored no quiz test."""
    tests = read_table(spark, base_dir, "quiz_tests").select(F.col("user_fk").alias("id"))
    return (read_table(spark, base_dir, "shop_users").join(tests, "id", "left_anti")
            .select("id", "email"))


_LINES = "(SELECT DISTINCT ON (id) * FROM order_lines)"
_UTC = "AT TIME ZONE 'UTC'"

SALES_REPORT_SQL = f"""
SELECT sp.manufacturer_id, CAST(date_trunc('month', o.dttmcr {_UTC}) AS DATE) AS period,
       lk.name AS manufacturer, count(*) AS lines, CAST(sum(l.amount) AS BIGINT) AS units,
       CAST(round(sum(l.sum), 2) AS DECIMAL(18,2)) AS revenue
FROM {_LINES} l JOIN shop_orders o ON l.order_id = o.id
JOIN stock_positions sp ON sp.id = l.warehouse_id
LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'manufacturer') lk ON lk.id = sp.manufacturer_id
GROUP BY sp.manufacturer_id, period, lk.name
"""

SALES_BY_PRODUCT_OR_CATEGORY_SQL = f"""
SELECT CAST(c.category_id AS BIGINT) AS group_id, date_trunc('hour', o.dttmcr {_UTC}) AS period_start, lk.name AS group_name,
       count(*) AS lines, CAST(sum(l.amount) AS BIGINT) AS units, CAST(round(sum(l.sum), 2) AS DECIMAL(18,2)) AS revenue
FROM {_LINES} l JOIN shop_orders o ON l.order_id = o.id
JOIN stock_positions sp ON sp.id = l.warehouse_id JOIN shop_products p ON p.id = sp.product_id
LEFT JOIN (SELECT DISTINCT product_id, category_id FROM product_categories) c ON c.product_id = p.id
LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'category') lk ON lk.id = c.category_id
GROUP BY ALL
"""

REPORT_PRODUCTS_BY_WEEK_SQL = f"""
WITH s AS (SELECT p.id AS product_id, p.product, CAST(date_trunc('week', o.dttmcr {_UTC}) AS DATE) AS week_start, l.amount, l.sum
           FROM {_LINES} l JOIN shop_orders o ON l.order_id = o.id
           JOIN stock_positions sp ON sp.id = l.warehouse_id JOIN shop_products p ON p.id = sp.product_id
           WHERE CAST(o.dttmcr {_UTC} AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'),
     w AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-03-31', INTERVAL 7 DAY)) AS DATE) AS week_start),
     p AS (SELECT DISTINCT product_id, product FROM s)
SELECT w.week_start, CAST(isoyear(w.week_start) AS INTEGER) AS iso_year, CAST(week(w.week_start) AS INTEGER) AS iso_week, p.product_id, p.product,
       count(s.product_id) AS lines, CAST(coalesce(sum(s.amount), 0) AS BIGINT) AS units, CAST(round(coalesce(sum(s.sum), 0), 2) AS DECIMAL(18,2)) AS revenue
FROM p CROSS JOIN w LEFT JOIN s ON s.product_id = p.product_id AND s.week_start = w.week_start GROUP BY ALL
"""

ORDERS_IN_PERIOD_SQL = """
SELECT * FROM shop_orders
WHERE dttmcr >= TIMESTAMPTZ '2023-03-01 00:00:00+00' AND dttmcr <= TIMESTAMPTZ '2023-03-31 23:59:59.999999+00'
"""

ORDERS_BY_MONTH_SQL = f"""
SELECT CAST(month(dttmcr {_UTC}) AS INTEGER) AS month, count(*) AS orders FROM shop_orders
WHERE year(dttmcr {_UTC}) = 2023 GROUP BY 1
"""

UNITS_SOLD_SQL = f"""
SELECT sp.product_id, p.product, CAST(sum(l.amount) AS BIGINT) AS units, count(*) AS lines
FROM {_LINES} l JOIN shop_orders o ON l.order_id = o.id
JOIN stock_positions sp ON sp.id = l.warehouse_id
LEFT JOIN shop_products p ON p.id = sp.product_id
WHERE CAST(o.dttmcr {_UTC} AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY sp.product_id, p.product
"""

ORDERS_BY_STATUS_SQL = """
SELECT o.last_status_id, lk.name AS status, count(*) AS orders FROM shop_orders o
LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'status') lk ON lk.id = o.last_status_id
GROUP BY 1, 2
"""

PERIOD_SALES_SQL = f"""
SELECT count(*) AS orders, CAST(sum(order_sum) AS DECIMAL(28,4)) AS revenue,
       count(*) FILTER (WHERE last_status_id = 7) AS cancelled
FROM shop_orders WHERE CAST(dttmcr {_UTC} AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

FREQUENT_BUYERS_SQL = f"""
SELECT user_id, count(*) AS orders, CAST(sum(order_sum) AS DECIMAL(28,4)) AS revenue
FROM shop_orders WHERE year(dttmcr {_UTC}) = 2024 GROUP BY user_id HAVING count(*) >= 20
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT CAST(year(dttmcr {_UTC}) AS INTEGER) AS year, CAST(month(dttmcr {_UTC}) AS INTEGER) AS month,
       count(*) AS orders,
       count(*) FILTER (WHERE last_status_id = 8) AS completed,
       count(*) FILTER (WHERE last_status_id = 7) AS cancelled,
       count(*) FILTER (WHERE last_status_id IN (4, 5, 6)) AS open,
       count(*) FILTER (WHERE last_status_id NOT IN (4, 5, 6, 7, 8)) AS other
FROM shop_orders GROUP BY 1, 2
"""

NEW_SHIPMENTS_VIEW_SQL = f"""
SELECT o.id, o.dttmcr, o.user_id, m.name AS ship_method, strftime(o.ship_date, '%d.%m.%Y') AS ship_date,
       o.ship_price
FROM shop_orders o LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'ship_method') m ON m.id = o.ship_method_id
WHERE o.ship_status_id = 9 AND CAST(o.dttmcr {_UTC} AS DATE) >= DATE '2024-12-01'
"""

SUPPLIER_DELIVERY_STATS_SQL = """
SELECT d.supplier_id, lk.name AS supplier, CAST(max(size) AS BIGINT) AS max_delivery,
       CAST(min(size) AS BIGINT) AS min_delivery, CAST(sum(n) AS BIGINT) AS lines, count(*) AS deliveries
FROM (SELECT supplier_id, delivery_id, sum(amount) AS size, count(*) AS n FROM delivery_lines GROUP BY 1, 2) d
LEFT JOIN (SELECT id, name FROM lookups WHERE dict = 'supplier') lk ON lk.id = d.supplier_id
GROUP BY d.supplier_id, lk.name
"""

STOCK_BALANCE_SQL = f"""
WITH mv AS (SELECT upc, pricelist_id,
                   sum(CASE WHEN operation = 1 THEN amount END) AS rec,
                   sum(CASE WHEN operation = 0 THEN amount END) AS ret
            FROM delivery_lines GROUP BY 1, 2),
     so AS (SELECT warehouse_id, sum(amount) AS sold FROM {_LINES} GROUP BY 1)
SELECT sp.id, CAST(coalesce(rec, 0) AS BIGINT) AS received, CAST(coalesce(ret, 0) AS BIGINT) AS returned,
       CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(rec, 0) - coalesce(ret, 0) - coalesce(sold, 0) AS BIGINT) AS balance
FROM stock_positions sp LEFT JOIN mv ON mv.upc = sp.articul AND mv.pricelist_id = sp.pricelist_id
LEFT JOIN so ON so.warehouse_id = sp.id
"""

USERS_WITHOUT_ORDERS_SQL = f"""
SELECT u.id, u.email, u.dttmcr FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.id AND year(o.dttmcr {_UTC}) = 2024)
"""

USERS_WITHOUT_TESTS_SQL = """
SELECT u.id, u.email FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM quiz_tests t WHERE t.user_fk = u.id)
"""
