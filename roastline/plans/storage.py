"""Loads, exports, partitioned and clustered layouts, and snapshots of the shop tables.

The layouts replace the indexes of a row store: range partitions by year,
list partitions by object type, range-clustered copies for selective
lookups, narrow subsets in place of partial indexes, and stored lookup keys
in place of expression indexes.  Parquet statistics and partition folders
let Spark skip what a lookup does not need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastline.sources import files
from roastline.sources.json_docs import CUSTOMER_DOC_SCHEMA, load_json_lines
from roastline.session import work_dir
from roastline.sources.tables import read_table

STOCK_DDL = (
    "id bigint, dttmcr timestamp, product_id bigint, articul string, pricelist_id bigint, supplier_id int, "
    "date_beg date, date_end date, manufacturer_id int, price_per_unit decimal(18,4), amount int, status_id int")
STOCK_CSV_FIELDS = ["id", "product_id", "articul", "pricelist_id", "amount", "status_id"]

USER_DDL = (
    "id bigint, dttmcr timestamp, last_name string, first_name string, middle_name string, birth_date date, "
    "email string, password_hash string, phone string, gender smallint, status_id int")

ORDER_EXPORT_DDL = "id bigint, dttmcr timestamp, user_id bigint, order_sum decimal(18,4)"

PRODUCT_CSV_FIELDS = ["upc", "product", "descr_text", "photo", "amount"]


def schema(ddl: str) -> StructType:
    """A declared schema from its DDL text (parsed by the active session)."""
    return StructType.fromDDL(ddl)


YEAR_BOUNDS = [("2022-01-01", "2023-01-01"), ("2023-01-01", "2024-01-01"), ("2024-01-01", "2025-01-01")]

HISTORY_COLUMNS = ["id", "dttmcr", "dttmend", "object_type", "object_id", "status_id"]


# --------------------------------------------------------------------------- CSV

def load_stock_file(spark: SparkSession, csv_path: str, as_of: str, out_path: str) -> DataFrame:
    """Load a ';' stock file with a header and the six exported fields; absent columns take defaults."""
    target = schema(STOCK_DDL)
    fields = StructType([target[f] for f in STOCK_CSV_FIELDS])
    raw = files.read_csv(spark, csv_path, fields, sep=";", header=True)
    loaded = files.with_defaults(raw, target, {"dttmcr": F.lit(as_of).cast("timestamp")})
    loaded.write.parquet(out_path)
    return spark.read.parquet(out_path)


def product_csv_text(spark: SparkSession, csv_path: str) -> DataFrame:
    """The quoted product CSV read with an all-text schema (empty quoted fields stay empty)."""
    text = schema(", ".join(f"{c} string" for c in PRODUCT_CSV_FIELDS))
    return files.read_csv(spark, csv_path, text, sep=",", header=True)


def load_products_nullify(spark: SparkSession, csv_path: str, out_path: str,
                          null_columns: tuple[str, ...] = ("descr_text", "photo")) -> DataFrame:
    """Load the product CSV, turning empty strings into nulls only in ``null_columns``."""
    raw = product_csv_text(spark, csv_path)
    loaded = files.nullify_empty(raw, list(null_columns)).withColumn("amount", F.col("amount").cast("int"))
    loaded.write.parquet(out_path)
    return spark.read.parquet(out_path)


def load_products_replace(spark: SparkSession, csv_path: str, target_table: str) -> DataFrame:
    """Empty a catalog table, then load the product CSV into it; no text field becomes null."""
    raw = product_csv_text(spark, csv_path)
    loaded = raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in PRODUCT_CSV_FIELDS[:-1]],
                        F.col("amount").cast("int").alias("amount"))
    spark.sql(f"TRUNCATE TABLE {target_table}")
    loaded.write.insertInto(target_table)
    return spark.table(target_table)


def export_csv_round_trip(spark: SparkSession, base_dir: str, status: int = 7) -> DataFrame:
    """Export users as ';' CSV with a header and one status's orders as ',' CSV without one,
    read both back and verify each equals its source as a multiset."""
    root = work_dir(spark, "csv_export")
    user_schema, order_schema = schema(USER_DDL), schema(ORDER_EXPORT_DDL)
    users = read_table(spark, base_dir, "shop_users").select(*user_schema.names)
    orders = (read_table(spark, base_dir, "shop_orders").where(F.col("last_status_id") == status)
              .select(*order_schema.names))
    files.write_csv(users, os.path.join(root, "users"), sep=";", header=True)
    files.write_csv(orders, os.path.join(root, "orders"), sep=",", header=False)
    users_back = files.read_csv(spark, os.path.join(root, "users"), user_schema, sep=";", header=True)
    orders_back = files.read_csv(spark, os.path.join(root, "orders"), order_schema, sep=",", header=False)
    for name, src, back in (("users", users, users_back), ("orders", orders, orders_back)):
        if files.row_fingerprint(src).first() != files.row_fingerprint(back).first():
            raise RuntimeError(f"CSV round trip changed the {name} export")
    return users_back


# --------------------------------------------------------------------------- JSON

def load_documents(spark: SparkSession, json_path: str, out_dir: str) -> DataFrame:
    """Load JSON Lines documents; write the collection and the quarantine of unparsable lines."""
    result = load_json_lines(spark, json_path, CUSTOMER_DOC_SCHEMA)
    result.documents.write.parquet(os.path.join(out_dir, "collection"))
    result.quarantine.write.parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "collection"))


# --------------------------------------------------------------------------- layouts

def write_orders_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store orders in one folder per year 2022 to 2024; orders outside every range go to rejects."""
    root = work_dir(spark, "orders_by_year")
    accepted, rejected = files.split_by_ranges(read_table(spark, base_dir, "shop_orders"), "dttmcr", YEAR_BOUNDS)
    files.write_partitioned(accepted, os.path.join(root, "orders"), "year")
    rejected.write.parquet(os.path.join(root, "rejects"))
    return spark.read.parquet(os.path.join(root, "orders"))


def write_history_by_object_type(spark: SparkSession, base_dir: str, types: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Store status history in one folder per listed object type; other types go to rejects."""
    root = work_dir(spark, "history_by_type")
    hist = read_table(spark, base_dir, "status_history")
    listed = F.col("object_type").isin(list(types))
    files.write_partitioned(hist.where(listed), os.path.join(root, "history"), "object_type")
    hist.where(~listed | F.col("object_type").isNull()).write.parquet(os.path.join(root, "rejects"))
    return spark.read.parquet(os.path.join(root, "history")).select(*HISTORY_COLUMNS)


def store_order_lines_clustered(spark: SparkSession, base_dir: str, warehouse_id: int = 1,
                                begin: str = "2023-01-01", end: str = "2023-02-01") -> DataFrame:
    """Write order lines clustered by (warehouse_id, order_date) and look one position and period up."""
    path = os.path.join(work_dir(spark, "order_lines_clustered"), "lines")
    files.write_clustered(read_table(spark, base_dir, "order_lines"), path, ["warehouse_id", "order_date"])
    return (spark.read.parquet(path)
            .where((F.col("warehouse_id") == warehouse_id)
                   & (F.col("order_date") >= F.lit(begin).cast("timestamp"))
                   & (F.col("order_date") < F.lit(end).cast("timestamp"))))


def store_order_lines_interleaved(spark: SparkSession, base_dir: str, begin: str = "2023-01-01", end: str = "2023-02-01") -> DataFrame:
    """Write order lines so that lookups by position, by time or by both read few files, and look one period up."""
    path = os.path.join(work_dir(spark, "order_lines_interleaved"), "lines")
    files.write_interleaved(read_table(spark, base_dir, "order_lines"), path, ["warehouse_id", "order_date"])
    return spark.read.parquet(path).where((F.col("order_date") >= F.lit(begin).cast("timestamp")) & (F.col("order_date") < F.lit(end).cast("timestamp")))


def store_sold_out_subset(spark: SparkSession, base_dir: str, status: int = 15) -> DataFrame:
    """A narrow stored copy of the positions in one status, for reorder lists."""
    path = os.path.join(work_dir(spark, "sold_out"), "positions")
    (read_table(spark, base_dir, "stock_positions").where(F.col("status_id") == status)
     .select("id", "product_id", "articul", "pricelist_id").write.parquet(path))
    return spark.read.parquet(path)


def name_key(last: str = "last_name", first: str = "first_name") -> F.Column:
    """lower(surname) || ' ' || lower(first name); null when either part is null."""
    return F.concat(F.lower(F.col(last)), F.lit(" "), F.lower(F.col(first)))


def store_user_name_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with a stored lowered full-name key, range-sorted by it for equality lookups."""
    path = os.path.join(work_dir(spark, "user_name_key"), "users")
    keyed = read_table(spark, base_dir, "shop_users").select("id", name_key().alias("name_key"), "email")
    files.write_clustered(keyed, path, ["name_key"])
    return spark.read.parquet(path)


def snapshot_restore_verify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot users and lookups compressed, restore each into a new table and compare them."""
    root = work_dir(spark, "snapshot")
    names = ["shop_users", "lookups"]
    sources = {n: read_table(spark, base_dir, n) for n in names}
    files.write_snapshot(sources, os.path.join(root, "snapshot"))
    rows = []
    for n in names:
        restored_path = os.path.join(root, "restored", n)
        spark.read.parquet(os.path.join(root, "snapshot", n)).write.parquet(restored_path)
        restored = spark.read.parquet(restored_path)
        src_fp = files.row_fingerprint(sources[n]).first()
        back_fp = files.row_fingerprint(restored).first()
        rows.append((n, src_fp["rows"], back_fp["rows"], src_fp == back_fp))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, restored_rows bigint, matched boolean")


WRITE_ORDERS_BY_YEAR_SQL = """
SELECT *, CAST(year(dttmcr AT TIME ZONE 'UTC') AS INTEGER) AS year FROM shop_orders
WHERE dttmcr >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND dttmcr < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

WRITE_HISTORY_BY_OBJECT_TYPE_SQL = "SELECT * FROM status_history WHERE object_type IN (1, 2, 3)"

STORE_ORDER_LINES_CLUSTERED_SQL = """
SELECT * FROM order_lines WHERE warehouse_id = 1
  AND order_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2023-02-01 00:00:00+00'
"""

STORE_ORDER_LINES_INTERLEAVED_SQL = """
SELECT * FROM order_lines WHERE order_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2023-02-01 00:00:00+00'
"""

STORE_SOLD_OUT_SUBSET_SQL = "SELECT id, product_id, articul, pricelist_id FROM stock_positions WHERE status_id = 15"

STORE_USER_NAME_KEY_SQL = "SELECT id, lower(last_name) || ' ' || lower(first_name) AS name_key, email FROM shop_users"

EXPORT_CSV_ROUND_TRIP_SQL = "SELECT * FROM shop_users"

SNAPSHOT_RESTORE_VERIFY_SQL = """
SELECT 'shop_users' AS table_name, count(*) AS source_rows, count(*) AS restored_rows, true AS matched FROM shop_users
UNION ALL SELECT 'lookups', count(*), count(*), true FROM lookups
"""
