"""Normalization of the flat customer file into lookups, users and addresses.

The customer documents hold repeated free-text values (eye colour, gender,
company, city, state, tags).  Each becomes a lookup table with surrogate
keys; users refer to them by key, addresses are split into their parts and
tags become a link table.  Text values are folded to lower case and trimmed
before they become lookup entries, so 'Blue' and 'blue' share one key; one spelling is kept
as it was.
Surrogate keys follow the sorted values and are assigned in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.ranking import global_position
from roastline.plans.documents import address_flatten
from roastline.session import work_dir
from roastline.sources.tables import read_table


def _clean(c: Column) -> Column:
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def lookup_table(values: DataFrame) -> DataFrame:
    """(id, name, spelling) for the text column ``value``: ids 1.. in order of the folded name, and one spelling as found."""
    spelled = values.select(_clean(F.col("value")).alias("name"), F.trim("value").alias("spelling")).where(F.col("name").isNotNull())
    distinct = spelled.groupBy("name").agg(F.min("spelling").alias("spelling"))
    return global_position(distinct, [F.col("name").asc()], "id", "bigint").select("id", "name", "spelling")


def typed_users(docs: DataFrame) -> DataFrame:
    """Customer documents with typed money, time and flags; bad values become null."""
    balance = F.regexp_replace(F.col("balance"), r"[$,\s]", "").try_cast("decimal(18,2)")
    registered = F.try_to_timestamp(F.col("registered"), F.lit("yyyy-MM-dd'T'HH:mm:ss XXX"))
    return docs.select(
        "_id", "guid", F.trim("name").alias("name"), F.lower(F.trim("email")).alias("email"), "phone",
        F.col("age").cast("int").alias("age"), F.col("isActive").alias("is_active"),
        balance.alias("balance"), registered.alias("registered"), "latitude", "longitude",
        _clean(F.col("eyeColor")).alias("eye_color"), _clean(F.col("gender")).alias("gender"),
        _clean(F.col("company")).alias("company"))


def normalize_entities(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write lookups, users, user addresses and user tags; return the users table."""
    root = out_dir or work_dir(spark, "normalized")
    docs = read_table(spark, base_dir, "customer_docs")
    # Numbered once and written, so every output below reads the same keys without recomputing them.
    staged = os.path.join(root, "staging", "users")
    global_position(typed_users(docs), [F.col("_id").asc()], "user_id", "bigint").write.parquet(staged)
    users = spark.read.parquet(staged)
    flat = address_flatten(spark, base_dir)
    addresses = flat.select(
        "_id", "house", "street", _clean(F.col("city")).alias("city"), _clean(F.col("state")).alias("state"),
        "postal_code")
    tags = docs.select("_id", F.explode(F.array_distinct("tags")).alias("tag")).select(
        "_id", _clean(F.col("tag")).alias("tag")).where(F.col("tag").isNotNull()).distinct()

    lookups = {
        "eye_color": docs.select(F.col("eyeColor").alias("value")),
        "gender": docs.select(F.col("gender").alias("value")),
        "company": docs.select(F.col("company").alias("value")),
        "city": flat.select(F.col("city").alias("value")),
        "state": flat.select(F.col("state").alias("value")),
        "tag": docs.select(F.explode("tags").alias("value")),
    }
    for name, values in lookups.items():
        lookup_table(values).write.parquet(os.path.join(root, "lookups", name))

    def keyed(df: DataFrame, column: str) -> DataFrame:
        lk = spark.read.parquet(os.path.join(root, "lookups", column)).select(
            F.col("id").alias(f"{column}_id"), F.col("name").alias(column))
        return df.join(lk, column, "left").drop(column)

    ids = users.select("_id", "user_id")
    user_rows = keyed(keyed(keyed(users, "eye_color"), "gender"), "company")
    user_rows.select("user_id", F.col("_id").alias("source_id"), "guid", "name", "email", "phone", "age",
                     "is_active", "balance", "registered", "latitude", "longitude", "eye_color_id", "gender_id",
                     "company_id").write.parquet(os.path.join(root, "users"))
    (keyed(keyed(addresses.join(ids, "_id"), "city"), "state")
     .where(F.col("house").isNotNull())
     .select("user_id", "house", "street", "city_id", "state_id", "postal_code")
     .write.parquet(os.path.join(root, "user_addresses")))
    # Addresses that don't have four parts are set aside as they are.
    (docs.join(flat.where("house is null").select("_id"), "_id", "left_semi").where(F.col("address").isNotNull()).join(ids, "_id")
     .select("user_id", "address").write.parquet(os.path.join(root, "rejected_addresses")))
    (keyed(tags.join(ids, "_id"), "tag").select("user_id", "tag_id")
     .write.parquet(os.path.join(root, "user_tags")))
    return spark.read.parquet(os.path.join(root, "users"))
