"""A stored directory of states, cities, streets and houses that later loads extend.

Every place keeps the key that its first load gave it; new places are numbered above all earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.ranking import global_position

LEVELS = ["state", "city", "street", "house"]


def located(docs: DataFrame) -> DataFrame:
    """(_id, address, names): the names from the state down to the house, null where the address doesn't have all of them."""
    parts = F.transform(F.split("address", ","), lambda part: F.trim(part))
    house = F.substring_index(F.get(parts, F.lit(0)), " ", 1)
    street = F.trim(F.substr(F.get(parts, F.lit(0)), F.length(house) + 1))
    names = F.array(F.get(parts, F.lit(2)), F.get(parts, F.lit(1)), street, house)
    whole = (F.size(parts) == 4) & F.forall(names, lambda x: x != "")
    return docs.where(F.col("address").isNotNull()).select("_id", "address", F.when(whole, names).alias("names"))


def extend_places(docs: DataFrame, folder: str, load: int) -> None:
    """Extend the directory in ``folder`` by the places of ``docs``.  Loads are numbered from 1.

    Addresses without a state, city, street or house go to ``set_aside`` with their document's id.
    """
    spark = docs.sparkSession
    found = located(docs)
    found.where("names is null").select("_id", "address").write.parquet(os.path.join(folder, "set_aside", f"load={load}"))
    levels = F.transform(F.sequence(F.lit(1), F.lit(len(LEVELS))), lambda k: F.slice("names", F.lit(1), k))
    counts = os.path.join(folder, "customers", f"load={load}")
    found.where("names is not null").select(F.explode(levels).alias("place")).groupBy("place").agg(F.count("*").alias("customers")).write.parquet(counts)
    places = spark.read.parquet(counts).select("place")
    known, last = None, 0
    if load > 1:
        known = spark.read.parquet(os.path.join(folder, "places")).select("place", "place_id")
        last = known.agg(F.max("place_id")).first()[0] or 0
        places = places.join(known, "place", "left_anti")
    # In this order a place comes before those inside it.
    new = global_position(places, [F.col("place").asc()], "place_id", "bigint").select("place", (F.col("place_id") + last).alias("place_id"))
    parents = (new if known is None else known.unionByName(new)).select(F.col("place").alias("above"), F.col("place_id").alias("parent_id"))
    (new.join(parents, F.slice("place", 1, F.size("place") - 1) == F.col("above"), "left").select("place", "place_id", "parent_id")
     .write.parquet(os.path.join(folder, "places", f"load={load}")))


def place_directory(spark: SparkSession, folder: str) -> DataFrame:
    """All places with their names, the load that brought them and the customers located there."""
    customers = spark.read.parquet(os.path.join(folder, "customers")).groupBy("place").agg(F.sum("customers").alias("customers"))
    places = spark.read.parquet(os.path.join(folder, "places")).withColumnRenamed("load", "first_load")
    names = [F.get("place", F.lit(i)).alias(level) for i, level in enumerate(LEVELS)]
    return places.join(customers, "place").select("place_id", "parent_id", *names, F.col("first_load").cast("int").alias("first_load"), "customers")
