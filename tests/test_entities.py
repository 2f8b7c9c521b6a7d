"""The normalized customer tables rebuild the flat file."""

import os

from pyspark.sql import functions as F

from roastline.plans import entities
from roastline.sources.tables import read_table


def test_normalized_tables_rejoin_to_the_source(spark, sf_dir, tmp_path):
    out = str(tmp_path / "norm")
    users = entities.normalize_entities(spark, sf_dir, out_dir=out)
    docs = read_table(spark, sf_dir, "customer_docs")
    assert users.count() == docs.count()
    assert users.select("user_id").distinct().count() == users.count()
    eye = spark.read.parquet(os.path.join(out, "lookups", "eye_color"))
    # Case variants fold into one entry.
    names = [r.name for r in eye.collect()]
    assert len(names) == len(set(names)) and all(n == n.lower() for n in names)
    back = (users.join(eye.select(F.col("id").alias("eye_color_id"), F.col("name").alias("eye")), "eye_color_id", "left")
            .select(F.col("source_id").alias("_id"), "eye"))
    want = docs.select("_id", F.lower(F.trim("eyeColor")).alias("eye"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    tags = spark.read.parquet(os.path.join(out, "user_tags"))
    assert tags.count() == tags.distinct().count()
    typed = users.where(F.col("balance").isNotNull()).count()
    assert typed > 0.9 * docs.where(F.col("balance").isNotNull()).count()
