"""Bulk loading of JSON Lines documents with a declared nested schema.

Lines that do not parse as a complete object go to a quarantine with their
raw text and their 1-based line number inside their file.  Line numbers are
computed without moving data: every line is tagged in the scan with its
file, its split start and ``monotonically_increasing_id`` (which grows with
the read order inside a split); a per-split count table - one row per file
split - gives each split's offset within its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from roastline.functions.json_text import whole_json

CUSTOMER_DOC_SCHEMA = (
    "_id string, index int, guid string, isActive boolean, balance string, picture string, age int, "
    "eyeColor string, name string, gender string, company string, email string, phone string, "
    "address string, about string, registered string, latitude double, longitude double, "
    "tags array<string>, friends array<struct<id:int,name:string>>")


@dataclass
class LoadResult:
    documents: DataFrame
    quarantine: DataFrame  # file, line_number, raw


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_number, value) for every line of the text files under ``path``."""
    tagged = (spark.read.text(path)
              .select("value",
                      F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("_mid")))
    splits = tagged.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, ["file", "block"])
            .select("file", (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias("line_number"), "value"))


def load_json_lines(spark: SparkSession, path: str, schema: str = CUSTOMER_DOC_SCHEMA) -> LoadResult:
    """Parse JSON Lines with ``schema`` (never inferred); malformed lines are set aside."""
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Spark's parser stops after a line's first value, so the line is read as a member with another one after it.
    wrapped = StructType([StructField("doc", declared), StructField("end", IntegerType()), StructField("_corrupt", StringType())])

    def parsed(lines: DataFrame) -> DataFrame:
        # Blank lines separate nothing in JSON Lines and are skipped, not quarantined.
        return lines.where(F.trim("value") != "").withColumn("d", F.from_json(
            F.concat(F.lit('{"doc":'), "value", F.lit(',"end":1}')), wrapped,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}))
    # A line that closes its object early could add members of its own; it isn't one whole value.
    good = whole_json(F.col("value")).isNotNull() & F.col("d.doc").isNotNull() & F.col("d._corrupt").isNull() & F.coalesce(F.col("d.end") == 1, F.lit(False))
    docs = parsed(spark.read.text(path)).where(good).select("d.doc.*")
    # Only the quarantine needs line numbers.
    quarantine = parsed(numbered_lines(spark, path)).where(~good).select("file", "line_number", F.col("value").alias("raw"))
    return LoadResult(docs, quarantine)
