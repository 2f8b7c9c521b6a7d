"""Queries, updates and text search over the customer document collection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import documents as ops
from roastline.operators.ranking import global_position
from roastline.session import work_dir
from roastline.sources.tables import read_table


def _docs(spark, base_dir):
    return read_table(spark, base_dir, "customer_docs")


def docs_find(spark: SparkSession, base_dir: str, gender: str = "female", age_below: int = 30) -> DataFrame:
    """Documents with an exact gender and an age below a bound."""
    return (_docs(spark, base_dir).where((F.col("gender") == gender) & (F.col("age") < age_below))
            .select("_id", "name", "gender", "age"))


def docs_count(spark: SparkSession, base_dir: str, is_active: bool = False) -> DataFrame:
    """Number of documents with the given isActive value, and the collection size."""
    return _docs(spark, base_dir).agg(F.count_if(F.col("isActive") == is_active).alias("matched"),
                                      F.count(F.lit(1)).alias("total"))


def docs_first_friend(spark: SparkSession, base_dir: str, position: int = 0,
                      name: str = "Lispoquin Tugarven") -> DataFrame:
    """Documents whose friend at a 0-based position has a given name; short arrays never match."""
    friend = F.get(F.col("friends"), position)
    return (_docs(spark, base_dir).where(friend.getField("name") == name)
            .select("_id", "name", friend.getField("id").alias("friend_id")))


def docs_distinct_values(spark: SparkSession, base_dir: str, field: str = "eyeColor") -> DataFrame:
    """Distinct non-null values of a field with the number of documents holding each."""
    return (_docs(spark, base_dir).where(F.col(field).isNotNull())
            .groupBy(F.col(field).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("documents")))


def docs_registered_like(spark: SparkSession, base_dir: str, pattern: str = "2020-09") -> DataFrame:
    """Documents whose stored registration text matches an unanchored regular expression."""
    return _docs(spark, base_dir).where(F.col("registered").rlike(pattern)).select("_id", "registered")


def docs_project_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """name, age and company of every document, ordered by age (nulls first) then name."""
    rows = _docs(spark, base_dir).select("_id", "name", "age", "company")
    order = [F.col("age").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("_id").asc()]
    return global_position(rows, order).select("position", "name", "age", "company")


def _store(spark: SparkSession, name: str, result: ops.UpdateResult) -> DataFrame:
    """Write the new collection and its counts; return the collection as stored."""
    root = work_dir(spark, name)
    result.collection.write.parquet(os.path.join(root, "collection"))
    result.counts.write.parquet(os.path.join(root, "counts"))
    return spark.read.parquet(os.path.join(root, "collection"))


def update_counts(spark: SparkSession, collection: DataFrame) -> DataFrame:
    """The matched and modified counts stored beside a collection written by an update job."""
    source = collection.inputFiles()[0]
    root = os.path.dirname(os.path.dirname(source))
    return spark.read.parquet(os.path.join(root, "counts"))


def docs_set_field(spark: SparkSession, base_dir: str, doc_id: str = "636600000000000000000001",
                   age: int = 33) -> DataFrame:
    """``$set`` age on one document."""
    docs = _docs(spark, base_dir)
    return _store(spark, "docs_set_field", ops.set_field(docs, F.col("_id") == doc_id, "age", age))


def docs_add_field(spark: SparkSession, base_dir: str, languages: tuple[str, ...] = ("en", "ru"),
                   predicate=None) -> DataFrame:
    """Add a ``languages`` array to every matching document (default: all)."""
    docs = _docs(spark, base_dir)
    match = F.lit(True) if predicate is None else predicate
    value = F.array(*[F.lit(x) for x in languages])
    return _store(spark, "docs_add_field", ops.add_field(docs, match, "languages", value))


def docs_add_to_set(spark: SparkSession, base_dir: str, doc_id: str = "636600000000000000000001",
                    tag: str = "zephyr", friend: tuple[int, str] = (99, "New Friend")) -> DataFrame:
    """Append a tag and a friend to one document unless an equal item is already present."""
    docs = _docs(spark, base_dir)
    match = F.col("_id") == doc_id
    friend_item = F.struct(F.lit(friend[0]).cast("int").alias("id"), F.lit(friend[1]).alias("name"))
    tags = ops.add_to_set(docs, match, "tags", F.lit(tag))
    both = ops.add_to_set(tags.collection, match, "friends", friend_item)
    # A null array, or one with a null element, doesn't say that it holds the item.
    held = [F.coalesce(F.array_contains(c, item), F.lit(False)) for c, item in (("tags", F.lit(tag)), ("friends", friend_item))]
    counts = docs.agg(F.count_if(match).cast("bigint").alias("matched"),
                      F.count_if(match & ~(held[0] & held[1])).cast("bigint").alias("modified"))
    return _store(spark, "docs_add_to_set", ops.UpdateResult(both.collection, counts))


def address_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split 'house street, city, state, postcode' into searchable columns.

    An address that is null or not exactly four comma-separated parts gives nulls.
    """
    parts = F.split(F.col("address"), ",")
    ok = F.size(parts) == 4

    def part(i):
        return F.when(ok, F.trim(F.get(parts, i)))
    rows = _docs(spark, base_dir).select("_id", part(0).alias("p0"), part(1).alias("city"),
                                         part(2).alias("state"), part(3).alias("postal_code"))
    space = F.instr(F.col("p0"), " ")
    house = F.when(space > 0, F.expr("substring(p0, 1, instr(p0, ' ') - 1)")).otherwise(F.col("p0"))
    street = F.when(space > 0, F.expr("substring(p0, instr(p0, ' ') + 1)")).otherwise(
        F.when(F.col("p0").isNotNull(), F.lit("")))
    return rows.select("_id", house.alias("house"), street.alias("street"), "city", "state", "postal_code")


def docs_text_search(spark: SparkSession, base_dir: str, query: str = "morva Rasendi") -> DataFrame:
    """Documents where any query word occurs in the about text or a friend's name, ignoring case."""
    wanted = F.array_distinct(ops.word_tokens(F.lit(query)))
    friend_names = F.coalesce(F.array_join(F.transform(F.col("friends"), lambda f: f.getField("name")), " "), F.lit(""))
    tokens = F.array_union(F.coalesce(ops.word_tokens(F.col("about")), F.array().cast("array<string>")),
                           ops.word_tokens(friend_names))
    hits = F.size(F.array_intersect(wanted, tokens))
    return (_docs(spark, base_dir).select("_id", "name", hits.cast("int").alias("hits"))
            .where(F.col("hits") > 0))


DOCS_FIND_SQL = "SELECT _id, name, gender, age FROM customer_docs WHERE gender = 'female' AND age < 30"

DOCS_COUNT_SQL = "SELECT count(*) FILTER (WHERE isActive = false) AS matched, count(*) AS total FROM customer_docs"

DOCS_FIRST_FRIEND_SQL = """
SELECT _id, name, friends[1].id AS friend_id FROM customer_docs WHERE friends[1].name = 'Lispoquin Tugarven'
"""

DOCS_DISTINCT_VALUES_SQL = """
SELECT eyeColor AS value, count(*) AS documents FROM customer_docs WHERE eyeColor IS NOT NULL GROUP BY 1
"""

DOCS_REGISTERED_LIKE_SQL = "SELECT _id, registered FROM customer_docs WHERE regexp_matches(registered, '2020-09')"

DOCS_PROJECT_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age NULLS FIRST, name NULLS FIRST, _id) AS INTEGER) AS position,
       name, age, company FROM customer_docs
"""

DOCS_SET_FIELD_SQL = """
SELECT * REPLACE (CASE WHEN _id = '636600000000000000000001' THEN 33 ELSE age END AS age) FROM customer_docs
"""

DOCS_ADD_FIELD_SQL = "SELECT *, ['en', 'ru'] AS languages FROM customer_docs"

DOCS_ADD_TO_SET_SQL = """
SELECT * REPLACE (
  CASE WHEN _id <> '636600000000000000000001' THEN tags
       WHEN list_contains(coalesce(tags, []), 'zephyr') THEN coalesce(tags, [])
       ELSE list_append(coalesce(tags, []), 'zephyr') END AS tags,
  CASE WHEN _id <> '636600000000000000000001' THEN friends
       WHEN list_contains(coalesce(friends, []), {'id': 99, 'name': 'New Friend'}) THEN coalesce(friends, [])
       ELSE list_append(coalesce(friends, []), {'id': 99, 'name': 'New Friend'}) END AS friends)
FROM customer_docs
"""

ADDRESS_FLATTEN_SQL = """
WITH p AS (SELECT _id, CASE WHEN len(string_split(address, ',')) = 4 THEN string_split(address, ',') END AS parts
           FROM customer_docs)
SELECT _id,
       CASE WHEN parts IS NOT NULL THEN split_part(trim(parts[1]), ' ', 1) END AS house,
       CASE WHEN parts IS NOT NULL THEN
            CASE WHEN strpos(trim(parts[1]), ' ') > 0 THEN substr(trim(parts[1]), strpos(trim(parts[1]), ' ') + 1)
                 ELSE '' END END AS street,
       trim(parts[2]) AS city, trim(parts[3]) AS state, trim(parts[4]) AS postal_code
FROM p
"""
