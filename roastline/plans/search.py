"""Full-text search over the catalogue, in place of inverted indexes.

A postings table (term, product id, term frequency) is built with built-in
expressions: tokens are maximal runs of Unicode letters and digits,
lower-cased.  Stemming runs on the distinct vocabulary only.
"""

from __future__ import annotations

import os

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.stemming import stem
from roastline.operators.documents import word_tokens
from roastline.operators.ranking import global_position
from roastline.session import work_dir
from roastline.sources.tables import read_table


def product_text(products: DataFrame) -> DataFrame:
    """(id, text): name plus description, or the name alone when there is none."""
    return products.select("id", F.concat_ws(" ", F.col("product"), F.col("descr_text")).alias("text"))


def postings(docs: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(term, id, tf) for every distinct token of every document.

    The partial aggregation runs before the shuffle, so each document's
    tokens are counted where they are read and only (term, id) pairs move.
    """
    return (docs.select(F.col(id_col).alias("id"), F.explode(word_tokens(F.col(text_col))).alias("term"))
            .groupBy("term", "id").agg(F.count(F.lit(1)).cast("int").alias("tf")))


def product_postings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and store the postings table of the catalogue."""
    path = out_path or os.path.join(work_dir(spark, "product_postings"), "postings")
    postings(product_text(read_table(spark, base_dir, "shop_products"))).write.parquet(path)
    return spark.read.parquet(path)


def query_terms(text: str) -> list[str]:
    """Distinct tokens of a query, made the same way as document tokens."""
    return sorted(set(regex.findall(r"[\p{L}\p{N}]+", text.lower())))


def product_search_ranked(spark: SparkSession, base_dir: str, query: str = "шоколад орех карамель") -> DataFrame:
    """Products ranked by TF-IDF over unstemmed whole words: sum of tf x ln(N / df)."""
    products = read_table(spark, base_dir, "shop_products")
    terms = query_terms(query)
    hits = postings(product_text(products)).where(F.col("term").isin(terms))
    n_docs = products.count()
    # One row per query term: bounded by the query, safe to broadcast.
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))
    # The terms are added in one order for every product, so that equal scores are equal to the last digit.
    parts = [F.coalesce(F.sum(F.when(F.col("term") == t, weight)), F.lit(0.0)) for t in terms]
    scored = (hits.join(F.broadcast(df), "term").groupBy("id")
              .agg(sum(parts, F.lit(0.0)).alias("score")).where(F.col("score") > 0))
    return global_position(scored, [F.col("score").desc(), F.col("id").asc()], "rank").select("id", "score", "rank")


def query_stems(spark: SparkSession, terms: tuple[str, ...]) -> list[str]:
    """The distinct stems of a query's words, made by the same rules as those of the documents."""
    words = [(t,) for q in terms for t in query_terms(q)]
    return sorted({r["stem"] for r in spark.createDataFrame(words, "term string").select(stem(F.col("term")).alias("stem")).collect()})


def could_reduce_to(term, stems: list[str]):
    """Exact pre-filter: False only for tokens whose stem cannot be one of ``stems``.

    The Russian rules only delete suffixes (after reading ё as е), so a
    Cyrillic token reduces to a Cyrillic stem only if it starts with it.
    English stems of Latin tokens may rewrite endings, so every Latin token
    stays a candidate when a Latin stem is wanted; other tokens are unchanged
    by stemming and must equal a stem.  Cyrillic and Latin stems never meet.
    """
    cyrillic = [w for w in stems if regex.search(r"\p{Cyrillic}", w)]
    latin = [w for w in stems if regex.search(r"[a-z]", w) and w not in cyrillic]
    normalized = F.translate(term, "ё", "е")
    cond = term.isin(stems)
    for w in cyrillic:
        cond = cond | normalized.startswith(w)
    if latin:
        cond = cond | term.rlike("[a-z]")
    return cond


def product_search_all_terms(spark: SparkSession, base_dir: str,
                             terms: tuple[str, ...] = ("кефирия", "арабика")) -> DataFrame:
    """Products whose name plus description holds every stemmed query term (inflections match).

    A product without a description never matches.
    """
    wanted = query_stems(spark, terms)
    products = read_table(spark, base_dir, "shop_products").where(F.col("descr_text").isNotNull())
    text = products.select("id", F.concat(F.col("product"), F.lit(" "), F.col("descr_text")).alias("text"))
    tokens = text.select("id", F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("term"))
    vocab = (tokens.where(could_reduce_to(F.col("term"), wanted)).select("term").distinct()
             .withColumn("stem", stem(F.col("term"))).where(F.col("stem").isin(wanted)))
    matched = tokens.join(vocab, "term")
    per_product = matched.groupBy("id").agg(F.count_distinct("stem").alias("found"))
    ids = per_product.where(F.col("found") == len(wanted)).select("id")
    return products.join(ids, "id", "left_semi").select("id", "upc", "product")


PRODUCT_POSTINGS_SQL = """
SELECT term, id, CAST(count(*) AS INTEGER) AS tf FROM (
  SELECT id, unnest(regexp_extract_all(lower(concat_ws(' ', product, descr_text)), '[\\p{L}\\p{N}]+')) AS term
  FROM shop_products) GROUP BY term, id
"""

PRODUCT_SEARCH_RANKED_SQL = """
WITH p AS (SELECT term, id, count(*) AS tf FROM (
             SELECT id, unnest(regexp_extract_all(lower(concat_ws(' ', product, descr_text)), '[\\p{L}\\p{N}]+')) AS term
             FROM shop_products) GROUP BY term, id),
     q AS (SELECT * FROM p WHERE term IN ('шоколад', 'орех', 'карамель')),
     d AS (SELECT term, count(*) AS df FROM q GROUP BY term),
     s AS (SELECT q.id, sum(q.tf * ln((SELECT count(*) FROM shop_products) / d.df)) AS score
           FROM q JOIN d USING (term) GROUP BY q.id HAVING sum(q.tf * ln((SELECT count(*) FROM shop_products) / d.df)) > 0)
SELECT id, score, CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank FROM s
"""
