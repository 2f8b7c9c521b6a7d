"""The operators bound to the stored corpus tables, each as a function of (spark, folder of tables).

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm import bpe, lines, manifest, near_copies, neighbours, ngram_join, packing, privacy, quality, repeats, token_store, urls, whitening
from roastline.session import work_dir
from roastline.sources.tables import read_table


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of three lines or more that occurred before."""
    return lines.drop_repeated_lines(read_table(spark, sf_dir, "documents"))


def surrogate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return privacy.pseudonymize(read_table(spark, sf_dir, "documents"), key="corpus")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return repeats.drop_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every document's ids as directly addressable codes and reads them back."""
    path = work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, sf_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_store.read_documents(spark, path)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"), end_id=2)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    done = bpe.encode_and_decode(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, on four-word shingles."""
    return near_copies.near_copies(read_table(spark, sf_dir, "documents"), size=4)


URL_RULES = [
    urls.site_rule("allow", "com/"), urls.site_rule("block", "example.com/en/"), urls.site_rule("allow", "www.example.com/en/"),
    urls.site_rule("block", "net/es/"), urls.site_rule("block", "net/fr/"), *[urls.word_rule("block", w) for w in urls.BLOCKED_WORDS],
]


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The URL rule that decides on every page."""
    return urls.filter_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along the 32 directions of largest variance, one row per vector and component."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", whitening.whole_numbers(F.col("embedding"), 64, 1_000_000).alias("vector"))
    white = whitening.whiten(vectors, wanted=32)
    return (white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, held against a copy in which every third text or so has lost its capitals."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    return manifest.manifest(read_table(spark, sf_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], held={"text": lowered})


def ngram_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group that every document belongs to by its four-word n-grams."""
    return ngram_join.ngram_groups(read_table(spark, sf_dir, "documents"), size=4, percent=85)
