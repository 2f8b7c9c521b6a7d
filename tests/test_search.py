"""Search jobs checked against plain-Python scans of the same tables."""

import os

import pyarrow.parquet as pq
import regex

from roastline.functions import stemming
from roastline.plans import documents, search
from tests.plain_stemming import EN_STEP2, EN_STEP3, EN_STEP4, RU_ADJECTIVE, RU_NOUN, RU_VERB_1, RU_VERB_2, stem, stem_english, stem_russian


def _tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def test_all_terms_search_matches_python(spark, sf_dir):
    products = pq.read_table(os.path.join(sf_dir, "shop_products.parquet")).to_pylist()
    for terms in (("кефирия", "арабика"), ("кефирию",), ("шоколадом", "карамели")):
        wanted = {stem(t) for t in terms}
        want = set()
        for p in products:
            if p["descr_text"] is None:
                continue
            stems = {stem(t) for t in _tokens(p["product"] + " " + p["descr_text"])}
            if wanted <= stems:
                want.add(p["id"])
        got = {r.id for r in search.product_search_all_terms(spark, sf_dir, terms).collect()}
        assert got == want
    assert want or got == set()


def test_inflected_forms_share_a_stem():
    assert stem_russian("кефирия") == stem_russian("кефирии") == stem_russian("кефирию")
    assert stem_russian("арабика") == stem_russian("арабикой")
    assert stem_russian("длинный") == "длин"
    assert stem_english("running") == "run"
    assert stem_english("relational") == "relat"
    assert stem_english("caresses") == "caress"


def test_docs_text_search_matches_python(spark, sf_dir):
    docs = pq.read_table(os.path.join(sf_dir, "customer_docs.parquet")).to_pylist()
    query = {"morva", "rasendi"}
    want = {}
    for d in docs:
        toks = set(_tokens(d["about"] or ""))
        for f in d["friends"] or []:
            toks |= set(_tokens(f["name"] or ""))
        hits = len(query & toks)
        if hits:
            want[d["_id"]] = hits
    got = {r["_id"]: r.hits for r in documents.docs_text_search(spark, sf_dir).collect()}
    assert got == want and want


def test_postings_law_token_count(spark):
    # Made-up catalogue rows, including a null description and repeated words.
    rows = [(1, "Кофе ЁЖИК", "ёжик ёжик coffee"), (2, "Tea-42", None), (3, "", "")]
    df = spark.createDataFrame(rows, "id bigint, product string, descr_text string")
    got = {(r.term, r.id): r.tf for r in search.postings(search.product_text(df)).collect()}
    assert got == {("кофе", 1): 1, ("ёжик", 1): 3, ("coffee", 1): 1, ("tea", 2): 1, ("42", 2): 1}


def test_prefilter_keeps_every_token_that_can_reach_a_stem(spark):
    from pyspark.sql import functions as F
    # Made-up tokens: inflections, ё, Latin words and digits.
    words = ["кефирия", "кефирию", "кефир", "кефирный", "арабикой", "ёлками", "елка", "running", "runs",
             "happy", "42", "кофе", "tea"]
    stems = sorted({stem(w) for w in ["кефирия", "ёлка", "run", "happy", "42"]})
    df = spark.createDataFrame([(w,) for w in words], "term string")
    kept = {r.term for r in df.where(search.could_reduce_to(F.col("term"), stems)).collect()}
    assert {w for w in words if stem(w) in stems} <= kept


def test_column_rules_equal_the_plain_stemmer(spark, sf_dir):
    from pyspark.sql import functions as F
    from roastline.sources.tables import read_table
    text = search.product_text(read_table(spark, sf_dir, "shop_products"))
    words = {r.term for r in search.postings(text).select("term").distinct().collect()}
    # Made-up words with every ending, and words with exceptions of their own.
    ends = [e for e, _ in EN_STEP2 + EN_STEP3] + list(EN_STEP4) + ["eed", "eedly", "ed", "edly", "ing", "ingly", "ies", "ied", "sses", "s", "us", "y", "e", "ll", "logi"]
    words |= {b + e for b in ("", "t", "ab", "hop", "hopp", "fall", "gener", "commun", "relat", "yellow", "sky", "cry", "tie", "roll", "plast") for e in ends}
    russian = [*RU_ADJECTIVE, *RU_NOUN, *RU_VERB_1, *RU_VERB_2, "ивши", "авшись", "ость", "остью", "ейший", "енный", "нн", "ющий", "айтесь", "ь", "и"]
    words |= {b + e for b in ("", "к", "ко", "кофей", "длинн", "чита", "радост", "ёлк", "сладк", "гор", "вежлив") for e in russian}
    words |= {"skis", "dying", "news", "inning", "succeeding", "proceeds", "by", "saying", "boy", "don", "42", "a1", "кофе42"}
    got = {r.term: r.stem for r in spark.createDataFrame([(w,) for w in sorted(words)], "term string").select("term", stemming.stem(F.col("term")).alias("stem")).collect()}
    assert {w: (s, stem(w)) for w, s in got.items() if s != stem(w)} == {}


def test_search_plans_have_no_python(spark, sf_dir):
    plan = search.product_search_all_terms(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
