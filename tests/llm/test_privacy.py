"""Surrogates: distinct, consistent and well-formed.  All persons, addresses and numbers here are invented."""

import re

from roastline.llm import privacy


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in privacy.pseudonymize(docs, "k").collect()}
    return [got[i] for i in range(len(texts))]


def test_addresses_of_few_letters_get_distinct_surrogates(spark):
    mails = ["_@a.test", "_@b.test"] + [f"{chr(97 + i % 26)}@s{i}.test" for i in range(1000)]
    got = replaced(spark, mails)
    assert len(set(got)) == len(mails) and not set(got) & set(mails)
    assert all(re.fullmatch(r"\S+@example\.org", g) for g in got)


def test_a_person_keeps_the_surname(spark):
    full, short, other, doctor, couple = replaced(spark, ["Mrs Anna Miller", "Mrs Miller", "Mrs Clara Miller", "Dr Miller", "Mr Miller"])
    surname = short.split()[1]
    assert surname != "Miller" and [x.split()[-1] for x in (full, other, doctor, couple)] == [surname] * 4
    assert full.split()[0] == "Mrs" and doctor.split()[0] == "Dr" and full.split()[1] != other.split()[1]


def test_russian_surnames_keep_their_gender(spark):
    his, hers = replaced(spark, ["г-н Иван Петров", "г-жа Петрова"])
    assert re.fullmatch(r"г-н [А-Я][а-я]+ [А-Я][а-я]+в", his) and re.fullmatch(r"г-жа [А-Я][а-я]+ва", hers)


def test_card_numbers_are_valid(spark):
    got = replaced(spark, ["4808 8752 5513 0719", "4808875255130719", "(555) 010-2030"])
    digits = [int(c) for c in got[1]]
    assert got[0].replace(" ", "") == got[1] != "4808875255130719" and len(digits) == 16
    assert (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0
    assert re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", got[2]) and got[2] != "(555) 010-2030"


def test_very_long_odd_texts(spark):
    texts = ["a@" + "b." * 2000 + "c", "a@" + "b." * 500_000 + "c", "1." * 500_000, "a.b-" * 250_000, "Mr x " * 200_000, "+1 " * 300_000]
    got = replaced(spark, texts)
    assert got[0].endswith("@example.org") and got[1].endswith("@example.org") and got[3:] == texts[3:]


def test_clashing_columns_stay(spark):
    table = spark.createDataFrame([(1, "ask 8.8.8.8", *"vwxyz"), (2, "plain", *"vwxyz")], "doc_id long, text string, _id string, _hash string, _text string, _names string, n_entities string")
    got = privacy.pseudonymize(table, "k").collect()
    assert [(r["_id"], r["_hash"], r["_text"], r["_names"]) for r in got] == [tuple("vwxy")] * 2 and sorted(r.n_entities for r in got) == [0, 1]
