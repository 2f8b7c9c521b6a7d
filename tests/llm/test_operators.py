"""Corpus operators against brute force and exact round trips, on small made-up rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roastline.llm import bpe, lines, near_copies, neighbours, overlaps, packing, privacy, quality, repeats, token_store, urls
from roastline.session import work_dir


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_equal_a_plain_count(odd_docs):
    for r in quality.text_statistics(odd_docs.drop("n_words")).collect():
        w = words(r.text)
        spans = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, s in enumerate(spans) if spans.count(s) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_quality_keeps_prose_and_rejects_symbols(spark):
    good = "The old river of the valley is wide and it was known to all for the fish that lived in it. "
    texts = [good * 1 + " ".join(f"word{chr(97 + i % 26)}{i // 26}x the of" for i in range(40)) for _ in range(9)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(99, " ".join(w + "###" for w in words(texts[0])), "en"), (100, None, None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == list(range(9))


def test_quality_keeps_short_prose_with_personal_data(spark):
    prose = " ".join(f"{a}{b}ling of" for a in "bdfgklmnprst" for b in "aeiou"[:3])
    # Invented secret, numbers and address.
    data = ["token 0b96a8c8d79c4a5085c919698889f59b72ab7bb6", "+1 (524) 555-7373 and 4808875255130719", "4039 1504 0921 0456 230.92.119.79 4555039643267825"]
    dump = " ".join(f"{a}{b}ling {i}9b1cea0846965f2d3ecb5cdb87c0edc" for i, a in enumerate("bdfgklmnpr") for b in "aeiou")
    rows = [(i, prose) for i in range(9)] + [(10 + i, f"{prose} {d}") for i, d in enumerate(data)] + [(20, dump)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [*range(9), 10, 11, 12]


def test_later_line_windows_go(odd_docs):
    got = {r.doc_id: r for r in lines.drop_repeated_lines(odd_docs).where("doc_id > 4").collect()}
    assert got[9].n_removed == 0 and got[10].text == "x\nend" and got[10].n_removed == 3
    assert got[5].text is None and got[7].text == " \n\t "


def test_surrogates_are_consistent_and_distinct(spark):
    # Invented persons, addresses and numbers.
    docs = spark.createDataFrame([(1, "Mail ann@site.test or Mrs Miller, +1 (555) 010-2030."), (2, "ANN@SITE.TEST and bob@site.test; +1 555 010 2030"), (3, None), (4, "plain")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in privacy.pseudonymize(docs, "k").collect()}
    mails = [re.findall(r"\S+@\S+?(?=[\s;])", got[i]) for i in (1, 2)]
    assert mails[0][0].upper() == mails[1][0] and mails[1][1] != mails[0][0]
    assert re.fullmatch(r"Mail \S+ or Mrs [A-Z][a-z]+, \+\d \(\d{3}\) \d{3}-\d{4}\.", got[1]) and "Miller" not in got[1]
    assert re.findall(r"\d", got[1].split(",")[1]) == re.findall(r"\d", got[2].split(";")[1])
    assert got[3] is None and got[4] == "plain"


def test_secrets_are_replaced_in_either_letter_case(spark):
    secret = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"  # invented
    docs = spark.createDataFrame([(1, f"token {secret}"), (2, f"TOKEN {secret.upper()}"), (3, f"Token {secret.capitalize()[:20]}{secret[20:].upper()}")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text.split()[1] for r in privacy.pseudonymize(docs, "k").collect()}
    assert got[1] != secret and re.fullmatch("[0-9a-f]{40}", got[1])
    assert got[2] == got[1].upper() and got[3] == got[1][:20] + got[1][20:].upper()


def test_lone_addresses_and_numbers_of_other_scripts_are_replaced(spark):
    # Invented numbers; the second and third are the same one.
    number = "+1 555 010 2030"
    arabic = number.translate({48 + i: 0x660 + i for i in range(10)})
    docs = spark.createDataFrame([(1, "ask 8.8.8.8 now"), (2, f"call {arabic}"), (3, f"call {number}")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in privacy.pseudonymize(docs, "k").collect()}
    assert re.fullmatch(r"ask 10(\.\d+){3} now", got[1])
    assert got[2] != f"call {arabic}" and re.fullmatch("call \\+[\u0660-\u0669 ]+", got[2])
    assert got[3] == got[2].translate({0x660 + i: 48 + i for i in range(10)})


def test_repeats_equal_brute_force(odd_docs):
    docs = [(r.doc_id if r.doc_id is not None else -1, (r.text or "").encode()) for r in odd_docs.collect()]
    want = []
    for i, b in docs:
        earlier = {c[p:p + 50] for j, c in docs if j < i for p in range(len(c) - 49)}
        gone = {p + k for p in range(len(b) - 49) if b[p:p + 50] in earlier for k in range(50)}
        kept = bytes(c for p, c in enumerate(b) if p not in gone)
        want.append((i, len(b), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest()))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.drop_repeats(odd_docs).collect()]
    assert sorted(got) == sorted(want)


def test_codes_give_any_id():
    ids = np.random.default_rng(1).choice([0, 255, 256, 65535, 65536, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_store.Codes(token_store.encode(ids))
    assert len(codes) == 3000 and [codes[i] for i in (0, 511, 512, 513, 2999)] == ids[[0, 511, 512, 513, 2999]].tolist()
    assert (codes.slice(7, 2900) == ids[7:2900]).all()


def test_stored_tokens_and_packing_equal_the_tokenizer(spark, odd_docs, vocabularies):
    path, file = work_dir(spark, "tokens"), os.path.join(vocabularies, "word_bpe_49k.json")
    token_store.write_tokens(odd_docs, path, file, 1)
    rows = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    plain, start, want = Tokenizer.from_file(file), 0, []
    plain.no_truncation()
    for r in rows:
        ids = np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_documents(spark, path).collect()), key=lambda r: r[1]) == want
    packed = packing.pack(odd_docs, file, 1, capacity=100).collect()
    assert sum(r.length for r in packed) == start
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0] + [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 100


def test_own_bpe_equals_the_tokenizer(odd_docs, vocabularies):
    file = os.path.join(vocabularies, "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    plain.no_truncation()
    want = sorted((plain.encode(r.text or "", add_special_tokens=False).ids for r in odd_docs.collect()), key=str)
    got = bpe.encode_and_decode(odd_docs, file).collect()
    assert sorted((list(r.ids) for r in got), key=str) == want
    assert all(r.decoded == plain.decode(list(r.ids), skip_special_tokens=False) for r in got)


def test_near_copies_equal_brute_force(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    sets = {}
    for r in docs.collect():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, size=4).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(150, i) for i in range(100, 140)]
    ring = [(200 + i * 7 % 20, 200 + (i + 1) * 7 % 20) for i in range(20)]
    got = {r.id: r.root for r in overlaps.components(spark.createDataFrame(chain + star + ring + [(5, 4)], "a long, b long")).collect()}
    assert got == {i: i // 100 * 100 for i in [*range(41), *range(100, 140), 150, *range(200, 220)]}


def test_near_copies_of_odd_rows(odd_docs):
    kept = [r.doc_id for r in near_copies.drop_near_copies(odd_docs).collect()]
    assert 2 not in kept and 3 not in kept and {1, 4, 5, 6, 7, None} <= set(kept) and kept.count(4) == 2


def test_url_rules(spark):
    rules = [urls.site_rule("allow", "com/"), urls.site_rule("block", "example.com/en/"), urls.word_rule("block", "casino")]
    want = {"http://a.EXAMPLE.com/en/1": ("example.com/en/", "block"), "http://example.com/de": ("com/", "allow"), "x": (None, "allow"), None: (None, "allow"),
            "http://my-casino.org/": (None, "block"), "http://notexample.com/en/": ("com/", "allow"), "http://example.org?com": (None, "allow"), "http://example.com": (None, "allow")}
    got = urls.filter_urls(spark.createDataFrame([(u, "own") for u in want], "url string, host string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in got} == want


def test_neighbours_reach_high_recall(spark):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((600, 16))
    v[10:14] = v[9]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5, range_rows=200).collect()
    hits = 0
    for i in range(0, 600, 20):
        score = v @ v[i]
        score[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -score))[:5]) & {r.vec_id for r in found if r.query_id == i})
    assert hits >= 0.9 * 150


def test_neighbours_are_complete_in_tables_of_many_ranges(spark):
    v = np.random.default_rng(6).standard_normal((4000, 32))
    ids = np.arange(4000)
    ids[3000:3010] = 7  # a repeated id counts once
    v[3000:3010] = v[0]
    found = neighbours.nearest(spark.createDataFrame([(int(i), x.tolist()) for i, x in zip(ids, v)], "vec_id long, embedding array<double>"),
                               F.col("vec_id") % 200 == 0, k=5, range_rows=100).collect()
    for i in range(0, 4000, 200):
        if i == 3000:
            continue
        best = {}
        for other, score in zip(ids, v @ v[i]):
            if other != i:
                best[other] = max(score, best.get(other, -np.inf))
        want = sorted(best, key=lambda x: (-best[x], x))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == i] == want


@pytest.mark.parametrize("run", [
    quality.judge, lines.drop_repeated_lines, lambda d: privacy.pseudonymize(d, "k"), repeats.drop_repeats, near_copies.near_copies,
    lambda d: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)], ids=["quality", "lines", "privacy", "repeats", "copies", "packing"])
def test_empty_tables_give_empty_results(no_docs, run):
    assert run(no_docs).count() == 0
