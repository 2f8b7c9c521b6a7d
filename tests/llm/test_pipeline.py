"""All stages in a row over a small table, made up for the tests with its addresses."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def text(seed, n=90):
    """Distinct prose: invented words among frequent ones."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(3)) + draw.choice([" of", " the", " and", ""]) for _ in range(n))


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run the pipeline over a table; gives its result and, by name, what each stage before the last kept."""
    def go(docs):
        kept, store = {}, corpus_pipeline.saved

        def noted(rows, name):
            kept[name] = store(rows, name)
            return kept[name]
        monkeypatch.setattr(corpus_pipeline, "saved", noted)
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect(), kept
    return go


def test_every_stage_takes_effect(spark, run, vocabularies):
    passage = "\n".join(text(100 + i, 8) for i in range(4))
    near = text(1).split()
    near[70] = "changed"
    rows = {i: text(i) for i in range(1, 7)} | {
        7: f"{text(7)}\n{passage}\n{text(8)}", 8: f"{text(9)}\n{passage}\n{text(10)}", 9: text(1), 10: " ".join(near),
        11: f"{text(11)} write to ann@site.test", 12: f"{text(12)} ask ANN@site.test", 13: text(13, 3000),
        14: " ".join(w + "###" for w in text(14).split()), 15: None, 16: "", 17: "too short"}
    docs = spark.createDataFrame([(i, "web", "en", t) for i, t in rows.items()], "doc_id long, source string, lang string, text string")
    packed, kept = run(docs)
    stages = {name: {r.doc_id: r.text for r in stage.collect()} for name, stage in kept.items()}
    assert all(stage.columns == docs.columns for stage in kept.values())
    assert set(stages["quality-rules"]) == set(range(1, 14))
    assert stages["line-dedup"] == {i: rows[i] for i in range(1, 14)} | {8: f"{text(9)}\n{text(10)}"}
    assert set(stages["near-dedup"]) == set(range(1, 14)) - {9, 10}
    final = stages["personal-data"]
    mails = [final[i].split()[-1].lower() for i in (11, 12)]
    assert mails[0] == mails[1] != "ann@site.test" and all(final[i] == stages["near-dedup"][i] for i in final if i not in (11, 12))

    tokenizer = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")
    lengths, sequences = defaultdict(int), defaultdict(list)
    for r in packed:
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert lengths == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in final.items()}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(places[-1]) <= 1024


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_odd_and_empty_tables(request, run, table):
    docs = request.getfixturevalue(table)
    packed, kept = run(docs)
    assert all(stage.columns == docs.columns for stage in kept.values())
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept["personal-data"].collect()}
    assert table == "odd_docs" or not packed
