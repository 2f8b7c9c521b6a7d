"""Texts with something after their first JSON value, null elements and truncates; all rows are made up."""

from pyspark.sql import functions as F
from roastline.operators.documents import add_to_set
from roastline.sources.json_docs import load_json_lines


def test_lines_with_trailing_text_are_set_aside(spark, tmp_path):
    lines = ['{"_id":"a"}', '{"_id":"b"} junk', '{"_id":"c"}{"_id":"d"}', "", "plain", '{"_id":"e","age":3}']
    (tmp_path / "docs.jsonl").write_text("\n".join(lines))
    loaded = load_json_lines(spark, str(tmp_path))
    assert sorted(r._id for r in loaded.documents.collect()) == ["a", "e"]
    assert sorted((r.line_number, r.raw) for r in loaded.quarantine.collect()) == [(2, lines[1]), (3, lines[2]), (5, "plain")]


def test_a_null_element_is_not_the_item(spark):
    docs = spark.createDataFrame([(1, ["x", None])], "id int, tags array<string>")
    result = add_to_set(docs, F.lit(True), "tags", F.lit("new"))
    assert result.collection.first().tags == ["x", None, "new"] and result.counts.first().modified == 1
