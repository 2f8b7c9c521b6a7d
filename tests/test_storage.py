"""Round trips and layouts of the storage layer, on made-up odd rows and on the tables."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roastline.plans import orders, storage
from roastline.sources import files
from roastline.sources.json_docs import load_json_lines


def test_csv_round_trip_keeps_nulls_empties_quotes_and_spaces(spark, tmp_path):
    # Made-up rows with separators, quotes, line breaks, edge spaces, empty strings and nulls.
    rows = [(1, "a;b", 'say "hi"', " lead", "trail ", "", None),
            (2, "line\nbreak", "", None, "  ", "x,y", "Ёжик"),
            (3, None, None, None, None, None, None)]
    schema = "id bigint, a string, b string, c string, d string, e string, f string"
    df = spark.createDataFrame(rows, schema)
    for sep, header in ((";", True), (",", False)):
        path = str(tmp_path / f"csv{ord(sep)}")
        files.write_csv(df, path, sep=sep, header=header)
        back = files.read_csv(spark, path, df.schema, sep=sep, header=header)
        assert sorted(back.collect()) == sorted(df.collect())


def test_json_lines_quarantine_keeps_raw_text_and_line_numbers(spark, tmp_path):
    path = tmp_path / "docs"
    path.mkdir()
    # Made-up documents: two good lines, a cut-short one, plain text and a blank line.
    lines = ['{"_id": "a", "age": 3, "tags": ["x"], "friends": [{"id": 1, "name": "Bo"}]}',
             '{"_id": "b", "about": "cr\\r\\nlf ünï"}',
             '{"_id": "c", "age": ',
             'not json',
             '']
    (path / "part-0.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    result = load_json_lines(spark, str(path))
    docs = {r["_id"]: r for r in result.documents.collect()}
    assert set(docs) == {"a", "b"}
    assert docs["a"].friends[0].name == "Bo" and docs["b"].about == "cr\r\nlf ünï" and docs["b"].age is None
    bad = sorted((r.line_number, r.raw) for r in result.quarantine.collect())
    assert bad == [(3, '{"_id": "c", "age": '), (4, "not json")]


def test_year_partitions_prune_and_reject(spark, sf_dir):
    stored = storage.write_orders_by_year(spark, sf_dir)
    total = spark.read.parquet(os.path.join(sf_dir, "shop_orders.parquet")).count()
    root = os.path.dirname(stored.inputFiles()[0].replace("file:", "").rsplit("/year=", 1)[0])
    rejects = spark.read.parquet(os.path.join(root, "rejects")).count()
    assert stored.count() + rejects == total and rejects > 0
    plan = stored.where(F.col("year") == 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2023" in plan
    assert {r.year for r in stored.select("year").distinct().collect()} == {2022, 2023, 2024}


def test_clustered_lookup_pushes_filters(spark, sf_dir):
    found = storage.store_order_lines_clustered(spark, sf_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(warehouse_id,1)" in plan


def test_order_json_export_matches_python(spark, sf_dir):
    lines = {}
    for line in pq.read_table(os.path.join(sf_dir, "order_lines.parquet")).to_pylist():
        lines.setdefault(line["order_id"], {})[line["id"]] = line
    got = {r.id: json.loads(r.payload) for r in orders.order_json_export(spark, sf_dir).collect()}
    source = pq.read_table(os.path.join(sf_dir, "shop_orders.parquet")).to_pylist()
    assert set(got) == {o["id"] for o in source}
    for o in source[:500]:
        p = got[o["id"]]
        assert list(p) == ["id", "dttmcr", "user_id", "order_sum", "last_status_id", "lines"]
        assert p["dttmcr"] == o["dttmcr"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert (p["order_sum"] is None) == (o["order_sum"] is None)
        want = sorted(lines.get(o["id"], {}).values(), key=lambda x: x["id"])
        assert [x["id"] for x in p["lines"]] == [x["id"] for x in want]
        assert all(list(x) == ["id", "warehouse_id", "amount", "sum"] for x in p["lines"])
    text = orders.order_json_export(spark, sf_dir).where("id = 1").first().payload
    assert ", " not in text and ": " not in text


def test_document_updates_report_matched_and_modified(spark, sf_dir):
    from roastline.plans import documents
    first_id = spark.read.parquet(os.path.join(sf_dir, "customer_docs.parquet")).agg(F.min("_id")).first()[0]
    coll = documents.docs_add_to_set(spark, sf_dir, doc_id=first_id, tag="zephyr-made-up")
    counts = documents.update_counts(spark, coll).first()
    assert (counts.matched, counts.modified) == (1, 1)
    doc = coll.where(F.col("_id") == first_id).first()
    assert doc.tags[-1] == "zephyr-made-up" and doc.friends[-1].name == "New Friend"
    same = documents.docs_set_field(spark, sf_dir, doc_id="no-such-id")
    assert tuple(documents.update_counts(spark, same).first()) == (0, 0)
