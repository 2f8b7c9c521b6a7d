"""CSV files whose records hold line breaks, read whole and in many splits."""

import random

import pytest

from roastline.sources import files

SCHEMA = "id int, name string, note string"


def made_up_rows(n):
    """Made-up rows with quotes, separators, line breaks, empty strings and nulls."""
    rng = random.Random(5)
    bits = ["a", "ж", '"', ";", "\n", "\r\n", "\r", " ", "\\", "\n\n", "word", '""', "''"]
    def text():
        return None if rng.random() < 0.2 else "".join(rng.choices(bits, k=rng.randrange(9)))
    return [(i, text(), text()) for i in range(n)]


@pytest.mark.parametrize("split_bytes", [1000, 5000, 1 << 27])
def test_records_survive_splits_at_any_byte(spark, tmp_path, split_bytes):
    rows = made_up_rows(1500)
    path = str(tmp_path / "csv")
    files.write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        back = files.read_csv(spark, path, SCHEMA)
        got = sorted(tuple(r) for r in back.collect())
        tasks = spark.read.text(path).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == rows
    assert tasks > 4 or split_bytes == 1 << 27


def test_other_writers_line_ends_and_empty_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('id;name;note\r\n1;x;"a\r\nb"\r\n\r\n2;"";\r\n'.encode())
    (tmp_path / "b.csv").write_bytes(b'id;name;note\n3; y ;"last, no line end"')
    (tmp_path / "c.csv").write_bytes(b"")
    got = sorted(tuple(r) for r in files.read_csv(spark, str(tmp_path), SCHEMA).collect())
    assert got == [(1, "x", "a\r\nb"), (2, "", None), (3, " y ", "last, no line end")]
