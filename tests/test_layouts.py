"""Which files of a stored layout a lookup has to read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roastline.sources import files
from roastline.sources.tables import read_table


def files_to_read(spark, path, column, low, high):
    """Files whose value range overlaps [low, high], and all files."""
    spans = (spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))).collect()
    return sum(s.lo is not None and s.lo <= high and s.hi >= low for s in spans), len(spans)


@pytest.mark.parametrize("column,low,high", [("order_date", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 31)), ("warehouse_id", 200, 203)])
def test_either_key_alone_skips_most_files(spark, sf_dir, tmp_path, column, low, high):
    # n files cut each of two columns about sqrt(n) times, and a narrow range can lie across one cut: 16 of 64 files.
    lines = read_table(spark, sf_dir, "order_lines")
    files.write_interleaved(lines, str(tmp_path / "mixed"), ["warehouse_id", "order_date"], files=64)
    read, total = files_to_read(spark, str(tmp_path / "mixed"), column, low, high)
    assert total >= 60 and read <= total // 3
    if column == "order_date":
        files.write_clustered(lines, str(tmp_path / "plain"), ["warehouse_id", "order_date"], files=64)
        assert files_to_read(spark, str(tmp_path / "plain"), column, low, high)[0] > 2 * read


def test_an_empty_table_and_null_keys_are_stored(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1), (None, 1), (3, None)], "a int, b int")
    files.write_interleaved(rows.limit(0), str(tmp_path / "none"), ["a", "b"])
    files.write_interleaved(rows, str(tmp_path / "some"), ["a", "b"])
    assert spark.read.parquet(str(tmp_path / "none")).isEmpty()
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "some")).collect())) == sorted(map(str, rows.collect()))
