"""Backups restore every stored day, on made-up versions of a small table."""

import datetime as dt

import pytest

from roastline.sources import backups


def test_every_day_is_restored(spark, tmp_path):
    versions = [{1: "a", 2: "b"}, {1: "a", 2: "c", 3: None}, {1: "a", 2: "c", 3: None}, {2: "c"}, {1: "back", 2: None}]
    tables = [spark.createDataFrame(list(v.items()), "id bigint, v string") for v in versions]
    monday, folder = dt.date(2024, 6, 24), str(tmp_path)
    days = [monday + dt.timedelta(n) for n in range(5)]
    backups.write_full(tables[0], folder, monday)
    for n in (1, 2, 3, 4):
        backups.write_changes(tables[n - 1], tables[n], "id", folder, days[n])
    for day, want in zip(days, versions):
        assert {r.id: r.v for r in backups.restore(spark, folder, "id", day).collect()} == want
    with pytest.raises(ValueError):
        backups.restore(spark, folder, "id", monday - dt.timedelta(1))
    with pytest.raises(ValueError):
        backups.restore(spark, folder, "id", days[-1] + dt.timedelta(1))
