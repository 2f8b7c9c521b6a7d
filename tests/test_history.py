from collections import Counter

import pytest
from pyspark.sql import functions as F

from roastline.functions.generate import gen_date, gen_int, gen_int_array, gen_text
from roastline.operators.derived import fill_down, with_next
from roastline.operators.ranking import dense_rank_within, global_position
from roastline.plans import history
from tests.compare import assert_same


@pytest.mark.parametrize("fn,sql", [(history.status_intervals, history.STATUS_INTERVALS_SQL),
                                    (history.orders_calendar, history.ORDERS_CALENDAR_SQL)],
                         ids=["status_intervals", "orders_calendar"])
def test_history_jobs_match_sql(spark, sf_dir, duck, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_generators_are_seeded_and_in_range(spark):
    df = spark.range(2000).select(
        "id", gen_text(F.col("id"), 3, 10, 5).alias("t"), gen_int(F.col("id"), -2, 4, 5).alias("i"),
        gen_date(F.col("id"), "2023-01-01", "2023-01-31", 5).alias("d"), gen_int_array(F.col("id"), 1, 100, 5).alias("a"))
    rows = df.collect()
    assert rows == df.repartition(7).orderBy("id").collect()
    assert all(len(r.t) == 8 and r.t.isalpha() and r.t.islower() for r in rows)
    assert {r.i for r in rows} == set(range(-2, 5))
    assert min(r.d for r in rows).day == 1 and max(r.d for r in rows).day == 31
    assert all(1 <= len(r.a) <= 10 and len(set(r.a)) == len(r.a) and all(1 <= v <= 100 for v in r.a) for r in rows)
    assert spark.range(1).select(gen_int_array(F.col("id"), 5, 1).alias("a")).first().a == []


def _made_up(spark):
    # Made-up rows: a group spread over many partitions, nulls and ties.
    rows = [(g, i, None if i % 3 == 0 else i * 10) for g in (1, 2) for i in range(1, 200)] + [(3, 1, None)]
    return spark.createDataFrame(rows, "g int, i int, v int").repartition(9)


def test_with_next_crosses_partitions(spark):
    df = _made_up(spark)
    got = {(r.g, r.i): r.next_i for r in with_next(df, ["g"], ["i"], ["i"]).collect()}
    for (g, i), nxt in got.items():
        assert nxt == (i + 1 if (g, i + 1) in got else None)


def test_fill_down_and_numbering(spark):
    df = _made_up(spark)
    rows = {(r.g, r.i): r.v for r in fill_down(df, [F.col("g"), F.col("i")], "v").collect()}
    assert rows[(1, 3)] == 20 and rows[(2, 1)] == 10 and rows[(2, 3)] == 20 and rows[(3, 1)] == 1990
    pos = global_position(df, [F.col("g"), F.col("i")]).orderBy("position").collect()
    assert [r.position for r in pos] == list(range(1, len(pos) + 1))
    assert [(r.g, r.i) for r in pos] == sorted((r.g, r.i) for r in pos)


def test_dense_rank_within_groups(spark):
    # Made-up values with ties and a null.
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (1, None), (2, 9), (2, 1)], "g int, v int").repartition(4)
    want = Counter([(1, 5, 1), (1, 5, 1), (1, 3, 2), (1, None, 3), (2, 9, 1), (2, 1, 2)])
    assert Counter((r.g, r.v, r.rank) for r in dense_rank_within(df, "g", "v").collect()) == want
