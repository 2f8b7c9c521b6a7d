import pytest

from roastline.plans import scores
from tests.compare import assert_same

CASES = [
    (scores.yearly_points, scores.YEARLY_POINTS_SQL),
    (scores.player_points_lag, scores.PLAYER_POINTS_LAG_SQL),
    (scores.player_year_stats, scores.PLAYER_YEAR_STATS_SQL),
    (scores.top_players, scores.TOP_PLAYERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_scores_match_sql(spark, sf_dir, duck, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_lag_skips_missing_year(spark):
    from pyspark.sql import Row
    import datetime as dt
    from decimal import Decimal
    utc = dt.timezone.utc
    # Made-up orders: a skipped year, a cancelled order and a user whose sums are all null.
    rows = [Row(user_id=1, dttmcr=dt.datetime(2022, 5, 1, tzinfo=utc), last_status_id=8, order_sum=Decimal("10.0000")),
            Row(user_id=1, dttmcr=dt.datetime(2024, 5, 1, tzinfo=utc), last_status_id=8, order_sum=Decimal("5.0000")),
            Row(user_id=1, dttmcr=dt.datetime(2023, 5, 1, tzinfo=utc), last_status_id=7, order_sum=Decimal("99.0000")),
            Row(user_id=2, dttmcr=dt.datetime(2023, 5, 1, tzinfo=utc), last_status_id=8, order_sum=None)]
    df = spark.createDataFrame(rows, "user_id bigint, dttmcr timestamp, last_status_id int, order_sum decimal(18,4)")
    got = {(r.user_id, r.year): float(r.points) if r.points is not None else None
           for r in scores.player_scores(df).collect()}
    assert got == {(1, 2022): 10.0, (1, 2024): 5.0, (2, 2023): None}
