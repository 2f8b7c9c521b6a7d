"""Each job compared with an independent SQL statement of the same result,
run by DuckDB over the same Parquet tables."""

import pytest

from roastline.plans import ( documents, orders,
                             search)
from tests.compare import assert_same

# Jobs whose default arguments select nothing in the small data set.
MAY_BE_EMPTY = {"find_users_by_initials"}


def test_weekly_sales_in_a_range_match_sql(spark, sf_dir, duck):
    sql = orders.SALES_REPORT_SQL.replace("date_trunc('month'", "date_trunc('week'").replace(
        "GROUP BY sp.manufacturer_id",
        "WHERE CAST(o.dttmcr AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2023-02-01' AND DATE '2023-04-30'\n"
        "GROUP BY sp.manufacturer_id")
    df = orders.sales_report(spark, sf_dir, begin="2023-02-01", end="2023-04-30", granularity="week")
    assert_same(df, duck, sql)
    assert all(r.period.weekday() == 0 for r in df.select("period").distinct().collect())
