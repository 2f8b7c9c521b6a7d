"""Physical-plan properties of the read-only jobs."""

import pytest

from roastline.plans import  documents, orders, search

CROSS_PRODUCT_ALLOWED = {"supplier_category_grid"}
PYTHON_ALLOWED = {"product_search_all_terms"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_ranges_reach_the_scan(spark, small_dir):
    plan = _plan(orders.orders_by_month(spark, small_dir, 2023))
    assert "GreaterThanOrEqual(dttmcr,2023-01-01" in plan and "LessThan(dttmcr,2024-01-01" in plan
    plan = _plan(orders.sales_report(spark, small_dir, begin="2024-01-01", end="2024-01-31"))
    assert "GreaterThanOrEqual(dttmcr,2024-01-01" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(orders.orders_by_status(spark, small_dir))
    scan = [line for line in plan.splitlines() if "shop_orders" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<last_status_id:int>" in scan
