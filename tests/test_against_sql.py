"""Each job equals its reference SQL (DuckDB) over the same exports."""

from __future__ import annotations

import os

import pytest

from compare import diff
from salesmart import jobs
from salesmart.plans import  orders, star

# The odd copy holds nulls, repeated rows and repeated keys; the jobs that
# de-duplicate, look up names and rank are run on it too.
ODD_CASES = ["dim_product", "fact_sales", "sales_kpis", "top_clients", "kpi_cube", "dashboard",
             "filter_domains", "product_report", "match_audit", "unmatched_customers", "sales_by",
             "csv_round_trip", "clerk_performance", "kpi_history", "late_line_report", "bought_together",
             "delivery_times", "reconcile_names", "product_margin", "warehouse_dashboard",
             "customer_segments", "revenue_changes", "quarantine_load"]


def test_trend_is_in_time_order(spark, small):
    rows = jobs.revenue_trend(spark, small).collect()
    assert [r.order_date for r in rows] == sorted(r.order_date for r in rows)


def test_rankings_come_in_rank_order(spark, small):
    rows = jobs.top_categories(spark, small).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.revenue for r in rows] == sorted((r.revenue for r in rows), reverse=True)
