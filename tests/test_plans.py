"""Plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from salesmart import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_sales", "sales_kpis", "dashboard", "kpi_cube", "product_report",
                                  "top_clients_by_country", "sales_by", "match_audit", "load_audit",
                                  "filter_domains", "kpi_labels", "unmatched_customers"])
def test_no_cartesian_products_or_python(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not [f for f in FORBIDDEN if f in plan]


def test_dashboard_never_reads_notes(spark, small):
    import re
    plan = _plan(jobs.sales_kpis(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and not [s for s in schemas if "notes:" in s]


def test_slice_filter_reaches_the_order_side(spark, small):
    df = jobs.slice_sales(spark, small)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # the country filter is applied below the line-to-order join
    join_at = optimized.find("Join Inner")
    assert join_at >= 0 and "France" in optimized[join_at:]
