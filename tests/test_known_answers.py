"""Hand-worked answers over the invented order desk, and what an unreadable date does."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from edge import exports

from salesmart.plans import sales, star
from salesmart.sources.csv import read_csv, write_csv


@pytest.fixture(scope="module")
def desk(spark):
    return exports(spark)


def lines(e, **needed):
    return star.sales_lines(e.order_lines, e.order_headers, needed.get("customers"), needed.get("catalog"), keyed=False)


def test_revenue_by_ship_country(desk):
    rows = sales.revenue_by_ship_country(lines(desk, customers=desk.customer_accounts)).collect()
    assert {r.country: (r.ship_revenue, r.customer_revenue) for r in rows} == {
        "Spain": (Decimal(600), 0), "Japan": (Decimal("1200.5"), Decimal("1200.5")),
        "France": (Decimal(200), Decimal("999.99"))}


def test_product_first_sale(desk):
    rows = star.product_first_sale(desk.order_lines, desk.order_headers).collect()
    day = dt.date
    assert {tuple(r) for r in rows} == {
        ("Tea", day(2023, 12, 31), day(2024, 2, 3), 3), ("Jam", day(2024, 1, 15), day(2024, 2, 3), 2),
        ("Oven", day(2024, 2, 3), day(2024, 2, 3), 1), ("Rice", day(2024, 2, 29), day(2024, 2, 29), 1)}


def test_kpis_need_no_lookup(desk):
    view = sales.sales_view(lines(desk))
    assert tuple(sales.sales_kpis(view).first())[:2] == (Decimal("2500.49"), 2)
    plan = sales.sales_kpis(view)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


@pytest.fixture(scope="module")
def spoilt(spark, desk):
    # A made-up date that no form fits, on an order without lines.
    bad = spark.createDataFrame([(77, "Acme", None, "13/13/2024", None, None)], desk.order_headers.schema)
    return replace(desk, order_headers=desk.order_headers.unionByName(bad))


@pytest.mark.parametrize("job", [
    lambda view: sales.slice_sales(view, year=2024), lambda view: sales.dashboard(view, year=2024),
    sales.kpi_cube, sales.filter_domains, sales.delivery_status_by_year, sales.top_categories_by_year])
def test_unreadable_order_date_fails(spoilt, job):
    view = sales.sales_view(lines(spoilt, customers=spoilt.customer_accounts, catalog=spoilt.product_catalog))
    with pytest.raises(Exception, match="unreadable order date"):
        job(view).collect()


def test_csv_keeps_control_characters_and_checks_names(spark, scratch):
    df = spark.createDataFrame([("\u0001", ""), (None, "x")], "a string, b string")
    write_csv(df, scratch)
    assert sorted(map(str, read_csv(spark, scratch, "a string, b string").collect())) == sorted(map(str, df.collect()))
    with pytest.raises(Exception):
        read_csv(spark, scratch, "b string, a string").collect()
