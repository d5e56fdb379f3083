"""Known answers on the invented order desk in tests/edge.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import edge
from salesmart.plans import products as prod
from salesmart.plans import sales as dash
from salesmart.plans import star


@pytest.fixture(scope="module")
def desk(spark):
    return edge.exports(spark)


@pytest.fixture(scope="module")
def sales(desk):
    return star.sales_lines(desk.order_lines, desk.order_headers, desk.customer_accounts,
                            desk.product_catalog, desk.staff)


def test_dim_product_keys_follow_first_line(desk):
    rows = star.dim_product(desk.order_lines, desk.product_catalog).orderBy("product_key").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Tea", "Drinks"), (2, "Jam", "Spreads, Sweet"), (3, "Oven", "General"),
        (4, "Salt", "Spices"), (5, "Rice", "General")]


def test_fact_drops_orphans_and_keys_unknown_customer(desk, sales):
    fact = sales.select(*star.FACT_COLUMNS).collect()
    assert len(fact) == 7
    assert {r.order_id for r in fact} == {1, 2, 3, 4, 6}
    assert {r.customer_key for r in fact if r.order_id == 4} == {-1}
    assert all(r.product_key > 0 for r in fact)


def test_employee_resolution_is_exact(sales):
    keys = {r.order_id: r.employee_key for r in sales.select("order_id", "employee_key").collect()}
    # a doubled space and a null clerk do not resolve
    assert keys[1] == 1 and keys[2] == -1 and keys[3] == -1 and keys[4] == 2


def test_kpis_threshold_is_inclusive(sales):
    k = dash.sales_kpis(dash.sales_view(sales)).first()
    assert k.total_revenue == Decimal("2500.4900")
    assert k.high_value_orders == 2
    assert k.estimated_tax == Decimal("170.050000")
    assert k.total_orders == 5


def test_trend_keeps_times_apart(sales):
    trend = dash.revenue_trend(dash.sales_view(sales)).collect()
    assert len(trend) == 5
    assert sum(1 for r in trend if r.order_date.date() == dt.date(2024, 2, 3)) == 2
    assert [r.order_date for r in trend] == sorted(r.order_date for r in trend)


def test_top_clients_skip_unknown(sales):
    rows = [tuple(r) for r in dash.top_clients(dash.sales_view(sales)).collect()]
    assert rows == [(1, "Borel", Decimal("1200.5000")), (2, "Acme", Decimal("999.9900")),
                    (3, "Cedar", Decimal("100.0000"))]


def test_top_categories(sales):
    rows = [tuple(r) for r in dash.top_categories(dash.sales_view(sales)).collect()]
    assert rows == [(1, "General", Decimal("1300.5000")), (2, "Spreads, Sweet", Decimal("799.9900")),
                    (3, "Drinks", Decimal("400.0000"))]


def test_delivery_counts_and_shares(sales):
    rows = {r.status: (r.orders, r.pct) for r in dash.delivery_status(dash.sales_view(sales)).collect()}
    assert rows == {"Delivered": (3, 60.0), "Pending": (2, 40.0)}


def test_product_matrix_zero_quantity_lowers_mean(sales):
    rows = {r.product_name: (round(r.avg_unit_price, 6), r.quantity, r.revenue)
            for r in prod.product_matrix(prod.product_lines(sales)).collect()}
    assert rows["Tea"] == (20.0, 15, Decimal("400.0000"))
    assert rows["Jam"] == (254.995, 31, Decimal("799.9900"))
    assert rows["Oven"] == (1200.5, 1, Decimal("1200.5000"))


def test_filter_domains(sales):
    rows = dash.filter_domains(dash.sales_view(sales)).collect()
    years = [r.value for r in sorted(rows, key=lambda r: r.position) if r.field == "year"]
    countries = [r.value for r in sorted(rows, key=lambda r: r.position) if r.field == "country"]
    months = [r.value for r in sorted(rows, key=lambda r: r.position) if r.field == "month"]
    assert years == ["2023", "2024"] and countries == ["France", "Japan"] and len(months) == 12


def test_slice_and_empty_slice(sales):
    view = dash.sales_view(sales)
    k = dash.sales_kpis(dash.slice_sales(view, 2024, "February", "France")).first()
    assert (k.total_revenue, k.high_value_orders, k.estimated_tax, k.total_orders) == \
        (Decimal("499.9900"), 0, Decimal("0E-6"), 1)
    empty = dash.sales_kpis(dash.slice_sales(view, 2025)).first()
    assert (empty.total_revenue, empty.high_value_orders, empty.estimated_tax, empty.total_orders) == (0, 0, 0, 0)


def test_empty_dashboard_has_zero_kpis_and_delivery_rows(sales):
    rows = dash.dashboard(dash.sales_view(sales), year=2030).collect()
    assert sorted((r.panel, r.position) for r in rows) == [
        ("delivery", 1), ("delivery", 2), ("kpi", 1), ("kpi", 2), ("kpi", 3), ("kpi", 4)]
    assert all(r.value == 0 for r in rows)


def test_dashboard_panels(sales):
    rows = dash.dashboard(dash.sales_view(sales), year=2024).collect()
    panels = {}
    for r in rows:
        panels.setdefault(r.panel, []).append(r)
    assert len(panels["trend"]) == 4
    assert [r.label for r in sorted(panels["top_clients"], key=lambda r: r.position)] == \
        ["Borel", "Acme", "Cedar"]
    assert sorted(r.position for r in panels["trend"]) == [1, 2, 3, 4]


def test_unknown_category_over_stored_tables(spark, desk, sales):
    fact = sales.select(*star.FACT_COLUMNS)
    products = star.dim_product(desk.order_lines, desk.product_catalog).where("product_name <> 'Oven'")
    view = dash.sales_view_from_star(fact, products, star.dim_customer(desk.customer_accounts))
    cats = {r.category for r in view.collect()}
    assert "Unknown" in cats
