"""Properties that tie the jobs together, on the smallest export set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import sales as dash
from salesmart.plans import star
from salesmart.sources.exports import Exports


@pytest.fixture(scope="module")
def view(spark, small):
    return jobs.sales_view(spark, small)


def test_category_revenue_adds_up_to_total(view):
    total = dash.sales_kpis(view).first().total_revenue
    assert dash.revenue_by_category(view).agg(F.sum("revenue")).first()[0] == total


def test_delivery_counts_add_up_to_orders(view):
    orders = dash.sales_kpis(view).first().total_orders
    assert sum(r.orders for r in dash.delivery_status(view).collect()) == orders


def test_product_keys_are_dense(spark, small):
    keys = sorted(r.product_key for r in jobs.dim_product(spark, small).collect())
    assert keys == list(range(1, len(keys) + 1))


def test_fact_rows_equal_lines_with_orders(spark, small):
    assert jobs.fact_sales(spark, small).count() == jobs.lines_with_orders(spark, small).count()


def test_cube_cells_equal_sliced_kpis(spark, view):
    cube = dash.kpi_cube(view)
    cells = cube.where("grouping_id in (0, 3, 5, 6)").orderBy(F.desc("total_orders")).limit(4).collect()
    for cell in cells:
        year = cell.year if cell.grouping_id & 4 == 0 else None
        month = cell.month if cell.grouping_id & 2 == 0 else None
        country = cell.country if cell.grouping_id & 1 == 0 else None
        k = dash.sales_kpis(dash.slice_sales(view, year, month, country)).first()
        assert (k.total_revenue, k.high_value_orders, k.estimated_tax, k.total_orders) == \
            (cell.total_revenue, cell.high_value_orders, cell.estimated_tax, cell.total_orders)


def test_dashboard_panels_match_their_jobs(spark, view):
    panels = dash.dashboard(view, year=2025, country="Germany").collect()
    part = dash.slice_sales(view, 2025, None, "Germany")
    k = dash.sales_kpis(part).first()
    kpi = {r.label: r.value for r in panels if r.panel == "kpi"}
    assert kpi["total_revenue"] == k.total_revenue and kpi["total_orders"] == k.total_orders
    clients = [r.label for r in sorted(panels, key=lambda r: r.position) if r.panel == "top_clients"]
    assert clients == [r.client for r in dash.top_clients(part).collect()]


def test_results_do_not_depend_on_partitioning(spark, small):
    e = Exports.from_folder(spark, small, with_staff=False)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            sales = star.sales_lines(e.order_lines.repartition(int(n)), e.order_headers,
                                     e.customer_accounts, e.product_catalog)
            results.append((sorted(tuple(r) for r in dash.sales_kpis(dash.sales_view(sales)).collect()),
                            sorted(tuple(r) for r in sales.select("product_key", "product").distinct().collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
