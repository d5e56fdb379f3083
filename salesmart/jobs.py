"""One entry point per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the raw exports as ``<name>.parquet``.  Each function reads
what it needs, builds the plan lazily and returns the result without
running it (jobs that must write -- warehouse loads, CSV and JDBC copies,
streams -- do their writes and return what they wrote, read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.materialize import materialize
from salesmart.plans import audit, augment, etl, history, outlook, quarantine, stored
from salesmart.plans import orders as baskets
from salesmart.plans import products as prod
from salesmart.plans import sales as dash
from salesmart.plans import star
from salesmart.streaming import sales as streaming
from salesmart.session import local_path, scratch_path, shared_root, warehouse_root
from salesmart.sources.csv import read_csv, write_csv
from salesmart.sources.exports import Exports, read_export
from salesmart.sources.jdbc import derby_url
from salesmart.sources.warehouse import read_table

# The dashboard selections the demonstration jobs use.
SLICE_SELECTION = {"year": 2024, "month": "March", "country": "France"}
DASHBOARD_SELECTION = {"year": 2025, "month": None, "country": "Germany"}


def _exports(spark: SparkSession, folder: str, with_staff: bool = False) -> Exports:
    return Exports.from_folder(spark, folder, with_staff=with_staff)


def _sales(spark: SparkSession, folder: str, with_staff: bool = False, keyed: bool = False,
           clients: bool = True, categories: bool = True) -> DataFrame:
    """The sold lines; ``clients`` and ``categories`` say which lookups the job needs."""
    def read(name: str) -> DataFrame:
        return read_export(spark, folder, name)

    return star.sales_lines(read("order_lines"), read("order_headers"),
                            read("customer_accounts") if clients else None,
                            read("product_catalog") if categories else None,
                            read("staff") if with_staff else None, keyed=keyed)


def _view(spark: SparkSession, folder: str, clients: bool = True, categories: bool = True) -> DataFrame:
    return dash.sales_view(_sales(spark, folder, clients=clients, categories=categories))


# ------------------------------------------------------------- warehouse

def distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return star.distinct_products(read_export(spark, folder, "order_lines"))


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return star.match_catalog(read_export(spark, folder, "order_lines"),
                              read_export(spark, folder, "product_catalog"))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(read_export(spark, folder, "order_lines"),
                            read_export(spark, folder, "product_catalog"))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(read_export(spark, folder, "customer_accounts"))


def dim_customer_city(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer_city(read_export(spark, folder, "customer_accounts"))


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_employee(read_export(spark, folder, "staff"))


def clean_line_prices(spark: SparkSession, folder: str) -> DataFrame:
    return star.clean_line_prices(read_export(spark, folder, "order_lines"))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return star.parse_order_dates(read_export(spark, folder, "order_headers"))


def lines_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star.lines_with_orders(read_export(spark, folder, "order_lines"),
                                  read_export(spark, folder, "order_headers"))


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return star.orphan_lines(read_export(spark, folder, "order_lines"),
                             read_export(spark, folder, "order_headers"))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder, keyed=True).select(*star.FACT_COLUMNS)


# ------------------------------------------------------------- dashboard

def sales_view(spark: SparkSession, folder: str) -> DataFrame:
    return _view(spark, folder)


def slice_sales(spark: SparkSession, folder: str) -> DataFrame:
    return dash.slice_sales(_view(spark, folder), **SLICE_SELECTION)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return dash.order_totals(_view(spark, folder, clients=False, categories=False))


def high_value_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dash.high_value_orders(_view(spark, folder, clients=False, categories=False))


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dash.sales_kpis(_view(spark, folder, clients=False, categories=False))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dash.revenue_trend(_view(spark, folder, clients=False, categories=False))


def revenue_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return dash.revenue_by_client(_view(spark, folder, categories=False))


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    return dash.top_clients(_view(spark, folder, categories=False))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return dash.revenue_by_category(_view(spark, folder, clients=False))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return dash.top_categories(_view(spark, folder, clients=False))


def revenue_by_month_name(spark: SparkSession, folder: str) -> DataFrame:
    return dash.revenue_by_month_name(_view(spark, folder, clients=False, categories=False))


def distinct_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return dash.distinct_shipments(_view(spark, folder, clients=False, categories=False))


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return dash.delivery_status(_view(spark, folder, clients=False, categories=False))


def delivery_status_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return dash.delivery_status_by_year(_view(spark, folder, clients=False, categories=False))


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return dash.filter_domains(_view(spark, folder, categories=False))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    return dash.kpi_labels(_view(spark, folder, clients=False, categories=False))


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dash.dashboard(_view(spark, folder), **DASHBOARD_SELECTION)


def dashboard_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return dash.dashboard_by_country(_view(spark, folder))


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    return dash.kpi_cube(_view(spark, folder, categories=False))


def revenue_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return dash.revenue_trend_by_country(_view(spark, folder, categories=False))


def top_clients_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return dash.top_clients_by_country(_view(spark, folder, categories=False))


def top_categories_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return dash.top_categories_by_year(_view(spark, folder, clients=False))


def unmatched_customers(spark: SparkSession, folder: str) -> DataFrame:
    e = Exports.from_folder(spark, folder, with_staff=False)
    sales = star.sales_lines(e.order_lines, e.order_headers, e.customer_accounts, None)
    return dash.unmatched_customers(e.order_headers, e.customer_accounts, sales)


def sales_by(spark: SparkSession, folder: str) -> DataFrame:
    return dash.sales_by(_sales(spark, folder, with_staff=True))


def report_domains(spark: SparkSession, folder: str) -> DataFrame:
    e = _exports(spark, folder, with_staff=True)
    return dash.report_domains(e.customer_accounts, e.product_catalog, e.staff)


# -------------------------------------------------------------- products

def product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_lines(_sales(spark, folder, clients=False))


def product_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_matrix(prod.product_lines(_sales(spark, folder, clients=False)))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return prod.top_products(prod.product_matrix(prod.product_lines(_sales(spark, folder, clients=False))))


def revenue_intensity(spark: SparkSession, folder: str) -> DataFrame:
    matrix = prod.product_matrix(prod.product_lines(_sales(spark, folder, clients=False)))
    return prod.revenue_intensity(materialize(matrix))


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_report(prod.product_lines(_sales(spark, folder, clients=False)))


def product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    # k-means passes over its input several times: compute the matrix once.
    matrix = materialize(prod.product_matrix(prod.product_lines(_sales(spark, folder, clients=False))))
    return prod.product_clusters(matrix)


# ------------------------------------------------------- loads and audits

def star_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the file warehouse under the shared folder; the written facts."""
    _, fact = etl.star_etl(spark, _exports(spark, folder), warehouse_root(spark))
    return fact


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run a warehouse load, then audit the tables it wrote."""
    root = warehouse_root(spark)
    load_id, _ = etl.star_etl(spark, _exports(spark, folder), root)
    return audit.load_audit(read_table(spark, root, "fact_sales", load_id),
                            read_table(spark, root, "dim_product", load_id),
                            read_table(spark, root, "dim_customer", load_id))


def match_audit(spark: SparkSession, folder: str) -> DataFrame:
    e = _exports(spark, folder, with_staff=True)
    return audit.match_audit(e.order_lines, e.order_headers, e.customer_accounts,
                             e.product_catalog, e.staff)


def duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_names(read_export(spark, folder, "customer_accounts"),
                                 read_export(spark, folder, "product_catalog"))


def jdbc_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star into an embedded Derby database under the shared folder."""
    url = derby_url(local_path(f"{shared_root(spark)}/salesmart/derby_warehouse"))
    return etl.jdbc_warehouse_load(spark, _exports(spark, folder), url)


# ------------------------------------------------------- files and demo data

def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order headers as CSV to a fresh folder and read them back."""
    heads = read_export(spark, folder, "order_headers")
    out = scratch_path(spark, "csv/order_headers")
    write_csv(heads, out)
    return read_csv(spark, out, heads.schema)


def augment_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write demonstration copies of orders and customers to a fresh folder."""
    return augment.augment_sources(spark, read_export(spark, folder, "order_headers"),
                                   read_export(spark, folder, "customer_accounts"),
                                   scratch_path(spark, "augmented"))


def reassign_countries(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_export(spark, folder, "customer_accounts")
    return augment.reassign_countries(customers).select("customer_id", "country")


# ------------------------------------------------------------- streaming

def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    # A glob: the file source needs a folder or a pattern, not a plain file.
    path = f"{folder.rstrip('/')}/order_lines.parque[t]"
    return streaming.read_line_stream(spark, path, spark.read.parquet(path).schema)


def streaming_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines into a fact table; the committed facts."""
    e = _exports(spark, folder)
    root = scratch_path(spark, "stream/fact")
    query = streaming.stream_fact_sales(spark, _line_stream(spark, folder), e.order_headers,
                                        e.customer_accounts, e.product_catalog, root,
                                        f"{root}/_checkpoint")
    query.awaitTermination()
    return streaming.read_fact_sales(spark, root)


def streaming_sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines into running order totals; the KPIs they give."""
    e = _exports(spark, folder)
    root = scratch_path(spark, "stream/kpis")
    query = streaming.stream_order_totals(spark, _line_stream(spark, folder), e.order_headers,
                                          e.customer_accounts, root, f"{root}/_checkpoint")
    query.awaitTermination()
    return streaming.read_sales_kpis(spark, root)


def streaming_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines into a running revenue trend; the trend."""
    e = _exports(spark, folder)
    root = scratch_path(spark, "stream/trend")
    query = streaming.stream_revenue_trend(spark, _line_stream(spark, folder), e.order_headers,
                                           e.customer_accounts, root, f"{root}/_checkpoint")
    query.awaitTermination()
    return streaming.read_revenue_trend(spark, root)


# ---------------------------------------------------------- finance views

def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dash.monthly_kpis(_view(spark, folder, clients=False, categories=False))


def clerk_performance(spark: SparkSession, folder: str) -> DataFrame:
    return dash.clerk_performance(_sales(spark, folder, with_staff=True, clients=False, categories=False))


def revenue_by_ship_country(spark: SparkSession, folder: str) -> DataFrame:
    return dash.revenue_by_ship_country(_sales(spark, folder, categories=False))


def product_first_sale(spark: SparkSession, folder: str) -> DataFrame:
    return star.product_first_sale(read_export(spark, folder, "order_lines"),
                                   read_export(spark, folder, "order_headers"))


# ------------------------------------------------- reports from the warehouse

def warehouse_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, then serve the dashboard from the stored tables alone."""
    root = warehouse_root(spark)
    load_id, _ = etl.star_etl(spark, _exports(spark, folder), root)
    return stored.warehouse_dashboard(spark, root, load_id, **DASHBOARD_SELECTION)


def warehouse_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, then report on products from the stored tables alone."""
    root = warehouse_root(spark)
    load_id, _ = etl.star_etl(spark, _exports(spark, folder), root)
    return stored.warehouse_product_report(spark, root, load_id)


# --------------------------------------------------- exports, orders and names

def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.kpi_history(*[read_export(spark, folder, t) for t in ("order_lines", "order_headers", "line_exports")])


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_line_report(
        *[read_export(spark, folder, t) for t in ("order_lines", "order_headers", "line_exports")])


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(read_export(spark, folder, "order_lines"), read_export(spark, folder, "order_headers"))


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.delivery_times(read_export(spark, folder, "order_lines"), read_export(spark, folder, "order_headers"))


def reconcile_names(spark: SparkSession, folder: str) -> DataFrame:
    e = _exports(spark, folder, with_staff=True)
    return audit.reconcile_names(e.order_lines, e.order_headers, e.customer_accounts, e.product_catalog, e.staff)


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    matrix = prod.product_matrix(prod.product_lines(_sales(spark, folder, clients=False)))
    return prod.product_margin(matrix, read_export(spark, folder, "product_catalog"))


# ------------------------------------------------------------------- planning

def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.customer_segments(_view(spark, folder, categories=False))


def revenue_changes(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.revenue_changes(_sales(spark, folder, clients=False))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.demand_forecast(read_export(spark, folder, "order_lines"), read_export(spark, folder, "order_headers"))


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse without faulty lines and report those."""
    return quarantine.quarantine_load(spark, _exports(spark, folder), warehouse_root(spark))[1]
