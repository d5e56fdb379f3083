"""The sales dashboard: the wide view, its filters and every panel.

All functions take the wide sales view (or :func:`salesmart.plans.star.sales_lines`,
which has a superset of its columns) and return a lazy DataFrame.  Money is
summed in decimal, so totals are exact and independent of partitioning.

Conventions kept from the dashboard:

* an order is *high value* when its whole total is at least ``threshold``
  (500, inclusive), and the estimated tax is ``tax_rate`` (0.10) of the
  totals of those orders only;
* sums over nothing are 0, never null;
* null clients and null timestamps are left out of their rankings and
  trend, yet still count in total revenue;
* rankings order by revenue descending, then by label in code point order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.formatting import euro_text, percent_text
from salesmart.operators.materialize import materialize
from salesmart.operators.numbering import number_rows
from salesmart.operators.topk import top_k, top_k_per_group
from salesmart.plans.star import SALES_CTE

HIGH_VALUE_THRESHOLD = Decimal("500")
TAX_RATE = Decimal("0.10")
TOP_CLIENTS = 5
TOP_CATEGORIES = 8

VIEW_COLUMNS = ["order_id", "order_date", "shipped_date", "category", "client",
                "client_country", "sales_amount", "year", "month"]

TOTAL_TYPE = "decimal(38,4)"
TAX_TYPE = "decimal(38,6)"

# English month names in calendar order, as the month filter offers them.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def sales_view(sales: DataFrame) -> DataFrame:
    """The dashboard's wide view: one row per fact row."""
    return sales.select(*VIEW_COLUMNS)


def sales_view_from_star(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The wide view over stored warehouse tables (fact joined to both dimensions).

    A fact whose product key has no dimension row gets category 'Unknown';
    one whose customer key has none gets null client and country.  Dates
    stored as text are parsed first (strict order date, lenient ship date).
    """
    from salesmart.functions.cleaning import cast_timestamps, month_name
    f = cast_timestamps(fact).alias("f")
    view = (f.join(products.alias("p"), F.col("f.product_key") == F.col("p.product_key"), "left")
            .join(customers.alias("c"), F.col("f.customer_key") == F.col("c.customer_key"), "left"))
    return view.select(
        F.col("f.order_id").alias("order_id"), F.col("f.order_date").alias("order_date"),
        F.col("f.shipped_date").alias("shipped_date"),
        F.coalesce(F.col("p.category"), F.lit("Unknown")).alias("category"),
        F.col("c.company").alias("client"), F.col("c.country").alias("client_country"),
        F.col("f.sales_amount").alias("sales_amount"),
        F.year("f.order_date").alias("year"), month_name(F.col("f.order_date")).alias("month"))


# ------------------------------------------------------------------ slicing

def slice_sales(view: DataFrame, year: int | None = None, month: str | None = None,
                country: str | None = None) -> DataFrame:
    """Keep one order year, one month name and one customer country together.

    ``None`` keeps every value of that attribute, nulls included.  A month
    with no year keeps that month in every year.  Comparisons are exact.
    """
    out = view
    if year is not None:
        out = out.where(F.col("year") == F.lit(int(year)))
    if month is not None:
        out = out.where(F.col("month") == F.lit(month))
    if country is not None:
        out = out.where(F.col("client_country") == F.lit(country))
    return out


# ---------------------------------------------------------------- the KPIs

def order_totals(view: DataFrame) -> DataFrame:
    """Revenue of each order that has sales."""
    return view.groupBy("order_id").agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("total"))


def high_value_orders(view: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Orders whose whole total is at least ``threshold``."""
    return order_totals(view).where(F.col("total") >= F.lit(threshold))


def _kpi_aggregates(total: Column, threshold: Decimal, tax_rate: Decimal) -> list[Column]:
    high = total >= F.lit(threshold)
    return [
        F.coalesce(F.sum(total), F.lit(0)).cast(TOTAL_TYPE).alias("total_revenue"),
        F.count_if(high).cast("long").alias("high_value_orders"),
        F.coalesce(F.sum(F.when(high, total)) * F.lit(tax_rate), F.lit(0)).cast(TAX_TYPE)
        .alias("estimated_tax"),
        F.count(F.lit(1)).cast("long").alias("total_orders"),
    ]


def sales_kpis(view: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD,
               tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """One row: total revenue, high-value orders, estimated tax, orders.

    Lines are summed per order first (a partial aggregate per task), then
    one small global aggregate runs over the order totals.
    """
    return kpis_of_totals(order_totals(view), threshold, tax_rate)


def kpis_of_totals(totals: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD,
                   tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """:func:`sales_kpis` from a table with each order's ``total``."""
    return totals.agg(*_kpi_aggregates(F.col("total"), threshold, tax_rate))


def revenue_trend(view: DataFrame) -> DataFrame:
    """Revenue per exact order timestamp, ascending; null timestamps left out."""
    return (view.where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue"))
            .orderBy("order_date"))


def revenue_by_client(view: DataFrame) -> DataFrame:
    """Revenue per client company with sales; null clients left out."""
    return (view.where(F.col("client").isNotNull())
            .groupBy("client").agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue")))


def top_clients(view: DataFrame, k: int = TOP_CLIENTS) -> DataFrame:
    """The k clients with the most revenue, ranked 1..k."""
    return top_k(revenue_by_client(view), "revenue", "client", k)


def revenue_by_category(view: DataFrame) -> DataFrame:
    """Revenue per category, 'General' and 'Unknown' included."""
    return view.groupBy("category").agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue"))


def top_categories(view: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The k categories with the most revenue, ranked 1..k."""
    return top_k(revenue_by_category(view), "revenue", "category", k)


def month_table(spark: SparkSession) -> DataFrame:
    """The twelve months: month_number 1..12 and English month name."""
    return spark.range(1, 13).select(
        F.col("id").cast("int").alias("month_number"),
        F.date_format(F.make_date(F.lit(2000), F.col("id").cast("int"), F.lit(1)), "MMMM")
        .alias("month"))


def revenue_by_month_name(view: DataFrame) -> DataFrame:
    """Revenue per calendar month pooled across years; always twelve rows."""
    per_month = (view.where(F.col("order_date").isNotNull())
                 .groupBy(F.month("order_date").alias("month_number"))
                 .agg(F.sum("sales_amount").alias("revenue")))
    months = month_table(view.sparkSession)
    # per_month has at most twelve rows.
    return (months.join(F.broadcast(per_month), "month_number", "left")
            .select("month_number", "month",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue")))


# ----------------------------------------------------------------- delivery

def distinct_shipments(view: DataFrame) -> DataFrame:
    """Distinct (order, shipped date) pairs; a null date is a value of its own."""
    return view.select("order_id", "shipped_date").distinct()


def _delivery_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    total = F.col("delivered") + F.col("pending")
    stacked = counts.select(
        *keys, F.col("delivered"), F.col("pending"),
        F.explode(F.array(
            F.struct(F.lit("Delivered").alias("status"), F.col("delivered").alias("orders")),
            F.struct(F.lit("Pending").alias("status"), F.col("pending").alias("orders")))).alias("s"))
    return stacked.select(
        *keys, F.col("s.status").alias("status"), F.col("s.orders").cast("long").alias("orders"),
        F.when(total > 0, (F.lit(100.0) * F.col("s.orders").cast("double")) / total.cast("double"))
        .alias("pct"))


def delivery_status(view: DataFrame) -> DataFrame:
    """Delivered (has a shipped date) and Pending order counts, with shares."""
    counts = distinct_shipments(view).agg(
        F.count_if(F.col("shipped_date").isNotNull()).alias("delivered"),
        F.count_if(F.col("shipped_date").isNull()).alias("pending"))
    return _delivery_rows(counts, [])


def delivery_status_by_year(view: DataFrame) -> DataFrame:
    """Delivery counts and shares for each non-null order year."""
    pairs = view.where(F.col("year").isNotNull()).select("year", "order_id", "shipped_date").distinct()
    counts = pairs.groupBy("year").agg(
        F.count_if(F.col("shipped_date").isNotNull()).alias("delivered"),
        F.count_if(F.col("shipped_date").isNull()).alias("pending"))
    return _delivery_rows(counts, ["year"])


def revenue_by_ship_country(sales: DataFrame) -> DataFrame:
    """Revenue by where the goods went, next to revenue by the customer's own country.

    Sales without either country are left out of that column, so neither adds up to all revenue.
    """
    # Each sale counts once in each role; both roles share one aggregate.
    roles = sales.select("sales_amount", F.explode(F.array(
        F.struct(F.col("ship_country").alias("country"), F.lit(True).alias("ship")),
        F.struct(F.col("client_country").alias("country"), F.lit(False).alias("ship")))).alias("role"))

    def revenue(ship: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("role.ship") == ship, F.col("sales_amount"))), F.lit(0)).cast(TOTAL_TYPE)

    return roles.where("role.country IS NOT NULL").groupBy("role.country").agg(
        revenue(True).alias("ship_revenue"), revenue(False).alias("customer_revenue"))


# ----------------------------------------------------------- filter choices

def filter_domains(view: DataFrame) -> DataFrame:
    """The year, month and country choices, each numbered from 1.

    Years and countries come from the unfiltered view (non-null, exact
    text); months are always the twelve names in calendar order.
    """
    choices = materialize(view.groupingSets([["year"], ["client_country"]], "year", "client_country")
                          .agg(F.grouping_id().alias("_gid")))
    years = choices.where((F.col("_gid") == 1) & F.col("year").isNotNull()).select("year")
    countries = choices.where((F.col("_gid") == 2) & F.col("client_country").isNotNull()) \
        .select(F.col("client_country").alias("value"))
    numbered_years = number_rows(years, ["year"], "position", bucket=F.col("year")).select(
        F.lit("year").alias("field"), F.col("year").cast("string").alias("value"),
        F.col("position").cast("int").alias("position"))
    # Bucketed by first character: countries are few per letter.
    numbered_countries = number_rows(countries, ["value"], "position",
                                     bucket=F.substring("value", 1, 1)).select(
        F.lit("country").alias("field"), "value", F.col("position").cast("int").alias("position"))
    months = month_table(view.sparkSession).select(
        F.lit("month").alias("field"), F.col("month").alias("value"),
        F.col("month_number").alias("position"))
    return numbered_years.unionByName(months).unionByName(numbered_countries)


# ------------------------------------------------------------------ display

def kpi_labels(view: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD,
               tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """The KPIs and delivery shares as the dashboard prints them.

    An order has one shipped date, so its (order, shipped date) pair is the
    order itself: one aggregate over order totals gives both the KPIs and
    the delivery counts.
    """
    orders = view.groupBy("order_id", "shipped_date").agg(
        F.sum("sales_amount").cast(TOTAL_TYPE).alias("total"))
    agg = orders.agg(*_kpi_aggregates(F.col("total"), threshold, tax_rate),
                     F.count_if(F.col("shipped_date").isNotNull()).alias("delivered"),
                     F.count_if(F.col("shipped_date").isNull()).alias("pending"))
    both = (F.col("delivered") + F.col("pending")).cast("double")

    def share(c: str) -> Column:
        return F.when(both > 0, (F.lit(100.0) * F.col(c).cast("double")) / both)

    return agg.select(
        euro_text("total_revenue").alias("total_revenue_text"),
        F.col("high_value_orders").cast("string").alias("high_value_orders_text"),
        euro_text("estimated_tax").alias("estimated_tax_text"),
        F.col("total_orders").cast("string").alias("total_orders_text"),
        percent_text(share("delivered")).alias("delivered_text"),
        percent_text(share("pending")).alias("pending_text"))


_PANEL_VALUE = "decimal(38,6)"


def _panel_sums(part: DataFrame, groups: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """One grouping-sets aggregate holding every panel's sums.

    Sets (each prefixed by ``groups``): (order_id, shipped_date) for the KPIs
    and delivery, (order_date) for the trend, (client) and (category) for
    the rankings.  Rows are expanded once per set and combined map-side, so
    the slice is read and shuffled once for all panels.
    """
    sets = {"orders": ["order_id", "shipped_date"], "trend": ["order_date"],
            "clients": ["client"], "categories": ["category"]}
    cols = groups + ["order_id", "shipped_date", "order_date", "client", "category"]
    n = len(cols)

    def gid(members: list[str]) -> int:
        return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in members)

    ids = {name: gid(groups + members) for name, members in sets.items()}
    sums = part.groupingSets([groups + m for m in sets.values()], *cols).agg(
        F.grouping_id().alias("_gid"), F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue"))
    return sums, ids


def _panels(sums: DataFrame, ids: dict[str, int], groups: list[str],
            threshold: Decimal, tax_rate: Decimal) -> DataFrame:
    def part(name: str) -> DataFrame:
        return sums.where(F.col("_gid") == ids[name])

    orders = part("orders").select(*groups, "shipped_date", F.col("revenue").alias("total"))
    totals = orders.groupBy(*groups).agg(
        *_kpi_aggregates(F.col("total"), threshold, tax_rate),
        F.count_if(F.col("shipped_date").isNotNull()).alias("delivered"),
        F.count_if(F.col("shipped_date").isNull()).alias("pending"))
    items = [("kpi", 1, "total_revenue", "total_revenue"),
             ("kpi", 2, "high_value_orders", "high_value_orders"),
             ("kpi", 3, "estimated_tax", "estimated_tax"),
             ("kpi", 4, "total_orders", "total_orders"),
             ("delivery", 1, "Delivered", "delivered"),
             ("delivery", 2, "Pending", "pending")]
    fixed = totals.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(panel).alias("panel"), F.lit(pos).alias("position"), F.lit(label).alias("label"),
                 F.col(c).cast(_PANEL_VALUE).alias("value"))
        for panel, pos, label, c in items])).alias("r")).select(*groups, "r.*")

    trend_rows = part("trend").where(F.col("order_date").isNotNull()) \
        .select(*groups, "order_date", "revenue")
    trend = number_rows(trend_rows, ["order_date"], "position",
                        partition_by=groups[0] if groups else None,
                        bucket=F.to_date("order_date")).select(
        *groups, F.lit("trend").alias("panel"), F.col("position").cast("int").alias("position"),
        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss").alias("label"),
        F.col("revenue").cast(_PANEL_VALUE).alias("value"))

    def ranking(name: str, label: str, k: int) -> DataFrame:
        rows = part(name).where(F.col(label).isNotNull()).select(*groups, label, "revenue")
        ranked = (top_k_per_group(rows, groups[0], "revenue", label, k) if groups
                  else top_k(rows, "revenue", label, k))
        return ranked.select(*groups, F.lit(name if name != "clients" else "top_clients").alias("panel"),
                             F.col("rank").alias("position"), F.col(label).alias("label"),
                             F.col("revenue").cast(_PANEL_VALUE).alias("value"))

    clients = ranking("clients", "client", TOP_CLIENTS)
    categories = ranking("categories", "category", TOP_CATEGORIES) \
        .withColumn("panel", F.lit("top_categories"))
    return fixed.unionByName(trend).unionByName(clients).unionByName(categories)


def dashboard(view: DataFrame, year: int | None = None, month: str | None = None,
              country: str | None = None, threshold: Decimal = HIGH_VALUE_THRESHOLD,
              tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """All panels of one selection as rows (panel, position, label, value).

    Panels: 'kpi' (four numbers), 'trend' (one row per timestamp),
    'top_clients', 'delivery' and 'top_categories'.  An empty selection gives
    zero KPIs, two zero delivery rows and nothing else.  Every panel comes
    from one grouping-sets aggregate of the slice.
    """
    part = slice_sales(view, year, month, country)
    sums, ids = _panel_sums(part, [])
    # Every panel reads these sums: compute them once.
    return _panels(materialize(sums), ids, [], threshold, tax_rate)


# -------------------------------------------------- every selection at once

def order_level(view: DataFrame) -> DataFrame:
    """One row per order: its year, month, client country and total.

    Valid because date and customer belong to the order, so all lines of an
    order share those attributes.
    """
    return view.groupBy("order_id", "year", "month", "client_country").agg(
        F.sum("sales_amount").cast(TOTAL_TYPE).alias("total"))


def kpi_cube(view: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD,
             tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """The four KPIs for every year / month / country selection, in one job.

    ``grouping_id`` has bit 4 for 'all years', 2 for 'all months' and 1 for
    'all countries'; an 'all' attribute is null.  Orders are totalled first,
    so high-value counts use whole-order totals.
    """
    orders = order_level(view)
    return (orders.cube("year", "month", "client_country")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 *_kpi_aggregates(F.col("total"), threshold, tax_rate))
            .select("year", "month", F.col("client_country").alias("country"), "grouping_id",
                    "total_revenue", "high_value_orders", "estimated_tax", "total_orders"))


def revenue_trend_by_country(view: DataFrame) -> DataFrame:
    """The revenue trend of every customer country at once."""
    return (view.where(F.col("client_country").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("client_country", "order_date")
            .agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue")))


def top_clients_by_country(view: DataFrame, k: int = TOP_CLIENTS) -> DataFrame:
    """The k best clients within each customer country."""
    revenue = (view.where(F.col("client_country").isNotNull() & F.col("client").isNotNull())
               .groupBy("client_country", "client")
               .agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue")))
    return top_k_per_group(revenue, "client_country", "revenue", "client", k)


def top_categories_by_year(view: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The k best categories of each order year."""
    revenue = (view.where(F.col("year").isNotNull())
               .groupBy("year", "category")
               .agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue")))
    return top_k_per_group(revenue, "year", "revenue", "category", k)


def dashboard_by_country(view: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD,
                         tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Every dashboard panel for each customer country (all years and months).

    Rows are (country, panel, position, label, value): the panels of
    :func:`dashboard` for each non-null country, from one grouping-sets
    aggregate, so any country selection is a filter on this table.
    """
    located = view.where(F.col("client_country").isNotNull())
    sums, ids = _panel_sums(located, ["client_country"])
    return _panels(materialize(sums), ids, ["client_country"], threshold, tax_rate) \
        .withColumnRenamed("client_country", "country")


# ------------------------------------------------------------- other views

def unmatched_customers(orders: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer texts on orders that equal no account's company, with what they miss.

    ``sales`` is :func:`salesmart.plans.star.sales_lines` output (it keeps
    the header's customer text).  Names whose orders have no sales show 0.
    """
    names = orders.where(F.col("customer").isNotNull()).select("customer").distinct()
    companies = customers.where(F.col("company").isNotNull()).select(F.col("company").alias("customer"))
    unmatched = names.join(companies, "customer", "left_anti")
    missed = (sales.where((F.col("customer_key") == -1) & F.col("customer").isNotNull())
              .groupBy("customer")
              .agg(F.count_distinct("order_id").alias("orders"),
                   F.sum("sales_amount").alias("revenue")))
    return unmatched.join(missed, "customer", "left").select(
        "customer", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"))


def sales_by(sales: DataFrame) -> DataFrame:
    """Revenue by category, country, customer, employee and product in one pass.

    ``sales`` is :func:`salesmart.plans.star.sales_lines` output resolved
    with staff.  One grouping-sets aggregate expands each row once per
    dimension; null members are left out.
    """
    dims = {"category": "category", "country": "client_country", "customer": "client",
            "employee": "employee_name", "product": "product"}
    cols = list(dims.values())
    grouped = sales.groupingSets([[c] for c in cols], *cols).agg(
        F.grouping_id().alias("_gid"), F.sum("sales_amount").cast(TOTAL_TYPE).alias("revenue"))
    # grouping_id has a 0 bit for the one column grouped in each set.
    n = len(cols)
    dimension = F.lit(None).cast("string")
    member = F.lit(None).cast("string")
    for i, (name, col) in enumerate(dims.items()):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        dimension = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(dimension)
        member = F.when(F.col("_gid") == gid, F.col(col)).otherwise(member)
    return (grouped.select(dimension.alias("dimension"), member.alias("member"), "revenue")
            .where(F.col("member").isNotNull()))


def report_domains(customers: DataFrame, catalog: DataFrame, staff: DataFrame) -> DataFrame:
    """Sorted members of each report grouping from the master tables."""
    from salesmart.plans.star import employee_name
    members = (
        catalog.select(F.lit("category").alias("dimension"), F.col("category").alias("member"))
        .unionByName(customers.select(F.lit("country").alias("dimension"), F.col("country").alias("member")))
        .unionByName(customers.select(F.lit("customer").alias("dimension"), F.col("company").alias("member")))
        .unionByName(staff.select(F.lit("employee").alias("dimension"), employee_name().alias("member")))
        .unionByName(catalog.select(F.lit("product").alias("dimension"),
                                    F.col("product_name").alias("member"))))
    distinct = members.where(F.col("member").isNotNull()).distinct()
    return number_rows(distinct, ["member"], "position", partition_by="dimension").select(
        "dimension", "member", F.col("position").cast("int").alias("position"))


# ------------------------------------------------------------ reference SQL

_VIEW_SELECT = "SELECT " + ", ".join(VIEW_COLUMNS) + " FROM sales"

SALES_VIEW_SQL = SALES_CTE + _VIEW_SELECT

SLICE_SALES_SQL = SALES_CTE + _VIEW_SELECT + \
    " WHERE year = 2024 AND month = 'March' AND client_country = 'France'"

ORDER_TOTALS_SQL = SALES_CTE + """
SELECT order_id, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS total FROM sales GROUP BY order_id
"""

HIGH_VALUE_ORDERS_SQL = SALES_CTE + """
SELECT order_id, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS total FROM sales GROUP BY order_id
HAVING sum(sales_amount) >= 500
"""

_KPI_SELECT = """
CAST(coalesce(sum(total), 0) AS DECIMAL(38,4)) AS total_revenue,
CAST(count(*) FILTER (WHERE total >= 500) AS BIGINT) AS high_value_orders,
CAST(coalesce(sum(total) FILTER (WHERE total >= 500), 0) * 0.10 AS DECIMAL(38,6)) AS estimated_tax,
CAST(count(*) AS BIGINT) AS total_orders
"""

SALES_KPIS_SQL = SALES_CTE + f"""
, totals AS (SELECT order_id, sum(sales_amount) AS total FROM sales GROUP BY order_id)
SELECT {_KPI_SELECT} FROM totals
"""

REVENUE_TREND_SQL = SALES_CTE + """
SELECT order_date, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS revenue FROM sales
WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date
"""

REVENUE_BY_CLIENT_SQL = SALES_CTE + """
SELECT client, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS revenue FROM sales
WHERE client IS NOT NULL GROUP BY client
"""

TOP_CLIENTS_SQL = SALES_CTE + """
, r AS (SELECT client, sum(sales_amount) AS revenue FROM sales WHERE client IS NOT NULL GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, client) AS INTEGER) AS rank, client,
       CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM r ORDER BY revenue DESC, client LIMIT 5
"""

REVENUE_BY_CATEGORY_SQL = SALES_CTE + """
SELECT category, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS revenue FROM sales GROUP BY category
"""

TOP_CATEGORIES_SQL = SALES_CTE + """
, r AS (SELECT category, sum(sales_amount) AS revenue FROM sales GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank, category,
       CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM r ORDER BY revenue DESC, category LIMIT 8
"""

REVENUE_BY_MONTH_NAME_SQL = SALES_CTE + """
, m AS (SELECT CAST(i AS INTEGER) AS month_number, monthname(make_date(2000, i, 1)) AS month
        FROM range(1, 13) t(i)),
r AS (SELECT month(order_date) AS month_number, sum(sales_amount) AS revenue FROM sales
      WHERE order_date IS NOT NULL GROUP BY 1)
SELECT m.month_number, m.month, CAST(coalesce(r.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM m LEFT JOIN r ON m.month_number = r.month_number
"""

DISTINCT_SHIPMENTS_SQL = SALES_CTE + "SELECT DISTINCT order_id, shipped_date FROM sales"

DELIVERY_STATUS_SQL = SALES_CTE + """
, p AS (SELECT DISTINCT order_id, shipped_date FROM sales),
c AS (SELECT count(*) FILTER (WHERE shipped_date IS NOT NULL) AS delivered,
             count(*) FILTER (WHERE shipped_date IS NULL) AS pending FROM p)
SELECT 'Delivered' AS status, CAST(delivered AS BIGINT) AS orders,
       CASE WHEN delivered + pending > 0 THEN (100.0 * delivered::DOUBLE) / (delivered + pending)::DOUBLE END AS pct FROM c
UNION ALL
SELECT 'Pending', CAST(pending AS BIGINT),
       CASE WHEN delivered + pending > 0 THEN (100.0 * pending::DOUBLE) / (delivered + pending)::DOUBLE END FROM c
"""

DELIVERY_STATUS_BY_YEAR_SQL = SALES_CTE + """
, p AS (SELECT DISTINCT year, order_id, shipped_date FROM sales WHERE year IS NOT NULL),
c AS (SELECT year, count(*) FILTER (WHERE shipped_date IS NOT NULL) AS delivered,
             count(*) FILTER (WHERE shipped_date IS NULL) AS pending FROM p GROUP BY year)
SELECT year, 'Delivered' AS status, CAST(delivered AS BIGINT) AS orders,
       (100.0 * delivered::DOUBLE) / (delivered + pending)::DOUBLE AS pct FROM c
UNION ALL
SELECT year, 'Pending', CAST(pending AS BIGINT),
       (100.0 * pending::DOUBLE) / (delivered + pending)::DOUBLE FROM c
"""

FILTER_DOMAINS_SQL = SALES_CTE + """
, y AS (SELECT DISTINCT year FROM sales WHERE year IS NOT NULL),
c AS (SELECT DISTINCT client_country FROM sales WHERE client_country IS NOT NULL)
SELECT 'year' AS field, CAST(year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position FROM y
UNION ALL
SELECT 'month', monthname(make_date(2000, i, 1)), CAST(i AS INTEGER) FROM range(1, 13) t(i)
UNION ALL
SELECT 'country', client_country,
       CAST(row_number() OVER (ORDER BY client_country) AS INTEGER) FROM c
"""

KPI_LABELS_SQL = SALES_CTE + f"""
, totals AS (SELECT order_id, sum(sales_amount) AS total FROM sales GROUP BY order_id),
k AS (SELECT {_KPI_SELECT} FROM totals),
p AS (SELECT DISTINCT order_id, shipped_date FROM sales),
c AS (SELECT count(*) FILTER (WHERE shipped_date IS NOT NULL) AS delivered,
             count(*) FILTER (WHERE shipped_date IS NULL) AS pending FROM p)
SELECT '€' || format('{{:,}}', CAST(round_even(total_revenue, 0) AS HUGEINT)) AS total_revenue_text,
       CAST(high_value_orders AS VARCHAR) AS high_value_orders_text,
       '€' || format('{{:,}}', CAST(round_even(estimated_tax, 0) AS HUGEINT)) AS estimated_tax_text,
       CAST(total_orders AS VARCHAR) AS total_orders_text,
       CASE WHEN delivered + pending > 0
            THEN format('{{:.1f}}', (100.0 * delivered::DOUBLE) / (delivered + pending)::DOUBLE) || '%' END
            AS delivered_text,
       CASE WHEN delivered + pending > 0
            THEN format('{{:.1f}}', (100.0 * pending::DOUBLE) / (delivered + pending)::DOUBLE) || '%' END
            AS pending_text
FROM k, c
"""

DASHBOARD_SQL = SALES_CTE + f"""
, s AS (SELECT * FROM sales WHERE year = 2025 AND client_country = 'Germany'),
totals AS (SELECT order_id, sum(sales_amount) AS total FROM s GROUP BY order_id),
k AS (SELECT {_KPI_SELECT} FROM totals),
t AS (SELECT order_date, sum(sales_amount) AS revenue FROM s WHERE order_date IS NOT NULL GROUP BY order_date),
cl AS (SELECT client, sum(sales_amount) AS revenue FROM s WHERE client IS NOT NULL GROUP BY client),
ca AS (SELECT category, sum(sales_amount) AS revenue FROM s GROUP BY category),
p AS (SELECT DISTINCT order_id, shipped_date FROM s)
SELECT 'kpi' AS panel, 1 AS position, 'total_revenue' AS label, CAST(total_revenue AS DECIMAL(38,6)) AS value FROM k
UNION ALL SELECT 'kpi', 2, 'high_value_orders', CAST(high_value_orders AS DECIMAL(38,6)) FROM k
UNION ALL SELECT 'kpi', 3, 'estimated_tax', CAST(estimated_tax AS DECIMAL(38,6)) FROM k
UNION ALL SELECT 'kpi', 4, 'total_orders', CAST(total_orders AS DECIMAL(38,6)) FROM k
UNION ALL SELECT 'trend', CAST(row_number() OVER (ORDER BY order_date) AS INTEGER),
                 strftime(order_date, '%Y-%m-%d %H:%M:%S'), CAST(revenue AS DECIMAL(38,6)) FROM t
UNION ALL SELECT * FROM (SELECT 'top_clients', CAST(row_number() OVER (ORDER BY revenue DESC, client) AS INTEGER),
                 client, CAST(revenue AS DECIMAL(38,6)) FROM cl ORDER BY revenue DESC, client LIMIT 5)
UNION ALL SELECT 'delivery', 1, 'Delivered', CAST(count(*) FILTER (WHERE shipped_date IS NOT NULL) AS DECIMAL(38,6)) FROM p
UNION ALL SELECT 'delivery', 2, 'Pending', CAST(count(*) FILTER (WHERE shipped_date IS NULL) AS DECIMAL(38,6)) FROM p
UNION ALL SELECT * FROM (SELECT 'top_categories', CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER),
                 category, CAST(revenue AS DECIMAL(38,6)) FROM ca ORDER BY revenue DESC, category LIMIT 8)
"""

KPI_CUBE_SQL = SALES_CTE + f"""
, o AS (SELECT order_id, year, month, client_country, sum(sales_amount) AS total FROM sales
        GROUP BY order_id, year, month, client_country)
SELECT year, month, client_country AS country,
       CAST(grouping(year, month, client_country) AS INTEGER) AS grouping_id, {_KPI_SELECT}
FROM o GROUP BY CUBE (year, month, client_country)
"""

REVENUE_TREND_BY_COUNTRY_SQL = SALES_CTE + """
SELECT client_country, order_date, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS revenue FROM sales
WHERE client_country IS NOT NULL AND order_date IS NOT NULL GROUP BY client_country, order_date
"""

TOP_CLIENTS_BY_COUNTRY_SQL = SALES_CTE + """
, r AS (SELECT client_country, client, sum(sales_amount) AS revenue FROM sales
        WHERE client_country IS NOT NULL AND client IS NOT NULL GROUP BY client_country, client),
n AS (SELECT *, row_number() OVER (PARTITION BY client_country ORDER BY revenue DESC, client) AS rank FROM r)
SELECT client_country, CAST(rank AS INTEGER) AS rank, client, CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM n WHERE rank <= 5
"""

TOP_CATEGORIES_BY_YEAR_SQL = SALES_CTE + """
, r AS (SELECT year, category, sum(sales_amount) AS revenue FROM sales
        WHERE year IS NOT NULL GROUP BY year, category),
n AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, category) AS rank FROM r)
SELECT year, CAST(rank AS INTEGER) AS rank, category, CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM n WHERE rank <= 8
"""

UNMATCHED_CUSTOMERS_SQL = SALES_CTE + """
, names AS (SELECT DISTINCT customer FROM order_headers WHERE customer IS NOT NULL
            AND customer NOT IN (SELECT company FROM customer_accounts WHERE company IS NOT NULL)),
m AS (SELECT customer, count(DISTINCT order_id) AS orders, sum(sales_amount) AS revenue
      FROM sales WHERE customer_key = -1 AND customer IS NOT NULL GROUP BY customer)
SELECT n.customer, CAST(coalesce(m.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(m.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM names n LEFT JOIN m ON n.customer = m.customer
"""

SALES_BY_SQL = SALES_CTE + """
, emp AS (SELECT concat_ws(' ', first_name, last_name) AS employee_name FROM staff GROUP BY 1),
s AS (SELECT sales.*, e.employee_name FROM sales LEFT JOIN emp e ON sales.employee = e.employee_name)
SELECT 'category' AS dimension, category AS member, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS revenue
FROM s WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'country', client_country, CAST(sum(sales_amount) AS DECIMAL(38,4)) FROM s
WHERE client_country IS NOT NULL GROUP BY client_country
UNION ALL SELECT 'customer', client, CAST(sum(sales_amount) AS DECIMAL(38,4)) FROM s
WHERE client IS NOT NULL GROUP BY client
UNION ALL SELECT 'employee', employee_name, CAST(sum(sales_amount) AS DECIMAL(38,4)) FROM s
WHERE employee_name IS NOT NULL GROUP BY employee_name
UNION ALL SELECT 'product', product, CAST(sum(sales_amount) AS DECIMAL(38,4)) FROM s
WHERE product IS NOT NULL GROUP BY product
"""

REPORT_DOMAINS_SQL = """
WITH m AS (
  SELECT DISTINCT 'category' AS dimension, category AS member FROM product_catalog WHERE category IS NOT NULL
  UNION SELECT 'country', country FROM customer_accounts WHERE country IS NOT NULL
  UNION SELECT 'customer', company FROM customer_accounts WHERE company IS NOT NULL
  UNION SELECT 'employee', concat_ws(' ', first_name, last_name) FROM staff
  UNION SELECT 'product', product_name FROM product_catalog WHERE product_name IS NOT NULL)
SELECT dimension, member,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY member) AS INTEGER) AS position FROM m
"""


# ----------------------------------------------------------- finance views

def monthly_kpis(view: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD,
                 tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """The four headline KPIs per calendar year and month (not pooled across years).

    Orders are totalled first (an order's lines share its date), then
    grouped by month; sales with no order date are left out.
    """
    orders = (view.where(F.col("order_date").isNotNull())
              .groupBy("order_id", "year", F.month("order_date").alias("month_number"))
              .agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("total")))
    return (orders.groupBy("year", "month_number")
            .agg(*_kpi_aggregates(F.col("total"), threshold, tax_rate))
            .select("year", F.col("month_number").cast("int").alias("month_number"),
                    "total_revenue", "high_value_orders", "estimated_tax", "total_orders"))


def clerk_performance(sales: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Revenue, orders and high-value orders per clerk, unresolved clerks as one row.

    ``sales`` is :func:`salesmart.plans.star.sales_lines` output resolved
    with staff; orders whose clerk text matches no staff name are grouped
    under employee_key -1 with a null name.
    """
    orders = sales.groupBy("order_id", "employee_key", "employee_name").agg(
        F.sum("sales_amount").cast(TOTAL_TYPE).alias("total"))
    return orders.groupBy("employee_key", "employee_name").agg(
        F.sum("total").cast(TOTAL_TYPE).alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("total") >= F.lit(threshold)).cast("long").alias("high_value_orders"))


MONTHLY_KPIS_SQL = SALES_CTE + f"""
, totals AS (SELECT order_id, year, month(order_date) AS month_number, sum(sales_amount) AS total
             FROM sales WHERE order_date IS NOT NULL GROUP BY order_id, year, month(order_date))
SELECT year, CAST(month_number AS INTEGER) AS month_number, {_KPI_SELECT}
FROM totals GROUP BY year, month_number
"""

CLERK_PERFORMANCE_SQL = SALES_CTE + """
, emp AS (SELECT concat_ws(' ', first_name, last_name) AS employee_name, min(employee_id) AS employee_key
          FROM staff GROUP BY 1),
o AS (SELECT s.order_id, CAST(coalesce(e.employee_key, -1) AS BIGINT) AS employee_key, e.employee_name,
             sum(s.sales_amount) AS total
      FROM sales s LEFT JOIN emp e ON s.employee = e.employee_name
      GROUP BY s.order_id, coalesce(e.employee_key, -1), e.employee_name)
SELECT employee_key, employee_name, CAST(sum(total) AS DECIMAL(38,4)) AS revenue,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE total >= 500) AS BIGINT) AS high_value_orders
FROM o GROUP BY employee_key, employee_name
"""
