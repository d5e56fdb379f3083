"""The star schema: product and customer dimensions and the sales fact.

Foreign keys in the exports hold display names, so every lookup here joins
on text, exactly: case and spaces count, and a null name matches a null
name.  Lookups are reduced to one row per name first (the least category,
the least customer id), so a name listed twice never multiplies facts.

Product keys are dense, 1..N, in order of each product's first line
(least ``line_id``), ties broken by the product text.  They are computed
with a range-sorted numbering (:mod:`salesmart.operators.numbering`), never
with a single-partition window.

``sales_lines`` is the one plan the dashboard queries share: it cleans,
de-duplicates and joins the exports once and carries every attribute the
fact, the sales view and the report groupings need, so no query re-joins
the fact to its dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import (clean_currency, month_name,
                                          parse_timestamp_lenient, parse_timestamp_strict)
from salesmart.operators.lookup import hot_keys, lookup
from salesmart.operators.numbering import number_rows

UNKNOWN_KEY = -1
DEFAULT_CATEGORY = "General"

FACT_COLUMNS = ["order_id", "order_date", "shipped_date", "quantity", "sales_amount",
                "product_key", "customer_key", "employee_key"]


# ---------------------------------------------------------------- products

def distinct_products(lines: DataFrame) -> DataFrame:
    """Each distinct product text on the lines, with the first line naming it.

    Lines whose order is missing count too; the null product is one row.
    Copies of a line change nothing (the least ``line_id`` is the same).
    """
    return (lines.groupBy("product")
            .agg(F.min("line_id").alias("first_line_id"))
            .withColumnRenamed("product", "product_name"))


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """One row per catalogue name: its least non-null category and row count."""
    return catalog.groupBy("product_name").agg(
        F.min("category").alias("category"),
        F.count(F.lit(1)).alias("catalog_rows"))


def match_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalogue category of each product text sold (null if none)."""
    sold = lines.select("product").distinct()
    cats = catalog_categories(catalog)
    joined = sold.join(cats, sold["product"].eqNullSafe(cats["product_name"]), "left")
    return joined.select(sold["product"].alias("product_name"), cats["category"])


def product_keys(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The product dimension with two extra columns for the fact load.

    Columns: product_key, product_name, category, first_line_id, line_count.
    ``line_count`` (raw lines naming the product) tells the fact load which
    products are hot.  Building the keys reads every line's price, so a
    price that does not read fails here.
    """
    firsts = lines.groupBy("product").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("line_count"),
        # Reads every line's price, so an unreadable price fails the load
        # here, even on a line whose order is missing.
        F.count(clean_currency("unit_price")).alias("priced_lines"))
    cats = catalog_categories(catalog)
    matched = firsts.join(cats, firsts["product"].eqNullSafe(cats["product_name"]), "left").select(
        firsts["product"].alias("product_name"),
        F.coalesce(cats["category"], F.lit(DEFAULT_CATEGORY)).alias("category"),
        "first_line_id", "line_count", "priced_lines")
    keyed = number_rows(matched, ["first_line_id", "product_name"], "product_key")
    return keyed.select("product_key", "product_name", "category", "first_line_id", "line_count")


def dim_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product dimension: one row per product text sold, keyed 1..N by first sale."""
    return product_keys(lines, catalog).select("product_key", "product_name", "category")


# --------------------------------------------------------------- customers

def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension: one row per account, keyed by the account id."""
    return customers.select(F.col("customer_id").alias("customer_key"), "company", "country")


def dim_customer_city(customers: DataFrame) -> DataFrame:
    """Customer dimension that also carries the account's city."""
    return customers.select(F.col("customer_id").alias("customer_key"), "company", "country", "city")


def customer_lookup(customers: DataFrame) -> DataFrame:
    """One row per company text: the least account id, with that account's country."""
    return customers.groupBy("company").agg(
        F.min("customer_id").alias("customer_key"),
        # the country of the least id (struct order compares the id first)
        F.min(F.struct("customer_id", "country"))["country"].alias("client_country"))


# --------------------------------------------------------------- employees

def employee_name(first: str = "first_name", last: str = "last_name"):
    """The name orders use for a clerk: first name, one space, last name."""
    return F.concat_ws(" ", F.col(first), F.col(last))


def dim_employee(staff: DataFrame) -> DataFrame:
    """Employee dimension keyed by employee id, with the full name orders use."""
    return staff.select(F.col("employee_id").alias("employee_key"),
                        employee_name().alias("employee_name"), "job_title")


def employee_lookup(staff: DataFrame) -> DataFrame:
    """One row per full name: the least employee id holding it."""
    return (staff.select(employee_name().alias("employee_name"), "employee_id")
            .groupBy("employee_name").agg(F.min("employee_id").alias("employee_key")))


# ------------------------------------------------------------ order lines

def clean_line_prices(lines: DataFrame) -> DataFrame:
    """Each distinct line's price text as decimal(19,4); unreadable text fails."""
    return (lines.select("line_id", "unit_price").distinct()
            .select("line_id", clean_currency("unit_price").alias("unit_price")))


def sold_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their amount: quantity times the cleaned price."""
    # Copies repeat the whole row, so a hash distinct over the columns used
    # removes them (combined map-side before the shuffle).
    distinct = lines.select("line_id", "order_id", "product", "quantity", "unit_price").distinct()
    return distinct.withColumn(
        "sales_amount",
        (F.col("quantity") * clean_currency("unit_price")).cast("decimal(19,4)"))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (copies in the export are whole-row repeats)."""
    return orders.select("order_id", "customer", "employee", "order_date", "shipped_date").distinct()


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct line whose order exists, with the header's raw text columns."""
    distinct = lines.select("line_id", "order_id", "product", "quantity", "unit_price").distinct()
    heads = distinct_orders(orders)
    joined = distinct.join(heads, "order_id", "inner")
    return joined.select("line_id", "order_id", "product", "quantity", "unit_price",
                         "customer", "employee", "order_date", "shipped_date")


def orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines whose order id is absent from the headers, with their amount."""
    distinct = sold_lines(lines)
    heads = orders.select("order_id").distinct()
    missing = distinct.join(heads, "order_id", "left_anti")
    return missing.select("line_id", "order_id", "product", "quantity",
                          F.col("sales_amount").alias("amount"))


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Each order's dates as zone-less timestamps: strict order date, lenient ship date."""
    heads = orders.select("order_id", "order_date", "shipped_date").distinct()
    return heads.select(
        "order_id",
        parse_timestamp_strict("order_date", what="order date").alias("order_date"),
        parse_timestamp_lenient("shipped_date").alias("shipped_date"))


# ------------------------------------------------------------ the fact load

def order_side(orders: DataFrame, customers: DataFrame | None,
               staff: DataFrame | None = None) -> DataFrame:
    """One row per order with everything a sold line takes from its order.

    Columns: order_id, customer (the header's text), client, customer_key,
    client_country, employee_key, employee_name, order_date, shipped_date,
    ship_country.
    A present order date that cannot be read fails the query, whether or not
    the order has lines.  The customer (and clerk) lookups run on the raw
    rows; repeated headers are then removed and dates parsed once per order.
    Without ``customers`` nothing is looked up and the client's columns are null.
    """
    joined = orders.select("order_id", "customer", "employee", "order_date", "shipped_date", "ship_country")
    if customers is not None:
        joined = lookup(joined, customer_lookup(customers), "customer", "company", how="left",
                        spread_by=["order_id"])
    if staff is not None:
        joined = lookup(joined, employee_lookup(staff), "employee", "employee_name",
                        how="left", null_safe=False, spread_by=["order_id"])
    distinct = joined.distinct()
    nothing = F.lit(None).cast("string")
    return distinct.select(
        "order_id", "customer",
        (F.when(F.col("customer_key").isNotNull(), F.col("customer")) if customers is not None
         else nothing).alias("client"),
        (F.coalesce(F.col("customer_key"), F.lit(UNKNOWN_KEY)) if customers is not None
         else F.lit(None)).cast("long").alias("customer_key"),
        F.col("client_country") if customers is not None else nothing.alias("client_country"),
        (F.coalesce(F.col("employee_key"), F.lit(UNKNOWN_KEY)).cast("long") if staff is not None
         else F.lit(UNKNOWN_KEY).cast("long")).alias("employee_key"),
        (F.when(F.col("employee_key").isNotNull(), F.col("employee")) if staff is not None
         else nothing).alias("employee_name"),
        parse_timestamp_strict("order_date", what="order date").alias("order_date"),
        parse_timestamp_lenient("shipped_date").alias("shipped_date"),
        "ship_country")


def sales_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame | None,
                catalog: DataFrame | None, staff: DataFrame | None = None,
                products: DataFrame | None = None, keyed: bool = True) -> DataFrame:
    """Every sold line (distinct, with an order) with all keys and attributes.

    Columns: line_id, order_id, order_date, shipped_date, quantity,
    sales_amount, product_key, product, category, customer (the header's
    text), customer_key, client, client_country, employee_key,
    employee_name, ship_country, year, month.

    Pass only the reference tables that the caller's columns need: without
    ``customers`` or ``catalog`` their columns are null and no lookup runs.

    Plan: lines are de-duplicated (map-side combine first), priced, and
    looked up in the product keys; orders are looked up in the customer
    accounts, de-duplicated and their dates parsed once per order; the two
    sides then meet on ``order_id``.  Each name lookup broadcasts only its
    bounded set of hot keys and salts their rows (see
    :func:`salesmart.operators.lookup.lookup`).  ``products`` may pass a
    precomputed :func:`product_keys` table.

    With ``keyed=False`` the product keys are not built: lines look up only
    their category (the same value the product dimension would give), and
    ``product_key`` is null.  The dashboard needs no more than that.
    """
    priced = sold_lines(lines)
    if catalog is None and products is None:
        keyed = False
        with_products = priced.select("*", F.lit(None).cast("long").alias("product_key"),
                                      F.lit(None).cast("string").alias("category"))
    elif keyed:
        keys = products if products is not None else product_keys(lines, catalog)
        hot_products = hot_keys(keys.select(F.col("product_name").alias("product"), "line_count"),
                                "product", count_col="line_count")
        product_side = keys.select("product_name", "product_key", "category")
    else:
        hot_products = hot_keys(lines, "product")
        cats = catalog_categories(catalog)
        product_side = cats.select(
            "product_name", F.lit(None).cast("long").alias("product_key"),
            F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)).alias("category"))
    if catalog is not None or products is not None:
        with_products = lookup(priced, product_side, "product", "product_name", how="left",
                               hot=hot_products, spread_by=["line_id"])
        if not keyed:
            # Every sold product has a dimension row, so an unmatched name is 'General'.
            with_products = with_products.withColumn(
                "category", F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)))

    orders_out = order_side(orders, customers, staff)

    # Order ids are not hot (a few lines per order); adaptive execution
    # still splits any oversized partition of this join at run time.
    joined = with_products.join(orders_out, "order_id", "inner")
    return joined.select(
        "line_id", "order_id",
        "order_date",
        "shipped_date", "quantity", "sales_amount",
        (F.coalesce(F.col("product_key"), F.lit(UNKNOWN_KEY)).cast("long") if keyed
         else F.col("product_key")).alias("product_key"),
        "product",
        (F.coalesce(F.col("category"), F.lit("Unknown")) if catalog is not None or products is not None
         else F.col("category")).alias("category"),
        "customer", "customer_key", "client", "client_country", "employee_key", "employee_name",
        "ship_country",
        F.year("order_date").alias("year"), month_name("order_date").alias("month"))


def fact_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame,
               catalog: DataFrame, staff: DataFrame | None = None) -> DataFrame:
    """One fact row per sold order line; ``employee_key`` is resolved only with staff."""
    return sales_lines(lines, orders, customers, catalog, staff).select(*FACT_COLUMNS)


def fact_side(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct line with its product key: line_id, order_id, quantity, unit_price, product_key.

    ``products`` is a :func:`product_keys` table.  The key replaces the product's text
    before rows move, and they move by ``order_id`` once: copies are dropped where
    the line then meets its order.
    """
    hot = hot_keys(products.select(F.col("product_name").alias("product"), "line_count"), "product", count_col="line_count")
    keyed = lookup(lines.select("line_id", "order_id", "product", "quantity", "unit_price"),
                   products.select("product_name", "product_key"), "product", "product_name", hot=hot, spread_by=["line_id"])
    return keyed.select("line_id", "order_id", "quantity", "unit_price",
                        F.coalesce("product_key", F.lit(UNKNOWN_KEY)).cast("long").alias("product_key")) \
        .repartition("order_id").distinct()


def fact_orders(orders: DataFrame, customers: DataFrame, staff: DataFrame | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """What a fact takes from its order, once for each distinct header, and the columns to ``keep``.

    The rows carry keys, parsed dates and a digest of the header's texts, not the
    texts, and move by ``order_id`` once.  A present order date that cannot be
    read fails the query, whether or not the order has lines.
    """
    texts = ["customer", "employee", "order_date", "shipped_date", "ship_country"]
    found = lookup(orders.select("order_id", *texts, *keep), customer_lookup(customers).select("company", "customer_key"),
                   "customer", "company", spread_by=["order_id"])
    if staff is not None:
        found = lookup(found, employee_lookup(staff), "employee", "employee_name", null_safe=False, spread_by=["order_id"])
    employee = F.col("employee_key") if staff is not None else F.lit(None)
    return found.select(
        "order_id", parse_timestamp_strict("order_date", what="order date").alias("order_date"),
        parse_timestamp_lenient("shipped_date").alias("shipped_date"),
        F.coalesce("customer_key", F.lit(UNKNOWN_KEY)).cast("long").alias("customer_key"),
        F.coalesce(employee, F.lit(UNKNOWN_KEY)).cast("long").alias("employee_key"),
        # The hash passes over nulls, so it also takes which texts are null.
        F.xxhash64(*texts, *[F.col(c).isNull() for c in texts]).alias("header"), *keep) \
        .repartition("order_id").distinct().drop("header")


def load_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
               staff: DataFrame | None = None) -> DataFrame:
    """The fact rows of a load with the given :func:`product_keys`; each line and order moves once by its order."""
    amount = (F.col("quantity") * clean_currency("unit_price")).cast("decimal(19,4)")
    return fact_side(lines, products).withColumn("sales_amount", amount).join(
        fact_orders(orders, customers, staff), "order_id").select(*FACT_COLUMNS)


def product_first_sale(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each sold product's first and last sale day and its number of orders.

    An order without a date counts among the orders only.
    """
    sold = lines.where(F.col("product").isNotNull()).select("order_id", "product").distinct()
    return sold.join(parse_order_dates(orders), "order_id").groupBy(F.col("product").alias("product_name")).agg(
        F.min("order_date").cast("date").alias("first_sale"), F.max("order_date").cast("date").alias("last_sale"),
        F.count(F.lit(1)).alias("orders"))


# ------------------------------------------------------------ reference SQL
#
# The same rules written as plain SQL (DuckDB dialect) over the exports
# registered as views under their own names.  Tests compare each job with
# its statement; they share the common table expressions below.

# Outer white space as Java's Unicode-aware \s sees it (no-break space included).
SQL_SPACE = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')"


def sql_price(expr: str) -> str:
    stripped = f"replace(replace({expr}, '€', ''), ',', '')"
    return f"CAST({sql_trim(stripped)} AS DECIMAL(19,4))"


def sql_timestamp(expr: str) -> str:
    t = sql_trim(expr)
    slash = ", ".join(f"try_strptime({t}, '{f}')" for f in (
        "%m/%d/%Y", "%m/%d/%Y %H:%M", "%m/%d/%Y %H:%M:%S",
        "%d/%m/%Y", "%d/%m/%Y %H:%M", "%d/%m/%Y %H:%M:%S"))
    iso = f"try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%Y-%m-%d %H:%M:%S')"
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}( \\d{{1,2}}:\\d{{2}}(:\\d{{2}})?)?') "
            f"THEN coalesce({slash}) "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
            f"THEN coalesce({iso}) END")


# Common table expressions: dim_product, custs (company lookup) and sales
# (one row per sold line with every attribute).
SALES_CTE = f"""
WITH lines AS (
  SELECT DISTINCT line_id, order_id, product, quantity, unit_price FROM order_lines
), priced AS (
  SELECT line_id, order_id, product, quantity,
         CAST(quantity * {sql_price('unit_price')} AS DECIMAL(19,4)) AS sales_amount
  FROM lines
), firsts AS (
  SELECT product, min(line_id) AS first_line_id FROM order_lines GROUP BY product
), cats AS (
  SELECT product_name, min(category) AS category FROM product_catalog GROUP BY product_name
), dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_line_id, f.product) AS BIGINT) AS product_key,
         f.product AS product_name, coalesce(c.category, 'General') AS category
  FROM firsts f LEFT JOIN cats c ON f.product IS NOT DISTINCT FROM c.product_name
), cust_ids AS (
  SELECT company, min(customer_id) AS customer_key FROM customer_accounts GROUP BY company
), custs AS (
  SELECT i.company, i.customer_key, a.country AS client_country
  FROM cust_ids i JOIN customer_accounts a ON a.customer_id = i.customer_key
), heads AS (
  SELECT DISTINCT order_id, customer, employee, order_date, shipped_date FROM order_headers
), orders_k AS (
  SELECT h.order_id, h.customer, h.employee,
         CASE WHEN c.customer_key IS NOT NULL THEN h.customer END AS client,
         CAST(coalesce(c.customer_key, -1) AS BIGINT) AS customer_key, c.client_country,
         {sql_timestamp('h.order_date')} AS order_date,
         {sql_timestamp('h.shipped_date')} AS shipped_date
  FROM heads h LEFT JOIN custs c ON h.customer IS NOT DISTINCT FROM c.company
), sales AS (
  SELECT p.line_id, p.order_id, o.order_date, o.shipped_date, p.quantity, p.sales_amount,
         CAST(coalesce(d.product_key, -1) AS BIGINT) AS product_key, p.product,
         coalesce(d.category, 'Unknown') AS category,
         o.customer, o.employee, o.customer_key, o.client, o.client_country,
         CAST(-1 AS BIGINT) AS employee_key,
         CAST(year(o.order_date) AS INTEGER) AS year, monthname(o.order_date) AS month
  FROM priced p JOIN orders_k o ON p.order_id = o.order_id
  LEFT JOIN dim_product d ON p.product IS NOT DISTINCT FROM d.product_name
)
"""

FACT_SALES_SQL = SALES_CTE + """
SELECT order_id, order_date, shipped_date, quantity, sales_amount,
       product_key, customer_key, employee_key FROM sales
"""

DIM_PRODUCT_SQL = SALES_CTE + "SELECT product_key, product_name, category FROM dim_product"

DIM_CUSTOMER_SQL = """
SELECT customer_id AS customer_key, company, country FROM customer_accounts
"""

DIM_CUSTOMER_CITY_SQL = """
SELECT customer_id AS customer_key, company, country, city FROM customer_accounts
"""

DIM_EMPLOYEE_SQL = """
SELECT employee_id AS employee_key, concat_ws(' ', first_name, last_name) AS employee_name, job_title
FROM staff
"""

DISTINCT_PRODUCTS_SQL = """
SELECT product AS product_name, min(line_id) AS first_line_id FROM order_lines GROUP BY product
"""

MATCH_CATALOG_SQL = """
WITH sold AS (SELECT DISTINCT product FROM order_lines),
cats AS (SELECT product_name, min(category) AS category FROM product_catalog GROUP BY product_name)
SELECT s.product AS product_name, c.category
FROM sold s LEFT JOIN cats c ON s.product IS NOT DISTINCT FROM c.product_name
"""

CLEAN_LINE_PRICES_SQL = f"""
SELECT DISTINCT line_id, {sql_price('unit_price')} AS unit_price FROM order_lines
"""

LINES_WITH_ORDERS_SQL = """
WITH lines AS (SELECT DISTINCT line_id, order_id, product, quantity, unit_price FROM order_lines),
heads AS (SELECT DISTINCT order_id, customer, employee, order_date, shipped_date FROM order_headers)
SELECT l.line_id, l.order_id, l.product, l.quantity, l.unit_price,
       h.customer, h.employee, h.order_date, h.shipped_date
FROM lines l JOIN heads h ON l.order_id = h.order_id
"""

ORPHAN_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, order_id, product, quantity, unit_price FROM order_lines)
SELECT line_id, order_id, product, quantity,
       CAST(quantity * {sql_price('unit_price')} AS DECIMAL(19,4)) AS amount
FROM lines WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT DISTINCT order_id, {sql_timestamp('order_date')} AS order_date,
       {sql_timestamp('shipped_date')} AS shipped_date
FROM order_headers
"""
