"""Reports for planning: which clients are loyal, why revenue changed, and how much to restock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import lookup
from salesmart.operators.materialize import materialize
from salesmart.operators.numbering import number_rows
from salesmart.plans.star import SALES_CTE, parse_order_dates

SCORES = 5
_TOTAL = "decimal(38,4)"


def customer_segments(view: DataFrame) -> DataFrame:
    """Each client's last order, number of orders and revenue, with a score from 1 (worst) to 5 for each.

    A score tells which fifth of the clients are strictly worse, so equal clients
    share it.  Clients without a dated order are the least recent.
    """
    # One row an order first: a client's distinct orders are then counted without a set for each client.
    orders = view.where("client IS NOT NULL").groupBy("client", "order_id").agg(
        F.max("order_date").alias("at"), F.sum("sales_amount").alias("amount"))
    clients = materialize(orders.groupBy("client").agg(
        F.max("at").cast("date").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(_TOTAL).alias("revenue")))
    n = clients.count()
    scored = clients
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        first = number_rows(clients.select(value, "client"), [value, "client"], "place").groupBy(F.col(value).alias("of")).agg(
            F.floor((F.min("place") - 1) * SCORES / F.lit(max(n, 1)) + 1).cast("int").alias(score))
        # Very many clients may have a single order.
        scored = lookup(scored, first, value, "of", spread_by=["client"])
    return scored.select("client", "last_order", "orders", "revenue", "recency_score", "frequency_score", "revenue_score")


def revenue_changes(sales: DataFrame) -> DataFrame:
    """What made each category's revenue differ from the year before: products that came or went, quantities, prices.

    A product sold in both years changes revenue by the quantity it gained at its
    old mean price, and by what its new revenue differs from the new quantity at
    that price.  The four parts add up to the difference.
    """
    yearly = materialize(sales.where("year IS NOT NULL").groupBy("category", "product", "year").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("q"), F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(_TOTAL).alias("r")))
    years = yearly.agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
    none, nil = F.lit(0).cast("long"), F.lit(0).cast(_TOTAL)

    def as_year(year: Column, now: bool) -> Column:
        return F.struct(year.alias("year"), *[
            (F.col(c) if now == current else zero).alias(name)
            for name, c, zero, current in (("q", "q", none, True), ("r", "r", nil, True), ("q0", "q", none, False), ("r0", "r", nil, False))])

    # Each year's sales count once as they are and once as the next year's past, so the years need no join.
    both = yearly.select("category", "product", F.inline(F.array(as_year(F.col("year"), True), as_year(F.col("year") + 1, False)))) \
        .groupBy("category", "product", "year").agg(*[F.sum(c).alias(c) for c in ("q", "r", "q0", "r0")]) \
        .where((F.col("year") > F.lit(years["first"])) & (F.col("year") <= F.lit(years["last"])))
    new, gone = F.col("q0") == 0, (F.col("q0") != 0) & (F.col("q") == 0)
    price = F.col("r0").cast("double") / F.col("q0")
    kept = ~new & ~gone

    def part(which: Column, value: Column, name: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0)).cast(kind).alias(name)

    return both.groupBy("category", "year").agg(
        F.sum("r0").cast(_TOTAL).alias("previous_revenue"),
        part(new, F.col("r") - F.col("r0"), "new_products", _TOTAL),
        part(gone, F.col("r") - F.col("r0"), "dropped_products", _TOTAL),
        part(kept, (F.col("q") - F.col("q0")) * price, "quantity_effect", "double"),
        part(kept, F.col("r").cast("double") - F.col("q") * price, "price_effect", "double"),
        F.sum("r").cast(_TOTAL).alias("revenue"))


def demand_forecast(lines: DataFrame, orders: DataFrame, past: int = 3, ahead: int = 3, window: int = 12) -> DataFrame:
    """How much of each product will be ordered in the coming months, with a trial on the latest ones.

    The forecast is the product's monthly mean over the ``window`` months before,
    fewer where the data start later.  For the ``past`` months, which show how good it is,
    that window ends before the first of them.
    """
    dated = parse_order_dates(orders).where("order_date IS NOT NULL").select(
        "order_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("at"))
    sold = materialize(lines.where("product IS NOT NULL").select("line_id", "order_id", "product", "quantity").distinct()
                       .join(dated, "order_id").groupBy("product", "at").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("sold")))
    span = sold.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0

    def mean_before(month: int) -> Column:
        months = max(1, min(window, month - first))
        total = F.sum(F.when((F.col("at") < month) & (F.col("at") >= month - months), F.col("sold")))
        return F.greatest(F.coalesce(total / F.lit(months), F.lit(0)).cast("double"), F.lit(0.0))

    def ordered_in(month: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("at") == month, F.col("sold"))), F.lit(0)).cast("long")

    months = range(last - past + 1, last + ahead + 1)
    per_product = sold.groupBy(F.col("product").alias("product_name")).agg(
        mean_before(last - past + 1).alias("tried"), mean_before(last + 1).alias("expected"),
        *[ordered_in(m).alias(f"_{m}") for m in months if m <= last])
    return per_product.select("product_name", F.inline(F.array(*[F.struct(
        F.make_date(F.lit(m // 12), F.lit(m % 12 + 1), F.lit(1)).alias("month"),
        (F.col(f"_{m}") if m <= last else F.lit(None).cast("long")).alias("sold"),
        F.col("tried" if m <= last else "expected").alias("expected")) for m in months])))


# ------------------------------------------------------------ reference SQL

CUSTOMER_SEGMENTS_SQL = SALES_CTE + """
, clients AS (SELECT client, CAST(max(order_date) AS DATE) AS last_order, count(DISTINCT order_id) AS orders,
                     CAST(sum(sales_amount) AS DECIMAL(38,4)) AS revenue
              FROM sales WHERE client IS NOT NULL GROUP BY client)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM clients
"""

REVENUE_CHANGES_SQL = SALES_CTE + """
, yearly AS (SELECT category, product, year, sum(quantity) AS q, sum(sales_amount) AS r
             FROM sales WHERE year IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT category, product, y.year + later.n AS year FROM yearly y, (VALUES (0), (1)) later(n)
          WHERE y.year + later.n BETWEEN (SELECT min(year) + 1 FROM yearly) AND (SELECT max(year) FROM yearly)),
both_years AS (SELECT s.category, s.year, coalesce(a.q, 0) AS q, coalesce(a.r, 0) AS r, coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0
               FROM years s
               LEFT JOIN yearly a ON a.category = s.category AND a.product IS NOT DISTINCT FROM s.product AND a.year = s.year
               LEFT JOIN yearly b ON b.category = s.category AND b.product IS NOT DISTINCT FROM s.product AND b.year = s.year - 1)
SELECT category, CAST(year AS INTEGER) AS year, sum(r0) AS previous_revenue,
       coalesce(sum(r - r0) FILTER (WHERE q0 = 0), 0) AS new_products,
       coalesce(sum(r - r0) FILTER (WHERE q0 <> 0 AND q = 0), 0) AS dropped_products,
       coalesce(sum((q - q0) * (r0::DOUBLE / q0)) FILTER (WHERE q0 <> 0 AND q <> 0), 0) AS quantity_effect,
       coalesce(sum(r::DOUBLE - q * (r0::DOUBLE / q0)) FILTER (WHERE q0 <> 0 AND q <> 0), 0) AS price_effect,
       sum(r) AS revenue
FROM both_years GROUP BY ALL
"""
