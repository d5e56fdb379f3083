"""How orders are put together and how long they take: baskets and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import parse_timestamp_lenient, parse_timestamp_strict
from salesmart.operators.lookup import lookup
from salesmart.operators.materialize import materialize
from salesmart.plans.star import sql_timestamp


def bought_together(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each pair of products that share an order: in how many, and how that compares with chance.

    ``lift`` is the number of orders with both products over the number expected
    if products were ordered independently.  Pairs are formed inside each order
    and counted before they move, so a product on a tenth of all lines costs one
    counter in each task.
    """
    bought = materialize(lines.where("product IS NOT NULL").select("order_id", "product").distinct().join(
        orders.select("order_id").distinct(), "order_id", "left_semi"))
    pairs = (bought.groupBy("order_id").agg(F.sort_array(F.collect_list("product")).alias("basket"))
             .where(F.size("basket") > 1)
             .select("basket", F.posexplode("basket").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    sold = bought.groupBy("product").agg(F.count(F.lit(1)).alias("sold_in"))
    n = bought.agg(F.count_distinct("order_id")).scalar()
    for side in ("product_a", "product_b"):  # the most popular product is in very many pairs
        pairs = lookup(pairs, sold.select(F.col("product").alias("name"), F.col("sold_in").alias(f"{side}_in")),
                       side, "name", null_safe=False, spread_by=["product_a", "product_b"])
    return pairs.select("product_a", "product_b", "orders", (
        F.col("orders").cast("double") * n / (F.col("product_a_in").cast("double") * F.col("product_b_in"))).alias("lift"))


def delivery_times(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from order to shipping for each shipper and order month: the median and the ninth decile.

    Orders are counted by their number of days, and the counts' running sums
    give exact quantiles: no group's orders are gathered.  Orders shipped before
    they were placed are counted apart.  Orders without lines, shipper or either
    date are left out.
    """
    heads = orders.select("order_id", "ship_via", "order_date", "shipped_date").distinct().join(
        lines.select("order_id").distinct(), "order_id", "left_semi")
    dated = heads.select("ship_via", parse_timestamp_strict("order_date", what="order date").alias("ordered"),
                         parse_timestamp_lenient("shipped_date").alias("shipped")).where(
        "ship_via IS NOT NULL AND ordered IS NOT NULL AND shipped IS NOT NULL")
    groups = ["ship_via", "year", "month"]
    by_days = dated.groupBy("ship_via", F.year("ordered").alias("year"), F.month("ordered").alias("month"),
                            F.datediff(F.to_date("shipped"), F.to_date("ordered")).alias("days")).agg(
        F.count(F.lit(1)).alias("n"))
    # One row for each number of days.
    valid = F.when(F.col("days") >= 0, F.col("n")).otherwise(0)
    group = Window.partitionBy(*groups)
    running = by_days.select(*groups, "days", "n", F.sum(valid).over(group).alias("valid"), F.sum(valid).over(
        group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))

    def within(tenths: int) -> Column:
        return F.min(F.when((F.col("days") >= 0) & (F.col("upto") * 10 >= F.col("valid") * tenths), F.col("days")))

    return running.groupBy(*groups).agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("days") < 0, F.col("n"))), F.lit(0)).alias("before_order"),
        within(5).alias("median_days"), within(9).alias("p90_days"))


# ------------------------------------------------------------ reference SQL

BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT order_id, product FROM order_lines
                WHERE product IS NOT NULL AND order_id IN (SELECT order_id FROM order_headers)),
sold AS (SELECT product, count(*) AS n FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM bought) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product < b.product
JOIN sold x ON x.product = a.product JOIN sold y ON y.product = b.product
GROUP BY a.product, b.product
"""

DELIVERY_TIMES_SQL = f"""
WITH heads AS (SELECT DISTINCT order_id, ship_via, CAST({sql_timestamp('order_date')} AS DATE) AS ordered,
                      CAST({sql_timestamp('shipped_date')} AS DATE) AS shipped
               FROM order_headers WHERE order_id IN (SELECT order_id FROM order_lines)),
timed AS (SELECT ship_via, year(ordered) AS year, month(ordered) AS month, shipped - ordered AS days FROM heads
          WHERE ship_via IS NOT NULL AND ordered IS NOT NULL AND shipped IS NOT NULL)
SELECT ship_via, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS orders,
       count(*) FILTER (WHERE days < 0) AS before_order,
       CAST(quantile_disc(days, 0.5) FILTER (WHERE days >= 0) AS INTEGER) AS median_days,
       CAST(quantile_disc(days, 0.9) FILTER (WHERE days >= 0) AS INTEGER) AS p90_days
FROM timed GROUP BY ALL
"""
