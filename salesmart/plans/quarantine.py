"""A warehouse load that sets faulty order lines aside instead of failing on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import try_clean_currency, unreadable_date
from salesmart.operators.lookup import lookup
from salesmart.operators.materialize import materialize
from salesmart.plans import star
from salesmart.plans.etl import FACT_PARTITION
from salesmart.sources.exports import Exports
from salesmart.sources.warehouse import read_table, write_load

QUARANTINE_TABLE = "quarantined_lines"
ODD_PRICE_FACTOR = 10


def usual_prices(priced: DataFrame) -> DataFrame:
    """The median price of each ``product``: the least that at least half of its lines don't exceed.

    Lines are counted by price first, so a window holds a product's different prices, never its lines.
    """
    counts = priced.where("product IS NOT NULL AND price IS NOT NULL").groupBy("product", "price").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product")
    upto = F.sum("n").over(product.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("product", "price", upto.alias("upto"), F.sum("n").over(product).alias("all")).where(
        "upto * 2 >= all").groupBy(F.col("product").alias("priced_product")).agg(F.min("price").alias("usual_price"))


def judged_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct line with its fact columns and the first ``reason`` to set it aside, or null.

    ``no_order``: its order is missing.  ``bad_price``: the price doesn't read.
    ``bad_date``: the order's date doesn't read.  ``odd_price``: the price is more
    than ten times the product's usual one, as when a decimal comma was read as a thousands mark.
    """
    dated = orders.withColumn("bad_date", F.coalesce(unreadable_date("order_date"), F.lit(False))).withColumn(
        "order_date", F.when(~F.col("bad_date"), F.col("order_date")))
    heads = star.fact_orders(dated, customers, keep=("bad_date",)).withColumn(
        "bad_date", F.max("bad_date").over(Window.partitionBy("order_id")))
    priced = materialize(star.fact_side(lines, products).withColumn("price", try_clean_currency("unit_price")).join(
        heads, "order_id", "left"))
    # Headers with one id are copies, so each line stands here once.
    counted = priced.select("line_id", F.col("product_key").alias("product"), "price")
    named = products.where("product_name IS NOT NULL").select(F.col("product_key").alias("priced_product"))
    usual = usual_prices(counted).join(named, "priced_product", "left_semi")
    reason = (F.when(F.col("bad_date").isNull(), "no_order")
              .when(F.col("unit_price").isNotNull() & F.col("price").isNull(), "bad_price")
              .when(F.col("bad_date"), "bad_date")
              .when(F.col("price") > F.col("usual_price") * ODD_PRICE_FACTOR, "odd_price"))
    return lookup(priced, usual, "product_key", "priced_product", null_safe=False, spread_by=["line_id"]).select(
        "*", reason.alias("reason"), (F.col("quantity") * F.col("price")).cast("decimal(19,4)").alias("sales_amount"))


def quarantine_load(spark: SparkSession, exports: Exports, warehouse: str) -> tuple[str, DataFrame]:
    """Refresh the warehouse without faulty lines; returns the load's id and the lines set aside.

    The dimensions are those of a load of all lines.  The lines set aside are a
    table of the same load, so all four tables are replaced together.
    """
    readable = exports.order_lines.withColumn("unit_price", F.when(try_clean_currency("unit_price").isNotNull(), F.col("unit_price")))
    keys = materialize(star.product_keys(readable, exports.product_catalog))
    judged = materialize(judged_lines(exports.order_lines, exports.order_headers, exports.customer_accounts, keys))
    tables = {
        "dim_product": keys.select("product_key", "product_name", "category"),
        "dim_customer": star.dim_customer(exports.customer_accounts),
        "fact_sales": judged.where("reason IS NULL").select(*star.FACT_COLUMNS, F.year("order_date").alias(FACT_PARTITION)),
        QUARANTINE_TABLE: judged.where("reason IS NOT NULL").select(
            "line_id", "order_id", "reason", "unit_price", "usual_price", "sales_amount").distinct(),
    }
    load_id = write_load(spark, warehouse, tables, partition_by={"fact_sales": [FACT_PARTITION]})
    return load_id, read_table(spark, warehouse, QUARANTINE_TABLE, load_id)


# ------------------------------------------------------------ reference SQL

QUARANTINE_LOAD_SQL = f"""
WITH priced AS (SELECT DISTINCT line_id, order_id, product, quantity, unit_price, TRY_{star.sql_price('unit_price')} AS price
                FROM order_lines),
usual AS (SELECT product, quantile_disc(price, 0.5) AS usual_price FROM priced WHERE product IS NOT NULL GROUP BY product),
heads AS (SELECT DISTINCT order_id, {star.sql_trim('order_date')} <> '' AND {star.sql_timestamp('order_date')} IS NULL AS bad_date
          FROM order_headers),
judged AS (SELECT p.line_id, p.order_id,
                  CASE WHEN h.order_id IS NULL THEN 'no_order' WHEN p.unit_price IS NOT NULL AND p.price IS NULL THEN 'bad_price'
                       WHEN h.bad_date THEN 'bad_date' WHEN p.price > 10 * u.usual_price THEN 'odd_price' END AS reason,
                  p.unit_price, u.usual_price, CAST(p.quantity * p.price AS DECIMAL(19,4)) AS sales_amount
           FROM priced p LEFT JOIN heads h USING (order_id) LEFT JOIN usual u ON u.product = p.product)
SELECT * FROM judged WHERE reason IS NOT NULL
"""
