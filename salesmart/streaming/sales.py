"""Structured Streaming versions of the fact load, the KPIs and the trend.

Order lines arrive as a stream (in export order); orders, customer
accounts and the catalogue are read whole.  Every query:

* drops repeated lines with streaming de-duplication on ``line_id`` (state
  in the checkpoint, so a copy in a later batch is still recognised);
* joins each batch to the order side prepared once per run (customer
  lookup, parsed dates), materialised so batches do not recompute it;
* writes through :mod:`salesmart.streaming.epochs`, so a restart neither
  loses a batch nor writes one twice.

Running totals live in Spark's state store (RocksDB when configured):
order totals for the KPIs, revenue per timestamp for the trend.  Late
lines of old orders simply update those keys; nothing is dropped, so no
watermark is set and the state grows with the number of orders and
timestamps, not with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.cleaning import clean_currency, trim_headers
from salesmart.operators.materialize import materialize
from salesmart.operators.numbering import number_rows
from salesmart.plans import sales as dash
from salesmart.plans import star
from salesmart.streaming.epochs import EpochStore, exactly_once, latest

LINE_COLUMNS = ["line_id", "order_id", "product", "quantity", "unit_price"]


def read_line_stream(spark: SparkSession, path: str, schema: StructType,
                     files_per_batch: int | None = None) -> DataFrame:
    """Order lines as a file stream (Parquet files under ``path``).

    ``schema`` has the column names as the files spell them; the stream's names
    have no outer white space.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return trim_headers(reader.parquet(path))


def prepared_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The order side of every sold line (:func:`salesmart.plans.star.order_side`),
    computed once per run and stored, so micro-batches only read it."""
    return materialize(star.order_side(orders, customers))


def _sold(stream: DataFrame, order_side: DataFrame) -> DataFrame:
    """Distinct streamed lines with an order, priced and with order attributes."""
    distinct = stream.select(*LINE_COLUMNS).dropDuplicates(["line_id"])
    priced = distinct.withColumn(
        "sales_amount",
        (F.col("quantity") * clean_currency("unit_price")).cast("decimal(19,4)"))
    return priced.join(order_side, "order_id", "inner")


# ----------------------------------------------------------------- facts

_DIM_SCHEMA = "product_key long, product_name string, category string, first_line_id long"
_FACT_SCHEMA = ("line_id long, order_id long, order_date timestamp_ntz, shipped_date timestamp_ntz, "
                "quantity int, sales_amount decimal(19,4), product_key long, customer_key long, "
                "employee_key long")


def stream_fact_sales(spark: SparkSession, stream: DataFrame, orders: DataFrame,
                      customers: DataFrame, catalog: DataFrame, root: str,
                      checkpoint: str):
    """Start the fact load: append facts, extend dim_product with new names.

    A product first seen in a batch gets the next free keys, in order of its
    first line, so keys follow first appearance when lines arrive in export
    order.  Lines without an order are not written but their products are
    keyed.  Returns the running ``StreamingQuery``.
    """
    store = EpochStore(spark, root)
    order_side = prepared_orders(orders, customers)
    cats = star.catalog_categories(catalog)

    def handle(batch: DataFrame, epoch: int) -> dict[str, DataFrame]:
        lines = materialize(batch)
        known = store.read("dim_product", _DIM_SCHEMA, before=epoch)
        firsts = lines.groupBy("product").agg(F.min("line_id").alias("first_line_id"))
        new = firsts.join(known, firsts["product"].eqNullSafe(known["product_name"]), "left_anti")
        base = known.agg(F.coalesce(F.max("product_key"), F.lit(0)).alias("m")).first()["m"]
        new = new.join(cats, new["product"].eqNullSafe(cats["product_name"]), "left").select(
            F.col("product").alias("product_name"),
            F.coalesce(cats["category"], F.lit(star.DEFAULT_CATEGORY)).alias("category"),
            "first_line_id")
        numbered = number_rows(new, ["first_line_id", "product_name"], "_n")
        added = materialize(numbered.select(
            (F.col("_n") + F.lit(base)).alias("product_key"), "product_name", "category",
            "first_line_id"))
        keys = known.drop("epoch").unionByName(added)
        # Repeated lines were already dropped by the stream's de-duplication.
        facts = (lines.join(order_side, "order_id", "inner")
                 .join(keys.select("product_name", "product_key"),
                       F.col("product").eqNullSafe(F.col("product_name")), "left")
                 .select("line_id", "order_id", "order_date",
                         "shipped_date",
                         "quantity", (F.col("quantity") * clean_currency("unit_price"))
                         .cast("decimal(19,4)").alias("sales_amount"),
                         F.coalesce("product_key", F.lit(star.UNKNOWN_KEY)).alias("product_key"),
                         "customer_key", F.lit(star.UNKNOWN_KEY).cast("long").alias("employee_key")))
        return {"dim_product": added, "fact_sales": facts}

    distinct = stream.select(*LINE_COLUMNS).dropDuplicates(["line_id"])
    return (distinct.writeStream.foreachBatch(exactly_once(store, handle))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The committed fact rows of a streamed load."""
    return EpochStore(spark, root).read("fact_sales", _FACT_SCHEMA).select(*star.FACT_COLUMNS)


def read_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The committed product dimension of a streamed load."""
    return EpochStore(spark, root).read("dim_product", _DIM_SCHEMA) \
        .select("product_key", "product_name", "category")


# ------------------------------------------------------------------ KPIs

_TOTALS_SCHEMA = "order_id long, total decimal(38,4)"


def running_order_totals(stream: DataFrame, order_side: DataFrame) -> DataFrame:
    """Each order's total so far, as a streaming aggregate (null if no line has an amount)."""
    return _sold(stream, order_side).groupBy("order_id").agg(
        F.sum("sales_amount").cast("decimal(38,4)").alias("total"))


def stream_order_totals(spark: SparkSession, stream: DataFrame, orders: DataFrame,
                        customers: DataFrame, root: str, checkpoint: str):
    """Start keeping every order's total current; the KPIs follow from the totals.

    Each order's total lives in Spark's state store.  A batch commits the new
    totals of the orders that it touched, so it costs in proportion to its own
    lines, and a late line of an old order moves that order across the
    high-value threshold either way.
    """
    store = EpochStore(spark, root)
    totals = running_order_totals(stream, prepared_orders(orders, customers))

    def handle(batch: DataFrame, epoch: int) -> dict[str, DataFrame]:
        return {"order_totals": batch.select("order_id", "total")}

    return (totals.writeStream.outputMode("update").foreachBatch(exactly_once(store, handle))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_sales_kpis(spark: SparkSession, root: str, tax_rate=dash.TAX_RATE,
                    threshold=dash.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The KPIs as they stand, from the latest committed total of every order."""
    points = EpochStore(spark, root).read("order_totals", _TOTALS_SCHEMA)
    return dash.kpis_of_totals(latest(points, ["order_id"], "total"), threshold, tax_rate)


# ----------------------------------------------------------------- trend

def stream_revenue_trend(spark: SparkSession, stream: DataFrame, orders: DataFrame,
                         customers: DataFrame, root: str, checkpoint: str):
    """Start keeping revenue per order timestamp current; late lines update old points."""
    store = EpochStore(spark, root)
    order_side = prepared_orders(orders, customers)
    trend = (_sold(stream, order_side).where(F.col("order_date").isNotNull())
             .groupBy("order_date").agg(F.sum("sales_amount").cast("decimal(38,4)").alias("revenue")))

    def handle(batch: DataFrame, epoch: int) -> dict[str, DataFrame]:
        return {"trend": batch.select("order_date", "revenue")}

    return (trend.writeStream.outputMode("update").foreachBatch(exactly_once(store, handle))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """The trend from the latest committed value of every timestamp."""
    points = EpochStore(spark, root).read("trend", "order_date timestamp_ntz, revenue decimal(38,4)")
    return latest(points, ["order_date"], "revenue").orderBy("order_date")
