"""Reports served from the stored warehouse instead of the raw exports.

A report is pinned to one load: all its tables come from there, even if a
newer load is committed while it runs.  Facts are stored by order year, so a
report on one year reads that year's files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import products, sales
from salesmart.plans.etl import FACT_PARTITION
from salesmart.sources.warehouse import current_load, read_table


def stored_sales_view(spark: SparkSession, warehouse: str, load_id: str | None = None,
                      year: int | None = None) -> DataFrame:
    """The dashboard's wide view over one load (the newest by default), of one order year or all."""
    load_id = load_id or current_load(spark, warehouse)
    fact = read_table(spark, warehouse, "fact_sales", load_id)
    if year is not None:
        fact = fact.where(F.col(FACT_PARTITION) == int(year))
    return sales.sales_view_from_star(fact.drop(FACT_PARTITION), read_table(spark, warehouse, "dim_product", load_id),
                                      read_table(spark, warehouse, "dim_customer", load_id))


def warehouse_dashboard(spark: SparkSession, warehouse: str, load_id: str | None = None, year: int | None = None,
                        month: str | None = None, country: str | None = None) -> DataFrame:
    """All dashboard panels for one selection, from the stored tables of one load."""
    return sales.dashboard(stored_sales_view(spark, warehouse, load_id, year), year=year, month=month, country=country)


def warehouse_product_report(spark: SparkSession, warehouse: str, load_id: str | None = None) -> DataFrame:
    """The product matrix report from the stored tables of one load."""
    load_id = load_id or current_load(spark, warehouse)
    return products.product_report(products.product_lines_from_star(
        read_table(spark, warehouse, "fact_sales", load_id), read_table(spark, warehouse, "dim_product", load_id)))
