"""The order desk's raw exports, as Spark reads them.

Each export is one Parquet table ``<folder>/<name>.parquet``.  Column names
are read with outer white space removed, as desktop exports sometimes pad
their headers.  Reading is lazy: Catalyst prunes the columns a job does not
use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.cleaning import trim_headers
from salesmart.sources.csv import read_csv_columns

EXPORT_NAMES = ("order_lines", "order_headers", "customer_accounts", "product_catalog", "staff")

#: The columns that the warehouse load takes from the desk's own CSV exports: name, header and type.
CSV_COLUMNS = {
    "order_lines": {"line_id": ("ID", "long"), "order_id": ("Order ID", "long"), "product": ("Product", "string"),
                    "quantity": ("Quantity", "int"), "unit_price": ("Unit Price", "string")},
    "order_headers": {"order_id": ("Order ID", "long"), "employee": ("Employee", "string"),
                      "customer": ("Customer", "string"), "order_date": ("Order Date", "string"),
                      "shipped_date": ("Shipped Date", "string"), "ship_country": ("Ship Country/Region", "string")},
    "customer_accounts": {"customer_id": ("ID", "long"), "company": ("Company", "string"),
                          "country": ("Country/Region", "string")},
    "product_catalog": {"product_name": ("Product Name", "string"), "category": ("Category", "string")},
}
#: Of these, the ones whose absence changes no warehouse table.
_UNUSED_BY_LOAD = frozenset({"employee", "ship_country"})


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One export table, with trimmed column names."""
    return trim_headers(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


@dataclass(frozen=True)
class Exports:
    """The five raw exports a warehouse load reads."""

    order_lines: DataFrame
    order_headers: DataFrame
    customer_accounts: DataFrame
    product_catalog: DataFrame
    staff: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, with_staff: bool = True) -> "Exports":
        return cls(
            order_lines=read_export(spark, folder, "order_lines"),
            order_headers=read_export(spark, folder, "order_headers"),
            customer_accounts=read_export(spark, folder, "customer_accounts"),
            product_catalog=read_export(spark, folder, "product_catalog"),
            staff=read_export(spark, folder, "staff") if with_staff else None,
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> "Exports":
        """The order desk's CSV exports, one folder or file ``<folder>/<name>.csv`` each, bound by their headers."""
        return cls(**{name: read_csv_columns(spark, f"{folder.rstrip('/')}/{name}.csv", columns, _UNUSED_BY_LOAD)
                      for name, columns in CSV_COLUMNS.items()})
