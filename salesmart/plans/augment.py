"""Demonstration data: modern order years and re-drawn customer countries.

Both jobs are map-only (no shuffle) and repeatable: every draw comes from
a seeded hash of the row's key (:mod:`salesmart.functions.draws`), so the
same seed gives the same output under any partitioning.  They write new
copies and never touch the input exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.cleaning import parse_timestamp_lenient
from salesmart.functions.draws import draw_choice
from salesmart.sources.csv import write_csv

DEFAULT_SEED = 42
# The years order dates are moved into.
MODERN_YEARS = (2023, 2024, 2025)
# The eight countries customers are re-drawn from.
DEMO_COUNTRIES = ("USA", "UK", "France", "Germany", "Canada", "Brazil", "Japan", "Australia")

# A standalone four-digit number starting with 19 or 20.
_YEAR = r"\b(?:19|20)\d{2}\b"


def _leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def modernize_years(df: DataFrame, column: str = "order_date", key: str = "order_id",
                    years: Sequence[int] = MODERN_YEARS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace every year in the date text with one drawn year per row.

    The rest of the text keeps its form.  A 29 February moved into a common
    year becomes 28 February; null stays null.
    """
    year = draw_choice(key, list(years), seed, column)
    text = F.col(column)
    replaced = F.regexp_replace(text, _YEAR, year.cast("string"))
    original = parse_timestamp_lenient(text)
    to_28th = ((F.month(original) == 2) & (F.dayofmonth(original) == 29) & ~_leap(year))
    # The day field of 29 February in each form: M/d/yyyy, d/M/yyyy, ISO.
    fixed = F.regexp_replace(replaced, r"^(\s*0?2/)29(/)", "$128$2")
    fixed = F.regexp_replace(fixed, r"^(\s*)29(/0?2/)", "$128$2")
    fixed = F.regexp_replace(fixed, r"(\d{4}-0?2-)29\b", "$128")
    return df.withColumn(column, F.when(text.isNull(), None)
                         .when(to_28th, fixed).otherwise(replaced))


def reassign_countries(df: DataFrame, column: str = "country", key: str = "customer_id",
                       countries: Sequence[str] = DEMO_COUNTRIES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace the country with a uniform draw among ``countries``."""
    return df.withColumn(column, draw_choice(key, list(countries), seed, column))


def augment_sources(spark: SparkSession, orders: DataFrame, customers: DataFrame, out_root: str,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Write modernised orders and re-drawn customers as new headed CSV folders.

    Returns the orders' (order_id, order_date) as written, one row per input
    row, repeats included.  ``out_root`` must not exist yet.
    """
    new_orders = modernize_years(orders, seed=seed)
    new_customers = reassign_countries(customers, seed=seed)
    write_csv(new_orders, f"{out_root.rstrip('/')}/order_headers")
    write_csv(new_customers, f"{out_root.rstrip('/')}/customer_accounts")
    from salesmart.sources.csv import read_csv
    return read_csv(spark, f"{out_root.rstrip('/')}/order_headers", orders.schema) \
        .select("order_id", "order_date")


# ------------------------------------------------------------ reference SQL

REASSIGN_COUNTRIES_SQL = f"""
SELECT customer_id,
       {list(DEMO_COUNTRIES)}[CAST(('0x' || substr(md5('{DEFAULT_SEED}:country:' || customer_id), 1, 8))::BIGINT % 8
                                   AS INTEGER) + 1] AS country
FROM customer_accounts
"""
