"""Demonstration data: repeatable draws, exact text edits."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from salesmart.plans.augment import DEMO_COUNTRIES, modernize_years, reassign_countries


def test_years_move_and_text_keeps_its_form(spark):
    rows = [(1, "01/15/1996"), (2, "2/29/2024 9:30"), (3, "29/2/2024"), (4, "2024-02-29 10:29:00"),
            (5, None), (6, "12/31/2007 23:59:59"), (1, "01/15/1996")]
    df = spark.createDataFrame(rows, "order_id long, order_date string")
    out = {r.order_id: r.order_date for r in modernize_years(df).collect()}
    assert out[5] is None
    assert out[1][:6] == "01/15/" and out[1][6:] in {"2023", "2024", "2025"}
    assert out[6].startswith("12/31/") and out[6].endswith(" 23:59:59")
    for key in (2, 3, 4):
        year = [p for p in out[key].replace("/", " ").replace("-", " ").split() if len(p) == 4][0]
        if year != "2024":
            assert "29" not in out[key].split(" ")[0].replace("-", "/").split("/")


def test_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("customer_id"), F.lit("x").alias("country"))
    a = sorted(reassign_countries(df.repartition(1)).collect())
    b = sorted(reassign_countries(df.repartition(7)).collect())
    assert a == b


def test_countries_are_uniform(spark):
    df = spark.range(0, 50000).select(F.col("id").alias("customer_id"), F.lit(None).cast("string").alias("country"))
    counts = Counter(r.country for r in reassign_countries(df).collect())
    assert set(counts) == set(DEMO_COUNTRIES)
    assert all(abs(n / 50000 - 0.125) < 0.01 for n in counts.values())
