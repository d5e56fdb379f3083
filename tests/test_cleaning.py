"""Price and date text rules, on invented values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from salesmart.functions.cleaning import (clean_currency, parse_timestamp_lenient,
                                          parse_timestamp_strict, trim_headers)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr("t")).collect()]


def test_currency_rule(spark):
    values = ["14", "3.5", "13.50 €", "1,234.50 €", " 7.25 €", " 12 ", "12,50 €", None]
    assert _one(spark, values, clean_currency) == [
        Decimal("14.0000"), Decimal("3.5000"), Decimal("13.5000"), Decimal("1234.5000"),
        Decimal("7.2500"), Decimal("12.0000"), Decimal("1250.0000"), None]


@pytest.mark.parametrize("bad", ["$5", "inf", "nan", "", "twelve"])
def test_unreadable_price_fails(spark, bad):
    with pytest.raises((PySparkException, Py4JJavaError)):
        _one(spark, [bad], clean_currency)


def test_date_forms(spark):
    values = ["01/15/2024", "1/2/2024 9:30", "1/1/2023 0:00:00", "13/2/2024", "2024-03-10 02:30:00",
              "2024-03-10", " 2/29/2024 ", "29/2/2023", "1/2/24", "soon", "  ", None]
    got = _one(spark, values, parse_timestamp_lenient)
    assert got == [dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 2, 9, 30), dt.datetime(2023, 1, 1),
                   dt.datetime(2024, 2, 13), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10),
                   dt.datetime(2024, 2, 29), None, None, None, None, None]


def test_strict_date_fails_on_present_junk(spark):
    assert _one(spark, ["  ", None, "2/3/2024"], parse_timestamp_strict)[2] == dt.datetime(2024, 2, 3)
    with pytest.raises((PySparkException, Py4JJavaError)):
        _one(spark, ["31/31/2024"], parse_timestamp_strict)


def test_trim_headers(spark):
    df = spark.createDataFrame([(1, "a")], "`Order ID` long, ` Customer ` string")
    assert trim_headers(df).columns == ["Order ID", "Customer"]


def test_cast_timestamps_reads_text_dates(spark):
    from salesmart.functions.cleaning import cast_timestamps
    df = spark.createDataFrame([("2/3/2024", "soon"), ("2024-03-10 02:30:00", "1/5/2024")],
                               "order_date string, shipped_date string")
    rows = cast_timestamps(df).collect()
    assert rows[0].order_date == dt.datetime(2024, 2, 3) and rows[0].shipped_date is None
    assert rows[1].shipped_date == dt.datetime(2024, 1, 5)
