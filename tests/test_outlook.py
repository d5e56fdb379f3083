"""Quarantined loads and the demand forecast on small invented exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import edge
from salesmart import jobs
from salesmart.operators.lookup import lookup
from salesmart.plans import outlook, quarantine
from salesmart.sources.exports import Exports


def test_forecast_beats_repeating_the_last_month(spark, small):
    rows = jobs.demand_forecast(spark, small).collect()
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product_name, []).append(r)
    assert all(len(some) == 6 and sum(r.sold is None for r in some) == 3 for some in by_product.values())
    assert all(r.expected >= 0 for r in rows)
    tried = [sorted((r.month, r.sold, r.expected) for r in some if r.sold is not None) for some in by_product.values()]
    later = [(before[1], now[1], now[2]) for some in tried for before, now in zip(some, some[1:])]
    assert sum((guess - sold) ** 2 for _, sold, guess in later) < sum((before - sold) ** 2 for before, sold, _ in later)


def test_forecast_of_the_latest_months_ignores_them(spark):
    # Invented sales: 12 a month for two years, then other quantities in the last three months.
    def forecast(last: int) -> dict:
        months = [(2023 + m // 12, m % 12 + 1) for m in range(27)]
        lines = [(i, i, "Tea", 12 if i < 24 else last, "1") for i in range(27)] + [(99, 0, "Jam", 1, "1")] * 2
        heads = [(i, f"{month:02d}/15/{year}", None) for i, (year, month) in enumerate(months)]
        out = outlook.demand_forecast(
            spark.createDataFrame(lines, "line_id long, order_id long, product string, quantity int, unit_price string"),
            spark.createDataFrame(heads, "order_id long, order_date string, shipped_date string"))
        return {(r.product_name, r.month): (r.sold, r.expected) for r in out.collect()}

    low, high = forecast(0), forecast(48)
    assert low["Tea", dt.date(2025, 2, 1)] == (0, 12.0) and high["Tea", dt.date(2025, 2, 1)] == (48, 12.0)
    assert low["Tea", dt.date(2025, 4, 1)] == (None, 9.0) and high["Tea", dt.date(2025, 6, 1)] == (None, 21.0)
    assert low["Jam", dt.date(2025, 1, 1)] == (0, 0.0) and len(low) == 12


def test_quarantine_looks_products_up_by_their_text_once(spark, small, scratch, monkeypatch):
    keys = []

    def counted(left, right, left_key, *args, **options):
        keys.append(left_key)
        return lookup(left, right, left_key, *args, **options)

    monkeypatch.setattr(quarantine, "lookup", counted)
    monkeypatch.setattr(quarantine.star, "lookup", counted)
    quarantine.quarantine_load(spark, Exports.from_folder(spark, small), scratch)
    assert keys.count("product") == 1
