"""Loads from headed CSV, reports from stored tables and refreshes, on the invented order desk."""

from __future__ import annotations

import os
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import edge
from salesmart.operators.materialize import materialize
from salesmart.plans import history, orders, star, stored
from salesmart.sources.exports import Exports


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def write(folder, name, text):
    os.makedirs(f"{folder}/{name}.csv")
    for i, part in enumerate(text):
        with open(f"{folder}/{name}.csv/part{i}.csv", "w", encoding="utf-8") as file:
            file.write(part)


def test_figures_after_each_run_and_late_lines(spark):
    desk = edge.exports(spark)
    # Order 1 has 200 at first and 500 a day later; lines 5 and 8 were never exported.
    runs = spark.createDataFrame([(1, "2025-01-01"), (3, "2025-01-01"), (2, "2025-01-02"), (4, "2025-01-02"),
                                  (6, "2025-02-03"), (7, "2025-02-04")], "line_id long, day string").select(
        "line_id", F.col("day").cast("timestamp_ntz").alias("exported_at"))
    got = [(r.refreshed_at.isoformat()[:10], float(r.total_revenue), r.high_value_orders, float(r.estimated_tax), r.total_orders)
           for r in history.kpi_history(desk.order_lines, desk.order_headers, runs).orderBy("refreshed_at").collect()]
    assert got == [("2025-01-01", 1400.5, 1, 120.05, 2), ("2025-01-02", 1700.5, 2, 170.05, 3),
                   ("2025-02-03", 1900.5, 2, 170.05, 4), ("2025-02-04", 1900.5, 2, 170.05, 4)]
    late = history.late_line_report(desk.order_lines, desk.order_headers, runs).collect()
    assert [(r.line_id, float(r.sales_amount), float(r.total_before), float(r.total_after)) for r in late] == [(2, 300, 200, 500)]


def test_a_load_moves_each_line_and_order_once(spark, small, capsys):
    e = Exports.from_folder(spark, small)
    keys = materialize(star.product_keys(e.order_lines, e.product_catalog))
    star.load_facts(e.order_lines, e.order_headers, e.customer_accounts, keys).explain()
    moves = re.findall(r"Exchange hashpartitioning\((.*)", capsys.readouterr().out)
    assert sum(move.startswith("order_id#") for move in moves) == 2
    assert not any("line_id#" in move for move in moves)
