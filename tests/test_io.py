"""CSV round trips, warehouse replacement and JDBC loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import edge
from salesmart.plans import star
from salesmart.sources.csv import read_csv, read_csv_columns, write_csv


def test_csv_keeps_text_exactly(spark, scratch):
    # Invented notes with the characters a desktop export can hold.
    rows = [(1, "  Acme  ", 'He said "hi", then left', "line one\nline two", 1.1),
            (2, "", "comma, inside", "Crème brûlée à 13,50 €", 0.30000000000000004),
            (3, None, None, " no-break ", None)]
    schema = "id long, name string, note string, long_note string, x double"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, scratch)
    back = read_csv(spark, scratch, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_command_line_writes_a_job_result(spark, small, scratch):
    from salesmart.__main__ import main
    out = os.path.join(scratch, "kpis")
    assert main(["sales_kpis", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_compressed_csv_comes_back_unchanged(spark, scratch):
    rows = [(1, 'a "b", c\nd '), (2, ""), (3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    write_csv(df, scratch + "/packed", compression="gzip")
    assert all(name.endswith(".gz") for name in os.listdir(scratch + "/packed") if name.startswith("part-"))
    back = read_csv_columns(spark, scratch + "/packed", {"v": ("v", "string"), "k": ("k", "long")})
    assert sorted((r.k, r.v) for r in back.collect()) == rows
