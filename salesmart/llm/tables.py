"""Reading document tables and keeping chosen rows of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def keep_chosen(docs: DataFrame, chosen: DataFrame, keys: Sequence[tuple[Column, str]]) -> DataFrame:
    """The rows of ``docs`` named by ``chosen``, one for each row of ``chosen``.

    ``keys`` pairs an expression over ``docs`` with the column of ``chosen`` it
    must equal (null equals null).  Together they should name one row, such as
    an id and a digest of the text; of rows that agree in all of them, which
    are copies, one stays.  The keys spread evenly, so no group of copies
    meets in one task.
    """
    names = [f"_llm_key{i}" for i in range(len(keys))]
    left = docs.select("*", *[expr.alias(name) for name, (expr, _) in zip(names, keys)])
    right = chosen.select(*[F.col(c).alias(f"{name}_r") for name, (_, c) in zip(names, keys)])
    match = None
    for name in names:
        equal = left[name].eqNullSafe(right[f"{name}_r"])
        match = equal if match is None else match & equal
    return left.join(right, match, "left_semi").dropDuplicates(names).drop(*names)
