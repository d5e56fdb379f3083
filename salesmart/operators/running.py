"""Running sums over a whole table without one task that sees every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, order_by: str, columns: Sequence[str], bucket: Column) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its sum up to and including the row.

    ``order_by`` is unique and not null.  ``bucket`` is a coarser key in the same
    order, such as a timestamp's day: sums run inside it, and one row for each
    bucket then carries the total of the earlier ones.
    """
    marked = df.withColumn("_sm_bucket", bucket)
    within = Window.partitionBy("_sm_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_sm_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = marked.groupBy("_sm_bucket").agg(*[F.sum(c).alias(c) for c in columns]).select(
        "_sm_bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_sm_{c}") for c in columns])
    summed = marked.select("*", *[F.sum(c).over(within).alias(f"_sm_in_{c}") for c in columns])
    return summed.join(totals, "_sm_bucket").select(*[
        (F.col(f"_sm_in_{c}") + F.col(f"_sm_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])
