"""Top-k rankings with deterministic tie-breaks.

Rankings order by a measure descending, then by a label ascending (code
point order), so a tie at rank k always goes to the smaller label.  The
global form becomes a ``TakeOrderedAndProject`` (each task keeps its own k
rows before anything moves); the per-group form lets Spark insert a
``WindowGroupLimit`` before the shuffle, so a hot group is cut to k rows
per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, label: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``measure``, with ``rank`` 1..k."""
    best = df.orderBy(F.col(measure).desc(), F.col(label).asc()).limit(k)
    # At most k rows reach this window.
    ranked = best.withColumn(
        rank_col,
        F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(label).asc())).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: str, measure: str, label: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """For each value of ``group``, its k rows with the largest ``measure``."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(label).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    return ranked.select(group, rank_col, *[c for c in df.columns if c != group])
