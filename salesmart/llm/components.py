"""Connected components of a graph too large for one machine.

Links are rewired in rounds.  In a round every node first hands its larger
neighbours to its smallest one, then its smaller neighbours (and itself) too,
until each component is a star around its smallest node.  Both steps keep
components connected and apart, and the number of rounds grows with the
logarithm of the longest path.  A round aggregates before it joins, so a node
with very many links costs each task one row; links leave no round twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (both.where("low > high").join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = (links.join(smallest, "high").where("low > root")
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.unionByName(smallest.select("high", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) of every other linked node.

    ``links`` has two columns of comparable, non-null node ids in any order;
    links of a node to itself and repeated links change nothing.  Roots and
    nodes without links are not listed.
    """
    a, b = (F.col(c) for c in links.columns)
    now = materialize(links.where(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    before = state(now)
    while before[0]:
        now = materialize(_to_smaller(_to_larger(now)))
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
