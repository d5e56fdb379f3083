"""Many-to-one lookups that survive a hot key.

A lookup joins each row of a large table to at most one row of a reference
table by an exact key (null matching null, as the exports require).  With a
plain shuffle join every row of one key goes to one task, and the exports
have such keys: one product is on about a tenth of all lines.

:func:`lookup` handles hot keys in a single pass over the large side.
Keys that hold at least ``hot_share`` of its rows are *hot*; there can be at
most ``1 / hot_share`` of them, so their reference rows form a table of
bounded size that is broadcast and matched map-side.  By default the share
is the smaller of 0.1% and one shuffle partition's fair share (1/P), so no
cold key outweighs an average partition and at most max(1,000, P) keys are
broadcast.  The shuffle join still runs for every row, but a hot row's
shuffle key carries a salt (1..S, from a hash of the row; S = P by default)
that no reference row has, so hot rows spread over all partitions and never
meet the reference side there.  Cold rows carry salt 0
and meet their reference row normally.  No side is read twice and the
reference table is never replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 1e-3


def _shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def default_hot_share(df: DataFrame) -> float:
    """min(0.1%, 1/P) for the session's P shuffle partitions."""
    return min(DEFAULT_HOT_SHARE, 1.0 / _shuffle_partitions(df))


def hot_keys(df: DataFrame, key: str, share: float | None = None,
             count_col: str | None = None) -> DataFrame:
    """Key values holding at least ``share`` of the rows (at most ``1/share``).

    ``count_col`` names a column with per-key row counts when ``df`` already
    has one row per key; otherwise rows are counted with a map-side combine.
    The total is a scalar subquery: Spark runs it once, ahead of the query
    that uses it.
    """
    share = default_hot_share(df) if share is None else share
    if count_col is None:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_sm_rows"))
    else:
        counts = df.select(key, F.col(count_col).alias("_sm_rows"))
    total = counts.agg(F.sum("_sm_rows")).scalar()
    return counts.where(F.col("_sm_rows") >= total * F.lit(share)).select(key)


def _eq(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           how: str = "left", hot: DataFrame | None = None,
           hot_share: float | None = None, null_safe: bool = True,
           spread_by: Sequence[str] | None = None,
           salt_buckets: int | None = None) -> DataFrame:
    """Join ``left`` to ``right`` (unique on ``right_key``) by key equality.

    ``how`` is ``'left'`` or ``'inner'``.  ``hot`` may pass precomputed hot
    keys (a one-column DataFrame named ``left_key``); by default they are
    counted from ``left``.  ``spread_by`` names left columns whose hash
    spreads hot rows (a row id is best); by default all left columns.  The
    result has the left columns followed by the right ones, without
    ``right_key``.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup supports 'left' and 'inner' joins")
    if hot is None:
        hot = hot_keys(left, left_key, hot_share)
    if salt_buckets is None:
        salt_buckets = _shuffle_partitions(left)
    value_cols = [c for c in right.columns if c != right_key]
    clash = set(value_cols) & set(left.columns)
    if clash:
        raise ValueError(f"right columns clash with left columns: {sorted(clash)}")

    # At most 1/hot_share keys (max(1,000, P) by default), so a table of
    # bounded size: each hot key with its reference row, if it has one.
    hot_set = F.broadcast(hot.select(F.col(left_key).alias("_sm_hk")).distinct())
    # The reference rows of hot keys, picked out map-side (no shuffle of right).
    hot_right = (right.join(hot_set, _eq(right[right_key], hot_set["_sm_hk"], null_safe), "left_semi")
                 .select(F.col(right_key).alias("_sm_rk"), F.lit(True).alias("_sm_hm"),
                         *[F.col(c).alias(f"_sm_h_{c}") for c in value_cols]))
    hot_table = (hot_set.join(F.broadcast(hot_right),
                              _eq(hot_set["_sm_hk"], hot_right["_sm_rk"], null_safe), "left")
                 .drop("_sm_rk").withColumn("_sm_hot", F.lit(True)))
    hot_table = F.broadcast(hot_table)
    flagged = (left.join(hot_table, _eq(left[left_key], hot_table["_sm_hk"], null_safe), "left")
               .drop("_sm_hk"))
    spread = [F.col(c) for c in (spread_by or left.columns)]
    salt = F.when(F.col("_sm_hot"),
                  F.lit(1) + F.pmod(F.xxhash64(*spread), F.lit(salt_buckets))).otherwise(F.lit(0))
    salted = flagged.withColumn("_sm_salt", salt.cast("int"))

    cold_side = right.select(F.col(right_key).alias("_sm_ck"), F.lit(0).alias("_sm_csalt"),
                             F.lit(True).alias("_sm_cm"), *value_cols)
    joined = salted.join(
        cold_side,
        _eq(salted[left_key], cold_side["_sm_ck"], null_safe)
        & (salted["_sm_salt"] == cold_side["_sm_csalt"]),
        "left")
    is_hot = F.coalesce(F.col("_sm_hot"), F.lit(False))
    if how == "inner":
        joined = joined.where(F.when(is_hot, F.col("_sm_hm").isNotNull())
                              .otherwise(F.col("_sm_cm").isNotNull()))
    out = [F.col(c) for c in left.columns] + [
        F.when(is_hot, F.col(f"_sm_h_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols]
    return joined.select(*out)
