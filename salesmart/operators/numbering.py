"""Dense row numbers 1..N in a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` sends every row to one task.  This
operator sorts with a range-partitioned exchange instead (balanced by
sampling), tags each row with its partition and its index inside the sorted
partition, and adds the sizes of all earlier partitions.  Only the table of
partition sizes -- one row per sort partition, so bounded by configuration,
not by data -- is ordered globally and broadcast.

The tagged rows are checkpointed to the session's checkpoint folder before
they are counted: the tags then come from one sort, whatever tasks are
retried later, and the plan above stays small.

The order must be total (no ties between distinct rows), otherwise numbers
among tied rows are arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str,
                partition_by: str | None = None, bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    With ``partition_by``, positions restart at 1 for each value of that
    column (rows are still sorted globally, by the partition column first),
    so a large group never lands in one task.

    ``bucket`` may give a coarse, order-preserving key with a bounded number
    of rows per value (a calendar day of timestamps at second precision
    holds at most 86,400).  Rows are then numbered inside their bucket and
    shifted by the sizes of earlier buckets; nothing is sorted globally or
    checkpointed, and the plan stays lazy.
    """
    if bucket is not None:
        return _number_in_buckets(df, order_by, name, partition_by, bucket)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if partition_by is not None:
        order_cols = [F.col(partition_by)] + order_cols
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order_cols)
              .withColumn("_sm_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_sm_part", F.shiftright(F.col("_sm_id"), _PARTITION_BITS))
              .withColumn("_sm_idx", F.col("_sm_id").bitwiseAND((1 << _PARTITION_BITS) - 1)))
    sizes = tagged.groupBy("_sm_part").agg(F.count(F.lit(1)).alias("_sm_n"))
    offsets = sizes.select(
        "_sm_part",
        F.coalesce(F.sum("_sm_n").over(
            Window.orderBy("_sm_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_sm_offset"))
    # One row per range partition of the sort: a size fixed by configuration.
    numbered = (tagged.join(F.broadcast(offsets), "_sm_part")
                .withColumn(name, (F.col("_sm_offset") + F.col("_sm_idx") + 1).cast("long")))
    if partition_by is not None:
        starts = numbered.groupBy(F.col(partition_by).alias("_sm_group")).agg(
            F.min(name).alias("_sm_start"))
        numbered = (numbered.join(starts, numbered[partition_by].eqNullSafe(starts["_sm_group"]))
                    .withColumn(name, F.col(name) - F.col("_sm_start") + 1)
                    .drop("_sm_group", "_sm_start"))
    return numbered.drop("_sm_id", "_sm_part", "_sm_idx", "_sm_offset")


def _number_in_buckets(df: DataFrame, order_by: Sequence[Column | str], name: str,
                       partition_by: str | None, bucket: Column) -> DataFrame:
    groups = [partition_by] if partition_by is not None else []
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    bucketed = df.withColumn("_sm_bucket", bucket)
    sizes = bucketed.groupBy(*groups, "_sm_bucket").agg(F.count(F.lit(1)).alias("_sm_n"))
    # One row per bucket: the earlier buckets' sizes, summed.
    earlier = Window.partitionBy(*groups).orderBy("_sm_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    keys = groups + ["_sm_bucket"]
    offsets = sizes.select(*[F.col(c).alias(f"_sm_o{i}") for i, c in enumerate(keys)],
                           F.coalesce(F.sum("_sm_n").over(earlier), F.lit(0)).alias("_sm_offset"))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = bucketed.withColumn("_sm_rn", F.row_number().over(within))
    cond = None
    for i, c in enumerate(keys):
        k = numbered[c].eqNullSafe(offsets[f"_sm_o{i}"])
        cond = k if cond is None else cond & k
    joined = numbered.join(offsets, cond).drop(*[f"_sm_o{i}" for i in range(len(keys))])
    return (joined.withColumn(name, (F.col("_sm_offset") + F.col("_sm_rn")).cast("long"))
            .drop("_sm_bucket", "_sm_rn", "_sm_offset"))
