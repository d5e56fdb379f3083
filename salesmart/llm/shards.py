"""A uniform random shuffle into shards of exact size.

Any assignment of rows to shards is equally likely under a uniform shuffle,
so the number of rows that each partition sends to each shard follows the
multivariate hypergeometric law.  These counts are drawn first, on the
driver, from the partitions' row counts alone: a matrix of partitions by
shards, bounded by configuration.  Every partition then deals its own rows out
at random in exactly those numbers; the rows are exchanged and permuted again
inside their shard.

A shard may hold more rows than one task should sort.  Rows therefore draw a
random block inside their shard too, and are ordered at random inside the
block; the blocks' sizes give each its first slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructType

from salesmart.operators.materialize import materialize

#: numpy draws without replacement from populations below this size only.
_POPULATION = 10 ** 9


def drawn(rng: np.random.Generator, groups: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` items, drawn without replacement from all ``groups``, come from each group."""
    total = int(groups.sum())
    if n == 0:
        return np.zeros_like(groups)
    if total < _POPULATION:
        return rng.multivariate_hypergeometric(groups, n)
    if 2 * n > total:
        return groups - drawn(rng, groups, total - n)
    # Every item is chosen on its own; then as many as are too many or too few are drawn in the same way.
    chosen = rng.binomial(groups, n / total)
    over = int(chosen.sum()) - n
    return chosen - drawn(rng, chosen, over) if over > 0 else chosen + drawn(rng, groups - chosen, -over)


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many of each partition's ``rows`` go to each shard; shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(rows)
    out = np.zeros((len(rows), shards), dtype=np.int64)
    room = np.array([(total - s + shards - 1) // shards for s in range(shards)], dtype=np.int64)
    for k, n in enumerate(rows):
        out[k] = drawn(rng, room, n)
        room -= out[k]
    return out


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = 50_000) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there, gapless from 0.

    Shard sizes differ by one row at most, whatever the rows hold: nulls, long
    texts and repeated rows are dealt like any other.  Columns already named
    ``shard`` or ``slot`` are replaced.  The rows are stored once in the shared
    checkpoint folder, so a lost executor repeats the same deal.
    """
    df = df.drop("shard", "slot")
    stored = materialize(df.withColumn("_llm_origin", F.spark_partition_id()))
    counts = sorted(map(tuple, stored.groupBy("_llm_origin").count().collect()))
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    deal = {origin: row for (origin, _), row in zip(counts, matrix)}
    blocks = max(1, math.ceil(sum(n for _, n in counts) / shards / block_rows))

    def dealt(rows: DataFrame) -> DataFrame:
        """``rows``, whole or some columns of them, with their places; the same ones each time."""
        schema = StructType([f for f in rows.schema if f.name != "_llm_origin"]) \
            .add("shard", IntegerType()).add("_llm_block", IntegerType()).add("_llm_order", LongType())
        names = to_arrow_schema(schema).names

        def deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places, at = None, 0
            for batch in batches:
                if not batch.num_rows:
                    continue
                if places is None:  # a stored partition has one origin
                    origin = batch["_llm_origin"][0].as_py()
                    rng = np.random.default_rng([seed, origin])
                    labels = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), deal[origin]))
                    places = [labels, rng.integers(0, blocks, len(labels), dtype=np.int32),
                              rng.integers(-2 ** 63, 2 ** 63, len(labels), dtype=np.int64)]
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*[batch[name] for name in names[:-3]], *[pa.array(p[at:at + n]) for p in places]], names=names)
                at += n

        return rows.mapInArrow(deal_out, schema)

    # One row for every block of about block_rows rows.
    sizes = dealt(stored.select("_llm_origin")).groupBy("shard", "_llm_block").count()
    before = Window.partitionBy("shard").orderBy("_llm_block").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "_llm_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_llm_first"))
    place = Window.partitionBy("shard", "_llm_block").orderBy("_llm_order")
    return (dealt(stored).withColumn("_llm_place", F.row_number().over(place)).join(first, ["shard", "_llm_block"])
            .select(*df.columns, "shard", (F.col("_llm_first") + F.col("_llm_place") - 1).alias("slot")))
