"""Exactly-once output of ``foreachBatch`` through committed epoch folders.

Structured Streaming may replay the last micro-batch after a restart, with
the same epoch id and the same rows.  Each batch therefore writes to a fresh
folder ``<table>/epoch=<id>/attempt=<uuid>`` and, once every write of the
batch has finished, appends ``(epoch, attempt)`` to ``<root>/_commits``.
Readers see only committed attempts, and a batch whose epoch is already
committed is skipped.  A crashed attempt leaves an uncommitted folder that
nobody reads; nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
_COMMIT_SCHEMA = "epoch long, attempt string"


class EpochStore:
    """Tables written once per committed micro-batch under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/{COMMITS}")
        except Exception as exc:  # no commit written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def committed(self, epoch: int) -> bool:
        return self._commits().where(F.col("epoch") == epoch).limit(1).count() > 0

    def read(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        """Committed rows of ``table`` (of epochs below ``before``, if given)."""
        commits = self._commits().groupBy("epoch").agg(F.min("attempt").alias("attempt"))
        if before is not None:
            commits = commits.where(F.col("epoch") < before)
        if commits.limit(1).count() == 0:
            return self.spark.createDataFrame([], f"{schema}, epoch long")
        # Every committed epoch wrote every table, so the folder exists.
        rows = (self.spark.read.schema(f"{schema}, epoch long, attempt string")
                .option("basePath", f"{self.root}/{table}")
                .parquet(f"{self.root}/{table}"))
        # One committed attempt per epoch: a small table.
        return rows.join(F.broadcast(commits), ["epoch", "attempt"], "left_semi").drop("attempt")

    def commit(self, epoch: int, tables: Mapping[str, DataFrame]) -> None:
        """Write the batch's tables, then record the epoch as committed."""
        attempt = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(
                f"{self.root}/{name}/epoch={epoch}/attempt={attempt}")
        marker = self.spark.createDataFrame([(epoch, attempt)], _COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").json(f"{self.root}/{COMMITS}")


def exactly_once(store: EpochStore, handle: Callable[[DataFrame, int], Mapping[str, DataFrame]]):
    """A ``foreachBatch`` function that commits ``handle``'s tables once per epoch."""
    def run(batch: DataFrame, epoch: int) -> None:
        if store.committed(epoch):
            return
        store.commit(epoch, handle(batch, epoch))
    return run


def latest(df: DataFrame, key: list[str], value: str) -> DataFrame:
    """For each key, the value written by the latest committed epoch."""
    return df.groupBy(*key).agg(F.max_by(value, "epoch").alias(value))
