"""Materialising an intermediate result once for several consumers.

A DataFrame read by several branches of a plan is recomputed by each
branch unless Spark happens to reuse an exchange.  :func:`materialize`
writes it once as a reliable checkpoint in the session's checkpoint folder
(shared storage on a cluster) and returns a DataFrame over that copy.  The
copy also cuts the lineage, so a lost executor costs a re-read of the
checkpoint, not a recomputation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and return a DataFrame reading the stored result."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
