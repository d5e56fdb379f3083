"""Repeatable random draws as column expressions.

``rand(seed)`` depends on how rows are partitioned.  A draw here depends
only on a seed, a purpose and the row's key: the first eight hex digits of
``md5('<seed>:<purpose>:<key>')`` read as an integer, modulo the number of
choices.  Reruns, repeated rows and any partitioning give the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_index(key: Column | str, n: int, seed: int | str, purpose: str) -> Column:
    """A uniform integer in [0, n) from the key."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(n))


def draw_choice(key: Column | str, choices: Sequence, seed: int | str, purpose: str) -> Column:
    """One of ``choices``, each with chance 1/len(choices), from the key."""
    arr = F.array(*[F.lit(c) for c in choices])
    return F.element_at(arr, (draw_index(key, len(choices), seed, purpose) + 1).cast("int"))
