"""Packing tokenised documents into sequences of fixed length, certified by lower bounds.

Each partition packs its pieces by best-fit decreasing.  Lower bounds say when
no better packing exists.  They come from dual-feasible functions: functions of a
piece's length whose sum over one full sequence can't exceed 1, so that their
sum over all pieces bounds the number of sequences from below.  A partition that
meets the bound of its own pieces is done, and when all partitions together meet
the bound of all pieces, so is the packing.  Any other partition keeps the fuller
half of its sequences.  The rest are dealt out anew, over as many partitions as
their pieces fill, and packed again, until one partition is left.  Each round at
least halves the sequences that are still open.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.bpe import SPLIT, once_per_worker, read_ranks
from salesmart.operators.materialize import materialize
from salesmart.session import scratch_path

_SLICE = 256  # texts whose tokens are handed on together


def lower_bound(count: np.ndarray, size: int) -> int:
    """Sequences of ``size`` that ``count[n]`` pieces of each length n (0 to ``size``) need at least."""
    x = np.arange(size + 1)
    best = math.ceil(int(count @ x) / size)
    # Pieces over size - k count as a whole sequence, those under k as nothing.
    k = np.arange(1, size // 2 + 1)
    whole, room = np.cumsum(count), np.cumsum(count * x)
    bounds = (whole[size] - whole[size - k]) + -(-(room[size - k] - room[k - 1]) // size)
    best = max(best, int(bounds.max(initial=0)))
    # Lengths rounded down to multiples of size / (k + 1), worth 1 / k each.
    for k in range(1, 64):
        steps = (k + 1) * x
        worth = np.where(steps % size == 0, k * x, steps // size * size)
        best = max(best, -(-int(count @ worth) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence (from 0) and its offset there; longest first, into the tightest gap."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = sequences = 0  # bit r of rooms: some sequence has room r
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, sequences = size, sequences, sequences + 1
        sequence[at], offset[at] = chosen, size - room
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return sequence, offset


def token_pieces(docs: DataFrame, size: int = 2048, ranks_path: str | None = None, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as pieces of at most ``size`` tokens: ``piece``, ``start``, ``length`` and their ``ids``.

    A document's ids are followed by ``end_id``.  Only longer ones are cut, and
    then all pieces but the first have ``size`` ids.  Null texts count as empty.
    """
    spark = docs.sparkSession
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = spark.sparkContext.broadcast(read_ranks(spark, path))

    @F.pandas_udf("array<int>")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = once_per_worker(("tokens", path), lambda: tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={}))
        for texts in batches:
            for start in range(0, len(texts), _SLICE):
                yield pd.Series([np.array([*encoding.encode_ordinary(text or ""), end_id], dtype=np.int32)
                                 for text in texts.iloc[start:start + _SLICE]], dtype=object)

    ids = F.col("_llm_ids")
    first = (F.size(ids) - 1) % size + 1

    def piece(k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(first + (k - 1) * size)
        length = F.when(k == 0, first).otherwise(size)
        return F.struct(k.alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"),
                        F.slice(ids, start + 1, length).alias("ids"))

    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(ids) - 1) / size).cast("int")), piece)
    return (docs.select(id_col, tokens(F.col(text_col)).alias("_llm_ids"))
            .select(id_col, F.explode(pieces).alias("_llm_piece")).select(id_col, "_llm_piece.*"))


def settle(group: pd.DataFrame, size: int, last: bool = False) -> pd.DataFrame:
    """A partition's pieces, packed again if that saves a sequence; ``_llm_done`` marks those that stay where they are.

    A sequence bears the ``_llm_row`` of its first piece, so no two share a number.
    """
    lengths = group["length"].to_numpy(dtype=np.int64)
    sequence, offset = best_fit_decreasing(lengths, size)
    used, before = int(sequence.max()) + 1, group["sequence_id"].nunique()
    if used < before:
        first = offset == 0
        numbers = np.zeros(used, dtype=np.int64)
        numbers[sequence[first]] = group["_llm_row"].to_numpy()[first]
        group = group.assign(sequence_id=numbers[sequence], offset=offset)
    if last or min(used, before) == lower_bound(np.bincount(lengths, minlength=size + 1), size):
        return group.assign(_llm_done=True)
    # Ranks, not a threshold: of equally full sequences half stay too.
    filled = group.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
    return group.assign(_llm_done=group["sequence_id"].isin(filled.index[:(len(filled) + 1) // 2]))


def pack(pieces: DataFrame, size: int = 2048, rows_per_task: int = 200_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in as few sequences as possible.

    Needs a column ``length`` from 1 to ``size``; other columns stay.  Rows are
    packed as they come, repeated ones too.  A task holds the lengths of about ``rows_per_task``
    pieces at a time, in every round; the other columns join them at the end.
    """
    # Token ids fill most of a row; Parquet stores them in fewer bytes than a checkpoint.
    path = scratch_path(pieces.sparkSession, "pieces")
    pieces.drop("sequence_id", "offset").withColumn("_llm_row", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(path)
    whole = pieces.sparkSession.read.parquet(path)
    # At first each piece has a sequence of its own.
    left = whole.select("_llm_row", F.col("length").cast("long").alias("length"),
                        F.col("_llm_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    schema = left.withColumn("_llm_done", F.lit(True)).schema

    count = np.zeros(size + 1, dtype=np.int64)
    for length, n in left.groupBy("length").count().collect():  # at most one row for each length
        count[length] = n
    least, rows = lower_bound(count, size), int(count.sum())

    done, settled, step = [], 0, 0
    while True:
        parts = max(1, math.ceil(rows / rows_per_task))
        last = parts == 1
        # Sequences move whole, and meet others in each round.
        part = F.pmod(F.xxhash64("sequence_id", F.lit(step)), F.lit(parts)).alias("_llm_part")
        packed = materialize(left.groupBy(part).applyInPandas(lambda group: settle(group, size, last), schema))
        sequences, kept, rows = packed.agg(
            F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & F.col("_llm_done")),
            F.count_if(~F.col("_llm_done"))).first()
        if not rows or settled + sequences == least:
            done.append(packed)
            break
        done.append(packed.where("_llm_done"))
        settled, step = settled + kept, step + 1
        left = packed.where("NOT _llm_done").drop("_llm_done")
    places = reduce(DataFrame.unionByName, done).select("_llm_row", "sequence_id", "offset")
    return whole.join(places, "_llm_row").drop("_llm_row")


def pack_documents(docs: DataFrame, size: int = 2048, ranks_path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in the packed sequences.

    Columns: the id, those of :func:`token_pieces` (its token ids among them), ``sequence_id`` and ``offset``.
    """
    return pack(token_pieces(docs, size, ranks_path, 0, id_col, text_col), size)
