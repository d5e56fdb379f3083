"""Removing repeated passages: each byte of a long string that also starts earlier.

Every window of :data:`WINDOW` bytes is filed under the least hash among the
shorter strings in it.  Equal windows have equal keys, and neighbouring ones
mostly share theirs, so a text falls into runs of windows, about thirty to a run.

The texts are read three times, so that little has to move:

1. Count the places behind each key.  A key with a single place has no repeats.
2. List the runs of the other keys by a digest.  Of runs with equal bytes the first stays and the others go.
3. Cut out the bytes of runs whose key has different runs, or that may repeat within themselves.
   They are sorted by a suffix array, built by doubling, that stops at the window's
   length.  Equal neighbours in it are the repeats; the earliest of them stays.

Which keys matter is told to the tasks by a bitmap of fixed size.  Two keys that
share a bit only cause work: on a corpus that fills the bitmap, more runs move, and the result is the same.

A string that very many texts hold in different surroundings gives one key more
runs than a task should sort.  The windows of such a key are compared one by one
instead, dealt out by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import whole_text
from salesmart.session import scratch_path

WINDOW = 100
_PART = 32  # bytes hashed together; a power of two
_LONGEST = 1024  # windows in a run
_TASK_BYTES = 4 << 20  # text sorted at a time, at about fifty bytes of memory each
_CHUNK = 1 << 18  # text hashed at a time
_SLOTS = 1 << 27  # bits in the bitmap of keys: 16 MB
_PAGE = 1 << 15  # bits that Spark's bitmap functions keep in one value
_NO_ID = -2 ** 63


def _slide(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return pick(values[:step - width], values[width - step:]) if width > step else values


def _laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Ids of some texts, where each ends when they are laid end to end, and their bytes."""
    for batch in batches:
        for _, some in batch.groupby(batch["text"].str.len().cumsum().to_numpy() // _CHUNK):
            yield some["id"].to_numpy(), some["text"].str.len().cumsum().to_numpy(), b"".join(some["text"])


def _keys(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of each window (0 where it would leave its text), the places behind all keys and the keys they gave."""
    h = (np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    factor, step = 0xD6E8FEB86659FD93, 1
    while step < _PART:
        h = (h[:-step] ^ (h[:-step] >> np.uint64(31))) * np.uint64(factor) + h[step:]
        factor, step = factor * 0xD6E8FEB86659FD93 % (1 << 64), 2 * step
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = np.maximum(h ^ (h >> np.uint64(29)), np.uint64(1))
    spread = WINDOW - _PART + 1  # hashes in a window
    keys = _slide(np.minimum, h, spread)
    keys[(ends[:-1, None] - np.arange(1, WINDOW)).ravel()] = 0
    # A hash is a key if it equals the greatest key among the windows over it.
    edge = np.zeros(spread - 1, dtype=np.uint64)
    places = np.nonzero(h == _slide(np.maximum, np.concatenate([edge, keys, edge]), spread))[0]
    return keys, places, h[places]


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many places stand behind each key."""
    for _, ends, data in _laid_out(batches):
        keys, times = np.unique(_keys(data, ends)[2], return_counts=True)
        yield pd.DataFrame({"key": keys.view(np.int64), "times": times})


def _runs(ids: np.ndarray, ends: np.ndarray, data: bytes, bits: np.ndarray) -> tuple[pd.DataFrame, list[bytes]]:
    """The runs whose key is in the bitmap, and their bytes.

    ``again`` tells whether the text has several places behind the run's key.
    """
    keys, places, given = _keys(data, ends)
    low = np.append(0, np.nonzero(keys[1:] != keys[:-1])[0] + 1)
    sizes = np.diff(low, append=len(keys))
    long = np.nonzero(sizes > _LONGEST)[0]
    if len(long):
        low = np.union1d(low, np.concatenate([np.arange(low[i], low[i] + sizes[i], _LONGEST) for i in long]))
        sizes = np.diff(low, append=len(keys))
    slot = (keys[low] & np.uint64(_SLOTS - 1)).astype(np.int64)
    kept = (keys[low] != 0) & ((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)
    low, sizes = low[kept], sizes[kept] + WINDOW - 1
    row = np.searchsorted(ends, low, "right")

    def in_text(key: np.ndarray, at: np.ndarray) -> np.ndarray:
        return key ^ (at.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    seen, times = np.unique(in_text(given, np.searchsorted(ends, places, "right")), return_counts=True)
    runs = pd.DataFrame({"key": keys[low].view(np.int64), "id": ids[row], "low": low - np.append(0, ends)[row], "size": sizes,
                         "again": np.isin(in_text(keys[low], row), seen[times > 1])})
    return runs, [data[a:a + n] for a, n in zip(low.tolist(), sizes.tolist())]


def _bitmap(keys: DataFrame) -> Broadcast:
    """The bits of all ``key``s, for every task: :data:`_SLOTS` bits however many keys there are."""
    slot = F.col("key").bitwiseAND(F.lit(_SLOTS - 1))
    pages = keys.groupBy(F.shiftright(slot, _PAGE.bit_length() - 1).alias("page")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(_PAGE - 1))).alias("bits"))
    bits = np.zeros((_SLOTS // _PAGE, _PAGE // 8), dtype=np.uint8)
    for page in pages.toLocalIterator():
        bits[page["page"]] = np.frombuffer(page["bits"], dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back: smaller there than a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _later_windows(group: pd.DataFrame) -> pd.DataFrame:
    """The windows of a group that equal an earlier one, as spans of bytes: ``id``, ``low``, ``end``."""
    group = group.sort_values(["id", "low"])  # so that windows stand in order
    sizes = group["content"].str.len().to_numpy()
    windows = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(group)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(sizes) - sizes)[row] + inside
    # Ranks of all strings of 8, 16, 32 ... bytes; two overlapping ones make up a window.  Eight bytes fit one number.
    rank, length = np.frombuffer(b"".join(group["content"]), dtype=np.uint8).astype(np.uint64), 1
    while length < 8:
        rank, length = rank[:-length] << np.uint64(8 * length) | rank[length:], 2 * length
    rank = np.unique(rank, return_inverse=True)[1]
    while 2 * length <= WINDOW:
        pairs = rank[:-length] * (int(rank.max()) + 1) + rank[length:]
        rank, length = np.unique(pairs, return_inverse=True)[1], 2 * length
    window = rank[at] * (int(rank.max()) + 1) + rank[at + WINDOW - length]
    ids, start = group["id"].to_numpy()[row], group["low"].to_numpy()[row] + inside
    order = np.argsort(window, kind="stable")
    later = order[1:][window[order[1:]] == window[order[:-1]]]
    later.sort()
    first = np.ones(len(later), dtype=bool)
    first[1:] = (row[later[1:]] != row[later[:-1]]) | (later[1:] != later[:-1] + 1)
    last = np.append(first[1:], True)[:len(later)]
    return pd.DataFrame({"id": ids[later[first]], "low": start[later[first]],
                         "end": start[later[last]] + WINDOW})


def _later_by_window(runs: DataFrame) -> DataFrame:
    """The same as :func:`_later_windows`, one span for each window, for runs of any number under one key."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("content") - WINDOW)).alias("at")
    windows = runs.select("id", "low", "content", at).select(
        "id", (F.col("low") + F.col("at")).alias("low"), F.substring("content", F.col("at") + 1, F.lit(WINDOW)).alias("window"))
    # Each task finds its own first places before any window moves, so a common one is no burden.
    first = windows.groupBy("window").agg(F.min(F.struct("id", "low")).alias("first")).select(
        F.col("first.id").alias("_id"), F.col("first.low").alias("_low"))
    return windows.select("id", "low").join(
        first, (F.col("id") == F.col("_id")) & (F.col("low") == F.col("_low")), "left_anti").select(
        "id", "low", (F.col("low") + WINDOW).alias("end"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A byte goes if a string of :data:`WINDOW` bytes over it also starts earlier:
    in a document with a smaller id (an integer; null comes first), or further up in the same
    one.  Strings are judged on the texts as given.  Null texts are empty.  Ids
    should be unique: rows that share one are taken as one document, and a span found in one goes from all.
    Other columns are left out.  Runs count as equal when their keys and digests, 128 bits in all, agree.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("given"), F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                        whole_text(text_col).cast("binary").alias("text"))
    long = texts.where(F.octet_length("text") >= WINDOW).select("id", "text")
    repeated = _bitmap(long.mapInPandas(_places, "key long, times long").groupBy("key").agg(F.sum("times").alias("n"))
                       .where("n > 1"))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for laid in _laid_out(batches):
            runs, contents = _runs(*laid, repeated.value)
            digests = b"".join(hashlib.blake2b(c, digest_size=8).digest() for c in contents)
            yield runs.assign(digest=np.frombuffer(digests, dtype=np.int64))

    found = _stored(long.mapInPandas(listed, "key long, digest long, id long, low int, size int, again boolean"), "runs")
    first = found.groupBy("key", "digest").agg(F.min(F.struct("id", "low")).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = found.join(first.where("n > 1"), ["key", "digest"]).where(F.struct("id", "low") != F.col("first")).select(
        "id", "low", (F.col("low") + F.col("size")).alias("end"))
    several = _stored(found.groupBy("key").agg(
        F.min("digest").alias("a"), F.max("digest").alias("b"), F.max("again").alias("again"), F.sum("size").alias("bytes"))
        .where("again or a <> b").select("key", "bytes"), "keys")
    compared = _bitmap(several)

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for laid in _laid_out(batches):
            runs, contents = _runs(*laid, compared.value)
            yield runs[["key", "id", "low"]].assign(content=contents)

    distinct = long.mapInPandas(cut_out, "key long, id long, low int, content binary").groupBy("key", "content").agg(
        F.min(F.struct("id", "low")).alias("first")).select("key", "content", "first.id", "first.low")
    later, large = [], several.where(F.col("bytes") > _TASK_BYTES).select("key")
    if not large.isEmpty():
        # At most one key of eight bytes for every _TASK_BYTES of text.
        distinct = _stored(distinct, "contents")
        later.append(_later_by_window(distinct.join(F.broadcast(large), "key", "left_semi")))
        distinct = distinct.join(F.broadcast(large), "key", "left_anti")
    total = several.where(F.col("bytes") <= _TASK_BYTES).agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, -(-total // _TASK_BYTES))
    later.append(distinct.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts))).groupBy("part").applyInPandas(
        _later_windows, "id long, low int, end int"))
    spans = reduce(DataFrame.unionByName, later, copies).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("low", "end"))).alias("spans"))

    @F.pandas_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(texts, spans):
            kept, end, count = [], 0, 0
            for span in found if found is not None else ():
                if span["low"] > end or not count:
                    kept.append(data[end:span["low"]])
                    count += 1
                end = max(end, span["end"])
            kept = b"".join([*kept, data[end:]])
            rows.append((len(data), len(data) - len(kept), count, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "id", "left").select(
        F.col("given").alias(id_col), without("text", "spans").alias("out")).select(id_col, "out.*")
