"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within ``distance`` bits differ in at most ``distance`` of
``distance + 4`` blocks, so they agree on some choice of four blocks.  Each
distinct fingerprint is therefore listed once under every choice; candidates
meet only there, and their Hamming distance is then checked.

What meets under one choice can differ in the other blocks' bits only (22 of
64 for a distance of 2), which bounds a meeting by 2**22 distinct
fingerprints.  Inside one, small groups are compared directly; in larger ones
each fingerprint looks up its possible neighbours, so the work follows the
number of fingerprints, not its square.  Copies of a text share one
fingerprint and meet nobody twice.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.simhash import UPPER, hex_digits
from salesmart.llm.tables import keep_chosen, whole_text
from salesmart.operators.materialize import materialize

BITS = 64
_COMPARE = 128  # groups up to this size are compared pair by pair
_RUNS = 1 << 16  # shingles hashed at a time
_FOLD = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
#: For each byte value its eight bits, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, length: int) -> int:
    """The majority bits of the XXH64 hashes (seed 42) of a text's word runs, as a signed integer.

    A-Z count as lower case and words end at ASCII white space.  Runs of
    ``length`` words count as often as they occur; a text with fewer words is
    one run, and one without words has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not found:
        return 0
    runs = max(len(found) - length + 1, 1)
    votes = np.zeros((8, 256), dtype=np.int64)
    for start in range(0, runs, _RUNS):
        some = found[start:start + _RUNS + length - 1]
        joined = map(b" ".join, zip(*[some[i:] for i in range(length)])) if len(found) >= length else [b" ".join(found)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), dtype="<u8").view(np.uint8)
        for k in range(8):
            votes[k] += np.bincount(hashes[k::8], minlength=256)
    bits = (votes @ _BYTE_BITS).ravel() * 2 > runs
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def _links(members: np.ndarray, free: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Each of ``members`` that others reach in steps of ``distance`` bits at most, with the smallest it reaches."""
    found = np.unique(members)
    if len(found) <= _COMPARE:
        unsigned = found.view(np.uint64)  # bitwise_count takes a signed number's absolute value
        left, right = np.nonzero(np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance, 1))
    else:
        left, right = [], []
        for n in range(1, distance + 1):
            for bits in combinations(free, n):
                other = found ^ np.bitwise_xor.reduce(np.array(bits))
                at = np.minimum(np.searchsorted(found, other), len(found) - 1)
                hit = np.nonzero((found[at] == other) & (other > found))[0]
                left.append(hit)
                right.append(at[hit])
        left, right = np.concatenate(left), np.concatenate(right)
    root = np.arange(len(found))
    while True:  # the smaller root spreads along the pairs, and roots follow their own
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.nonzero(root != np.arange(len(found)))[0]
    return list(zip(found[moved].tolist(), found[root[moved]].tolist()))


def linked_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Pairs that join the one-column ``distinct`` fingerprints into the components that all close pairs make.

    Where several meet, each is paired with the smallest it reaches there, so a
    group of n gives n - 1 pairs, not n squared.
    """
    blocks = distance + 4
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    spans = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(blocks)]
    signed = [int(np.uint64(sum(spans[i] for i in some)).view(np.int64))
              for some in combinations(range(blocks), 4)]
    (name,) = distinct.columns
    listed = distinct.select(F.col(name).alias("fp"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("choice"), F.col(name).bitwiseAND(F.lit(mask)).alias("agreed"))
        for k, mask in enumerate(signed)])).alias("at"))
    # At most 2**22 distinct fingerprints of 8 bytes share a choice and its bits.
    met = (listed.groupBy("at").agg(F.collect_list("fp").alias("members"))
           .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def verified(choice: pd.Series, members: pd.Series) -> pd.Series:
        one = np.int64(1)
        free = [np.array([one << np.int64(b) for b in range(BITS) if not mask >> b & 1])
                for mask in signed]
        return pd.Series([[{"a": a, "b": b} for a, b in _links(np.asarray(m), free[c], distance)]
                          for c, m in zip(choice, members)])

    return met.select(F.explode(verified("at.choice", "members")).alias("pair")).select("pair.a", "pair.b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: its fingerprint and the smallest id reachable by close fingerprints.

    Columns: the id, ``fingerprint`` (16 hexadecimal digits), ``component_id``,
    ``root`` (a fingerprint that names the component) and ``text_hash``.  Null and blank texts have
    fingerprint zero and are linked like any other.  Null ids are passed over
    when the smallest is sought; a component without any id has a null one.
    Repeated rows are returned as often as they occur.  An empty table gives
    an empty result.  Other columns are left out.
    """
    @F.pandas_udf("long")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    marked = materialize(docs.select(F.col(id_col), F.xxhash64(whole_text(text_col)).alias("text_hash"),
                                     mark(F.col(text_col)).alias("fp")))
    classes = materialize(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")))
    roots = connected_components(linked_fingerprints(classes.select("fp"), distance))
    named = classes.join(roots, classes["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = named.join(smallest, "root").select("fp", "root", "component_id")
    return marked.join(component, "fp").select(
        id_col, hex_digits(F.col("fp")).alias("fingerprint"), "component_id", "root", "text_hash")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    All columns stay.  Documents without an id stay only where their group has
    none with an id.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, distance)
    first = found.groupBy("root").agg(
        F.min_by(F.struct(F.col(id_col).alias("id"), F.col("text_hash").alias("hash")),
                 F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("text_hash"))).alias("first"))
    return keep_chosen(docs, first.select("first.id", "first.hash"),
                       [(F.col(id_col), "id"), (F.xxhash64(whole_text(text_col)), "hash")])
