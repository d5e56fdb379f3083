"""SimHash fingerprints: every term of a text votes on every bit.

Terms are pairs of neighbouring words, weighted by their length, since short
words are common and say little.  A term's hash votes with that weight, for each
bit, on whether the bit of the fingerprint is set; a bit is set when more than half of the
weight asks for it (the sign of the usual +w / -w sum).  Texts that share
most of their weight therefore differ in few bits.

The votes are counted with built-in SQL functions only.  Two bits share one
64-bit sum, 32 bits apart (:data:`_LANES`), so 64 bits cost 32
sums in a hash aggregate; each task adds up its own documents' terms before
anything is shuffled, and one row of sums per document moves, never its text.
A lane holds a total weight below 2**31, which no text within Spark's 2 GB reaches
with terms of its own length.

:func:`near_fingerprints` finds all fingerprints within some bits of others:
cut into some blocks more than that, two such fingerprints share as many whole blocks.
Each choice of that many blocks leads a table of all fingerprints, and is looked up there.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One counter for bit i and one for bit i + 32 of a hash shifted right by i.
_LANES = (1 << 32) + 1
_LOW = (1 << 32) - 1

MAX_RADIUS = 12  # 455 tables

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A run of white space: space and the control characters 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    # lower() does just this on pure ASCII, and faster than translate().
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty or blank texts."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")  # one plain character splits much faster than an expression


def fingerprints(terms: DataFrame, keys: Sequence[str], hashes: Sequence[str],
                 weight: Column | None = None) -> DataFrame:
    """One row per value of ``keys`` with a signed 64-bit ``fp<i>`` for each hash column.

    ``terms`` has one row per term; rows with null hashes (texts without
    terms) vote on nothing, and without votes a fingerprint is zero.  Rows that repeat a whole text
    double every vote and change no bit.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    sums = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_LANES)) * w).alias(f"_{h}_{i}")
            for h in hashes for i in range(32)]
    counted = terms.groupBy(*keys).agg(
        F.sum(F.when(F.col(hashes[0]).isNotNull(), w)).alias("_total"), *sums)

    def bits(h: str) -> Column:
        out = F.lit(0).cast("long")
        for i in range(32):
            both = F.col(f"_{h}_{i}")
            low, high = both.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(both, 32)
            for lane, bit in ((low, i), (high, i + 32)):
                mask = 1 << bit if bit < 63 else -(1 << 63)
                out = out.bitwiseOR(F.when(lane * 2 > F.col("_total"), F.lit(mask)).otherwise(F.lit(0).cast("long")))
        return out

    return counted.select(*keys, *[bits(h).alias(f"fp{k}") for k, h in enumerate(hashes)])


def hex_digits(fingerprint: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          carried: Sequence[str] = ()) -> DataFrame:
    """One row per id and text: the id, ``text_hash`` and a fingerprint of 128 bits in ``fp0`` and ``fp1``.

    Equal texts have equal fingerprints.  Null, empty and blank texts have no
    terms and fingerprint zero.  Rows that repeat an id with its text give one row.  ``carried``
    names short columns to keep; others are left out.
    """
    keys = [id_col, *carried, "text_hash"]
    split = docs.select(id_col, *carried, F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
                        words(lower_ascii(F.col(text_col))).alias("_words"))
    array = F.col("_words")
    pairs = F.arrays_zip(array.alias("a"), F.slice(array, 2, F.greatest(F.size(array), F.lit(1))).alias("b"))
    # The last word has no right neighbour; it is a term only where it is the first word too.
    pairs = F.slice(pairs, 1, F.greatest(F.size(array) - 1, F.lit(1)))
    terms = split.select(*keys, F.explode_outer(pairs).alias("t")).select(
        *keys,
        F.when(F.col("t").isNotNull(), F.xxhash64("t.a", "t.b")).alias("h0"),
        F.when(F.col("t").isNotNull(), F.xxhash64(F.lit(1), "t.b", "t.a")).alias("h1"),
        (F.octet_length("t.a") + F.coalesce(F.octet_length("t.b"), F.lit(0))).alias("length"))
    return fingerprints(terms, keys, ["h0", "h1"], F.col("length"))


def differing_bits(a: str, b: str) -> Column:
    """The Hamming distance of two 128-bit fingerprints, given as structs of ``fp0`` and ``fp1``."""
    return (F.bit_count(F.col(f"{a}.fp0").bitwiseXOR(F.col(f"{b}.fp0")))
            + F.bit_count(F.col(f"{a}.fp1").bitwiseXOR(F.col(f"{b}.fp1"))))


def block_tables(radius: int) -> tuple[list[tuple[int, int]], list[tuple[int, ...]]]:
    """Blocks of a 128-bit fingerprint, as masks of both halves, and the choices of blocks that lead a table each.

    Cut into ``radius`` + k blocks, two fingerprints within ``radius`` bits agree in k of them.
    k is the least number whose blocks hold 24 bits, so that few unrelated fingerprints meet.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius is from 0 to {MAX_RADIUS} bits: beyond it the tables become too many")
    k = next(k for k in range(1, 128) if 128 * k >= 24 * (radius + k))
    edges = [128 * i // (radius + k) for i in range(radius + k + 1)]

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [(signed(m & (1 << 64) - 1), signed(m >> 64)) for m in masks], list(combinations(range(radius + k), k))


def near_fingerprints(queries: DataFrame, corpus: DataFrame, radius: int = 3) -> DataFrame:
    """How many rows of ``corpus`` lie within ``radius`` bits of each fingerprint in ``queries``.

    Both have ``fp0`` and ``fp1``.  Returns the distinct query fingerprints that
    have any neighbour, with ``n_near``.  Equal fingerprints are looked up and
    listed once, with their number.  ``radius`` is :data:`MAX_RADIUS` at most.
    """
    blocks, choices = block_tables(radius)

    def tables(df: DataFrame, row: str) -> DataFrame:
        led = [F.struct(F.lit(n).alias("table"), F.lit(chosen[-1]).alias("last"), *[
            F.col(f"{row}.{half}").bitwiseAND(F.lit(sum(blocks[b][i] for b in chosen)).cast("long")).alias(f"lead{i}")
            for i, half in enumerate(("fp0", "fp1"))]) for n, chosen in enumerate(choices)]
        return df.select("*", F.inline(F.array(*led)))

    asked = tables(queries.select(F.struct("fp0", "fp1").alias("q")).distinct(), "q")
    held = tables(corpus.groupBy(F.struct("fp0", "fp1").alias("c")).agg(F.count(F.lit(1)).alias("rows")), "c").drop("last")
    # A pair that meets in several tables counts only in that of the first blocks in which it agrees.
    agreeing = F.lit(0)
    for b, masks in enumerate(blocks):
        same = (F.col("last") >= b)
        for half, mask in zip(("fp0", "fp1"), masks):
            same &= F.col(f"q.{half}").bitwiseXOR(F.col(f"c.{half}")).bitwiseAND(F.lit(mask).cast("long")) == 0
        agreeing += same.cast("int")
    near = asked.join(held, ["table", "lead0", "lead1"]).where(
        (differing_bits("q", "c") <= radius) & (agreeing == len(choices[0])))
    return near.groupBy("q").agg(F.sum("rows").alias("n_near")).select("q.fp0", "q.fp1", "n_near")
