"""Documents that share most of their word n-grams, found by an exact similarity join.

Each text becomes its set of n-grams, and equal sets become one class, so
copies meet nobody.  In an order of all n-grams with rare ones first, two sets
that are similar enough share one of their first few n-grams, and classes meet
on those only.  A meeting is passed over when the sets' sizes, the places of
the shared n-gram (how much can still follow it) or parity bits of what the
sets hold (how much must differ) rule a link out.  A few parity bits are tested
where classes meet.  A sketch with one for each n-gram then tells apart what is
left, however long the texts are, so few texts move that aren't linked.

Links are wanted for the groups that they make.  So each class is first
verified against one smaller class, the one it meets most often.  That joins
nearly all of a large group of near copies.  Only classes that are then still
in different groups are compared with all that they meet, so a group of many
near copies doesn't cost its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.simhash import UPPER
from salesmart.llm.tables import whole_text
from salesmart.operators.lookup import lookup
from salesmart.operators.materialize import materialize

_FOLD = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
_MIX = np.uint64(0x9E3779B97F4A7C17)  # any odd number; orders matter in a product of its powers
_COUNTERS = 20  # n-grams are counted in 2**20 counters, whatever the size of the corpus
_SLICE = 4096  # counters that travel together
_PARITY = 4  # words of 64 parity bits
_MEMBERS = 1 << 17  # words of 64 bits that tell which texts are needed again


def ngram_hashes(text: str | None, length: int) -> np.ndarray:
    """The distinct word n-grams of a text, as sorted 64-bit hashes; a text with fewer words is one n-gram."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < length:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    grams = hashes[:len(words) - length + 1].copy()
    for k in range(1, length):
        grams *= _MIX
        grams += hashes[k:len(words) - length + 1 + k]
    return np.unique(grams)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTERS)).astype(np.int64)


def _commonness(docs: DataFrame, text_col: str, length: int) -> np.ndarray:
    """How common the n-grams of each counter are, on a logarithmic scale of 0 to 255.

    All documents are counted.  Counters are shared, so an n-gram may look more
    common than it is, which costs time only.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << _COUNTERS, dtype=np.uint32)
        for batch in batches:
            for text in batch[text_col]:
                np.add.at(counts, _counter(ngram_hashes(text, length)), 1)
        if counts.any():
            yield pd.DataFrame({"part": range(0, 1 << _COUNTERS, _SLICE),
                                "counts": [counts[i:i + _SLICE].tobytes() for i in range(0, 1 << _COUNTERS, _SLICE)]})

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, dtype=np.uint32).astype(np.int64) for c in parts["counts"])
        scaled = np.minimum(np.log2(counts + 1) * 6, 255).astype(np.uint8)
        return pd.DataFrame({"part": parts["part"][:1], "scaled": [scaled.tobytes()]})

    parts = docs.select(text_col).mapInPandas(count, "part int, counts binary").groupBy("part").applyInPandas(
        total, "part int, scaled binary").collect()  # one byte for each counter
    common = np.zeros(1 << _COUNTERS, dtype=np.uint8)
    for row in parts:
        common[row["part"]:row["part"] + _SLICE] = np.frombuffer(row["scaled"], dtype=np.uint8)
    return common


def _sketch(grams: np.ndarray, words: int) -> np.ndarray:
    """``words`` (a power of two) times 64 bits: whether an odd number of the n-grams falls on each."""
    bits = 64 * words
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2 == 1).view(np.int64)


def _differing_bits(one: np.ndarray, other: np.ndarray) -> int:
    """In how many bits two sketches differ, the longer one folded to the length of the shorter."""
    words = min(len(one), len(other))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, words), axis=0) for x in (one, other))
    return int(np.unpackbits((a ^ b).view(np.uint8)).sum())


def _least_shared(n: Column, m: Column, percent: int) -> Column:
    """The fewest n-grams that linked sets of sizes ``n`` and ``m`` share."""
    return F.ceil((n + m) * percent / (100 + percent))


def _verified(pairs: DataFrame, docs: DataFrame, marked: DataFrame, id_col: str, text_col: str, length: int,
              percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of classes whose whole sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = materialize(marked.join(needed, "class", "left_semi").groupBy("class").agg(
        F.min(F.struct("id", "text_hash")).alias("one")).select(
        "class", F.xxhash64("one.id", "one.text_hash").alias("row_hash")))

    word = F.pmod(F.shiftright("row_hash", 6), F.lit(_MEMBERS))
    bit = F.expr("shiftleft(1L, int(row_hash & 63))")
    # A table of fixed size keeps most texts that nobody needs from moving.
    members = chosen.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    texts = docs.select(whole_text(text_col).alias("text"), F.xxhash64(F.col(id_col), F.xxhash64(
        whole_text(text_col))).alias("row_hash"))
    moved = texts.join(F.broadcast(members), word == F.col("word")).where(
        F.col("bits").bitwiseAND(bit) != 0).groupBy("row_hash").agg(F.first("text").alias("text"))
    found = materialize(moved.join(chosen, "row_hash").select("class", "text"))

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        seen, last, answers = None, None, []
        for a, b in zip(one, other):
            if a != last:
                seen, last = ngram_hashes(a, length), a
            grams = ngram_hashes(b, length)
            shared = len(np.intersect1d(seen, grams, assume_unique=True))
            answers.append(100 * shared >= percent * (len(seen) + len(grams) - shared))
        return pd.Series(answers, dtype=bool)

    return pairs.join(found.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b").join(
        found.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a").where(
        similar("text_a", "text_b")).select("a", "b")


def _differing() -> Column:
    """In how many parity bits the sets ``a`` and ``b`` differ: no more than the n-grams that only one holds."""
    return sum(F.bit_count(F.get("a.parity", F.lit(k)).bitwiseXOR(F.get("b.parity", F.lit(k)))) for k in range(_PARITY))


def _may_link(percent: int) -> Column:
    """Whether the sizes and parity bits of the sets ``a`` and ``b`` allow a link."""
    n, m = F.col("a.n"), F.col("b.n")
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (_differing() <= n + m - 2 * _least_shared(n, m, percent)))


def _sketched(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, more) whose sketches allow a link, with ``likely``: whether they suggest one."""
    @F.pandas_udf("int")
    def differ(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([_differing_bits(a, b) for a, b in zip(one, other)], dtype="int32")

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)
    n, m = F.col("n_a"), F.col("n_b")
    most = n + m - 2 * _least_shared(n, m, percent)  # n-grams that only one of two linked sets holds
    bits = 64 * F.least(F.size("sketch_a"), F.size("sketch_b"))
    # The bits that differ on average when the sets differ as much as linked ones may.
    usual = (1 - F.exp(-2 * most / bits)) * bits / 2
    return pairs.withColumn("differ", differ("sketch_a", "sketch_b")).where(F.col("differ") <= most).withColumn(
        "likely", F.col("differ") <= usual).drop("n_a", "n_b", "sketch_a", "sketch_b", "differ")


def _promising(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each class one partner (``a``, ``b``) to verify: likely linked, and sharing much with others too.

    Of those that list an n-gram, a class considers its neighbours by size and
    the one that shares most of its own first n-grams with other classes.
    Copies edited in different places are often linked to their original only,
    which is the one that all of them share most with.
    """
    listed = Window.partitionBy("gram")
    by_size = listed.orderBy("n", "class")
    me = F.struct("shared", "class")
    partners = met.withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("class"))).select(
        F.col("class").alias("one"), F.array(F.max(me).over(listed), F.lag(me).over(by_size), F.lead(me).over(by_size)).alias(
            "others")).select("one", F.explode("others").alias("other")).where(F.col("other.class") != F.col("one")).distinct()
    few = sets.select("class", "n", "parity")
    a, b = few.alias("a"), few.alias("b")
    near = partners.join(a, F.col("one") == F.col("a.class")).join(b, F.col("other.class") == F.col("b.class")).where(
        _may_link(percent)).select(F.col("one").alias("a"), F.col("other.class").alias("b"), "other.shared")
    best = F.struct("likely", "shared", "b")
    return _sketched(near, sets, percent).groupBy("a").agg(F.max(best).alias("best")).select(
        F.least("a", "best.b").alias("a"), F.greatest("a", "best.b").alias("b")).distinct()


def _links(docs: DataFrame, marked: DataFrame, id_col: str, text_col: str, length: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of the classes that links join, as in :func:`connected_components`."""
    classes = marked.where("class IS NOT NULL").groupBy("class", "n").agg(F.first("prefix").alias("prefix"))
    # An n-gram can join those classes only that another one of similar size lists too: if any does, the next by size.
    by_size = Window.partitionBy("gram").orderBy("n")
    met = materialize(classes.select("class", "n", F.posexplode("prefix").alias("place", "gram")).select(
        "*", F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger")).where(
        (F.col("smaller") * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.col("larger") * percent)).drop(
        "smaller", "larger"))
    sets = materialize(marked.join(met.select("class").distinct(), "class", "left_semi").groupBy("class", "n").agg(
        F.first("parity").alias("parity"), F.first("sketch").alias("sketch")))
    tried = materialize(_promising(met, sets, percent))
    roots = connected_components(_verified(tried, docs, marked, id_col, text_col, length, percent))

    grouped = met.join(roots, met["class"] == roots["node"], "left").select(
        "gram", "class", "place", F.coalesce("root", "class").alias("root"))
    open_ = grouped.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = materialize(grouped.join(open_.select("gram"), "gram", "left_semi").join(
        sets.select("class", "n", "parity"), "class"))
    a, b = left.alias("a"), left.alias("b")
    follow = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) + F.least("a.place", "b.place")
    pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.root") != F.col("b.root"))
                   & (F.col("a.class") < F.col("b.class")) & _may_link(percent)
                   & (follow >= _least_shared(F.col("a.n"), F.col("b.n"), percent))).select(
        F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()
    rest = materialize(_sketched(pairs.join(tried, ["a", "b"], "left_anti"), sets, percent).select("a", "b"))
    more = _verified(rest, docs, marked, id_col, text_col, length, percent)
    return connected_components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).unionByName(more))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                      percent: int = 80) -> DataFrame:
    """Each document's number of n-grams and the smallest id that links lead to.

    Two documents are linked when the distinct ``length``-word n-grams that both
    hold are at least ``percent`` percent of those that either holds.  A-Z count
    as lower case and words end at ASCII white space.  A text with fewer words is
    one n-gram.  Null, empty and blank texts have none and are linked with
    nothing.

    Columns: the id, ``n_shingles`` and ``component_id``.  Null ids are passed
    over when the smallest is sought.  Repeated rows are returned as often as
    they occur.  An empty table gives an empty result.  Other columns are left
    out.  N-grams and whole sets are told apart by 64-bit hashes.
    """
    common = _commonness(docs, text_col, length)

    @F.pandas_udf("class long, n int, prefix array<long>, parity array<long>, sketch array<long>")
    def mark(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            grams = ngram_hashes(text, length)
            n = len(grams)
            if not n:
                rows.append((None, 0, None, None, None))
                continue
            first = n - -(-percent * n // 100) + 1
            rare = grams[np.lexsort((grams, common[_counter(grams)]))[:first]]
            words = max(_PARITY, 1 << (-(-n // 64) - 1).bit_length())
            rows.append((np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).view(np.int64), n, rare.view(np.int64),
                         _sketch(grams, _PARITY), _sketch(grams, words)))
        marks = pd.DataFrame(rows, columns=["class", "n", "prefix", "parity", "sketch"])
        return marks.astype({"class": "Int64"})

    marked = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text_hash"),
                                     mark(F.col(text_col)).alias("mark")).select("id", "text_hash", "mark.*"))
    roots = _links(docs, marked, id_col, text_col, length, percent)
    firsts = marked.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("first_id"))
    named = firsts.join(roots, firsts["class"] == roots["node"], "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = materialize(named.join(smallest, "root").select(F.col("class").alias("of"), "component_id"))
    # One class may hold a third of all rows.
    return lookup(marked.select("id", "text_hash", "n", "class"), component, "class", "of", null_safe=False,
                  spread_by=["id", "text_hash"]).select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
