"""Looping words, hard negatives and similar documents against plain versions, on small invented rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import jaccard
from salesmart.llm.exact import DigestIndex
from salesmart.llm.jaccard import similar_documents
from salesmart.llm.jobs import run_report
from salesmart.llm.negatives import hard_negatives
from salesmart.llm.periodic import find_runs, long_runs, periodic_runs
from salesmart.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words: list, least: int = 2, turns: int = 2) -> list[tuple[int, int, int]]:
    """Runs by trying every period, smaller ones first."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= 2 * period and not any(
                    s <= start and start + length <= s + n and period % p == 0 for s, n, p in found):
                found.append((start, length, period))
            start = end + 1
    return sorted((run for run in found if run[1] >= max(least, turns * run[2])), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_those_found_by_trying_every_period(seed):
    rng = np.random.default_rng(seed)
    for _ in range(150):
        symbols = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40)).tolist()
        assert sorted(map(tuple, find_runs(symbols).tolist()), key=lambda r: (r[0], r[2])) == plain_runs(symbols)
        words = [b"%d" % s for s in symbols]
        for least, turns in ((6, 4), (1, 2), (8, 3)):
            assert list(map(tuple, long_runs(words, least, turns).tolist())) == plain_runs(words, least, turns)


LOOPS = [(1, None), (2, ""), (3, " \t "), (4, "a a a a a"), (5, "a a a a a a"), (6, "x  a b\ta b a b a b y"),
         (7, "go " * 3000), (8, "one two three"), (6, "x  a b\ta b a b a b y"), (None, "b b b b b b b c")]


def test_periodic_runs_with_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in LOOPS], "doc_id long, text string, runs string, found int")
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert len(periodic_runs(docs).collect()) == len(LOOPS)
    assert got == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "a a a a a"), 5: ([(0, 6, 1)], "a"),
                   6: ([(1, 8, 2)], "x a b y"), 7: ([(0, 3000, 1)], "go"), 8: ([], "one two three"),
                   None: ([(0, 7, 1)], "b c")}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert (report[6].start, report[6].length, report[6].period, report[6].exponent_milli) == (1, 8, 2, 4000)
    assert report[1].start is None and report[1].runs_sha256 is not None
    assert periodic_runs(docs.limit(0)).collect() == []


def plain_negatives(rows, positives=5, negatives=10):
    """All scores, sorted, for anchors with ids divisible by 10."""
    usable = [(i, label, np.floor(256 * np.array(v, dtype=float)).astype(int)) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, other, v in usable if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            allowed = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(allowed, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_sort(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 3)), (rng.normal(size=6) / 2).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, [0.5] * 6) for i in range(60)]  # ties
    rows += [(400, None, [0.1] * 6), (401, 1, None), (402, 1, [None] * 6), (410, 1, [float("nan")] * 6),
             (411, 1, [float("inf")] * 6), (412, 1, [0.1] * 5), (420, 7, [0.3] * 6), (430, 1, [0.0] * 6), (None, 1, [0.2] * 6)]
    table = spark.createDataFrame([(*row, "own") for row in rows],
                                  "vec_id long, label int, embedding array<float>, score string").repartition(5)
    exact = [(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v])
             for i, label, v in rows]
    expected = plain_negatives(exact)
    assert len(expected) > 500
    is_anchor = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, hard_negatives(table, is_anchor).collect())) == expected
    assert sorted(map(tuple, hard_negatives(table, is_anchor, block=9).collect())) == expected
    assert hard_negatives(table.limit(0), is_anchor).collect() == []


def plain_groups(texts, length, percent):
    sets = []
    for text in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [len(s) for s in sets], root


@pytest.mark.parametrize("length,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, length, percent):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "One", "one", "one two", "a b c", "A  b\tc"]
    for size in (12, 40, 120, 300):
        words = [f"w{n}" for n in rng.integers(0, 5000, size)]
        texts.append(" ".join(words))
        for edits in (0, 1, 1, 2, 3, 5, 8):
            changed = list(words)
            for at in rng.integers(0, size, edits):
                changed[at] = f"new{rng.integers(0, 99)}"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, "own", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, class string, n int").repartition(4)
    sizes, root = plain_groups(texts, length, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, length=length, percent=percent).collect()}
    assert got == {i: (sizes[i], root[i]) for i in range(len(texts))}
    assert len(set(root)) < len(texts) - 10


def test_long_texts_that_differ_too_much_are_not_compared_whole(spark, monkeypatch):
    words = [f"w{n}" for n in range(1500)]
    texts = [words, [*words[:-5], *"abcde"]]
    texts += [[*words[:at], *(f"own{at}_{n}" for n in range(190)), *words[at + 190:]] for at in range(0, 1250, 125)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    compared, verified = [], jaccard._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(jaccard, "_verified", counted)
    got = {r.doc_id: r.component_id for r in similar_documents(docs, length=4, percent=85).collect()}
    assert got == {i: i if i > 1 else 0 for i in range(len(texts))}
    assert sum(compared) == 1


def test_sketches_differ_in_no_more_bits_than_the_sets_in_members():
    rng = np.random.default_rng(8)
    for size, other in ((40, 45), (500, 520), (900, 2000), (3, 5000)):
        a = rng.integers(0, 1 << 63, size).astype(np.uint64)
        b = np.concatenate([a[size // 5:], rng.integers(0, 1 << 63, other - size + size // 5).astype(np.uint64)])
        one, two = (jaccard._sketch(x, 1 << (len(x) // 64).bit_length()) for x in (a, b))
        assert 0 < jaccard._differing_bits(one, two) <= len(np.setxor1d(a, b))
        assert jaccard._differing_bits(one, one) == 0


def test_similar_documents_with_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None)],
                                 "doc_id long, text string")
    got = sorted(similar_documents(docs).collect(), key=str)
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in got] == [(4, 2, 4), (4, 2, 4), (None, 0, None), (None, 2, 4)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_digest_index_keeps_its_number_of_buckets(spark):
    path = scratch_path(spark, "digests")
    texts = spark.range(300).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.col("id").alias("first_id"))
    DigestIndex(spark, path, buckets=3).append(texts)
    spark.sql(f"DROP TABLE {DigestIndex(spark, path).table}")  # as in a new session, which knows the folder only
    again = DigestIndex(spark, path)
    again.append(texts)
    assert again.seen().count() == 300
    with pytest.raises(ValueError):
        DigestIndex(spark, path, buckets=5)
