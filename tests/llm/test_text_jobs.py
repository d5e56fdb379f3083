"""The text operators against plain versions, on small invented rows with odd cases among them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import bpe, exact, jobs, near, packing, private, quality, repeats, shards, simhash, urls
from salesmart.llm.components import connected_components
from salesmart.session import scratch_path

SCHEMA = "doc_id long, text string, component_id string, kept string, _run string"
WORDS = "the river ran past an old mill and nobody asked who had built it or why".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) if n else ""


# Invented texts: nulls, blanks, copies, near copies, odd white space, other scripts, a very long text, no id.
TEXTS = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "one  two"), (5, "one\ttwo"), (6, prose(1, 300)),
         (7, prose(1, 300)), (8, prose(1, 299) + " end"), (9, prose(2, 40_000)), (10, "ÉTÉ été 日本 語\x0b½ x"),
         (11, "  lead and trail  "), (12, "a <|endoftext|> b"), (13, "x" * 5000), (None, "no id"), (None, "no id"),
         (7, prose(1, 300))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", None, "own") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def closest(fingerprints: list[int], distance: int) -> list[int]:
    """For each fingerprint the first one reachable in steps of at most ``distance`` bits, by trying all pairs."""
    root = list(range(len(fingerprints)))
    for _ in root:
        for i, a in enumerate(fingerprints):
            for j, b in enumerate(fingerprints):
                if (a ^ b).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower() if (text or "").isascii()
                       else (text or "").translate({c: c + 32 for c in range(65, 91)}).encode())
    runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    got = near.near_duplicates(docs).collect()
    assert len(got) == len(TEXTS)
    want = [plain_fingerprint(t) for _, t in TEXTS]
    root = closest(want, 2)
    ids = {r: min((i for (i, _), x in zip(TEXTS, root) if x == r and i is not None), default=None) for r in root}
    assert sorted(map(str, [(r.doc_id, r.fingerprint, r.component_id) for r in got])) == sorted(map(str, [
        (i, f"{f:016x}", ids[r]) for (i, _), f, r in zip(TEXTS, want, root)]))


def test_one_of_each_near_group_stays(docs, none):
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(closest([plain_fingerprint(t) for _, t in TEXTS], 2)))
    assert near.drop_near_duplicates(none).count() == 0


def test_links_in_large_groups_equal_all_pairs():
    rng = np.random.default_rng(5)
    bits = np.array([np.int64(1) << np.int64(b) for b in (0, 1, 2, 3, 4, 5, 40, 41, 42, 43, 44, 63)])
    some = np.unique([np.bitwise_xor.reduce(rng.choice(bits, rng.integers(1, 7), replace=False)) for _ in range(700)])
    assert len(some) > 128
    got = dict(near._links(some, bits, 1))
    want = closest([int(x) & (1 << 64) - 1 for x in some], 1)
    groups = {}
    for x, r in zip(some.tolist(), want):
        groups.setdefault(r, set()).add(got.get(x, x))
    assert all(len(found) == 1 for found in groups.values()) and len(groups) == len(set(got.get(x, x) for x in some.tolist()))


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (40, 39), (200, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 100: 90, 95: 90}


def test_fingerprints_and_search(docs, none):
    found = simhash.document_fingerprints(docs)
    rows = {(r.doc_id, r.text_hash): (r.fp0, r.fp1) for r in found.collect()}
    assert len(rows) == len(set(TEXTS))
    by_id = {k[0]: v for k, v in rows.items()}
    assert by_id[6] == by_id[7] and by_id[0] == by_id[1] == by_id[2] == (0, 0)
    values = [(r.fp0, r.fp1) for r in found.collect()]
    near_counts = {(r.fp0, r.fp1): r.n_near for r in simhash.near_fingerprints(found, found, 3).collect()}
    low = (1 << 64) - 1
    for a in values:
        assert near_counts[a] == sum(((a[0] ^ b[0]) & low).bit_count() + ((a[1] ^ b[1]) & low).bit_count() <= 3
                                     for b in values)
    assert simhash.document_fingerprints(none).count() == 0


@pytest.mark.parametrize("radius", [0, 4, 8])
def test_search_finds_all_fingerprints_within_any_radius(spark, radius):
    # Random fingerprints, each with copies in which up to 11 bits are flipped.
    rng, values = np.random.default_rng(5), []
    for _ in range(15):
        value = int.from_bytes(rng.bytes(16), "little")
        values += [value ^ sum(1 << int(b) for b in rng.choice(128, flips, replace=False)) for flips in (0, 0, 1, 2, 4, 5, 7, 8, 9, 11)]
    halves = [tuple(int.from_bytes(v.to_bytes(16, "little")[i:i + 8], "little", signed=True) for i in (0, 8)) for v in values]
    table = spark.createDataFrame(halves, "fp0 long, fp1 long")
    got = {(r.fp0, r.fp1): r.n_near for r in simhash.near_fingerprints(table, table, radius).collect()}
    assert got == {h: sum((v ^ w).bit_count() <= radius for w in values) for h, v in zip(halves, values)}
    with pytest.raises(ValueError):
        simhash.near_fingerprints(table, table, simhash.MAX_RADIUS + 1)


def test_weighted_majority(spark):
    rng = np.random.default_rng(3)
    terms = [(int(k), int(h), int(w)) for k, h, w in
             zip(rng.integers(0, 5, 300), rng.integers(-2 ** 63, 2 ** 63, 300), rng.integers(1, 50, 300))]
    got = simhash.fingerprints(spark.createDataFrame(terms, "k long, h long, w long"), ["k"], ["h"], F.col("w"))
    for row in got.collect():
        mine = [(h, w) for k, h, w in terms if k == row.k]
        want = sum(1 << b for b in range(64) if sum(w if h >> b & 1 else -w for h, w in mine) > 0)
        assert row.fp0 & (1 << 64) - 1 == want


def plain_digest(text: str | None) -> str:
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_exact_duplicates_and_index(spark, docs, none):
    index = exact.DigestIndex(spark, scratch_path(spark, "digests"))
    got = exact.exact_duplicates(docs, index).collect()
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(plain_digest(t), []).append(i)
    first = {d: min((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    want = [(i, first[d := plain_digest(t)], len(groups[d]), i == first[d], d) for i, t in TEXTS]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    # A later batch meets the texts that the index holds, under the ids they have there.
    later = spark.createDataFrame([(-5, "one two"), (-4, "new"), (-3, "new")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact.exact_duplicates(later, index).collect()} == {-5: 4, -4: -4, -3: -4}
    assert index.seen().count() == len(groups) + 1
    assert exact.drop_exact_duplicates(docs).count() == len(groups)
    assert exact.drop_exact_duplicates(none).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def test_packing_round_trip(docs, none, tokenizer):
    size, got = 256, packing.pack_documents(docs, size=256).collect()
    wanted, digests = [], []
    for i, t in TEXTS:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4")
        first = (len(ids) - 1) % size + 1
        cuts = [0, *range(first, len(ids) + 1, size)]
        wanted += [(i, k, a, b - a, ids[a:b].tolist()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        digests += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, [tuple(r)[:5] for r in got])) == sorted(map(str, wanted))
    assert sorted(map(str, [(*tuple(r)[:4], zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())) for r in got])) == sorted(
        map(str, digests))
    filled(got, size)
    assert packing.pack_documents(none).count() == 0


def test_packing_job_digests_the_ids(spark, docs, scratch, tokenizer):
    docs.where("doc_id < 9").write.parquet(f"{scratch}/documents.parquet")
    got = jobs.packed_sequences(spark, scratch)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    texts = [(i, t) for i, t in TEXTS if i is not None and i < 9]
    assert sorted((r.doc_id, r.ids_crc32) for r in got.collect()) == sorted(
        (i, zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4").tobytes()))
        for i, t in texts)


def filled(rows, size: int) -> int:
    """Checks that every sequence is gapless and not too long; returns their number."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_packing_over_many_partitions_stays_near_the_bound(spark):
    lengths = np.random.default_rng(0).integers(1, 101, 4000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, length long")
    rows = packing.pack(pieces, size=100, rows_per_task=500).collect()
    assert sorted(r.id for r in rows) == list(range(4000))
    bound = packing.lower_bound(np.bincount(lengths, minlength=101), 100)
    assert packing.best_fit_decreasing(lengths, 100)[0].max() + 1 == bound
    # Small partitions, whose mixes of lengths differ, cost up to 2 %.
    assert bound <= filled(rows, 100) <= 1.02 * bound


def test_partitions_that_no_packing_improves_are_done():
    # Two of 700 share a sequence of 2,048, and nothing fits beside 1,500: room is left, but no sequence to save.
    lengths = [700] * 20 + [1500] * 40
    group = pd.DataFrame({"_llm_row": range(60), "length": lengths, "sequence_id": range(60), "offset": 0})
    got = packing.settle(group, 2048)
    assert got["_llm_done"].all() and got["sequence_id"].nunique() == 50


def test_equal_pieces_never_share_a_sequence_number(spark):
    # Each length comes eighty times, and no two pieces fit together.
    pieces = spark.range(4000).select((F.col("id") % 50 + 51).alias("length"))
    assert filled(packing.pack(pieces, size=100, rows_per_task=4).collect(), 100) == 4000


def test_lower_bound_counts_pieces_that_cannot_share():
    assert packing.lower_bound(np.bincount([51, 51, 51], minlength=101), 100) == 3
    assert packing.lower_bound(np.bincount([34, 34, 34], minlength=101), 100) == 2


def test_prefix_encoding_equals_the_library_and_decodes(docs):
    ranks = bpe.read_ranks(None, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = [(r.doc_id, r.ids, bytes(r.decoded)) for r in bpe.encode_and_decode(docs).collect()]
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in TEXTS]
    assert sorted(map(str, got)) == sorted(map(str, want))
    # Appending and editing give what a new encoding would.
    vocabulary = bpe.Vocabulary(ranks)
    text = bpe.Prefixes(vocabulary, b"unbelievab")
    text.append(b"ility")
    assert text.ids() == bpe.Prefixes(vocabulary, b"unbelievability").ids()
    text.replace(2, 8, b"know")
    assert text.ids() == bpe.Prefixes(vocabulary, b"unknowability").ids()


def test_shards_are_exact_and_gapless(docs, none):
    rows = shards.shuffle_into_shards(docs.withColumn("slot", F.lit("own")), 4, seed=1, block_rows=2).collect()
    assert sorted(str(r.text) for r in rows) == sorted(str(t) for _, t in TEXTS)
    places = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(4)}
    assert all(p == list(range(len(p))) for p in places.values())
    assert {len(p) for p in places.values()} == {4, 5}
    assert shards.shuffle_into_shards(none, 4).count() == 0


def test_sharding_job_moves_whole_documents(spark, docs, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    given = []
    monkeypatch.setattr(jobs, "shuffle_into_shards", lambda df, n: given.append(df) or shards.shuffle_into_shards(df, n))
    got = jobs.shuffled_shards(spark, scratch).collect()
    assert given[0].columns == docs.columns
    assert sorted(map(str, [(r.doc_id, r.size, r.text_crc32) for r in got])) == sorted(map(str, [
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in TEXTS]))


def test_billions_of_rows_are_dealt_as_freely_as_few(monkeypatch):
    # Two partitions of 600 million rows: what the first sends to a shard varies by 8,660 rows.
    dealt = np.array([shards.communication_matrix([600_000_000] * 2, 2, seed) for seed in range(60)])
    assert (dealt.sum(axis=1) == 600_000_000).all() and (dealt.sum(axis=2) == 600_000_000).all()
    assert 5_500 < dealt[:, 0, 0].std() < 12_500 and abs(dealt[:, 0, 0].mean() - 3e8) < 5_600
    monkeypatch.setattr(shards, "_POPULATION", 0)
    few = [shards.communication_matrix([2, 2], 2, seed)[0, 0] for seed in range(3000)]
    assert np.abs(np.bincount(few, minlength=3) - [500, 2000, 500]).max() < 130  # five standard deviations


def test_every_row_reaches_every_shard_equally_often(spark):
    rows = spark.range(0, 12, 1, 3)
    hits = np.zeros((12, 3))
    for seed in range(60):
        for r in shards.shuffle_into_shards(rows, 3, seed).select("id", "shard").collect():
            hits[r.id, r.shard] += 1
    assert np.abs(hits - 20).max() < 18  # five standard deviations


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str):
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            checksum = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 16 <= len(digits) <= 19 and checksum % 10 == 0
                    or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


def test_personal_data_by_form_and_by_context(spark, none):
    # Made-up addresses and numbers, none of them a person's.
    texts = ["é a@b.c_d@e.f x@y.zz.", "ip 1.2.3.4 300.1.1.1 1.2.3.4.5.6.7.8 0001.0.0.255", "4111 1111 1111 1111, 4111111111111112",
             "+1 (555) 010-9999 or +12", "1 " * 6000, "a" * 3_000 + "@", "9" * 3_000, None, "", "a@b.cc a@b.cc",
             "Badge 81-4471 and the mill", *[f"Badge +1 555 010 {n}" for n in range(1000, 1012)]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    spans, patterns = private.personal_data(docs)
    rows = spans.collect()
    assert {(r.doc_id, r.kind, r.start, r.end) for r in rows if not r.learned} == {
        (i, *span) for i, t in enumerate(texts) for span in plain_spans(t or "")}
    assert [tuple(r)[:4] for r in rows if r.learned] == [(10, "phone", 6, 13)]
    assert [r.context for r in patterns.collect()] == ["badge"]
    clean = {r.doc_id: r.text for r in private.redact(docs).collect()}
    assert clean[9] == "<email> <email>" and clean[10] == "Badge <phone> and the mill" and clean[7] is None
    assert clean[2] == "<card>, 4111111111111112" and clean[4] == texts[4]
    assert private.redact(none).count() == 0


def test_contexts_find_addresses_without_a_dot_and_grouped_numbers(spark):
    # Made-up addresses and numbers, none of them a person's.
    texts = ["write to mail anna@intranet today", "mail 20250 letters", "tel2: 0171 5550123 or later", "tel2: 030 555-0199",
             "tel2: me@home", "in 2019 12 of 10.0.0.1", "tel2: 12 times",
             *[f"mail user{n}@example.com" for n in range(12)], *[f"tel2: +1 555 010 {n}" for n in range(1000, 1012)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans, _ = private.personal_data(docs)
    assert {(r.doc_id, r.kind, texts[r.doc_id][r.start:r.end]) for r in spans.where("learned").collect()} == {
        (0, "email", "anna@intranet"), (2, "phone", "0171 5550123"), (3, "phone", "030 555-0199")}
    clean = {r.doc_id: r.text for r in private.redact(docs).collect()}
    assert [clean[i] for i in range(7)] == [
        "write to mail <email> today", texts[1], "tel2: <phone> or later", "tel2: <phone>", texts[4], "in 2019 12 of <ip>", texts[6]]


def test_values_found_by_a_pattern_teach_further_ones(spark):
    # Made-up numbers: "badge" stands before phones and tags, "locker" only before the same tags.
    known = spark.createDataFrame([("badge", f"+1 555 {n}", 3) for n in range(1000, 1060)], "context string, value string, kind int")
    tags = [f"T-{n}" for n in range(1000, 1006)]
    unknown = spark.createDataFrame([(c, t) for c in ("badge", "locker") for t in tags], "context string, value string")
    assert {tuple(r) for r in private.learn_patterns(known, unknown).collect()} == {("badge", 3), ("locker", 3)}


def test_a_pattern_needs_as_many_cases_on_large_tables(spark):
    many = spark.range(200_000).select(F.lit("mail").alias("context"), F.col("id").cast("string").alias("value"), F.lit(0).alias("kind"))
    few = spark.range(6).select(F.lit("call").alias("context"), F.concat(F.lit("+"), "id").alias("value"), F.lit(3).alias("kind"))
    got = private.learn_patterns(many.union(few), few.where("false").drop("kind"))
    assert {r.context for r in got.collect()} == {"mail", "call"}


def test_ordinal_model_on_held_out_texts(spark, none):
    # Invented ratings: shouting is poor, "mud" and "grit" make a text middling.
    def text(i: int) -> str:
        words = prose(i, 40)
        return words.upper() if i % 3 == 0 else words + " mud grit" if i % 3 == 1 else words

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(1000, None)], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(1000, None)], "doc_id long, grade int")
    model = quality.fit_on_sample(docs, ratings, per_grade=50)
    assert (np.diff(model.thresholds) > 0).all()
    rows = [r for r in quality.grade_documents(docs, model).collect() if 200 <= r.doc_id < 300]
    assert all(r.selected == (r.doc_id % 3 == 2) for r in rows)
    mean = [np.mean([r.expected_grade for r in rows if r.doc_id % 3 == k]) for k in range(3)]
    assert mean[0] < mean[1] < mean[2]
    unrated = quality.fit_on_sample(docs, ratings.where("false"))
    assert quality.grade_documents(docs, unrated).where("NOT selected").count() == 0
    assert quality.grade_documents(none, model).count() == 0


def test_url_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("org/a/b", "block"), ("org/a/", "allow")]
    cases = {"http://X.COM/q": "com/", "https://www.example.com/en/1?x#y": "www.example.com/en/",
             "https://a.example.com/en/": "example.com/en/", "http://example.com/en": "com/", "http://x.com": None,
             "http://x.com?/en/": None, "http://y.net/es/1": "net/es/", "http://notexample.com/en/1": "com/",
             "http://o.org/a/bcd/e": "org/a/b", "http://o.org/a/c": "org/a/", "no url": None, None: None, "": None,
             "://net/es/": "net/es/", "http://a.com:80/": None, "http://q/?u=http://b.com/": None}
    pages = spark.createDataFrame([(u, "own") for u in cases], "url string, rule string")
    for r in urls.judge_urls(pages, rules).collect():
        assert (r.url, r.rule) == (r.url, cases[r.url])
        assert r.verdict == dict(rules).get(r.rule, "allow")
    with pytest.raises(ValueError):
        urls.UrlTrie(("com/", "allow") for _ in range(urls.MAX_RULES + 1))


@pytest.mark.parametrize("task_bytes", [repeats._TASK_BYTES, 500])
def test_repeated_passages_equal_a_plain_search(spark, none, monkeypatch, task_bytes):
    monkeypatch.setattr(repeats, "_TASK_BYTES", task_bytes)
    passage, rng = prose(9, 60).encode(), np.random.default_rng(2)
    # Invented texts that share passages, overlap themselves or repeat one letter.
    texts = [None, "", "short", prose(3, 50), "é" * 80, "x" * 3000, prose(3, 50) + " more", "y" * 99, "ab" * 120]
    for _ in range(25):
        a, b = sorted(rng.integers(0, len(passage), 2))
        texts.append(prose(int(rng.integers(1000)), 30) + passage[a:b].decode() + prose(int(rng.integers(1000)), 20))
    seen, want = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        starts = int((gone & ~np.append(False, gone[:-1])).sum())
        want.append((i, len(data), int(gone.sum()), starts, bytes(b for b, g in zip(data, gone) if not g)))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = [(*tuple(r)[:4], bytes(r.kept)) for r in repeats.remove_repeats(docs.repartition(3)).collect()]
    assert sorted(got) == want
    assert repeats.remove_repeats(none).count() == 0


def test_a_line_in_many_surroundings_meets_in_no_single_task(spark, monkeypatch):
    # Invented texts around one line that is too short to be a repeat itself.
    line, sort = prose(4, 40)[:90], repeats._later_windows

    def limited(group: pd.DataFrame) -> pd.DataFrame:
        assert group["content"].str.len().sum() < 40_000
        return sort(group)

    monkeypatch.setattr(repeats, "_TASK_BYTES", 10_000)
    monkeypatch.setattr(repeats, "_later_windows", limited)
    texts = [f"{hashlib.sha256(b'%d' % i).hexdigest()}{line}{hashlib.sha256(b'-%d' % i).hexdigest()}" for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (600, texts[5][20:])], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect() if r.n_removed} == {600: len(texts[5]) - 20}
