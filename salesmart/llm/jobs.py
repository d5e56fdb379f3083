"""One entry point per text job: ``job(spark, folder) -> DataFrame``.

``folder`` holds ``documents``, ``pages`` and ``labels`` as ``<name>.parquet``.
Each job applies its operator to the whole table and reports what it decided
for every row, with digests instead of long texts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe import encode_and_decode
from salesmart.llm.exact import DigestIndex, exact_duplicates
from salesmart.llm.jaccard import similar_documents
from salesmart.llm.near import near_duplicates
from salesmart.llm.packing import pack_documents
from salesmart.llm.periodic import periodic_runs
from salesmart.llm.private import FORMS, personal_data
from salesmart.llm.quality import OrdinalModel, fit_on_sample, grade_documents
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.shards import shuffle_into_shards
from salesmart.llm.tables import read_table, whole_text
from salesmart.llm.urls import judge_urls
from salesmart.session import scratch_path

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]
SHARDS = 24


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens, with a digest of each piece's ids."""
    @F.pandas_udf("long")
    def crc32(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(some, dtype="<u4").tobytes()) for some in ids], dtype="int64")

    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, by a digest index started for this run."""
    return exact_duplicates(read_table(spark, folder, "documents"), DigestIndex(spark, scratch_path(spark, "digests")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds and where.

    ``spans`` lists kind:start:end of all spans; ``base_sha256`` digests the list
    of those found by form.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans, _ = personal_data(docs)
    names = list(FORMS)
    place = F.struct(F.array_position(F.array(*map(F.lit, names)), F.col("kind")).alias("n"), "start", "end", "kind")
    by_doc = spans.groupBy("doc_id").agg(
        *[F.count_if((F.col("kind") == name) & ~F.col("learned")).alias(f"n_{name}") for name in names],
        F.sort_array(F.collect_list(F.when(~F.col("learned"), place))).alias("base"),
        F.sort_array(F.collect_list(place)).alias("all"))

    def listed(column: str) -> F.Column:
        return F.coalesce(F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))

    return docs.select("doc_id").join(by_doc, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name in names],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform random shuffle of the documents into 24 shards whose row counts differ by one at most."""
    text = whole_text("text")
    return shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_model(spark: SparkSession, folder: str) -> OrdinalModel:
    """Grades 0 (poor), 1 (well written but toxic) and 2 (good), from the ``labels`` of ``folder``."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return fit_on_sample(read_table(spark, folder, "documents").select("doc_id", "text"),
                         read_table(spark, folder, "labels").select("doc_id", grade.alias("grade")))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade, its chance of the top grade, and whether it is selected."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return grade_documents(docs, quality_model(spark, folder)).drop("text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, with digests of its token ids and of the bytes they decode to."""
    both = encode_and_decode(read_table(spark, folder, "documents"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what stays."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for each page's URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def run_report(docs: DataFrame) -> DataFrame:
    """How often each document's words loop, its run of most turns, and digests of all runs and of what stays."""
    # Doubles tell any two ratios of word counts below 2**26 apart.
    turns = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("turns"), r["start"], r["period"],
                                                   r["length"]))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("most", F.array_min(turns)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their four-word n-grams."""
    return similar_documents(read_table(spark, folder, "documents").select("doc_id", "text"), length=4, percent=85)
