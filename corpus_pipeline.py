"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept: documents are graded and poor or
toxic ones dropped, then copies, then near copies; personal data is replaced
by its kind; and what is left is packed into sequences of 2,048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.exact import drop_exact_duplicates
from salesmart.llm.jobs import quality_model
from salesmart.llm.near import drop_near_duplicates
from salesmart.llm.packing import pack_documents
from salesmart.llm.private import redact
from salesmart.llm.quality import grade_documents
from salesmart.llm.tables import read_table
from salesmart.session import scratch_path


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    graded = grade_documents(docs, quality_model(spark, sf_dir))
    return graded.where("selected").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality classifier", select_by_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored under the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
