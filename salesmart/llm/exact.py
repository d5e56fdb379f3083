"""Exact duplicates against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per
text ever seen.  A new batch is first reduced to one row per digest (inside
each task, then across tasks), matched to the index by a sort-merge join that
reads the index where it lies, without moving it, and its unseen digests are
appended.  Only digests and ids are ever shuffled, never texts.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.simhash import SPACES
from salesmart.llm.tables import keep_chosen, whole_text
from salesmart.operators.materialize import materialize
from salesmart.session import scratch_path


def text_digest(text_col: str) -> Column:
    """SHA-256 (lower-case hexadecimal) of a text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(whole_text(text_col), SPACES, " "), 256)


class DigestIndex:
    """The texts seen so far: ``digest`` and ``first_id``, the id that stands for the text.

    ``path`` is a folder on shared storage.  Opening a folder that already
    holds an index continues it, also from another session.  The number of
    ``buckets`` (by default that of shuffle partitions) is set when the index is
    made and stored beside it: with another one, digests would be sought in the
    wrong files.  Asking for another number later is an error.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark = spark
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        buckets = self._stored_buckets(path, buckets)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, first_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")

    def _stored_buckets(self, path: str, asked: int | None) -> int:
        setting = f"{path.rstrip('/')}/_buckets"  # readers of a table pass over names that start so
        try:
            stored = self.spark.read.schema("buckets int").json(setting).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = None
        if stored is None:
            buckets = asked or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self.spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("append").json(setting)
            return buckets
        if asked not in (None, stored["buckets"]):
            raise ValueError(f"the index has {stored['buckets']} buckets, not {asked}")
        return stored["buckets"]

    def seen(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, batch: DataFrame) -> None:
        """Add the digests of ``batch`` (``digest``, ``first_id``; unique) that the index lacks."""
        new = batch.join(self.seen().hint("merge"), "digest", "left_anti")
        new.select("digest", "first_id").write.insertInto(self.table)


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document saying which document stays for its text, and add the new texts to ``index``.

    Columns: the id, ``keep_id``, ``group_size`` (documents with this text in
    ``docs``), ``kept`` and ``text_sha256``.  A text already in the index keeps
    the id it has there; of the others the smallest id stays.  Null texts count
    as empty.  Null ids stay only where no document of the text has an id.  Rows that repeat an
    id with its text are all marked as kept.  Other columns are left out.
    """
    rows = materialize(docs.select(F.col(id_col), text_digest(text_col).alias("digest")))
    groups = materialize(rows.groupBy("digest").agg(
        F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("group_size")))
    index.append(groups)
    # Every digest of the batch is in the index now, under the id that stands for it.
    stand = groups.select("digest", "group_size").join(index.seen().hint("merge"), "digest")
    return rows.join(stand, "digest").select(
        id_col, F.col("first_id").alias("keep_id"), "group_size",
        F.col(id_col).eqNullSafe(F.col("first_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text that ``index`` has not seen before, all columns kept.

    Without an index a new one is made under the shared checkpoint folder.
    """
    index = index or DigestIndex(docs.sparkSession, scratch_path(docs.sparkSession, "digests"),
                                 docs.schema[id_col].dataType.simpleString())
    chosen = exact_duplicates(docs, index, id_col, text_col).where("kept").select("keep_id", "text_sha256")
    return keep_chosen(docs, chosen, [(F.col(id_col), "keep_id"), (text_digest(text_col), "text_sha256")])
