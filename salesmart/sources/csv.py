"""Headed, quoted UTF-8 CSV that round-trips text exactly.

Spark's CSV defaults trim values on write and split a quoted line break
into two rows on read; both would change names that exports join on.  The
options here keep every byte: no trimming either way, doubled quotes as the
escape, quoted empty text distinct from a missing value, and multi-line
records on read.  A multi-line file cannot be split between tasks, so
parallelism comes from the number of files, one per written partition.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write ``df`` as a folder of headed CSV files, compressed if asked (``gzip``: read back as they are)."""
    df.write.options(**_COMMON).mode(mode).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             multi_line: bool = True) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no type inference).

    Empty unquoted fields are null; quoted empty fields are empty text.  Header
    names that differ from the schema's, in name or order, fail the read.
    """
    return _read(spark, path, schema, multi_line, check_header=True)


def _read(spark: SparkSession, path: str | list[str], schema: StructType | str, multi_line: bool,
          check_header: bool) -> DataFrame:
    # Stands in for a quoted empty field while reading, so that it is not taken
    # for the unquoted empty field that means null; new each time, so no text is it.
    mark = f"<empty {uuid.uuid4().hex}>"
    options = dict(_COMMON)
    options["emptyValue"] = mark
    options["enforceSchema"] = "false" if check_header else "true"
    options["multiLine"] = "true" if multi_line else "false"
    options["mode"] = "FAILFAST"
    df = spark.read.options(**options).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


class MissingHeader(ValueError):
    """A CSV file lacks a column that the reader needs."""


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, by their column names (outer white space removed)."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"))
    firsts = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    # One row for each way in which the files are headed.
    found: dict[tuple[str, ...], list[str]] = {}
    for row in firsts.groupBy("header").agg(F.collect_list("file").alias("files")).collect():
        names = tuple(name.strip() for name in next(csv.reader([row["header"].removeprefix("\ufeff")]), []))
        found.setdefault(names, []).extend(map(unquote, row["files"]))
    return found


def read_csv_columns(spark: SparkSession, path: str, columns: Mapping[str, tuple[str, str]],
                     optional: frozenset[str] = frozenset(), multi_line: bool = True) -> DataFrame:
    """Read the columns that a job needs from headed CSV files, wherever they stand in each file.

    ``columns`` maps each wanted name to its header and type.  Headers are
    compared without outer white space, for each file on its own, so files may
    order their columns differently and have others besides.  A header that is
    missing from any file raises :class:`MissingHeader` before anything is read;
    for names in ``optional`` the column is null instead.  Of two columns with
    the same header, the first counts.  A header takes one line.
    """
    parts = []
    for names, files in _files_by_header(spark, path).items():
        missing = [header for name, (header, _) in columns.items() if header not in names and name not in optional]
        if missing:
            raise MissingHeader(f"{files[0]}: no column headed {', '.join(map(repr, missing))}")
        place = {name: names.index(header) for name, (header, _) in columns.items() if header in names}
        kinds = {at: columns[name][1] for name, at in place.items()}
        df = _read(spark, files, ", ".join(f"_c{i} {kinds.get(i, 'string')}" for i in range(len(names))), multi_line,
                   check_header=False)
        parts.append(df.select(*[
            (F.col(f"_c{place[name]}") if name in place else F.lit(None).cast(kind)).alias(name)
            for name, (_, kind) in columns.items()]))
    if not parts:
        raise FileNotFoundError(f"no headed CSV file under {path}")
    return reduce(DataFrame.unionByName, parts)
