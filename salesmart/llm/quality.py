"""Grading documents by ordinal regression on hashed text features.

Graded ratings are ordered, so one score serves all grades: a document's
score is the sum of its features' weights, and the chance of a grade of at
most k is the logistic function of threshold k minus the score.  Weights are
shared by all grades and only the thresholds differ.  From these chances
follow the expected grade and the chance of the top grade, by which documents
are selected.

Features are the distinct words and their beginnings (hashed), and the shares
of words by ending, case and repetition.  The model is fitted on a bounded sample of
rated documents, drawn evenly by a hash of their ids; every document is scored
whole.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 1 << 22
_MARKS = ".,;:!?\"'()[]{}<>|#$%&*+-=/\\_~^`@"


def _number(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % WIDTH


def _word_features(word: str) -> tuple[int, ...]:
    """The word itself and its beginnings, which its inflected forms share."""
    bare = word.lower().strip(_MARKS)
    return _number(bare), *[_number(f"{n} {bare[:n]}") for n in (5, 7) if len(bare) > n]


_remembered = lru_cache(maxsize=200_000)(_word_features)
_LONGEST = 64  # characters of a remembered word, so that texts without spaces don't fill the memory


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, ascending, and their values."""
    words = (text or "").split()
    distinct = set(words)
    out = Counter(chain.from_iterable(
        _remembered(word) if len(word) <= _LONGEST else _word_features(word) for word in distinct))
    style = Counter(word[-1] if not word[-1].isalnum() else "A" if word.isupper() else "a" for word in words)
    style["distinct"] = len(distinct)
    for name, count in style.items():
        # Shares weigh more than one word, so that few steps of the fit find them.
        out[_number(f"style {name}")] = 5.0 * count / max(len(words), 1)
    found = np.fromiter(out, dtype=np.int64, count=len(out))
    order = np.argsort(found)
    return found[order], np.fromiter(out.values(), dtype=np.float64, count=len(out))[order]


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """``weights`` by feature number and ascending ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """The chances that the grade is above 0, above 1, and so on."""
        found, values = features(text)
        return _chance(self.weights[found] @ values - self.thresholds)


def fit(rated: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int,
        steps: int = 150, decay: float = 0.03, least: int = 20) -> OrdinalModel:
    """Maximum likelihood with every grade weighing the same, by Adam.

    Features of fewer than ``least`` documents get no weight.  Without rated
    documents all weights are zero and the top grade is likely, so nothing is rejected.
    """
    thresholds = np.arange(1 - n_grades, 0, dtype=np.float64)
    weights = np.zeros(WIDTH, dtype=np.float32)
    if not len(rated):
        return OrdinalModel(weights, thresholds)
    count = np.zeros(WIDTH, dtype=np.int32)
    for found, _ in rated:
        count[found] += 1
    common = count >= min(least, len(rated))
    used = np.nonzero(common)[0]
    place = np.cumsum(common, dtype=np.int32) - 1
    kept = [common[found] for found, _ in rated]
    rows = np.repeat(np.arange(len(rated), dtype=np.int32), [k.sum() for k in kept])
    at = np.concatenate([place[found[k]] for (found, _), k in zip(rated, kept)])
    values = np.concatenate([value[k] for (_, value), k in zip(rated, kept)]).astype(np.float32)
    share = np.bincount(grades, minlength=n_grades)
    importance = (1 / share[grades]) / (1 / share[grades]).sum()

    # Parameters: the weights, the first threshold, and the logarithms of the steps between thresholds.
    n = len(used)
    theta = np.concatenate([np.zeros(n), thresholds[:1], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gaps = np.exp(theta[n + 1:])
        bounds = np.concatenate([[-np.inf], theta[n] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, values * theta[at], minlength=len(rated))
        upper, lower = _chance(bounds[grades + 1] - score), _chance(bounds[grades] - score)
        within = np.maximum(upper - lower, 1e-9)
        by_score = importance * (upper + lower - 1)
        by_bound = np.zeros(n_grades + 1)
        np.add.at(by_bound, grades + 1, importance * upper * (1 - upper) / within)
        np.add.at(by_bound, grades, -importance * lower * (1 - lower) / within)
        inner = by_bound[1:-1]
        slope = np.concatenate([np.bincount(at, values * by_score[rows], minlength=n) - decay * theta[:n] / n_grades,
                                [inner.sum()], gaps * np.cumsum(inner[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    weights[used] = theta[:n]
    return OrdinalModel(weights, theta[n] + np.concatenate([[0], np.cumsum(np.exp(theta[n + 1:]))]))


def fit_on_sample(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, per_grade: int = 3000,
                  id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """A model fitted on at most ``per_grade`` documents of each grade.

    ``ratings`` has the id and ``grade`` (0 to ``n_grades`` - 1; other and null grades are
    passed over).  The sample's features, not its texts, come to the driver.
    """
    sample = None
    for grade in range(n_grades):
        some = (ratings.where(F.col("grade") == grade).select(F.col(id_col).alias("_llm_id"), "grade")
                .orderBy(F.xxhash64("_llm_id"), "_llm_id").limit(per_grade))
        sample = some if sample is None else sample.unionByName(some)

    @F.pandas_udf("struct<found:binary,value:binary>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(found.astype("<i4").tobytes(), value.astype("<f4").tobytes())
                             for found, value in map(features, texts)], columns=["found", "value"])

    # At most n_grades * per_grade ids; each document's features come packed, 8 bytes each.
    rated = docs.join(F.broadcast(sample), docs[id_col] == sample["_llm_id"]) \
        .select("_llm_id", "grade", hashed(F.col(text_col)).alias("x")).select("_llm_id", "grade", "x.*") \
        .toPandas().sort_values("_llm_id")
    pairs = [(np.frombuffer(found, dtype="<i4"), np.frombuffer(value, dtype="<f4"))
             for found, value in zip(rated["found"], rated["value"])]
    return fit(pairs, rated["grade"].to_numpy(dtype=np.int64), n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel, least_top: float = 0.35,
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_chance`` and ``selected`` (``top_chance`` of at least ``least_top``).

    Null texts count as empty.  Columns of these names are replaced; all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected_grade:double,top_chance:double>")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tails = [shared.value.tails(text) for text in texts]
            yield pd.DataFrame({"expected_grade": [float(t.sum()) for t in tails],
                                "top_chance": [float(t[-1]) for t in tails]})

    kept = [c for c in docs.columns if c not in ("expected_grade", "top_chance", "selected")]
    return docs.withColumn("_llm_graded", graded(F.col(text_col))).select(
        *kept, "_llm_graded.*", (F.col("_llm_graded.top_chance") >= least_top).alias("selected"))
