"""Allow and block rules for URLs, matched in a trie.

A rule is a host and the start of a path, like ``example.com/en/``.  It holds
for its host and all subdomains, for URLs whose path starts with the rule's.
The trie walks the host's labels from the right, then the path's segments, so
one URL costs as many steps as it has parts, whatever the number of rules.
The rule with the longest host wins, then the one with the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.simhash import lower_ascii

#: Rules are sent whole to every executor; more than this many are refused.
MAX_RULES = 1_000_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlTrie:
    """``rules``: pairs of a rule and its verdict; a repeated rule takes its last verdict."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        # A host node maps labels to host nodes and, under "", to its path node.
        # A path node maps whole segments to path nodes and, under None, the
        # starts of a further segment to (rule, verdict).
        self.root: dict = {}
        for n, (rule, verdict) in enumerate(rules):
            if n >= MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} URL rules")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("", {})
            *whole, start = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            node.setdefault(None, {})[start] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The winning rule and its verdict, or two nulls."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label) if label else None
            if node is None:
                break
            if "" in node:
                best = self._path(node[""], path) or best
        return best or (None, None)

    @staticmethod
    def _path(node: dict, path: str) -> tuple[str, str] | None:
        best = None
        for segment in path.split("/"):
            starts = node.get(None, {})
            fits = [s for s in starts if segment.startswith(s)]
            if fits:
                best = starts[max(fits, key=len)]
            node = node.get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each URL.

    The host ends at the first ``/``, ``?`` or ``#`` after ``://`` and has A-Z in
    lower case; the path ends at ``?`` or ``#``.  A null URL, or one without ``://``, has both
    empty.  URLs that no rule fits have a null rule and the ``default`` verdict.  Columns
    of these four names are replaced; all rows stay, repeated ones too.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("struct<rule:string,verdict:string>")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        match = trie.value.match
        for hosts, paths in batches:
            yield pd.DataFrame([match(h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"], dtype=object)

    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col(url_col), _PARTS, n), F.lit(""))

    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url_col]
    found = pages.select(*others, lower_ascii(part(1)).alias("host"), part(2).alias("path")) \
        .withColumn("_llm_found", verdicts("host", "path"))
    return found.select(*others, "host", "path", F.col("_llm_found.rule").alias("rule"),
                        F.coalesce("_llm_found.verdict", F.lit(default)).alias("verdict"))
