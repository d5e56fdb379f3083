"""Byte-level BPE by prefixes: each prefix of a text knows its last token.

A sequence of tokens is what BPE gives for its bytes exactly when that holds
for every two neighbours in it.  Hence every prefix has one valid last token:
the one that ends there and fits behind the last token of the prefix before
it.  :class:`Prefixes` stores these tokens, one for each byte.  Following them
back from the end gives the encoding; appending bytes only adds entries; and
after an edit, entries before it stay as they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before BPE; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNCLEAR = regex.compile(r" (?=\s|$)|[\x1c-\x1f\x85]")
_NEVER = 1 << 40  # the rank of a pair that doesn't merge
_REMEMBERED = 250_000  # words in each of the two tables of remembered ids
_LONGEST = 32  # characters of a remembered word; with the number of words, this bounds the memory (about 120 MB)
_PAIRS = 1_000_000  # pairs of tokens of which a Python worker remembers whether they fit (about 90 MB)
_SLICE = 1 << 21  # characters of text encoded and handed on together


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: a token in base64 and its rank on each line.  Vocabularies are small and fixed."""
    if "://" in path:
        lines = [row[0].encode() for row in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class Vocabulary:
    """Tokens, ranks and how each token was merged from two others."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Every ending of a token with its own rank, or -1: longer bytes than
        #: these can't be a last token.
        self.endings = {token[i:]: -1 for token in ranks for i in range(len(token))} | ranks
        #: Answers of fits() so far, by left * 2**32 + right.
        self.known: dict[int, bool] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        """Plain BPE: merge the neighbours of lowest rank, leftmost first, until none merge."""
        parts, rank = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NEVER:
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], _NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], _NEVER)
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE gives just these two tokens for their joined bytes (a negative ``left``: just ``right``)."""
        pair = [self.tokens[token] for token in (left, right) if token >= 0]
        if len(self.known) >= _PAIRS:
            self.known.clear()
        self.known[(left << 32) + right] = fit = self._merged(b"".join(pair)) == pair
        return fit


class Prefixes:
    """The last token of every prefix of some bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays."""
        start, self.data = len(self.data), self.data + more
        data, last, vocabulary = self.data, self.last, self.vocabulary
        ending, fits, known = vocabulary.endings.get, vocabulary.fits, vocabulary.known.get
        for end in range(start + 1, len(data) + 1):
            begin = end - 1
            while begin >= 0 and (token := ending(data[begin:end])) is not None:
                if token >= 0:
                    left = last[begin - 1] if begin else -1
                    fit = known((left << 32) + token)
                    if fits(left, token) if fit is None else fit:
                        last.append(token)
                        break
                begin -= 1
            else:
                raise ValueError(f"no token for byte {data[end - 1]}")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``data[start:end]``; prefixes up to ``start`` are not computed again."""
        tail = self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new + tail)

    def ids(self) -> list[int]:
        """The encoding, read from the end."""
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class WordEncoder:
    """Encodes texts word by word and remembers recent words.

    ``encode`` gives a word's ids.  A text is cut before each single space that a
    visible character follows: no match of :data:`SPLIT` crosses such a place,
    and what it matches on either side does not depend on the other side.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Iterable[int]]],
                 tokens: dict[int, bytes] | None = None):
        self.encode, self.tokens = encode, tokens
        #: Ids of recent words, and of those before them: frequent words stay.
        self.known, self.older = {}, {}

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers."""
        return self.all_ids([text])[0]

    def all_ids(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text; words that are new to all of them are encoded together."""
        split = [self._words(text) for text in texts]
        if len(self.known) > _REMEMBERED:
            self.older, self.known = self.known, {}
        known, new = self.known, []
        for word in set().union(*split).difference(known):
            if word in self.older:
                known[word] = self.older[word]
            else:
                new.append(word)
        known.update(zip(new, [array("I", ids).tobytes() for ids in self.encode(new)]))
        out = [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4") for words in split]
        for word in new:
            if len(word) > _LONGEST:
                del known[word]
        return out

    @staticmethod
    def _words(text: str) -> list[str]:
        if _UNCLEAR.search(text):
            return regex.split(r"(?V1)(?= [^\s\x1c-\x1f\x85])", text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]


def prefix_encoder(vocabulary: Vocabulary) -> WordEncoder:
    """Encodes with :class:`Prefixes`, each match of :data:`SPLIT` on its own.

    Matches are taken in sorted order, so that each keeps the stored tokens of
    the prefix that it shares with the one before.
    """
    matches = regex.compile(SPLIT).findall

    def encode(words: list[str]) -> Iterator[list[int]]:
        split = [matches(word) for word in words]
        ids, prefixes = {}, Prefixes(vocabulary)
        for part in sorted(set().union(*split)):
            data, shared = part.encode(), 0
            for old, new in zip(prefixes.data, data):
                if old != new:
                    break
                shared += 1
            prefixes.replace(shared, len(prefixes.data), data[shared:])
            ids[part] = prefixes.ids()
        for parts in split:
            yield ids[parts[0]] if len(parts) == 1 else [token for part in parts for token in ids[part]]

    return WordEncoder(encode, vocabulary.tokens)


_worker: dict = {}


def once_per_worker(key: object, build: Callable[[], object]) -> object:
    """``build()``, kept for the later tasks of this Python worker until another key is asked for."""
    if key not in _worker:
        _worker.clear()
        _worker[key] = build()
    return _worker[key]


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: ``ids`` (its tokens) and ``decoded``, the bytes that the ids give back.

    ``ranks_path`` names a rank file (by default ``byte_bpe_50k.tiktoken`` in
    the folder TOKENIZER_DIR).  Null and empty texts have no tokens.  Rows are independent, so repeated
    rows repeat; other columns are left out.
    """
    spark = docs.sparkSession
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = spark.sparkContext.broadcast(read_ranks(spark, path))

    @F.pandas_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = once_per_worker(("prefixes", path), lambda: prefix_encoder(Vocabulary(ranks.value)))
        token = encoder.tokens.__getitem__
        for texts in batches:
            texts = texts.fillna("")
            for _, some in texts.groupby(texts.str.len().cumsum().to_numpy() // _SLICE):
                ids = encoder.all_ids(some)
                yield pd.DataFrame({"ids": [i.astype(np.int32) for i in ids],
                                    "decoded": [b"".join(map(token, i.tolist())) for i in ids]})

    return docs.select(id_col, both(F.col(text_col)).alias("_llm_both")).select(
        id_col, "_llm_both.ids", "_llm_both.decoded")
