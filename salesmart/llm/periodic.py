"""Runs of words that keep repeating, such as looping boilerplate or generated text.

A run is a stretch of words in which words one period apart are identical,
which no neighbouring word extends.  Every run holds, for the order of words
or its reverse, a Lyndon word of one period that is the longest to start where
it does.  So each position gives at most two candidates for a period, and two
longest-common-extension queries tell how far each reaches.

The extensions come from suffix trees of the words and of their reversal,
built by Ukkonen's method: the words two suffixes share are as many as the
depth of their lowest common ancestor, the least depth between their leaves on
an Euler tour.  Trees are built for the stretches of a document that can hold
a run.  Elsewhere three words in a row do not come back soon enough, which
is seen without a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRAM = 3  # words that must come back together
_FIELDS = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _suffix_tree(text: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parent, first symbol, number of symbols and node of each edge; ``text`` ends with its only 0.

    The root is node 0.  An edge to a leaf runs to the end of ``text``.
    """
    size, width = len(text), max(text) + 1
    start, stop, link, edges = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                start.append(i)
                stop.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                unlinked = 0
            else:
                span = stop[child] - start[child]
                if length >= span:
                    node = child
                    edge += span
                    length -= span
                    continue
                middle = start[child] + length
                if text[middle] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = edges[key] = len(start)
                edges[inner * width + symbol] = inner + 1
                edges[inner * width + text[middle]] = child
                start += [start[child], i]
                stop += [middle, size]
                link += [0, 0]
                start[child] = middle
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
    nodes = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))
    spans = np.array(stop, dtype=np.int64) - np.array(start, dtype=np.int64)
    return keys // width, keys % width, spans[nodes], nodes


class _Extensions:
    """How many symbols any two suffixes of ``text`` share, in constant time each."""

    def __init__(self, text: list[int]):
        self._size = len(text) + 1
        self._tree = _suffix_tree([*text, 0])
        self.leaves, tour = self._tour(self._tree[1])
        levels = [np.array(tour, dtype=np.int32)]
        while 2 << len(levels) - 1 <= len(tour):
            half, last = 1 << len(levels) - 1, levels[-1]
            levels.append(np.minimum(last[:-half], last[half:]))
        self._levels = levels

    def _tour(self, rank: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Each suffix's place on the Euler tour, and the depths met there; children come by ``rank``.

        The tour keeps the leaves and the returns to a parent between two children.
        """
        parent, _, span, node = self._tree
        order = np.lexsort((-rank, parent))
        parents = parent[order]
        count = len(order) + 1
        first = np.searchsorted(parents, np.arange(count + 1)).tolist()
        children, spans = node[order].tolist(), span[order].tolist()
        places, tour, size = [0] * self._size, [], self._size
        stack = [(0, 0)]
        while stack:
            at, depth = stack.pop()
            if at < 0:
                tour.append(depth)
                continue
            low, high = first[at], first[at + 1]
            if low == high:
                places[size - depth] = len(tour)
                tour.append(depth)
                continue
            stack.append((children[low], depth + spans[low]))
            for k in range(low + 1, high):
                stack.append((-1, depth))
                stack.append((children[k], depth + spans[k]))
        return np.array(places, dtype=np.int64), tour

    def reversed_leaves(self) -> np.ndarray:
        """Places in the order of suffixes under the reversed alphabet, the end still first."""
        symbol = self._tree[1]
        return self._tour(np.where(symbol == 0, -symbol.max() - 1, -symbol))[0]

    def shared(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The number of symbols that the suffixes at two different places share."""
        a, b = self.leaves[one], self.leaves[other]
        low, high = np.minimum(a, b), np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._levels[k][low[at]], self._levels[k][high[at] - (1 << int(k))])
        return found


def _lyndon_lengths(leaves: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place: up to the next smaller suffix."""
    rank = leaves.tolist()
    size = len(rank) - 1
    ends, stack = [0] * size, [size]  # the empty suffix is the smallest
    for i in range(size - 1, -1, -1):
        here = rank[i]
        while rank[stack[-1]] > here:
            stack.pop()
        ends[i] = stack[-1]
        stack.append(i)
    return np.array(ends, dtype=np.int64) - np.arange(size)


def find_runs(symbols: list[int]) -> np.ndarray:
    """All runs of two periods or more: rows of start, length and smallest period. Symbols are above 0."""
    size = len(symbols)
    if size < 2:
        return np.empty((0, 3), dtype=np.int64)
    ahead, behind = _Extensions(symbols), _Extensions(symbols[::-1])
    places = np.arange(size)
    found = []
    for leaves in (ahead.leaves, ahead.reversed_leaves()):
        period = _lyndon_lengths(leaves)
        start = places - behind.shared(size - places, size - places - period)
        length = places + period + ahead.shared(places, places + period) - start
        found.append(np.stack([start, length, period], axis=1)[length >= 2 * period])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(symbols: np.ndarray, least: int, turns: int) -> Iterator[tuple[int, int, int]]:
    """Where runs can start, and how far words must be seen for them: begin, end, end of sight.

    In a run of period q and length l, the words at its first l - q - 2 places
    come back, three in a row, within q words.  So a stretch of s such places
    holds periods up to (s + 2) / (turns - 1), and a place whose words come
    back later than that parts it.
    """
    size = len(symbols)
    gram = _GRAM if all(max(least, turns * q) - q >= _GRAM for q in range(1, least + 1)) else 1
    keys = symbols[:size - gram + 1].copy()
    for k in range(1, gram):
        keys *= size + 1  # a product that wraps can only make places look alike, which costs a look
        keys += symbols[k:size - gram + 1 + k]
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    again = np.nonzero(sorted_keys[1:] == sorted_keys[:-1])[0]
    if not len(again):
        return
    gap = np.full(len(keys), size, dtype=np.int64)
    gap[order[again]] = order[again + 1] - order[again]
    open_ = [(0, len(keys))]
    while open_:
        begin, end = open_.pop()
        reach = (end - begin + gram - 1) // (turns - 1)
        if not reach:
            continue
        parts = begin + np.nonzero(gap[begin:end] > reach)[0]
        if not len(parts):
            yield begin, end, min(size, end + reach + gram)
            continue
        edges = np.concatenate([[begin - 1], parts, [end]])
        for k in np.nonzero(np.diff(edges) > 1)[0]:
            open_.append((int(edges[k]) + 1, int(edges[k + 1])))


def long_runs(words: list[bytes], least: int, turns: int) -> np.ndarray:
    """Runs of at least ``least`` words and ``turns`` periods, by start, then period."""
    size = len(words)
    none = np.empty((0, 3), dtype=np.int64)
    if size < max(least, turns):
        return none
    last = dict(zip(words, range(1, size + 1)))  # each word's last place names it
    symbols = np.fromiter(map(last.__getitem__, words), dtype=np.int64, count=size)
    found = [none]
    for begin, end, sight in _stretches(symbols, least, turns):
        seen = np.unique(symbols[begin:sight], return_inverse=True)[1] + 1
        runs = find_runs(seen.tolist())
        runs[:, 0] += begin
        start, length, period = runs.T
        found.append(runs[(start < end) & (length >= least) & (length >= turns * period)])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words outside all runs and in the first period of each."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.nonzero(np.cumsum(change[:-1]) == 0)[0]]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = 6, least_turns: int = 4) -> DataFrame:
    """Each document's runs of ``least_turns`` (2 or more) periods and ``least_words`` words, at least.

    Columns: the id, ``runs`` (an array of start, length and smallest period, in
    words from 0, by start and period) and ``collapsed``: the text without the
    words that a run repeats after its first period, joined by single spaces.
    Words end at ASCII white space and are compared exactly.  Null, empty and
    blank texts have no runs and an empty ``collapsed``.  Repeated rows are
    returned as often as they occur; an empty table gives an empty result.
    Other columns are left out.  A document is one task's work: a stretch that
    repeats throughout takes about 1 kB of memory a word while it is searched.
    """
    if least_turns < 2 or least_words < 1:
        raise ValueError("a run has two turns and one word at least")

    @F.pandas_udf(_FIELDS)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = long_runs(words, least_words, least_turns)
            kept = _collapse(words, runs) if len(runs) else words
            rows.append((*runs.T, b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return docs.select(F.col(id_col), search(F.col(text_col)).alias("found")).select(
        id_col, F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                             F.col("found.periods").alias("period")).alias("runs"), "found.collapsed")
