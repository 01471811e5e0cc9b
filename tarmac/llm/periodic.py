"""Finds stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q``, at least two periods
and ``least`` words long, that no neighbouring word extends. Each run holds the
longest Lyndon word (smaller than all its own endings) of some place, in the
order of the words or in the reversed order, and that word is as long as the
period. So two candidates for each place suffice. How far a candidate extends
to both sides is asked of two suffix trees, of the text and of its reversal:
the depth at which the leaves of two places part is the number of words that
follow both. Ukkonen's construction and a tour of each tree, with tables of
its minima, take nearly linear time.

Only words that may lie in a run enter the trees: every word of a run lies in
a window of ``least / 2`` words that recurs one period on, in the same run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tarmac.llm.hashing import combined

LEAST = 12


def suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Start and end of the edge to each node and each node's children; the last symbol must be unique."""
    start, end, link, children = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    n = len(text)
    for i, symbol in enumerate(text):
        waiting += 1
        last = 0
        while waiting:
            if not length:
                edge = i
            child = children[node].get(text[edge])
            if child is None:
                children[node][text[edge]] = len(start)
                start.append(i), end.append(n), link.append(0), children.append(None)
                if last:
                    link[last] = node
                    last = 0
            else:
                size = min(end[child], i + 1) - start[child]
                if length >= size:
                    edge, length, node = edge + size, length - size, child
                    continue
                middle = start[child] + length
                if text[middle] == symbol:
                    if last:
                        link[last] = node
                    length += 1
                    break
                inner = len(start)
                children[node][text[edge]] = inner
                start += (start[child], i)
                end += (middle, n)
                link += (0, 0)
                children += ({text[middle]: child, symbol: inner + 1}, None)
                start[child] = middle
                if last:
                    link[last] = inner
                last = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, children


class Extensions:
    """How many equal symbols follow two places of a text, in constant time."""

    def __init__(self, text: list[int]):
        self.n = len(text)
        self.tree = suffix_tree(text)
        order, parts = self.tour()
        self.rank = np.empty(self.n, np.int64)
        self.rank[order] = np.arange(self.n)
        self.minima = [np.array(parts, np.int32)]
        while (step := 1 << len(self.minima) - 1) * 2 <= len(parts):
            lower = self.minima[-1]
            self.minima.append(np.minimum(lower[:-step], lower[step:]))

    def tour(self, falling: bool = False) -> tuple[list[int], list[int]]:
        """The places in the order of their suffixes, and the depth at which each parts from the next.

        Symbols below 1 come first. With ``falling``, the others are in reversed order.
        """
        start, end, children = self.tree
        order, parts = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, parting = stack.pop()
            below = children[node]
            if below is None:
                order.append(self.n - depth - end[node] + start[node])
                parts.append(parting)
                continue
            depth += end[node] - start[node]
            symbols = sorted(below, key=(lambda x: -x if x > 0 else x - self.n) if falling else None, reverse=True)
            stack += [(below[x], depth, depth) for x in symbols[:-1]]
            stack.append((below[symbols[-1]], depth, parting))
        return order, parts[1:]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from ``a`` and from ``b`` on, for arrays of different places."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return found


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller rank, itself if there is none."""
    found = np.arange(len(rank))
    open_places: list[int] = []
    ranks = rank.tolist()
    for i, r in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > r:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def may_repeat(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """The places of words that may lie in a run: no place in a run is left out."""
    size = least // 2
    if len(words) < least:
        return np.empty(0, np.int64)
    windows = combined(words.astype(np.uint64), range(size))
    order = np.argsort(windows, kind="stable")
    gap = np.where(np.diff(windows[order]) == 0, np.diff(order), len(words))
    nearest = np.empty(len(windows), np.int64)
    nearest[order] = np.minimum(np.append(gap, len(words)), np.insert(gap, 0, len(words)))
    at = np.flatnonzero(nearest < len(words))
    while len(at):
        # Windows that overlap or touch form one stretch, which holds two periods of each of its runs.
        first = np.flatnonzero(np.diff(at, prepend=-size - 1) > size)
        stretch = np.append(at[first[1:] - 1], at[-1]) + size - at[first]
        stretch = np.repeat(stretch, np.diff(np.append(first, len(at))))
        good = (2 * nearest[at] <= stretch) & (stretch >= least)
        if good.all():
            break
        at = at[good]
    return np.unique((at[:, None] + np.arange(size)).ravel())


def runs(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Start, length and period of every run, by start and then period.

    ``words`` has one number from 0 on for each word, equal for equal words.
    """
    places = may_repeat(words, least)
    if not len(places):
        return np.empty((0, 3), np.int64)
    # Symbols below 1, each of them unique, stand for whatever lies around and between the stretches.
    breaks = np.flatnonzero(np.diff(places) > 1) + 1
    symbols = np.insert(np.unique(words[places], return_inverse=True)[1] + 1, breaks, -np.arange(len(breaks)) - 2)
    symbols = np.concatenate([[0], symbols, [-1]])
    origin = np.concatenate([[-1], np.insert(places, breaks, -1), [-1]])
    forward, backward = Extensions(symbols.tolist()), Extensions(symbols[::-1].tolist())
    n = len(symbols)
    falling = np.empty(n, np.int64)
    falling[forward.tour(falling=True)[0]] = np.arange(n)
    at = np.flatnonzero(symbols > 0)
    found = []
    for rank in (forward.rank, falling):
        after = next_smaller(rank)[at]
        period = after - at
        before = backward.common(n - at, n - after)
        length = before + period + forward.common(at, after)
        good = length >= np.maximum(least, 2 * period)
        found.append(np.stack([origin[(at - before)[good]], length[good], period[good]], axis=1))
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _numbered(words: list[bytes]) -> np.ndarray:
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _collapsed(words: list[bytes], found: np.ndarray) -> str:
    """The words joined by one space, without those that lie in a run behind its first period."""
    if len(found):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def with_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The runs of every document, and its text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (array of start, length and period in words,
    by start and then period) and ``collapsed`` (the words left, joined by one
    space). Null, empty and blank texts have no runs and collapse to the empty
    string. Rows that share a doc_id or a text each keep their own row; other
    columns are not read. Work and memory of a task grow with its longest text
    (about 1 kB for each word inside repeated stretches).
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode().split()  # bytes split at ASCII white space only
                found = runs(_numbered(words), least)
                rows.append((found.tolist(), _collapsed(words, found)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": [r[0] for r in rows], "collapsed": [r[1] for r in rows]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, runs array<array<long>>, collapsed string")
