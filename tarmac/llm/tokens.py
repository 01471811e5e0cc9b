"""Counts the tokens that byte-level pair merging makes of a text, without naming them.

A text is cut into pieces (words with the space before them, numbers, marks,
white space). Each piece starts as one symbol a byte in a linked list, and a
heap holds the ranks of all neighbouring pairs. The pair of lowest rank merges
until no known pair is left, so a piece has as many tokens as bytes less
merges. Pieces recur, so every Python worker remembers their counts.

Letters and digits are those of the installed ``regex`` package; a library
built on an older Unicode version may cut at the newest scripts elsewhere.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import whole

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space after something else always starts a piece, so a long text can be cut there.
_CUT = regex.compile(r"(?<=\S) ")
_STRETCH = 2**20
#: Pieces that a worker remembers before it starts anew.
REMEMBERED = 2**20


def _byte_names() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {b: chr(b) for b in prints}
    return [names.get(b) or names.setdefault(b, chr(256 + len(names) - len(prints))) for b in range(256)]


class Merges(dict):
    """The token counts of pieces, found when first asked for."""

    def __init__(self, pairs: list[tuple[str, str]], special: list[str]):
        super().__init__()
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.names = _byte_names()
        self.special = special

    def __reduce__(self):
        return Merges, (list(self.ranks), self.special)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[piece] = self.merged(piece)
        return count

    def merged(self, piece: str) -> int:
        """Bytes of the piece less the merges that its pairs allow, lowest rank and then leftmost first."""
        symbols: list[str | None] = [self.names[b] for b in piece.encode()]
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        ranks = self.ranks
        heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapify(heap)
        count = end
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j == end or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one side has merged with another neighbour since
            symbols[i] += symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            count -= 1
            if k < end:
                before[k] = i
                if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (new, h))
        return count

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one."""
        if not self.special:
            return self._plain(text)
        parts = regex.split("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))), text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        total = start = 0
        while start < len(text):
            cut = _CUT.search(text, start + _STRETCH) if len(text) - start > _STRETCH else None
            end = cut.start() if cut else len(text)
            total += sum(map(self.__getitem__, PIECES.findall(text, start, end)))
            start = end
        return total


def read_merges(path: str) -> Merges:
    """The merges and special strings of a ``tokenizers`` file of byte-level BPE.

    Raises ValueError for files whose texts are normalised or cut differently.
    """
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    model, cut = found["model"], found["pre_tokenizer"] or {}
    if (model["type"], cut.get("type"), cut.get("use_regex", True)) != ("BPE", "ByteLevel", True) \
            or cut["add_prefix_space"] or found["normalizer"] or model.get("ignore_merges"):
        raise ValueError(f"{path} does not hold plain byte-level BPE")
    pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    return Merges(pairs, [token["content"] for token in found["added_tokens"]])


def token_count(df: DataFrame, text: Column, path: str) -> Column:
    """A column with the number of tokens of ``text``, long; null and the empty text have none.

    The file is read once and sent to the executors; its size is that of the
    vocabulary, whatever the data.
    """
    merges = df.sparkSession.sparkContext.broadcast(read_merges(path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([merges.value.tokens(x) for x in texts], dtype="int64")

    return count(whole(text))


def counted(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Every document with its size in tokens and whether that exceeds ``limit``.

    ``n_bytes`` and ``n_tokens`` are 0 for null and empty texts. Rows that
    share a doc_id or a text each keep their own row; an empty table gives
    none; other columns of ``docs`` are not read.
    """
    counts = docs.select("doc_id", F.octet_length(whole(F.col("text"))).cast("long").alias("n_bytes"),
                         token_count(docs, F.col("text"), path).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
