"""Removal of long byte strings that an earlier document already has.

The method is fingerprinting in rounds. Every position of every text gets a rank,
a hash of the bytes that start there, so it is known where the text is and needs
no lookup. Spark brings equal ranks together; positions whose rank occurs in one
document only can repeat nothing and are dropped. The others get the rank of a
longer string, until it has the length asked for; the last rank is two hashes, one
for each half.

Before the last round neighbouring positions share one rank, the smallest
hash of a shorter string that starts in the next bytes. Equal strings have equal
smallest hashes, so nothing is lost, and one row stands for a run of positions.
Inside a repeated passage runs with one rank have the same bytes. Those with the
bytes of the earliest document are settled at once; where others differ, as at the
ends of passages, they and the earliest go on to the next round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.hashing import SLICE, ranges, running, windows
from tarmac.llm.text import whole
from tarmac.session import written_stage

#: For each round, how many short strings a rank is the smallest of, a power of two. With 1, it is the whole string.
ROUNDS = (32, 8, 1)


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, starts and bytes of parts, some at a time; long parts are split, with all their positions kept."""
    ids, starts, parts, size = [], [], [], 0
    for batch in batches:
        for doc_id, start, part in zip(batch["doc_id"].to_pylist(), batch["start"].to_pylist(), batch["bytes"], strict=True):
            raw = part.as_py()
            for at in range(0, len(raw) - length + 1, SLICE):
                piece = raw[at: at + SLICE + length - 1]
                if parts and size + len(piece) > SLICE:
                    yield ids, starts, parts
                    ids, starts, parts, size = [], [], [], 0
                ids.append(doc_id)
                starts.append(start + at)
                parts.append(piece)
                size += len(piece)
    if parts:
        yield ids, starts, parts


def _ranked(raw: np.ndarray, part: np.ndarray, length: int, spread: int) -> tuple[np.ndarray, ...]:
    """Place, number of positions, rank and content of each run of positions of the joined parts."""
    sums = running(raw)
    positions = len(raw) - length + 1
    inside = part[:positions] == part[length - 1:]
    if spread == 1:
        at = np.flatnonzero(inside)
        half = length // 2
        return at, np.ones(len(at), np.int64), ranges(sums, at, at + half), ranges(sums, at + half, at + length)
    rank = windows(sums, length - spread + 1)
    reach = 1
    while reach < spread:
        rank = np.minimum(rank[:-reach], rank[reach:])
        reach *= 2
    change = (rank[1:] != rank[:-1]) | (part[1:positions] != part[:positions - 1]) | (inside[1:] != inside[:-1])
    at = np.concatenate([[0], np.flatnonzero(change) + 1])
    n = np.diff(np.append(at, positions))
    at, n = at[inside[at]], n[inside[at]]
    return at, n, rank[at], ranges(sums, at, at + n + length - 1)


def _runs(parts: DataFrame, length: int, spread: int) -> DataFrame:
    """(rank, content, start, n, doc_id): the runs of positions in parts of texts, with a hash of all bytes they cover.

    ``n`` and ``doc_id`` repeat from row to row, and shuffled rows compress best with such columns last.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, starts, pieces in _slices(batches, length):
            sizes = np.array([len(x) for x in pieces])
            part = np.repeat(np.arange(len(pieces)), sizes)
            at, n, rank, content = _ranked(np.frombuffer(b"".join(pieces), np.uint8), part, length, spread)
            of = part[at]
            start = at - (np.cumsum(sizes) - sizes)[of] + np.array(starts)[of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rank.view(np.int64), content.view(np.int64), start, n, np.array(ids)[of])],
                ["rank", "content", "start", "n", "doc_id"])

    return parts.select("doc_id", "start", "bytes").mapInArrow(
        split, "rank long, content long, start long, n long, doc_id long")


def _shared(parts: DataFrame, length: int, spread: int) -> DataFrame:
    """(doc_id, start, n, settled): runs whose rank other documents have; settled ones repeat an earlier document."""
    runs = _runs(parts, length, spread)
    key = ["rank", "content"] if spread == 1 else ["rank"]
    first = F.lit(True) if spread == 1 else F.col("content") == F.col("first")
    # Most ranks have one run. Its content and its document then stand side by side in the shuffled row, which compresses well.
    groups = runs.groupBy(*key).agg(
        *([] if spread == 1 else [(F.min(F.col("content")) < F.max(F.col("content"))).alias("differ"),
                                  F.min_by("content", "doc_id").alias("first")]),
        F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).filter("lo < hi").drop("hi")
    groups = written_stage(groups, "shared-ranks")
    settled = first & (F.col("doc_id") > F.col("lo"))
    # Hashing the few shared ranks saves sorting all runs.
    found = runs.join(groups.hint("shuffle_hash"), key).withColumn("settled", settled)
    return written_stage(found.filter("settled" if spread == 1 else "settled or differ").select("doc_id", "start", "n", "settled"),
                         "shared-runs")


def _by_document(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """``docs`` with the runs of each as a list."""
    lists = runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))
    return docs.join(lists, F.col("doc_id") == F.col("_id"), how).drop("_id")


def _covered(size: int, starts: np.ndarray, ns: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that the strings at the runs' positions cover, within ``size`` bytes."""
    # Rows with one doc_id may differ in length, and places beyond a text's end are another row's.
    ends = starts + ns + length - 1
    starts, ends = starts[ends <= size], ends[ends <= size]
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    gap = starts[1:] > ends[:-1]
    return starts[np.append(True, gap)[:len(starts)]], ends[np.append(gap, True)[:len(ends)]]


def _open_parts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, bytes): the stretches of the texts that the runs cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, parts = [], [], []
            for doc_id, raw, starts, ns in zip(*(batch[c] for c in ("doc_id", "bytes", "starts", "ns")), strict=True):
                text = raw.as_py()
                start, end = _covered(len(text), starts.values.to_numpy(), ns.values.to_numpy(), length)
                ids += [doc_id.as_py()] * len(start)
                places += start.tolist()
                parts += [text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(parts, pa.binary())], ["doc_id", "start", "bytes"])

    return _by_document(docs, runs, "inner").select("doc_id", "bytes", "starts", "ns").mapInArrow(
        cut, "doc_id long, start long, bytes binary")


def drop_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, kept (bytes), n_bytes, n_removed and n_spans for every row of ``docs``.

    Each byte goes that lies in a string of ``length`` bytes which also starts in a
    document with a smaller doc_id. Strings are judged on the input. Null text
    counts as empty. Rows with one doc_id are one document and repeat nothing of
    each other; rows without doc_id are left whole. ``length`` is at least 32.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.encode(whole(F.col("text")), "UTF-8").alias("bytes"))
    known = texts.filter("doc_id is not null")
    parts = known.withColumn("start", F.lit(0).cast("long"))
    settled = []
    for spread in ROUNDS:
        runs = _shared(parts, length, spread)
        settled.append(runs.filter("settled").select("doc_id", "start", "n"))
        if spread > 1:
            parts = written_stage(_open_parts(known, runs.filter("not settled"), length), "open-parts")
    repeated = settled[0].unionAll(settled[1]).unionAll(settled[2])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, starts, ns in zip(frame["bytes"], frame["starts"], frame["ns"], strict=True):
                start, end = _covered(len(text), starts, ns, length) if starts is not None else (np.zeros(0, int),) * 2
                edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((kept, len(text), len(text) - len(kept), len(start)))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"]).assign(doc_id=frame["doc_id"].array)[
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]]

    return _by_document(texts, repeated, "left").select("doc_id", "bytes", "starts", "ns").mapInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
