"""Documents that quote benchmark items, found by spaced seeds.

A seed is a window of words of which a fixed mask ignores some places, so it
still matches when the words there were replaced. Windows of documents and of
items with the same hash are hits; around each hit the document and the item are
compared word by word, and the longest stretch that agrees enough is the overlap.
Items too short for the masks have seeds of fewer words in a row.

Documents are far larger than benchmarks. A bit map of the items' hashes, of
fixed size whatever the benchmark's, drops nearly all windows of the documents
where they are read; the rest are joined exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.hashing import MARKS, combined, word_hashes
from tarmac.session import written_stage

#: Places of a window that count. Any MASKED or more words of which a fifth is replaced hold a match of one of these.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 2, 4, 5))
MASKED = 11
MAP_BITS = 2**24


def _masks(n_words: int, min_words: int, percent: int) -> set[tuple[int, ...]]:
    """Masks of which one matches in every overlap with an item of ``n_words`` words."""
    least = max(1, min(n_words, min_words))
    # An overlap of twice the least length or more holds a shorter one.
    lengths = range(least, max(least, min(n_words, 2 * least - 1)) + 1)
    masked = [n for n in lengths if n >= MASKED and percent >= 80]
    replaced = {n: n * (100 - percent) // 100 for n in lengths if n not in masked}
    # The replaced words leave one run of at least this many equal words.
    runs = [max(1, -(-(n - k) // (k + 1))) for n, k in replaced.items()]
    return {*(MASKS if masked else ()), *([tuple(range(min(runs)))] if runs else [])}


def _seeds(rows: DataFrame, key: str, masks: Callable[[int], Iterable[tuple[int, ...]]], bits=None) -> DataFrame:
    """(seed, key, place, mask) for each window whose bit is set, for every window without a bit map.

    ``masks`` gives the masks for a text of so many words.
    """
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None if bits is None else bits.value
        for batch in batches:
            found, owner, place, by = [], [], [], []
            for owned, text in zip(batch[key].to_pylist(), batch["text"], strict=True):
                words = next(word_hashes([text.as_py()], MARKS))
                for mask in masks(len(words)):
                    # Each mask has a number of its own, from its places.
                    number = sum(1 << x for x in mask)
                    hashes = combined(words + np.uint64(number), mask)
                    at = np.arange(len(hashes))
                    if kept is not None:
                        bit = hashes % np.uint64(MAP_BITS)
                        at = np.flatnonzero(kept[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    found.append(hashes[at].view(np.int64))
                    place.append(at)
                    owner.append(np.full(len(at), owned, np.int64))
                    by.append(np.full(len(at), number, np.int64))
            join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(join(x), pa.int64()) for x in (found, owner, place, by)],
                                             ["seed", key, "place", "mask"])

    return rows.filter(f"{key} is not null").select(F.col(key).cast("long"), "text").mapInArrow(
        seeds, f"seed long, {key} long, place long, mask long")


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """One bit per hash value modulo the map's size; what reaches the driver is bounded by that size."""
    # Signed and unsigned hashes agree in their last bits.
    bit = F.col("seed").bitwiseAND(MAP_BITS - 1)
    words = seeds.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(seed & 31 as int))")).alias("bits")).toPandas()
    found = np.zeros(MAP_BITS // 32, np.uint32)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return found.view(np.uint8)


def _overlap(doc: np.ndarray, item: np.ndarray, shift: int, percent: int) -> tuple[int, int, int]:
    """Start in the document, length and equal words of the longest stretch with the asked share of equal words."""
    start = max(shift, 0)
    end = min(len(doc), len(item) + shift)
    same = doc[start:end] == item[start - shift: end - shift]
    # A stretch with the asked share of equal words gains 0 or more, any other loses.
    gains = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    # For each end, the first start from which nothing is lost.
    first = np.searchsorted(-np.minimum.accumulate(gains), -gains)
    last = int(np.argmax(np.arange(len(gains)) - first))
    return start + int(first[last]), last - int(first[last]), int(same[first[last]: last].sum())


def overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, percent: int = 80) -> DataFrame:
    """doc_id, item_id, start, n_words and n_equal: the longest overlap of each document and item that has one.

    An overlap has at least ``min_words`` words, or all words of a shorter item,
    of which ``percent`` are equal. Words are runs of letters and digits, and case
    is ignored; ``start`` counts words. Rows without id or text have no overlap;
    rows with one id count as one document or item.
    """
    items = written_stage(_seeds(benchmark, "item_id", lambda n: _masks(n, min_words, percent)), "item-seeds")
    used = [tuple(x for x in range(r["mask"].bit_length()) if r["mask"] >> x & 1) for r in items.select("mask").distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(_bit_map(items))
    hits = (_seeds(docs, "doc_id", lambda n: used, bits).join(items.withColumnRenamed("place", "item_place").drop("mask"), "seed")
            .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    hits = written_stage(hits, "seed-hits")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = lru_cache(maxsize=64)(lambda text: next(word_hashes([text], MARKS)))
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                item = words(r.item_text)
                start, n, equal = _overlap(words(r.text), item, r.shift, percent)
                if n >= min(min_words, len(item)) and 100 * equal >= percent * n:
                    rows.append((r.doc_id, r.item_id, start, n, equal))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "n_words", "n_equal"])

    wanted = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift")).alias("hit"))
    found = (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").filter("text is not null")
             .select("doc_id", "text", F.explode("hit").alias("hit")).select("doc_id", "text", "hit.*")
             .join(benchmark.select(F.col("item_id").cast("long"), F.col("text").alias("item_text")).filter("item_text is not null"), "item_id"))
    verified = found.mapInPandas(verify, "doc_id long, item_id long, start long, n_words long, n_equal long")
    longest = F.max(F.struct("n_equal", "n_words", "start")).alias("best")
    return verified.groupBy("doc_id", "item_id").agg(longest).select("doc_id", "item_id", "best.start", "best.n_words", "best.n_equal")


def without_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that quote no item, with their columns unchanged."""
    quoting = written_stage(overlaps(docs, benchmark, min_words, percent).select("doc_id").distinct(), "quoting")
    return docs.join(quoting, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
