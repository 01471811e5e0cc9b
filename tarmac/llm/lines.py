"""Removal of lines that many documents share.

A line is known by its key: stripped of white space at both ends, with the
letters A-Z in lower case. Long keys found in many documents are boilerplate
and lose all their lines, except in the document with the largest id.

Only hashes of keys are shuffled and counted; a key's counts are summed before
the shuffle, so a line that stands in a third of all documents is no hot spot.
The texts move once, to meet the keys that they lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import SPACE
from tarmac.session import written_stage


def _key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of the line's key, None if the key is short."""
    key = line.strip(SPACE)
    # Lower-casing bytes changes A-Z only.
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def _keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            found = {_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
            keys.extend(found)
            ids.extend([doc_id] * len(found))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])


def _without(frames: Iterator[pd.DataFrame], min_chars: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts, counts, dropped = [], [], []
        for text, keys in zip(frame["_text"], frame["_keys"], strict=True):
            lines = (text or "").split("\n")
            lost = set(keys) if keys is not None else ()
            kept = [x for x in lines if _key(x, min_chars) not in lost] if lost else lines
            texts.append("\n".join(kept))
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield frame.drop(columns=["_text", "_keys"]).assign(kept_text=texts, n_lines=counts, n_dropped=dropped)


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """doc_id, kept_text, n_lines (before dropping) and n_dropped for every row of ``docs``.

    Keys of at least ``min_chars`` characters found in at least ``min_docs``
    documents lose their lines except in the largest doc_id. Null text is one
    empty line. Rows with the same doc_id count as one document and are treated
    alike; rows without doc_id count for nothing and keep all lines.
    """
    known = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    keys = written_stage(known.mapInArrow(lambda b: _keys(b, min_chars), "doc_id long, key binary"), "line-keys")
    shared = (keys.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= min_docs))
    lost = (keys.join(shared, "key").filter("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("_keys")).withColumnRenamed("doc_id", "_id"))
    joined = docs.select("doc_id", F.col("text").alias("_text")).join(lost, F.col("doc_id") == F.col("_id"), "left")
    return joined.drop("_id").mapInPandas(
        lambda f: _without(f, min_chars), "doc_id long, kept_text string, n_lines long, n_dropped long")
