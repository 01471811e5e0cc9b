"""Follows links from row to row to the end, by pointer doubling.

Each round replaces a row's link by the link of the row it points to, so the
distance covered doubles and a chain of a million steps ends after twenty
rounds. Rounds are written to the shared work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import written_stage


def chain_roots(links: DataFrame) -> DataFrame:
    """The last row that each row reaches, and the steps to it.

    ``links`` has a unique non-null ``key`` and a ``parent``. A parent that is
    null or no key ends the chain; several rows may share one. Returns ``key``,
    ``root`` and ``depth`` (long): 0 and the key itself for a row that ends its
    own chain, nulls for rows on a closed loop or leading into one.
    """
    keys = links.select(F.col("key").alias("parent"), F.lit(True).alias("found"))
    start = links.select("key", "parent").join(keys, "parent", "left").select(
        "key", F.when(F.col("found"), F.col("parent")).otherwise(F.col("key")).alias("root"),
        F.when(F.col("found"), 1).otherwise(0).cast("long").alias("depth"), F.coalesce("found", F.lit(False)).alias("open"))
    current = written_stage(start, "links")
    ended = [current.where(~F.col("open"))]
    # A row d steps from its root ends in round log2(d), so a round in which no row ends leaves loops only.
    while not (waiting := current.where("open")).isEmpty():
        ahead = reduce(DataFrame.union, ended, waiting).select(
            F.col("key").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("goes_on"))
        current = written_stage(waiting.drop("open").join(ahead, "root").select(
            "key", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("goes_on").alias("open")),
            "links")
        done = current.where(~F.col("open"))
        if done.isEmpty():
            waiting = current.where("open")
            break
        ended.append(done)
    loops = waiting.select("key", F.lit(None).cast(links.schema["key"].dataType).alias("root"), F.lit(None).cast("long").alias("depth"))
    return reduce(DataFrame.union, [e.drop("open") for e in ended], loops)
