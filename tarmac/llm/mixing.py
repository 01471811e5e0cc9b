"""Mixing sources to target weights by dependent rounding of copy counts.

Every source has a target number of words, so each of its documents should be
taken ``target / source size`` times, a fraction. The whole part is taken as it
is. What is left is rounded to none or one more copy by the pivotal method: two
documents meet, and words move from one to the other, in a random direction
with unbiased odds, until one of them is taken whole or not at all; the other
meets the next document. Each duel keeps the words of the source unchanged, so
a source misses its target by less than one document.

Duels run inside buckets of documents of one source. Each bucket leaves at most
one undecided document; these meet again in groups of ``FAN_IN`` buckets, and so
on, until one per source is left. A source holding most of the corpus is many
buckets, and the buckets depend on ids and sizes only, so reruns agree.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import words
from tarmac.session import written_stage

#: Documents that duel in one bucket of the first level, and buckets that join into one on later levels.
BUCKET_ROWS = 4096
FAN_IN = 256
#: No document is taken more often than this.
MAX_COPIES = 3
#: Differences in words too small to be anything but rounding of doubles.
_TINY = 1e-6


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share
    all words by them. No target exceeds ``MAX_COPIES`` times its source; what
    that leaves over goes to the others by weight. Sorted by the ratio of that
    limit to the weight, the sources at their limit come first, so one pass over
    the sources finds the common share of the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighted = sources.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    most = MAX_COPIES * F.col("source_size")
    in_order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    shared = weighted.withColumn("share", share).withColumn("full", most < F.col("share") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("share"))).over(everything)
    target = F.when(F.col("full"), most.cast("double")).otherwise(F.coalesce(common, F.lit(0.0)) * F.col("weight"))
    return shared.select("source", "source_size", F.least(target, most.cast("double")).alias("target"))


def _duels(group: pd.DataFrame) -> pd.DataFrame:
    """Settle the documents of a bucket; at most one stays open, with the words still due to it."""
    group = group.sort_values(["draw", "doc_id", "size"], kind="stable")
    due, size, draw = (group[c].tolist() for c in ("due", "size", "draw"))
    open_at = -1
    for i in range(len(due)):
        if _TINY < due[i] < size[i] - _TINY:
            if open_at < 0:
                open_at = i
                continue
            j = open_at
            to_i, to_j = min(size[i] - due[i], due[j]), min(due[i], size[j] - due[j])
            moved = to_i if draw[i] * (to_i + to_j) < to_j else -to_j
            due[i] += moved
            due[j] -= moved
            undecided = [k for k in (j, i) if _TINY < due[k] < size[k] - _TINY]
            open_at = undecided[0] if undecided else -1
    return group.assign(due=due, open=[k == open_at for k in range(len(due))])


def _settled(rows: DataFrame, bucket) -> DataFrame:
    """One level of duels, written so that the next level does not repeat it."""
    columns = ["doc_id", "source", "size", "source_size", "target", "copies", "due", "draw", "hash"]
    schema = rows.select(columns).schema.simpleString()[len("struct<"):-1]
    dealt = rows.select(*columns, bucket.alias("bucket")).groupBy("source", "bucket")
    result = dealt.applyInPandas(lambda g: _duels(g.drop(columns="bucket")), f"{schema},open:boolean")
    return written_stage(result, "mixing")


def copies(docs: DataFrame, size=None) -> DataFrame:
    """doc_id, source, size, source_size, target and ``copies`` for every row of ``docs``.

    ``size`` is the weight of a document, by default its number of words. Null
    text has size 0; a document of size 0 is never taken. Repeated rows are
    documents of their own, and a null source is a source.
    """
    size = F.size(words(F.col("text"))) if size is None else size
    seed = F.xxhash64("doc_id", "text")
    sized = written_stage(docs.select("doc_id", "source", size.cast("long").alias("size"), seed.alias("hash")), "sizes")
    targets = source_targets(sized)
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(rate + 1e-12)
    rows = joined.select(
        "doc_id", "d.source", "size", "source_size", "target", whole.alias("copies"),
        (F.greatest(rate - whole, F.lit(0.0)) * F.col("size")).alias("due"), "hash",
        (F.pmod(F.xxhash64("hash", F.lit("duel")), F.lit(2**40)) / 2.0**40).alias("draw"))
    buckets = max(1, math.ceil(sized.count() / BUCKET_ROWS))
    level = _settled(rows, F.pmod("hash", F.lit(buckets)))
    done = [level.filter(~F.col("open"))]
    while buckets > 1:
        buckets = math.ceil(buckets / FAN_IN)
        level = _settled(level.filter("open"), F.pmod("hash", F.lit(buckets)))
        done.append(level.filter(~F.col("open")))
    # The last one of a source is taken with the odds that the words due to it give.
    last = level.filter("open").withColumn("due", F.when(F.col("draw") * F.col("size") < F.col("due"), F.col("size"))
                                           .otherwise(F.lit(0)).cast("double"))
    settled = reduce(DataFrame.unionByName, [*done, last])
    extra = F.when((F.col("size") > 0) & (F.col("due") > F.col("size") / 2), 1).otherwise(0)
    taken = F.when(F.col("size") > 0, F.col("copies") + extra).otherwise(0)
    return settled.select("doc_id", "source", "size", "source_size", "target", "hash", taken.cast("long").alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their columns unchanged.

    Null texts and texts without words are never taken. Equal rows share the
    copies of all of them.
    """
    # Equal rows may be taken different numbers of times, so their copies are summed and shared out among them.
    taken = copies(docs).groupBy("hash", F.col("source").alias("of")).agg(F.sum("copies").alias("all"), F.count("*").alias("rows"))
    # The row is packed, so that its columns may have any names.
    packed = docs.select(F.struct(F.col("*")).alias("doc"), F.xxhash64("doc_id", "text").alias("key"), F.col("source").alias("from"))
    joined = packed.join(taken, (F.col("key") == F.col("hash")) & F.col("from").eqNullSafe(F.col("of")))
    alone = joined.filter("rows = 1").select("doc", F.col("all").alias("n"))
    nth = F.row_number().over(Window.partitionBy("key", "of").orderBy("key"))
    twins = joined.filter("rows > 1").withColumn("i", nth).select(
        "doc", (F.floor(F.col("all") * F.col("i") / F.col("rows")) - F.floor(F.col("all") * (F.col("i") - 1) / F.col("rows"))).alias("n"))
    every = alone.unionByName(twins).filter("n > 0")
    return every.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n").cast("long")))).select("doc.*")
