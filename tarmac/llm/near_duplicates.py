"""Near-duplicate documents from bottom-k sketches.

A document is the set of its shingles, runs of a few words. One hash function
orders all shingles, and a document's sketch is its ``SKETCH`` smallest hashes.
Two documents whose sets are alike share most of their sketches.

1. Documents with equal sets form a class; one sketch stands for all of them.
2. Inverted lists name the classes that hold a sketch value. A class enters only
   the lists of its rarest values, just so many that classes with enough values
   in common must meet (``SHARED``). Passages that many unlike documents quote
   have frequent values, so their lists stay short.
3. Every class is compared with the most typical class of its lists, the one
   with the most common values. That joins large groups of copies without
   naming their pairs.
4. Classes that still meet another group in a list are judged by their full sets.
   One with too few shingles that other groups have is done. The others enter the
   lists of their rarest common shingles, and each is compared with its hub, the
   most typical class there.
5. Classes that are still in different groups are compared if they meet in a list
   and could have enough in common. Two with one hub, where one shares too little
   with the hub, must have a shingle in common that the hub lacks: only those that
   do are compared. So the many loose variants of one text are not paired.

Before a comparison, the sketch of the union of both sets estimates their
similarity; hopeless pairs are dropped there. What remains is confirmed on the
full sets, from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.graph import components
from tarmac.llm.hashing import combined, mixed, word_hashes
from tarmac.session import written_stage

SKETCH = 32
#: Two sets that are 0.8 alike share fewer of their 32 sketch values less than once in five million pairs.
SHARED = 13


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct shingles, in hash order; a shorter text is one shingle."""
    if len(words) < length:
        return combined(words, range(len(words))).view(np.int64) if len(words) else np.zeros(0, np.int64)
    return np.unique(combined(words, range(length)).view(np.int64))


def sketched(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set and its sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(w, length) for w in word_hashes(batch["text"].to_pylist())]
            sums = [(int(s.sum()), int(mixed(s.view(np.uint64)).view(np.int64).sum())) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array([x[0] for x in sums], pa.int64()), "set_b": pa.array([x[1] for x in sums], pa.int64()),
                "sketch": pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def _hopeful(percent: int) -> Column:
    """Whether sizes and the union's sketch allow the similarity."""
    a, b = F.col("sketch_a"), F.col("sketch_b")
    of_union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect(of_union, a), b))
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & (common >= F.least(F.lit(SHARED), F.floor(F.size(of_union) * percent / 100)))


def _compared(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b, common, linked) from the full sets of each pair."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=64)
        def whole_set(text: str) -> np.ndarray:
            return shingles(next(word_hashes([text])), length)

        for frame in frames:
            common, union = [], []
            for x, y in zip(frame["text_a"], frame["text_b"], strict=True):
                s, t = whole_set(x), whole_set(y)
                common.append(len(np.intersect1d(s, t, assume_unique=True)))
                union.append(len(s) + len(t) - common[-1])
            n, of = np.array(common), np.array(union)
            yield frame[["a", "b"]].assign(common=n, linked=100 * n >= percent * of)

    with_b = pairs.select("a", "b").join(texts.toDF("b", "text_b"), "b")
    both = with_b.join(texts.toDF("a", "text_a"), "a")
    return written_stage(both.mapInPandas(compare, "a long, b long, common long, linked boolean"), "compared")


def _grouped(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of lists that hold more than one group, with each class's group."""
    found = components(links).toDF("i", "component")
    placed = written_stage(lists.join(found, F.col("id") == F.col("i"), "left").drop("i")
                           .withColumn("component", F.coalesce("component", "id")), "placed")
    several = placed.groupBy("value").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi")
    return placed.join(several.select("value"), "value")


def _full_sets(texts: DataFrame, length: int) -> DataFrame:
    """(id, n, shingle) for every shingle of every text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(w, length) for w in word_hashes(batch["text"].to_pylist())]
            n = np.array([len(s) for s in sets], np.int64)
            if n.sum():
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["id"].to_numpy(), n)), pa.array(np.repeat(n, n)),
                                                  pa.array(np.concatenate(sets))], ["id", "n", "shingle"])

    return written_stage(texts.select("id", "text").mapInArrow(split, "id long, n long, shingle long"), "full-sets")


def _rarest_common(held: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(id, component, n, m, shingle): the lists in which each class must meet what it is linked with.

    Only the ``m`` shingles of a class that several groups have can link it with
    another group. Classes with too few are left out; of two linked classes both
    have one of their rarest in common.
    """
    placed = held.join(groups, "id")
    common = placed.groupBy("shingle").agg(F.count("*").alias("classes"), F.min("component").alias("lo"),
                                           F.max("component").alias("hi")).filter("lo < hi").select("shingle", "classes")
    least = F.ceil(F.col("n") * percent / 100)
    able = placed.join(common, "shingle").groupBy("id", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("classes", "shingle"))).alias("common")).filter(F.size("common") >= least)
    entered = F.explode(F.slice("common", F.lit(1), (F.size("common") - least + 1).cast("int"))).alias("first")
    return written_stage(able.select("id", "component", "n", F.size("common").alias("m"), entered)
                         .select("id", "component", "n", "m", "first.shingle"), "rarest-common")


def _across(lists: DataFrame, held: DataFrame, hubs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may be linked; ``hubs`` has (id, hub, common) for classes near one."""
    both = lambda rows, key, columns: rows.select(*key, *[F.col(c).alias(f"{c}_a") for c in columns]).join(
        rows.select(*key, *[F.col(c).alias(f"{c}_b") for c in columns]), key).filter("component_a < component_b")
    enough = lambda common: (100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))
    within_hub = enough(F.least("common_a", "common_b")) | ~F.coalesce(F.col("hub_a") == F.col("hub_b"), F.lit(False))
    met = both(lists.join(hubs, "id", "left"), ["shingle"], ["id", "component", "n", "m", "hub", "common"]).filter(
        enough(F.least("m_a", "m_b")) & within_hub)
    of_hubs = held.select(F.col("id").alias("hub"), "shingle").join(hubs.select("hub").distinct(), "hub", "left_semi")
    able = lists.select("id").distinct()
    beside = written_stage(held.join(able, "id", "left_semi").join(hubs, "id").join(of_hubs, ["hub", "shingle"], "left_anti")
                           .join(groups, "id").select("id", "component", "n", "hub", "shingle"), "beside-hubs")
    met_beside = both(beside, ["hub", "shingle"], ["id", "component", "n"]).filter(enough(F.least("n_a", "n_b")))
    pair = [F.col("id_a").alias("a"), F.col("id_b").alias("b")]
    return met.select(*pair).unionByName(met_beside.select(*pair)).distinct()


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked if their sets have ``percent`` of their union in common;
    ``component_id`` is the smallest doc_id that links lead to. A document without
    words is linked with nothing. Rows with one doc_id are one document, so they
    share a component. Rows without doc_id are linked with nothing and kept.
    """
    rows = written_stage(sketched(docs, length), "sketches")
    classes = written_stage(
        rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.min("sketch").alias("sketch")), "classes")
    values = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    # A value that no other class has leads nowhere, but takes a place among the rarest.
    needed = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * percent / 100))
    places = F.least(F.lit(SKETCH), F.col("n_shingles")) - needed + 1
    met = values.join(frequent, "value").groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("met"))
    alone = F.least(F.lit(SKETCH), F.col("n_shingles")) - F.size("met")
    entered = F.slice("met", 1, F.greatest(places - alone, F.lit(0)).cast("int"))
    typical = F.aggregate("met", F.lit(0).cast("long"), lambda total, m: total + m["n"])
    lists = written_stage(met.select("id", typical.alias("typical"), F.explode(entered).alias("m"))
                          .select("id", "typical", "m.value"), "lists")
    sketches = classes.select("id", F.col("n_shingles").alias("n"), "sketch")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(lists.select("id").distinct(), "id", "left_semi")
    most_typical = F.max_by("id", F.struct("typical", -F.col("id")))

    def hopeful(pairs: DataFrame) -> DataFrame:
        a, b = sketches.toDF("a", "n_a", "sketch_a"), sketches.toDF("b", "n_b", "sketch_b")
        return pairs.join(a, "a").join(b, "b").filter(_hopeful(percent))

    def with_best(pairs: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("sketch_a", "sketch_b"))
        best = hopeful(pairs.distinct()).groupBy("a").agg(F.max_by("b", F.struct(shared, -F.col("b"))).alias("b"))
        return _compared(best, texts, length, percent)

    first = lists.groupBy("value").agg(most_typical.alias("b"))
    compared = with_best(lists.join(first, "value").filter("id <> b").select(F.col("id").alias("a"), "b"))
    links = compared.filter("linked").select("a", "b")

    undecided = _grouped(lists, links).select("id", "component").distinct()
    held = _full_sets(texts.join(undecided, "id", "left_semi"), length)
    lists = _rarest_common(held, undecided, percent)
    fullest = lists.groupBy("shingle").agg(F.max_by("id", F.struct(F.col("m") / F.col("n"), -F.col("id"))).alias("b"))
    meetings = lists.join(fullest, "shingle").filter("id <> b").groupBy("id", "b").agg(F.count("*").alias("times"))
    hub = meetings.groupBy(F.col("id").alias("a")).agg(F.max_by("b", F.struct("times", -F.col("b"))).alias("b"))
    to_hub = _compared(hub, texts, length, percent)
    links = links.unionByName(to_hub.filter("linked").select("a", "b"))

    groups = written_stage(undecided.select("id").join(components(links), "id", "left")
                           .select("id", F.coalesce("component", "id").alias("component")), "groups")
    sizes = lists.select("id", "n").distinct()
    near = to_hub.select(F.col("a").alias("id"), F.col("b").alias("hub"), "common").join(sizes, "id").filter("2 * common >= n").drop("n")
    pairs = hopeful(_across(_rarest_common(held, groups, percent), held, near, groups, percent)).select("a", "b")
    rest = _compared(written_stage(pairs, "across"), texts, length, percent).filter("linked").select("a", "b")
    # Rows with one doc_id but different texts tie their classes together.
    ties = (rows.join(classes.drop("sketch"), ["set_a", "set_b", "n_shingles"]).filter("doc_id <> id")
            .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    joined = components(links.unionByName(rest).unionByName(ties))
    found = rows.join(joined, rows["doc_id"] == joined["id"], "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group, with their columns unchanged.

    Of rows with that doc_id one stays, the first in text order.
    """
    judged = near_duplicates(docs, length, percent)
    dropped = written_stage(judged.filter("not kept").select("doc_id").distinct(), "dropped")
    twice = judged.filter("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    twice = written_stage(twice, "repeated")
    if twice.isEmpty():
        return kept
    one = kept.join(twice, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return kept.join(twice, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(one)
