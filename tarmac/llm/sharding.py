"""Shards of near-equal bytes by k-d tree partitioning of the metadata.

A node of the tree holds the documents of several shards. It is cut in two
along the metadata dimension that is widest in it, at the weighted median, or
at two fifths for five shards, and so on, until each leaf is one shard. So a
shard covers a compact range of source, language, length and id.

Along a dimension, documents are ordered by a whole number: the value, then a
hash, so that a source holding most of the corpus is cut like any other. The
median is found by counting bytes in ranges of that number, then again within
the range where the cut lies, until that range is light. All nodes of a level
share these counts, whose results are bounded by the number of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import whole
from tarmac.session import written_stage

#: Ranges in one count.
BINS = 4096
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Rows that are numbered together within a shard.
BLOCK_ROWS = 4096
#: The cut is settled when the range it lies in holds less than this share of a shard.
TOLERANCE = 0.0005
DIMENSIONS = ("by_source", "by_lang", "by_length")
#: Hash values that order documents of one value.
_TIES = 2**15


def _ordered(value: Column) -> Column:
    """A value below 2^48 and the row's hash as one number."""
    return F.coalesce(value.cast("long"), F.lit(0)) * _TIES + F.pmod("hash", F.lit(_TIES))


def _with_rank(rows: DataFrame, column: str) -> DataFrame:
    """Replace the values of a column by their places in sorted order from 1; null stays null."""
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = values.select(column, F.row_number().over(Window.orderBy(column)).alias("rank"))
    return rows.join(ranked, column, "left").drop(column).withColumnRenamed("rank", column)


def _of_node(values: dict[int, int], shards: int) -> Column:
    """The value of each row's node, looked up in a literal list as long as the number of shards."""
    listed = ",".join(f"{values.get(leaf, 0)}L" for leaf in range(shards))
    return F.expr(f"get(array({listed}), leaf)")


def _cuts(rows: DataFrame, nodes: dict[int, int], shards: int) -> tuple[dict[int, int], dict[int, int]]:
    """Per node that is to be cut, the dimension and the last number that stays in the left half."""
    ends = [f(d).alias(f"{k}_{d}") for d in DIMENSIONS for k, f in (("lo", F.min), ("hi", F.max))]
    found = {r["leaf"]: r for r in rows.groupBy("leaf").agg(F.sum("size").alias("size"), *ends).collect()}
    if not found:
        return {}, {}
    width = lambda r, d: r[f"hi_{d}"] - r[f"lo_{d}"]
    overall = {d: max(r[f"hi_{d}"] for r in found.values()) - min(r[f"lo_{d}"] for r in found.values()) or 1 for d in DIMENSIONS}
    dimension, low, step, aim, last = {}, {}, {}, {}, {}
    for leaf, r in found.items():
        if nodes[leaf] > 1:
            d = max(DIMENSIONS, key=lambda d: width(r, d) / overall[d])
            dimension[leaf], low[leaf], step[leaf] = DIMENSIONS.index(d), r[f"lo_{d}"], width(r, d) // BINS + 1
            aim[leaf] = r["size"] * (nodes[leaf] // 2) / nodes[leaf]
    light = TOLERANCE * sum(r["size"] for r in found.values()) / shards
    value = F.get(F.array(*DIMENSIONS), _of_node(dimension, shards).cast("int"))
    while low:
        # Nodes that are settled have steps of 0, and none of their rows is counted.
        steps = _of_node(step, shards)
        bins = F.floor((value - _of_node(low, shards)) / F.greatest(steps, F.lit(1)))
        counted = rows.filter(steps > 0).select("leaf", "size", bins.alias("bin")).filter(F.col("bin").between(0, BINS - 1))
        sizes: dict[int, dict[int, int]] = {leaf: {} for leaf in low}
        for r in counted.groupBy("leaf", "bin").agg(F.sum("size").alias("size")).collect():
            sizes[r["leaf"]][r["bin"]] = r["size"]
        for leaf, by_bin in sizes.items():
            for at in sorted(by_bin):
                if by_bin[at] >= aim[leaf]:
                    break
                aim[leaf] -= by_bin[at]
            start = low[leaf] + at * step[leaf]
            if by_bin[at] <= light or step[leaf] == 1:
                # The range goes to the side that it brings nearer to its aim.
                last[leaf] = start + step[leaf] - 1 if aim[leaf] > by_bin[at] / 2 else start - 1
                del low[leaf], step[leaf]
            else:
                low[leaf], step[leaf] = start, (step[leaf] - 1) // BINS + 1
    return dimension, last


def shards_of(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    The size is the text's UTF-8 bytes plus 16. Null text counts as empty, null
    metadata comes before all values, and repeated rows are placed one by one.
    With fewer documents than shards some shards stay empty. Slots number the
    rows of a shard from 0 without gaps.
    """
    text = whole(F.col("text"))
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    # Equal rows get different hashes, or a large group of them could not be cut.
    hashed = rows.withColumn("hash", F.xxhash64("doc_id", "text_crc32", F.monotonically_increasing_id()))
    values = {"by_source": F.col("source"), "by_lang": F.col("lang"), "by_length": F.log("size") * 2**40}
    ranked = _with_rank(_with_rank(written_stage(hashed, "documents"), "source"), "lang")
    rows = written_stage(ranked.select("doc_id", "size", "text_crc32", "hash", F.lit(0).alias("leaf"),
                                       *[_ordered(values[d]).alias(d) for d in DIMENSIONS]), "shard-rows")
    nodes = {0: shards}
    while max(nodes.values()) > 1:
        dimension, last = _cuts(rows, nodes, shards)
        value = F.get(F.array(*DIMENSIONS), _of_node(dimension, shards).cast("int"))
        to_right = _of_node({leaf: nodes[leaf] // 2 for leaf in last}, shards)
        moved = F.when(value > _of_node(last, shards), to_right).otherwise(0)
        rows = written_stage(rows.withColumn("leaf", (F.col("leaf") + moved).cast("int")), "shard-rows")
        nodes = {at: n for leaf, size in nodes.items()
                 for at, n in ([(leaf, size)] if size == 1 else [(leaf, size // 2), (leaf + size // 2, size - size // 2)])}
    return _with_slots(rows, shards)


def _with_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of a shard in blocks of bounded size, each from where the blocks before it end."""
    blocks = 1 + rows.count() // (shards * BLOCK_ROWS)
    placed = rows.withColumn("block", F.pmod(F.xxhash64("hash", F.lit("block")), F.lit(blocks)))
    sizes = placed.groupBy("leaf", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("leaf").orderBy("block")) - F.col("n")
    starts = sizes.select("leaf", "block", before.alias("start"))
    nth = F.row_number().over(Window.partitionBy("leaf", "block").orderBy("hash")) - 1
    return (placed.withColumn("nth", nth).join(starts, ["leaf", "block"])
            .select("doc_id", "size", "text_crc32", F.col("leaf").cast("int").alias("shard"),
                    (F.col("start") + F.col("nth")).cast("long").alias("slot")))
