"""Connected components of links between documents, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import written_stage


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id that can be reached.

    In each round every id moves to its smallest neighbour, if that is smaller,
    and the links are redrawn between the ids that are left. Their number falls
    by half or more per round. No id's links are gathered in one place: only
    minima are taken over them.
    """
    edges = written_stage(links.select("a", "b").filter("a <> b").distinct(), "links")
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = written_stage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
                             .select("id", F.least("id", "to").alias("to")), "moves")
        moves.append(move)
        to_a, to_b = move.toDF("a", "new_a"), move.toDF("b", "new_b")
        redrawn = edges.join(to_a, "a").join(to_b, "b").filter("new_a <> new_b")
        edges = written_stage(redrawn.select(F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b"))
                              .distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    found = moves[-1].toDF("id", "component")
    for move in reversed(moves[:-1]):
        later = found.toDF("to", "later")
        found = move.join(later, "to", "left").select("id", F.coalesce("later", "to").alias("component"))
    return written_stage(found, "components")
