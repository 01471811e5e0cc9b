"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns are kept (0), given the other role (2) or
deleted (3), and empty turns are inserted (2); blank and repeated turns must
go, and a turn that breaks off costs 1 more if it stays.

The cheapest repair of the turns from some place on depends only on which turn
came before it: four costs, of which only the differences matter. There are
few such vectors, so tables hold the vector before every block of ``BLOCK``
turns for each vector after it, and long conversations are worked off by
lookups, from their end. Knowing the cost of all that follows, the edits are
then read off forwards: among equally cheap ones, the first in the alphabet
(delete, insert, keep, rerole). A block is expanded to the vectors of its
turns, again from its end, only when its edits are read.

Conversations are cut into chunks. Each chunk is summed up for every vector
that may follow it and for every turn that may precede it, all at once; only
these summaries pass through one task a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import SPACE, whole
from tarmac.session import written_stage

#: Turns in a block of the lookup tables.
BLOCK = 4
#: Turns in a chunk, a power of two.
CHUNK = 2**16
#: What a turn can follow: nothing, a system, a user or an assistant turn; and the role due after each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
#: Kinds of turns in the tables: role (none of the three is 0), 4 more if broken off; the last kind must go.
MUST_GO = 8
KINDS = 9
#: Costs at the end of a conversation by what came last: missing turns are inserted.
END = (0, 4, 2, 0)


def _keeps(state: int, kind: int) -> bool:
    role = kind % 4
    return kind < MUST_GO and role != NOTHING and (role == DUE[state] or (role, state) == (SYSTEM, NOTHING))


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs before a turn of some kind, from those after it."""
    costs = [3 + x for x in after]
    if kind < MUST_GO:
        for state in range(4):
            costs[state] = min(costs[state], 2 + kind // 4 + after[DUE[state]])
            if _keeps(state, kind):
                costs[state] = min(costs[state], kind // 4 + after[kind % 4])
    for _ in range(3):
        costs = [min(costs[state], 2 + costs[DUE[state]]) for state in range(4)]
    return tuple(costs)


def _edits(after: tuple[int, ...], kind: int, state: int) -> tuple[str, str, int]:
    """The first cheapest edits up to and with a turn, the roles they give (- if deleted), and the state after it."""
    costs = _before(after, kind)
    edits = roles = ""
    while True:
        due = DUE[state]
        if 3 + after[state] == costs[state]:
            return edits + "D", roles + "-", state
        if 2 + costs[due] == costs[state]:
            edits, roles, state = edits + "I", roles + "-sua"[due], due
        elif _keeps(state, kind) and kind // 4 + after[kind % 4] == costs[state]:
            return edits + "K", roles + "-sua"[kind % 4], kind % 4
        else:
            return edits + "R", roles + "-sua"[due], due


@cache
def tables() -> tuple[np.ndarray, np.ndarray, dict[tuple[int, int, int], tuple[str, str, int]]]:
    """The vector before each kind of turn and before each block, by the vector after it; and the edits of turns."""
    vectors, steps = {END: 0}, []
    for vector in (todo := [END]):
        steps.append([])
        for kind in range(KINDS):
            costs = _before(vector, kind)
            costs = tuple(x - min(costs) for x in costs)
            if costs not in vectors:
                vectors[costs] = len(vectors)
                todo.append(costs)
            steps[-1].append(vectors[costs])
    step = block = np.array(steps)
    for _ in range(BLOCK - 1):
        block = step[block].transpose(0, 2, 1).reshape(len(step), -1)
    edits = {(v, kind, state): _edits(vector, kind, state)
             for (vector, v), kind, state in product(vectors.items(), range(KINDS), range(4))}
    return step, block, edits


def _blocks(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first turns that fill no block, and the numbers of the blocks behind them."""
    rest = len(kinds) % BLOCK
    return kinds[:rest], kinds[rest:].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK)[::-1]


def vectors_before(kinds: np.ndarray) -> np.ndarray:
    """The vector before a stretch of turns, for every vector after it."""
    step, block, _ = tables()
    first, blocks = _blocks(kinds)
    vectors = np.arange(len(step))
    for number in blocks[::-1]:
        vectors = block[vectors, number]
    for kind in first[::-1]:
        vectors = step[vectors, kind]
    return vectors


def cheapest_edits(kinds: np.ndarray, vector: int, states: list[int]) -> list[tuple[str, str, int]]:
    """Edits, roles and last state of a stretch for each state before it, given the vector after it."""
    step, block, edits = tables()
    first, blocks = _blocks(kinds)
    after = []
    for number in blocks[::-1]:
        after.append(vector)
        vector = block[vector, number]
    stretches = [(first, vector), *zip(kinds[len(first):].reshape(-1, BLOCK), after[::-1])]
    found = [([], [], state) for state in states]
    for turns, vector in stretches:
        expanded = []
        for kind in turns[::-1].tolist():
            expanded.append((int(vector), kind))
            vector = step[vector, kind]
        for i, (edit, role, state) in enumerate(found):
            for place in expanded[::-1]:
                some, roles, state = edits[*place, state]
                edit.append(some)
                role.append(roles)
            found[i] = edit, role, state
    return [("".join(edit), "".join(role), state) for edit, role, state in found]


def in_order(turns: DataFrame) -> DataFrame:
    """All turns with ``at``, a number that grows along each conversation by one within a chunk.

    Turns are ordered by number (null first), role and text.
    """
    source = F.monotonically_increasing_id()  # deals equal turns to several tasks
    ordered = turns.select("conv_id", "turn", "role", "text", source.alias("source")).orderBy(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "source").drop("source")
    return written_stage(ordered.withColumn("at", F.monotonically_increasing_id()), "turns")


def coded(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The turns of each chunk as one letter each: role, and 4, 8 or 12 more if broken off, blank or repeated."""
    text = F.btrim(whole(F.col("text")), F.lit(SPACE))
    told = turns.select(
        "conv_id", "at", "role", (text == "").alias("blank"), F.md5("text").alias("digest"),
        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("broken"))
    first = told.filter(~F.col("blank")).groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at"))
    initial = F.substring(whole(F.col("role")), 1, 1)
    role = F.when(initial == "", 0).otherwise(F.instr(F.lit("sua"), initial))
    fault = F.when(F.col("blank"), 8).when(F.col("new").isNull(), 12).when(F.col("broken"), 4).otherwise(0)
    codes = told.join(first.select("at", F.lit(True).alias("new")), "at", "left").select(
        F.col("conv_id").cast("string"), "at", F.char(65 + role + fault).alias("code"))
    turn = F.array_sort(F.collect_list(F.struct("at", "code")))
    return codes.groupBy("conv_id", F.floor(F.col("at") / chunk).alias("part")).agg(
        F.min("at").alias("at"), F.array_join(F.transform(turn, lambda x: x["code"]), "").alias("codes")).drop("part")


def _kinds(codes: str) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(codes.encode(), np.uint8) - 65
    return letters, np.where(letters < 8, letters, MUST_GO).astype(np.int64)


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["conv_id", "at"]].assign(before=[vectors_before(_kinds(x)[1]).tolist() for x in batch["codes"]])


def _followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The vector after each chunk, from the last chunk of a conversation to its first."""
    vector = 0
    for batch in batches:
        vectors = []
        for before, last in zip(batch["before"], batch["last"]):
            vector = 0 if last else vector
            vectors.append(vector)
            vector = int(before[vector])
        yield batch[["at", "first", "last"]].assign(vector=vectors)


def _traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of each chunk by the state before it, and its faults."""
    sound = np.zeros((4, 4), bool)
    sound[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
    for batch in batches:
        rows = []
        for codes, vector, first, last in zip(batch["codes"], batch["vector"], batch["first"], batch["last"]):
            letters, kinds = _kinds(codes)
            found = cheapest_edits(kinds, vector, [NOTHING] if first else [*range(4)])
            if last:
                found = [(e + ("", "II", "I", "")[s], r + ("", "ua", "a", "")[s], s) for e, r, s in found]
            roles = letters % 4
            faults = np.bincount(letters // 4, minlength=4).tolist()
            costs = [2 * e.count("R") + 2 * e.count("I") + 3 * e.count("D") + _broken(e, letters) for e, _, _ in found]
            rows.append((*map(list, zip(*found)), costs, *faults[1:], int((~sound[roles[:-1], roles[1:]]).sum()),
                         int(roles[0]), int(roles[-1])))
        yield pd.concat([batch[["conv_id", "at", "first"]].reset_index(drop=True), pd.DataFrame(rows, columns=[
            "edits", "roles", "states", "costs", "truncated", "blank", "duplicate", "illegal", "opens", "closes"])], axis=1)


def _broken(edits: str, letters: np.ndarray) -> int:
    stays = np.frombuffer(edits.replace("I", "").encode(), np.uint8) != ord("D")
    return int((stays & (letters // 4 == 1)).sum())


def _chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state before each chunk, from the first chunk of a conversation to its last."""
    state = place = closes = 0
    for batch in batches:
        rows = []
        for first, states, sizes, opens, ends in zip(*(batch[c] for c in ("first", "states", "sizes", "opens", "closes"))):
            if first:
                state = place = 0
            pair = "-sua"[closes] + "-sua"[opens]
            rows.append((state, place, int(not first and pair not in ("su", "ua", "au"))))
            state, place, closes = int(states[state]), place + int(sizes[state]), ends
        yield pd.concat([batch[["at"]].reset_index(drop=True),
                         pd.DataFrame(rows, columns=["state", "place", "between"])], axis=1)


def _spread(batches: Iterator[pd.DataFrame], chunks: int = 64) -> Iterator[pd.DataFrame]:
    """One row for each edit, with the number of the turn that it edits."""
    for batch in batches:
        for start in range(0, len(batch), chunks):
            part = batch.iloc[start: start + chunks]
            rows = part.loc[part.index.repeat(part["edits"].str.len()), ["conv_id", "at", "place"]].reset_index(drop=True)
            rows["edit"], rows["new_role"] = (list("".join(part[c])) for c in ("edits", "roles"))
            turn = (rows["edit"] != "I").astype("int64")
            rows["place"] += rows.groupby("at").cumcount()
            rows["at"] = (rows["at"] + turn.groupby(rows["at"]).cumsum() - turn).astype("Int64").where(turn == 1)
            yield rows


def repair(turns: DataFrame, chunk: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """The edits that repair all conversations, and a report on each conversation.

    The first table has a row for every turn, inserted ones included:
    ``conv_id``, ``place`` (from 0 along the conversation), ``edit`` (D, I, K or
    R), ``turn``, and ``role`` and ``text`` as they are after the edit. Without
    the rows of edit D it is the repaired conversation. The second has
    ``conv_id``, ``gaps`` (turn numbers missing between the least and the
    greatest), the turns whose first fault is ``blank``, ``duplicate`` (an
    earlier turn has the same role and text) or ``truncated`` (the last
    character but for white space is none of .!?), ``illegal`` (neighbours that
    may not follow each other) and ``cost``.

    Null and blank texts are blank; a null or unknown role cannot be kept; null
    turn numbers come first and make no gaps; turns that share a number are
    ordered by role and text; rows without a conversation form one. An empty
    table gives two empty ones. Other columns are not read.
    """
    ordered = in_order(turns)
    conv = turns.schema["conv_id"].dataType.simpleString()
    chunks = written_stage(coded(ordered, chunk), "chunks")
    along, back = (Window.partitionBy("conv_id").orderBy(x) for x in ("at", F.desc("at")))
    summed = chunks.mapInPandas(_summed, "conv_id string, at long, before array<int>")
    followed = (summed.withColumn("first", F.lead("at").over(back).isNull()).withColumn("last", F.lag("at").over(back).isNull())
                .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("at"))
                .mapInPandas(_followed, "at long, first boolean, last boolean, vector int"))
    traced = written_stage(chunks.join(followed, "at").mapInPandas(_traced, (
        "conv_id string, at long, first boolean, edits array<string>, roles array<string>, states array<int>, "
        "costs array<long>, truncated long, blank long, duplicate long, illegal long, opens int, closes int")), "edits")
    chosen = (traced.select("conv_id", "at", "first", "states", F.transform("edits", F.length).alias("sizes"), "opens", "closes")
              .repartition("conv_id").sortWithinPartitions("conv_id", "at")
              .mapInPandas(_chosen, "at long, state int, place long, between int"))
    found = written_stage(traced.join(chosen, "at").select(
        F.col("conv_id").cast(conv), "at", "place", F.get("edits", "state").alias("edits"), F.get("roles", "state").alias("roles"),
        F.get("costs", "state").alias("cost"), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.col("between")).alias("illegal")), "repairs")
    return _edited(found, ordered, conv), _report(found, ordered)


def _edited(found: DataFrame, turns: DataFrame, conv: str) -> DataFrame:
    edits = found.select(F.col("conv_id").cast("string"), "at", "place", "edits", "roles").mapInPandas(
        _spread, "conv_id string, place long, edit string, new_role string, at long")
    given = F.when(F.col("new_role") == "u", "user").otherwise("assistant")
    columns = ["conv_id", "place", "edit", "turn", "role", "text"]
    told = edits.filter("at is not null").drop("conv_id").join(turns, "at").withColumn(
        "role", F.when(F.col("edit") == "R", given).otherwise(F.col("role")))
    inserted = edits.filter("at is null").select(F.col("conv_id").cast(conv), "place", "edit", F.lit(None).cast("long").alias("turn"),
                                                 given.alias("role"), F.lit("").alias("text"))
    return told.select(columns).unionByName(inserted)


def _report(found: DataFrame, turns: DataFrame) -> DataFrame:
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    gaps = turns.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    both = found.select("conv_id", *counts).unionByName(gaps, allowMissingColumns=True)
    return both.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in ("gaps", *counts)))
