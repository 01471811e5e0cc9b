"""Repairs of conversations against a search of all edits. All turns are made up for the tests."""

import random
from functools import cache

from tarmac.llm import conversations

PAIRS = ("s", "u", "su", "ua", "au")


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        text = (text or "").strip(" \t\n")
        faults.append("blank" if not text else "duplicate" if (role, text) in seen else
                      "truncated" if text[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def _repaired(rows):
    """The least cost, then the first edits, of all ways to make the turns sound."""
    faults = _faults(rows)

    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        steps = []
        if i < len(rows):
            _, role, text = rows[i]
            steps.append(("D", 3, i + 1, last, 0, ()))
            if faults[i] not in ("blank", "duplicate"):
                more = int(faults[i] == "truncated")
                steps += [("K", more, i + 1, (role or "")[:1], 0, ((role, text),))]
                steps += [("R", 2 + more, i + 1, new[0], 0, ((new, text),)) for new in ("user", "assistant")]
        if inserted < 3:
            steps += [("I", 2, i, new[0], inserted + 1, ((new, ""),)) for new in ("user", "assistant")]
        for edit, price, j, state, count, told in steps:
            if edit == "D" or (state and last + state in PAIRS):
                cost, edits, rest = best(j, state, count)
                ways.append((cost + price, edit + edits, told + rest))
        return min(ways, default=(10**6, "", ()), key=lambda way: way[:2])

    return best(0, "", 0)


def _conversations(n):
    draw = random.Random(7)
    for i in range(n):
        size = draw.choice([1, 2, 3, 9, 23])
        yield i, [(t, draw.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]),
                   draw.choice(["", " ", "same.", "cut off", f"turn {t}.", f"really {t}?  ", f"odd {t}"])) for t in range(size)]


def test_repairs_equal_a_search_of_all_edits_in_chunks_of_any_size(spark):
    made = dict(_conversations(150))
    rows = [(i, *turn, "x") for i, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    for chunk in (4, 2**16):
        edits, report = conversations.repair(table, chunk)
        found = {i: [] for i in made}
        for r in sorted(edits.collect(), key=lambda r: (r["conv_id"], r["place"])):
            assert r["place"] == len(found[r["conv_id"]])
            found[r["conv_id"]].append(r)
        costs = {r["conv_id"]: r for r in report.collect()}
        for i, turns in made.items():
            cost, audit, left = _repaired(turns)
            faults = _faults(turns)
            assert (costs[i]["cost"], "".join(r["edit"] for r in found[i])) == (cost, audit)
            assert tuple((r["role"], r["text"]) for r in found[i] if r["edit"] != "D") == left
            assert [costs[i][f] for f in ("blank", "duplicate", "truncated")] == [
                faults.count(f) for f in ("blank", "duplicate", "truncated")]
            initials = [(role or "")[:1] for _, role, _ in turns]
            assert costs[i]["illegal"] == sum(a + b not in PAIRS[2:] for a, b in zip(initials, initials[1:]))


def test_gaps_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 6, "user", "Bye."), (1, 6, "assistant", "Bye!"),
            (None, None, None, None), (None, None, "user", "Who?"), (2, 5, "user", "x" * 2_000_000)]
    edits, report = conversations.repair(spark.createDataFrame(rows, schema))
    # Turns with one number are ordered by role, so the goodbyes stand the wrong way round.
    assert {r["conv_id"]: (r["gaps"], r["illegal"], r["cost"]) for r in report.collect()} == {
        1: (3, 1, 4), None: (0, 1, 5), 2: (0, 0, 3)}
    assert edits.filter("conv_id is null and edit != 'D'").orderBy("place").select("role", "text").collect() == [
        ("user", "Who?"), ("assistant", "")]
    empty = spark.createDataFrame([], schema)
    assert [x.count() for x in conversations.repair(empty)] == [0, 0]
