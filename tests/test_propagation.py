"""Delay chains: against a plain walk over links of every shape, and against recursive SQL."""

import random

import pytest

from comparison import assert_frames_equal, duck
from tarmac.operators.chains import chain_roots
from tarmac.plans import propagation


def _walk(links):
    found = {}
    for key in links:
        seen, at = [key], key
        while links.get(at) in links:
            at = links[at]
            if at in seen:
                at = None
                break
            seen.append(at)
        found[key] = (at, len(seen) - 1 if at is not None else None)
    return found


def _check(spark, links):
    rows = spark.createDataFrame([*links.items()], "key string, parent string")
    assert {r["key"]: (r["root"], r["depth"]) for r in chain_roots(rows).collect()} == _walk(links)


def test_chains_of_any_length_trees_and_loops(spark):
    links = {"alone": None, "lost": "nowhere", "self": "self", "in": "self"}
    links |= {f"c{i}": f"c{i - 1}" for i in range(1, 300)} | {"c0": ""}
    links |= {f"l{i}": f"l{(i + 1) % 7}" for i in range(7)} | {f"t{i}": f"t{i - 1}" for i in range(1, 40)} | {"t0": "l3"}
    links |= {f"leaf{i}": "c17" for i in range(50)}
    _check(spark, links)


@pytest.mark.parametrize("seed", range(3))
def test_random_links(spark, seed):
    draw = random.Random(seed)
    _check(spark, {f"k{i}": f"k{draw.randrange(90)}" if draw.random() < 0.97 else None for i in range(80)})


def test_no_links(spark):
    assert chain_roots(spark.createDataFrame([], "key string, parent string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traced_delays_equal_recursive_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    found = propagation.delay_propagation(spark, root).toPandas()
    assert found["depth"].max() > 0
    assert_frames_equal(found, duck(root, propagation.DELAY_PROPAGATION_SQL), ["flight_leg_key"])
