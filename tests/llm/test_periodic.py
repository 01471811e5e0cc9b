"""Periodic runs against a search of every period. All texts are made up for the tests."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm import periodic


def _runs(words, least):
    """All maximal stretches with equal words one period apart, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if (length := i + period - start) >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _plain(text):
    words = (text or "").encode().split()
    found = sorted(_runs(words, 12), key=lambda r: (r[0], r[2]))
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return [list(r) for r in found], b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


pieces = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9))


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, max_size=4), st.sampled_from([2, 4, 12]))
def test_runs_equal_a_search_of_all_periods(parts, least):
    words = [w for part, times in parts for w in part * times]
    found = periodic.runs(np.array(words, np.int64), least)
    assert sorted(map(tuple, found.tolist())) == _runs(words, least)


def test_documents_keep_the_first_period_of_each_run(spark, documents):
    line = "one line of eight words, told once more.\n"
    texts = ["a b c " * 5 + "a end", "x " * 11, "x " * 12, line * 2 + "between " + line * 3, None, "", " \t\n", "no\xa0break " * 20,
             "ab ba " * 20_000, "first " + "very long text " * 90_000]
    rows = [(i, x) for i, x in enumerate(texts)] + [(None, texts[0]), (2, "same id")]
    found = periodic.with_runs(documents(*rows)).collect()
    # The two long texts are one run each; searching all their periods would take too long.
    expected = [(i, *_plain(x)) for i, x in rows if not x or len(x) < 10_000]
    expected += [(8, [[0, 40_000, 2]], "ab ba"), (9, [[1, 270_000, 3]], "first very long text")]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert periodic.with_runs(documents().limit(0)).count() == 0
