"""Laws of the seeded leg sample: exact size, rows drawn without replacement, reproducible."""

import pytest

from tarmac.plans.legs import flight_sample
from tarmac.sources.tables import table


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_is_exact_without_replacement_and_reproducible(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    legs = table(spark, root, "legs")
    s = flight_sample(spark, root, n=50, seed=7)
    assert s.count() == 50 and s.columns == legs.columns
    # Every sampled row is an input row, and no row appears more often than it occurs in the input.
    assert s.exceptAll(legs).count() == 0
    assert _same_rows(s, flight_sample(spark, root, n=50, seed=7))
    assert not _same_rows(s, flight_sample(spark, root, n=50, seed=8))


def test_sample_larger_than_table_returns_every_row(spark, data_root):
    root = f"{data_root}/odd"
    legs = table(spark, root, "legs")
    total = legs.count()
    assert _same_rows(flight_sample(spark, root, n=total + 5, seed=1), legs)
