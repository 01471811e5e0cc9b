import datetime as dt

import numpy as np
import pandas as pd

from tarmac.operators.matching import asof_backward


def T(s):
    return dt.datetime.fromisoformat(s)


def test_asof_matches_pandas_merge_asof(spark):
    rng = np.random.default_rng(3)
    base = pd.Timestamp("2025-01-01")
    left = pd.DataFrame({"k": rng.choice(["A", "B", "C"], 400),
                         "t": base + pd.to_timedelta(rng.integers(0, 5 * 24 * 60, 400), unit="min"),
                         "id": np.arange(400)})
    right = pd.DataFrame({"rk": rng.choice(["A", "B"], 150),
                          "rt": base + pd.to_timedelta(rng.integers(0, 5 * 24 * 60, 150) // 60 * 60, unit="min"),
                          "seq": np.arange(150), "val": rng.random(150)})
    got = asof_backward(spark.createDataFrame(left), spark.createDataFrame(right), left_time="t", right_time="rt",
                        by=[("k", "rk")], right_order=[], payload=["seq", "val"]).toPandas()
    rs = right.sort_values(["rt", "seq"])
    want = pd.merge_asof(left.sort_values("t"), rs, left_on="t", right_on="rt", left_by="k", right_by="rk",
                         direction="backward")
    g = got.set_index("id").sort_index()
    w = want.set_index("id").sort_index()
    assert (g.rt.isna() == w.rt.isna()).all()
    m = w.rt.notna()
    assert (pd.to_datetime(g.rt[m]).dt.tz_localize(None) == w.rt[m]).all()
    assert np.allclose(g.val[m], w.val[m])
