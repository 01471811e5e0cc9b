"""Delay by decoded weather against a pandas version over the same decoded hub arrivals."""

import math

import numpy as np
import pandas as pd
import pytest

from tarmac.plans import weather_features as W


def _adverse(row):
    vals = [row[f"t0_{f}"] for f in W.ADVERSE]
    if any(v is not None and not (isinstance(v, float) and math.isnan(v)) and bool(v) for v in vals):
        return "adverse"
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
        return "unknown"
    return "not_adverse"


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-9,
                                                                                            abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_by_adverse_weather_equals_pandas(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    base = W.decoded_hub_arrivals(spark, root).select(
        *[f"t0_{f}" for f in W.ADVERSE], *W.DELAY_MEASURES.values()).toPandas().astype(object)
    base = base.where(pd.notna(base), None)
    base["group"] = base.apply(_adverse, axis=1)
    got = {(r["measure"], r["group"]): r.asDict() for r in W.delay_by_adverse_weather(spark, root).collect()}
    want = {}
    for measure, col in W.DELAY_MEASURES.items():
        for group, part in base.groupby("group"):
            v = pd.to_numeric(part[col], errors="coerce").dropna().astype(float)
            pos = int((v > 0).sum())
            want[(measure, group)] = {
                "rows": len(part), "n": len(v),
                "mean": v.mean() if len(v) else None, "median": float(np.median(v)) if len(v) else None,
                "std": float(np.std(v)) if len(v) else None,
                "positive_share": pos / len(v) if len(v) else None, "positive_share_all": pos / len(part)}
    assert set(got) == set(want) and want
    for key, w in want.items():
        for c, x in w.items():
            assert _close(w[c], got[key][c]), (key, c, w[c], got[key][c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_by_phenomenon_equals_pandas(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    base = W.decoded_hub_arrivals(spark, root).select(
        *[f"t0_{p}" for p in W.PREVALENCE], "touchdown_delay_min").toPandas().astype(object)
    base = base.where(pd.notna(base), None)
    got = {r["phenomenon"]: r.asDict() for r in W.delay_by_phenomenon(spark, root).collect()}
    d = pd.to_numeric(base["touchdown_delay_min"], errors="coerce").astype(float)
    for p in W.PREVALENCE:
        flag = base[f"t0_{p}"]
        with_p = flag.map(lambda v: v is not None and bool(v))
        without_p = flag.map(lambda v: v is not None and not bool(v))
        n = int(with_p.sum())
        dw, dwo = d[with_p.astype(bool)].dropna(), d[without_p.astype(bool)].dropna()
        assert got[p]["n"] == n
        assert _close(n / len(base) if len(base) else None, got[p]["share"])
        assert _close(dw.mean() if len(dw) else None, got[p]["mean_delay_with"])
        assert _close(dwo.mean() if len(dwo) else None, got[p]["mean_delay_without"])
